"""Column expressions shared by batch reports and streaming jobs."""
