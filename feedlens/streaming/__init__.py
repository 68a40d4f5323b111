"""Named, restartable streaming jobs and their idempotent sinks."""
