"""The named reports and jobs, each a function of ``(spark, base)``."""
