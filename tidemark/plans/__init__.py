"""End-to-end jobs.  Each public job is a function ``(spark, tables_dir) -> DataFrame``."""
