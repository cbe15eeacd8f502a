"""Domain jobs. Each module has DataFrame-level functions plus ``*_job(spark, tables_dir)`` entry points."""
