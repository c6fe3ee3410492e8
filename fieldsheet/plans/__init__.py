"""Jobs: each public ``(spark, tables_dir)`` function reads the raw tables it needs
and returns its result as a lazy DataFrame."""
