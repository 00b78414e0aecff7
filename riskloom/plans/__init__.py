"""Named jobs.  Each takes ``(spark, tables_dir)``: the folder holding one
``<table>.parquet`` per table, and returns a DataFrame."""
