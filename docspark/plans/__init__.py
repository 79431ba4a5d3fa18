"""Stage compositions and the analytics jobs over stage tables. Each job has a DataFrame-level
function and a ``*_job(spark, tables_dir)`` form that reads the Parquet tables it needs."""
