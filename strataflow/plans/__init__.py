"""Jobs over the tables of a deployment.

Each job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds one
Parquet dataset per input table, and returns a DataFrame.  Where a job's
result can be stated as SQL, the module keeps that SQL beside it as a
constant named ``<JOB>_SQL`` (DuckDB dialect, tables as views under their
names); the test-suite checks the job against it.
"""
