"""End-to-end jobs and named queries.

Each query function takes ``(spark, tables_dir)``, where ``tables_dir`` is a
folder holding the parquet tables, and returns a lazy DataFrame.  Job
functions that write tables take their output locations as arguments.
"""
