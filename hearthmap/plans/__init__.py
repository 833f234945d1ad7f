"""Built-in jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``target``, a database
directory. If it is omitted, they write to temporary storage scoped to the session.

Each ``*_sql`` module contains DuckDB reference queries for the jobs in its sibling module. The tests compare their
results.
"""
