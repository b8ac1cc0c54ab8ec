"""Jobs: each reads a folder of tables and returns the DataFrame of one report or run.

Every job takes ``(spark, tables_dir)`` plus keyword parameters (the business
day and similar); ``*_SQL`` constants beside a job state the same result in
DuckDB SQL over the same tables, for cross-checking.
"""
