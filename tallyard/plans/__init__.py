"""Named queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Each binds a job, report or model to its input tables and default parameters. Queries expressible
in SQL have a DuckDB reference query in the matching ``*_sql`` module; the tests compare the two.
"""
