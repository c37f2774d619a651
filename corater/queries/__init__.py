"""Built-in queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

``tables`` describes the directory layout. A query that runs a job writes to a scratch directory
that is deleted when the application exits; call the job directly to choose its output path. Each
``*_sql`` module holds brute-force DuckDB reference implementations of the matching queries.
"""
