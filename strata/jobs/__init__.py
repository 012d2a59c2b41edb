"""Ready-made lake jobs over a folder of landed tables.

Every job is a function ``job(spark, tables_dir, **parameters) -> DataFrame``.
``tables_dir`` holds the landed tables as Parquet (``sale_landing.parquet``,
``customer_landing.parquet``, ...). Jobs that store tables write them under a
fresh run folder of the lake root (see ``strata.session.lake_root``). Beside each
job sits a SQL statement (DuckDB dialect) of what it returns, used by the tests.
"""
