"""strata: a layered (bronze, silver, gold) retail sales lake on Apache Spark.

Subpackages:

* ``functions`` - column expressions: lenient parsing, exact money, text rules.
* ``sources``   - readers and writers: landing files, Parquet layers, catalog, JDBC.
* ``operators`` - reusable DataFrame -> DataFrame steps: dedup, joins, windows,
  data quality and privacy.
* ``plans``     - the lake's jobs: bronze ingest, silver, gold marts, incremental
  maintenance, cart and store-log processing, reports.
* ``streaming`` - Structured Streaming ingestion with checkpoints.
"""

__version__ = "0.1.0"
