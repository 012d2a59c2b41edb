"""Session catalog: databases, external tables over lake folders, partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table (from ``DESCRIBE TABLE EXTENDED``)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _same_location(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p.rstrip("/")
    return a is not None and norm(a) == norm(b)


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet",
                   written: list[dict] | None = None) -> None:
    """Register an external table over ``path`` (schema and partitions discovered) and
    bring its partition list up to date.

    Registering the same location again only extends the partition list, so a
    writer can call this after every append to make new partitions visible to
    readers of the name. It then names the partitions it has ``written``; otherwise
    all folders are taken in, those of partitions dropped earlier too. Registering a new location switches readers of the name
    to it (the old entry is dropped; external data is never deleted).
    """
    database = name.split(".")[0] if "." in name else None
    if database:
        ensure_database(spark, database)
    if spark.catalog.tableExists(name) and not _same_location(table_location(spark, name), path):
        spark.sql(f"DROP TABLE {_quote(name)}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=source)
        written = None
    if written is None:
        refresh_partitions(spark, name)
    else:
        add_partitions(spark, name, written)


def publish(spark: SparkSession, name: str, path: str, schema: str | None = None, partition_cols: list[str] | None = None) -> str:
    """Switch readers of the view ``name`` to the complete table at ``path`` in one step.

    The new version gets a table of its own with all its partitions; only then is the view
    replaced. Readers see the old version or the new one, never a part. The table of the
    version before stays, for readers that are at work on it. ``schema`` and
    ``partition_cols`` describe a table that may be empty. Returns the version's table name.
    """
    import uuid
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    if schema:
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
        spark.sql(f"CREATE TABLE {_quote(version)} ({schema}) USING parquet{parts} LOCATION '{path}'")
        refresh_partitions(spark, version)
    else:
        register_table(spark, version, path)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM {_quote(version)}")
    return version


def published_version(spark: SparkSession, name: str) -> str:
    """The table that the view ``name`` shows at present; a table is its own version."""
    rows = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()}
    text = rows.get("View Text")
    return text.split(" FROM ", 1)[1].replace("`", "") if text else name


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Add partitions found in the table's folder to the catalog (no-op when unpartitioned)."""
    if partition_columns(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def partition_specs(spark: SparkSession, name: str) -> list[dict]:
    """Registered partitions as dicts of column -> value text (None for the default partition)."""
    from urllib.parse import unquote
    specs = []
    for row in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect():
        spec = {}
        for part in row[0].split("/"):
            key, value = part.split("=", 1)
            value = unquote(value)
            spec[key] = None if value == DEFAULT_PARTITION else value
        specs.append(spec)
    return specs


def partition_values(spark: SparkSession, name: str, column: str) -> list:
    return [s.get(column) for s in partition_specs(spark, name)]


def _partition_clause(spec: dict) -> str:
    def lit(v) -> str:
        return "NULL" if v is None else "'" + str(v).replace("'", "''") + "'"
    return "PARTITION (" + ", ".join(f"`{k}` = {lit(v)}" for k, v in spec.items()) + ")"


def add_partitions(spark: SparkSession, name: str, specs: list[dict]) -> None:
    """Make partitions just written visible to readers of the name, and no others."""
    if specs:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {' '.join(map(_partition_clause, specs))}")
    spark.catalog.refreshTable(name)


def drop_partition(spark: SparkSession, name: str, spec: dict) -> None:
    """Remove one partition from the catalog; an external table keeps its files."""
    spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS {_partition_clause(spec)}")


def create_table_as(spark: SparkSession, name: str, query: DataFrame, partition_cols: list[str],
                    path: str | None = None) -> DataFrame:
    """``CREATE TABLE name USING parquet PARTITIONED BY (...) AS SELECT ...``.

    Fails, leaving the existing table unchanged, when ``name`` already exists.
    """
    database = name.split(".")[0] if "." in name else None
    if database:
        ensure_database(spark, database)
    view = f"__ctas_{abs(hash((name, path))) % (1 << 40):x}"
    query.createOrReplaceTempView(view)
    location = f" LOCATION '{path}'" if path else ""
    cols = ", ".join(f"`{c}`" for c in partition_cols)
    try:
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet PARTITIONED BY ({cols}){location} "
                  f"AS SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(name)


def insert_by_name(df: DataFrame, name: str, overwrite: bool = True) -> None:
    """Write rows into an existing catalog table, matching columns by name."""
    spark = df.sparkSession
    target_cols = [c.name for c in spark.catalog.listColumns(name)]
    df.select(*target_cols).write.insertInto(name, overwrite=overwrite)
