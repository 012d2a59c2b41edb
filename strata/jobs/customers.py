"""Jobs about customers as people: which accounts belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import identities, lake
from strata.session import new_run_dir
from strata.sources.sinks import overwrite_table


def customer_identities(spark: SparkSession, accounts: DataFrame, lake_root: str | None = None) -> DataFrame:
    """Store, for every account (customer_id, tax_id, email), the person it belongs to."""
    out = identities.customer_identities(accounts)
    path = lake.Lake(lake_root or new_run_dir(spark, "customer_identities")).path("silver", "customer_identities")
    overwrite_table(out, path)
    return spark.read.schema(out.schema).parquet(path)
