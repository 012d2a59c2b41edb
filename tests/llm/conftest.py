"""Fixtures for corpus operators: the shared Spark session and small frames of documents."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENT_TYPES = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
                             StructField("source", StringType()), StructField("n_chars", LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents frame from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], DOCUMENT_TYPES).repartition(3)
    return make
