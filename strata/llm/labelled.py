"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(modulus: int) -> Column:
    """Remainder of the CRC-32 of doc_id as text, which splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (doc_id, text, label), chosen by a hash of the id.

    Null ids and labels take no part. Of several labels for one document the most common
    counts, 1 on a tie. Documents are read once; only the chosen ids are sent to them.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
