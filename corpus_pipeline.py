"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with the
columns of ``documents``; the last returns packed token sequences. ``run`` stores every
stage's result and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import ngram_join, packing, quality, substring_dedup, toxicity
from strata.llm.storage import stored
from strata.llm.tokens import tokenizer_path
from strata.session import table_path


def _free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    name = "score"
    while name in docs.columns:
        name += "_"
    return name


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    score = _free_name(docs)
    return quality.quality_score(docs, quality.fit_quality(docs, labels), score).where(F.col(score) >= quality.ACCEPT).select(docs.columns)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    score = _free_name(docs)
    return toxicity.toxicity_score(docs, toxicity.fit_toxicity(docs, labels), score).where(F.col(score) < toxicity.REJECT).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; n_chars follows the text."""
    cut = substring_dedup.remove_repeated_passages(docs)
    return cut.selectExpr(*("IF(n_removed > 0, length(text), n_chars) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path(packing.VOCABULARY))


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
