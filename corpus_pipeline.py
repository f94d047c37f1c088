"""Turns a table of raw documents into packed training sequences, one written stage after another.

Quality rules and a trained classifier remove unfit documents; exact and near
copies are reduced to one; what remains is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.exact_dedup import drop_exact_copies
from ratewise.llm.near_dedup import drop_near_copies
from ratewise.llm.packing import default_tokenizer, pack
from ratewise.llm.quality_classifier import drop_low_quality
from ratewise.llm.quality_rules import drop_unfit
from ratewise.llm.tables import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_unfit(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_low_quality(docs, table(spark, data_dir, "labels"), learn_from=table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``; every stage's result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
