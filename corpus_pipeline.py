"""From raw documents to packed training sequences, in five stages.

Each stage works on everything the one before it kept and is stored before the next one starts.
All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casestream.llm import decontaminate, line_dedup, near_duplicates, packing, quality_rules
from casestream.llm.tables import read_table, staged

#: Percent of their five-word phrases that two documents share when only one of them is worth training on.
NEAR_COPY = 80


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that a source repeats on many of its pages go; every document stays."""
    return line_dedup.drop_boilerplate(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.keep_representatives(docs, NEAR_COPY)


def benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with benchmark passages in a twentieth of their words go."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Everything left, packed into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_copies", near_copies),
    ("benchmarks", benchmarks),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
