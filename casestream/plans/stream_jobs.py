"""Code-mapping and stream-publishing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.functions.codes import code_family, code_key, code_source, code_term
from casestream.operators import cleaning, codes, reports
from casestream.plans.study import StudyRun
from casestream.sources.tables import Tables


def expand_codelist(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.expand_codelist(Tables(spark, data_dir).codelist).select("medicalterm", "list", "code", "pos")


def build_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.build_code_map(codes.expand_codelist(Tables(spark, data_dir).codelist))


def bridge_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.bridge_dictionary(Tables(spark, data_dir).medical_dictionary)


def parent_code_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return codes.parent_code_fallback(t.read("observation"), codes.bridge_dictionary(t.medical_dictionary))


def parent_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.parent_code_dictionary(Tables(spark, data_dir).read("medical_dictionary"))


def map_event_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).mapped


def mask_lifestyle_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).masked


def dedupe_lifestyle(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).lifestyle_deduped


def dedupe_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).same_day_deduped


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).shards


def map_and_shard_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped, de-duplicated, ordered streams written under split=/shard= and read back."""
    return StudyRun(spark, data_dir).streams


def parse_event_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct published code split into family, term, key and source code."""
    distinct = StudyRun(spark, data_dir).streams.select("code").distinct()
    return distinct.select(
        "code",
        code_family("code").alias("family"),
        code_term("code").alias("term"),
        code_key("code").alias("key"),
        code_source("code").alias("source_code"),
    )


def route_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).streams.select("subject_id", "seq", cleaning.route().alias("route"))


def subject_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All published events of the test-split cases, reading only the held-out split folder."""
    run = StudyRun(spark, data_dir)
    streams = run.streams
    chosen = run.subjects.filter((F.col("is_case") == 1) & (F.col("split") == "test")).select("subject_id")
    held_out = streams.filter(F.col("split") == "held_out")
    return held_out.join(chosen, "subject_id", "left_semi").select(
        "subject_id", "time", "code", "numeric_value", "split", "shard", "seq"
    ).orderBy("subject_id", "seq")


def distinct_raw_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_raw_codes(Tables(spark, data_dir).read("observation"))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    tiers = codes.resolve_code_tiers(t.codelist, t.medical_dictionary)
    return reports.mapping_coverage(t.read("observation"), tiers)

