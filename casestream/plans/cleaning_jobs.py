"""Profiling, rules-template and cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.operators import cleaning
from casestream.plans.study import StudyRun


def profile_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact value profile per (term, unit) of the published streams; also written as CSV."""
    return StudyRun(spark, data_dir).profile


def approx_measurement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_profile_measurements(StudyRun(spark, data_dir).streams)


def create_rules_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).template


def convert_lab_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted values of the published LAB events with values: subject_id, seq, numeric_value."""
    run = StudyRun(spark, data_dir)
    labs = run.streams.filter(F.col("code").startswith("LAB//") & F.col("numeric_value").isNotNull())
    return cleaning.convert_lab_values(labs, run.rules).select(
        "subject_id", "seq", F.col("numeric_value").cast("double").alias("numeric_value")
    )


def measurement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).measurement_stats


def approx_measurement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_measurement_stats(StudyRun(spark, data_dir).streams)


def drop_measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StudyRun(spark, data_dir)
    rows = run.streams.filter(F.col("code").startswith("MEASUREMENT//") & F.col("numeric_value").isNotNull())
    kept = cleaning.drop_measurement_outliers(rows, run.measurement_stats)
    return kept.select("subject_id", "seq", "numeric_value")


def report_cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each term and unit cleaning keeps, and why the others are lost."""
    run = StudyRun(spark, data_dir)
    return cleaning.cleaning_effects(run.streams, run.rules, run.measurement_stats, run.tables.read("units"))


def clean_event_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned shards from the published streams (written under split=/shard=)."""
    return StudyRun(spark, data_dir).cleaned


def build_cleaned_event_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: raw observations to cleaned, ordered, sharded streams in one run."""
    run = StudyRun(spark, data_dir)
    return run.cleaned
