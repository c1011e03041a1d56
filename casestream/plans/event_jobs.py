"""Event jobs: ingest, windows, births, outcomes, ordering and audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.operators import events, reports
from casestream.plans.study import StudyRun
from casestream.plans.workspace import Workspace
from casestream.sources import sinks
from casestream.sources.tables import Tables

log = logging.getLogger(__name__)


def ingest_observation_files(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Parse observation records; rows with unreadable dates go to a quarantine table.

    Both tables are written under the workspace; the parsed rows are returned.
    """
    ws = workspace or Workspace.fresh(spark, "ingest")
    parsed = events.parse_observations(Tables(spark, data_dir).read("observation"))
    sinks.write_events(
        parsed.filter(F.col("problem").isNotNull()).select(
            "obsid", "subject_id", "obsdate", "code", "numeric_value", "numunitid", F.col("problem").alias("reason")
        ),
        ws.quarantine,
    )
    sinks.write_events(
        parsed.filter(F.col("problem").isNull()).select("obsid", *events.EVENT_COLS), ws.path("observations")
    )
    return spark.read.parquet(ws.path("observations"))


def ingest_drug_issue_files(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Parse drug issues as prescription events; reports how many rows had unreadable dates."""
    ws = workspace or Workspace.fresh(spark, "ingest")
    parsed = events.parse_drug_issues(Tables(spark, data_dir).read("drug_issue"))
    counts = parsed.groupBy(F.coalesce(F.col("problem"), F.lit("ok")).alias("outcome")).count()
    sinks.write_table_csv(counts, ws.path("drug_issue_ingest_report"))
    dropped = spark.read.option("header", True).csv(ws.path("drug_issue_ingest_report")).filter(
        F.col("outcome") != "ok"
    )
    total = dropped.agg(F.sum(F.col("count").cast("long"))).first()[0] or 0
    log.info("drug issues dropped for unreadable dates: %d", total)
    sinks.write_events(
        parsed.filter(F.col("problem").isNull()).select(
            "issueid", "subject_id", "time", "code", "numeric_value", "duration"
        ),
        ws.path("drug_issues"),
    )
    return spark.read.parquet(ws.path("drug_issues"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    obs = events.readable_observations(t.read("observation"))
    drugs = events.readable_drug_issues(t.read("drug_issue"))
    return events.union_sources(obs, drugs)


def extract_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).windowed_events


def trajectory_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).windows


def sort_events_with_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).sorted_events.select(*events.EVENT_COLS, "seq")


def birth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.birth_events(StudyRun(spark, data_dir).subjects)


def outcome_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyRun(spark, data_dir).outcomes


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day de-duplicated events numbered per subject in publication order."""
    return events.order_events(StudyRun(spark, data_dir).same_day_deduped)


def censor_at_index(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StudyRun(spark, data_dir)
    obs = events.readable_observations(run.tables.read("observation")).select(*events.EVENT_COLS)
    return events.censor_at_index(obs, run.subjects)


def attach_split(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StudyRun(spark, data_dir)
    obs = events.readable_observations(run.tables.read("observation")).select(*events.EVENT_COLS)
    return events.attach_split(obs, run.subjects)


def trajectory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StudyRun(spark, data_dir)
    return reports.trajectory_audit(run.tables.read("observation"), run.windows)
