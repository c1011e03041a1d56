"""Prescription jobs: gap statistics, episodes and the medication event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.functions.codes import raw_source
from casestream.operators import codes, episodes, events
from casestream.operators.lookup import broadcast_if_small
from casestream.params import StudyParams
from casestream.plans.study import StudyRun
from casestream.sources import sinks
from casestream.sources.tables import Tables


def _scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    drugs = events.readable_drug_issues(t.read("drug_issue"))
    return episodes.prescriptions(drugs, t.read("product_dictionary"))


def prescription_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = episodes.issue_gaps(_scripts(spark, data_dir))
    return episodes.gap_stats(gaps)


def assign_drug_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = episodes.assign_episodes(_scripts(spark, data_dir))
    return assigned.select("issueid", "subject_id", "drug_group", "time", "gap", "episode")


def drug_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.drug_episodes(episodes.assign_episodes(_scripts(spark, data_dir)))


def episode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.episode_events(episodes.drug_episodes(episodes.assign_episodes(_scripts(spark, data_dir))))


def map_prescription_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    obs = events.readable_observations(t.read("observation"))
    drugs = events.readable_drug_issues(t.read("drug_issue"))
    both = events.union_sources(obs, drugs)
    return codes.map_prescription_codes(both, t.codelist, t.medical_dictionary, t.read("product_dictionary"))


def medication_event_streams(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Observation and drug-episode streams cut at diagnosis, written as shards.

    Cohort events up to the diagnosis date (all of them without one); observations take the
    mapped codes, prescriptions are collapsed into episode start and end events; one birth
    per subject; shards as in the published streams; seq in publication order.
    """
    run = StudyRun(spark, data_dir, params=params)
    t = run.tables
    subj = broadcast_if_small(run.subjects.select("subject_id", "cancerdate"))
    cut = (F.col("cancerdate").isNull()) | (F.col("time") <= F.col("cancerdate"))

    obs = events.readable_observations(t.read("observation")).select(*events.EVENT_COLS)
    obs = obs.join(subj, "subject_id", "inner").filter(cut).drop("cancerdate")
    mapped_obs = codes.apply_code_tiers(
        obs, run.code_tiers, raw_source("code"), run.p.excluded_read_prefixes
    ).select("subject_id", "time", "code", "numeric_value")

    drugs = events.readable_drug_issues(t.read("drug_issue"))
    drugs = drugs.join(subj, "subject_id", "inner").filter(cut).drop("cancerdate")
    scripts = episodes.prescriptions(drugs, t.read("product_dictionary"))
    assigned = episodes.assign_episodes(scripts, run.p.episode_buffer_days)
    episode_rows = episodes.episode_events(episodes.drug_episodes(assigned, run.p.default_duration_days))
    drug_events = episode_rows.select("subject_id", "time", "code", F.lit(None).cast("double").alias("numeric_value"))

    births = events.birth_events(run.subjects).select("subject_id", "time", "code", "numeric_value")
    stream = mapped_obs.unionByName(drug_events).unionByName(births)
    shards = run.shards
    rows = stream.join(shards, "subject_id", "inner")
    ordered = events.order_in_shards(rows, unit=False)
    out = ordered.select(
        "subject_id",
        F.col("time").cast("timestamp_ntz").alias("time"),
        "code",
        F.col("numeric_value").cast("float").alias("numeric_value"),
        "split",
        "shard",
        "seq",
    )
    sinks.write_subject_shards(out, run.ws.path("medication_streams"))
    return sinks.read_subject_shards(spark, run.ws.path("medication_streams")).select(
        "subject_id", "time", "code", "numeric_value", "split", "shard", "seq"
    )

