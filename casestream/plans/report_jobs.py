"""Jobs that describe a study's cohort and events, or select cohorts for several studies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.operators import reports
from casestream.params import StudyParams
from casestream.plans.study import StudyRun
from casestream.plans.workspace import Workspace
from casestream.sources.tables import Tables

#: Cancer types in the order in which their studies choose subjects.
STUDIES = ("pancreas", "liver", "stomach", "oesophagus", "bowel", "lung")


def report_cohort_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_baseline(StudyRun(spark, data_dir).subjects)


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published events with display labels."""
    run = StudyRun(spark, data_dir)
    return reports.label_events(run.streams, run.tables.read("term_label"))


def quantile_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published measurements as decile tokens."""
    run = StudyRun(spark, data_dir)
    return reports.quantile_tokens(run.streams, run.profile)


def build_discovery_subject_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject table of a study whose cases come from the registry."""
    return StudyRun(spark, data_dir, mode="registry").subjects


def build_discovery_event_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned event streams of a study whose cases come from the registry."""
    return StudyRun(spark, data_dir, mode="registry").cleaned


def define_all_study_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohorts of all cancer types, chosen in turn over one subject log: nobody serves in two."""
    shared = Workspace.fresh(spark, "studies")
    cohorts = []
    for study in STUDIES:
        run = StudyRun(spark, data_dir, Workspace(shared.path(study)), StudyParams(study=study), log_path=shared.subject_log)
        cohorts.append(run.cohort.select("subject_id", F.lit(study).alias("study"), F.col("is_case").cast("int").alias("is_case")))
    return reduce(DataFrame.unionByName, cohorts)


def best_crosswalk_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map rule that counts for each clinical concept."""
    return reports.best_crosswalk_rule(Tables(spark, data_dir).read("concept_crosswalk"))


def crosswalk_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed medical codes that have a classification code, with both."""
    t = Tables(spark, data_dir)
    seen = t.read("observation").select("medcodeid").where("medcodeid is not null")
    return reports.crosswalk_codes(seen, t.medical_dictionary, best_crosswalk_rule(spark, data_dir))


def crosswalk_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many observed medical codes are left after each step towards a classification code."""
    t = Tables(spark, data_dir)
    seen = t.read("observation").select("medcodeid").where("medcodeid is not null")
    return reports.crosswalk_funnel(seen, t.medical_dictionary, best_crosswalk_rule(spark, data_dir))


def classify_diagnosis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classification codes in each cohort subject's history, with first and last date."""
    run = StudyRun(spark, data_dir)
    best = best_crosswalk_rule(spark, data_dir)
    return reports.diagnosis_history(run.windowed_events, run.tables.medical_dictionary, best)
