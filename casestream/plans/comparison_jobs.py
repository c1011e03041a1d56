"""Jobs that compare a study's cases with its controls, and reviews of its code list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.functions.codes import BIRTH_CODE
from casestream.operators import codelist_review, codes, comparison
from casestream.plans.study import StudyRun


def compare_exposures_before_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often cases than controls had each condition, test or drug in their window."""
    run = StudyRun(spark, data_dir)
    windows = run.windows.where("window_start is not null and window_end is not null")
    terms = comparison.term_exposures(run.deduped_events, run.p.outcome_code)
    drugs = comparison.drug_exposures(run.tables.read("drug_issue"), run.tables.read("product_dictionary"), windows)
    return comparison.compare_exposures(windows, terms.unionByName(drugs))


def compare_lab_trends_before_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly course of each lab value in cases and controls."""
    run = StudyRun(spark, data_dir)
    return comparison.compare_lab_trends(run.cleaned, run.windows, run.p.case_history_years)


def raw_events(run: StudyRun) -> DataFrame:
    """The study's events before their codes are mapped, without births."""
    return run.sorted_events.where(~F.col("code").eqNullSafe(F.lit(BIRTH_CODE)))


def preview_codelist(run: StudyRun, old: DataFrame, new: DataFrame) -> DataFrame:
    """What the code list ``new`` would change in the study's events, compared with ``old``."""
    lookups = [codes.resolve_code_tiers(version, run.tables.medical_dictionary, run.p.lab_terms) for version in (old, new)]
    return codelist_review.codelist_changes(raw_events(run), *lookups, run.p.excluded_read_prefixes)


def list_codes_missing_from_codelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The medical codes in the study's events that the code list doesn't cover."""
    run = StudyRun(spark, data_dir)
    return codelist_review.codes_missing_from_codelist(
        raw_events(run), run.cohort, run.code_tiers, run.tables.medical_dictionary, run.p.excluded_read_prefixes)
