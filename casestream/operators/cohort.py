"""Cohort selection: cases, eligible controls, matching, sampling and the subject log.

Matching is a band join (same practice and gender, birth years within a window). Each
case is expanded into its ``2w + 1`` candidate birth years, which turns the band join into
a plain equi-join on (practice, gender, year): no pair outside the band is ever produced
and the join shuffles (or broadcasts) on all three keys. Sampling keeps each case's ``k``
pairs with the smallest seeded MD5; Spark applies that limit inside each task before the
shuffle, so the full candidate list of a case never has to meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casestream.functions.dates import day_month_name_date
from casestream.functions.hashing import seeded_md5
from casestream.operators.keep import keep_first_in_file
from casestream.operators.lookup import broadcast_if_small
from casestream.params import StudyParams

LOG_SCHEMA = T.StructType([T.StructField("study", T.StringType()), T.StructField("subject_id", T.LongType())])


def patient_pool(patient: DataFrame) -> DataFrame:
    """One row per patient: the first record in file order, nulls included.

    Columns: subject_id, e_pracid, gender, yob.
    """
    first = keep_first_in_file(patient, ["e_patid"], ["e_pracid", "gender", "yob"])
    return first.withColumnRenamed("e_patid", "subject_id")


def exclude_logged(pool: DataFrame, log: DataFrame, study: str) -> DataFrame:
    """Remove subjects that any *other* study has logged; the study never excludes itself."""
    used = log.filter(F.col("study") != F.lit(study)).select("subject_id")
    return pool.join(used, "subject_id", "left_anti")


def flagged_case_rows(case_list: DataFrame, pool: DataFrame, cancer_type: str) -> DataFrame:
    """Each pool member's first case-file row flagged 1 for ``cancer_type`` (null flags do not count).

    Columns: subject_id, cancerdate_text, ageatindex, gender_text, e_pracid (from the pool).
    """
    flagged = case_list.filter(F.col(cancer_type) == 1).withColumnRenamed("epatid", "subject_id")
    first = keep_first_in_file(flagged, ["subject_id"], ["cancerdate", "ageatindex", "gender"])
    first = first.select(
        "subject_id",
        F.col("cancerdate").alias("cancerdate_text"),
        "ageatindex",
        F.col("gender").alias("gender_text"),
    )
    return first.join(pool.select("subject_id", "e_pracid"), "subject_id", "inner")


def flagged_cases(case_list: DataFrame, pool: DataFrame, cancer_type: str) -> DataFrame:
    """Pool members flagged for the cancer type in the case file: subject_id, e_pracid."""
    return flagged_case_rows(case_list, pool, cancer_type).select("subject_id", "e_pracid")


def case_demographics(case_rows: DataFrame) -> DataFrame:
    """Matching attributes of predefined cases.

    cancerdate parses ``20feb2014``-style text; yob is the diagnosis year minus the age at
    index, truncated toward zero; gender is 1 for exactly ``male`` and 2 otherwise.
    Columns: subject_id, e_pracid, gender, yob, cancerdate.
    """
    cancerdate = day_month_name_date("cancerdate_text")
    return case_rows.select(
        "subject_id",
        "e_pracid",
        F.when(F.col("gender_text") == "male", F.lit(1)).otherwise(F.lit(2)).alias("gender"),
        (F.year(cancerdate) - F.col("ageatindex")).cast("int").alias("yob"),
        cancerdate.alias("cancerdate"),
    )


def registry_cases(registry: DataFrame, pool: DataFrame, site: str, start_date: str) -> DataFrame:
    """Pool members with a registry row at ``site`` (exact text) dated on or after ``start_date``.

    Columns: subject_id, e_pracid, gender, yob, cancerdate (earliest qualifying date).
    """
    qualifying = registry.filter(
        (F.col("site") == F.lit(site))
        & F.col("cancerdate").isNotNull()
        & (F.to_date("cancerdate") >= F.to_date(F.lit(start_date)))
    )
    first = qualifying.groupBy(F.col("epatid").alias("subject_id")).agg(
        F.to_date(F.min("cancerdate")).alias("cancerdate")
    )
    return pool.join(first, "subject_id", "inner").select(
        "subject_id", "e_pracid", "gender", "yob", "cancerdate"
    )


def eligible_controls(pool: DataFrame, registry: DataFrame, cases: DataFrame) -> DataFrame:
    """Pool members in no registry row at all (any site or date) and not cases."""
    registered = registry.select(F.col("epatid").alias("subject_id"))
    return (
        pool.join(registered, "subject_id", "left_anti")
        .join(cases.select("subject_id"), "subject_id", "left_anti")
        .select("subject_id", "e_pracid", "gender", "yob")
    )


def match_controls(cases: DataFrame, controls: DataFrame, yob_window: int) -> DataFrame:
    """Every (case, control) pair with equal practice and gender and |yob difference| <= window.

    Null practice, gender or birth year on either side matches nothing. Cases are expanded
    to their candidate birth years so the join is an equi-join; the case side is broadcast
    when its row count is proven small, otherwise both sides shuffle on the three keys and
    adaptive execution splits a hot practice.
    Columns: case_id, control_id, case_yob, control_yob.
    """
    expanded = cases.filter(
        F.col("e_pracid").isNotNull() & F.col("gender").isNotNull() & F.col("yob").isNotNull()
    ).select(
        F.col("subject_id").alias("case_id"),
        F.col("e_pracid").alias("m_pracid"),
        F.col("gender").alias("m_gender"),
        F.col("yob").alias("case_yob"),
        F.explode(F.sequence(F.col("yob") - yob_window, F.col("yob") + yob_window)).alias("m_yob"),
    )
    expanded = broadcast_if_small(expanded)
    ctl = controls.filter(
        F.col("e_pracid").isNotNull() & F.col("gender").isNotNull() & F.col("yob").isNotNull()
    ).select(
        F.col("subject_id").alias("control_id"),
        F.col("e_pracid").alias("m_pracid"),
        F.col("gender").alias("m_gender"),
        F.col("yob").alias("control_yob"),
    )
    joined = ctl.join(
        expanded,
        (ctl["m_pracid"] == expanded["m_pracid"])
        & (ctl["m_gender"] == expanded["m_gender"])
        & (ctl["control_yob"] == expanded["m_yob"]),
        "inner",
    )
    return joined.select("case_id", "control_id", "case_yob", "control_yob")


def sample_controls(pairs: DataFrame, k: int, seed: int) -> DataFrame:
    """Each case's ``min(k, matches)`` pairs with the smallest MD5 of ``'<seed>:<case>:<control>'``.

    Columns: case_id, control_id, rank (1 = smallest hash). The rank filter lets Spark
    keep only the best ``k`` per case within each task before shuffling.
    """
    h = seeded_md5(seed, "case_id", "control_id")
    w = Window.partitionBy("case_id").orderBy(h, F.col("control_id"))
    ranked = pairs.select("case_id", "control_id", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k)


def assemble_cohort(cases: DataFrame, sampled: DataFrame) -> DataFrame:
    """All cases (is_case 1) plus each distinct sampled control (is_case 0); pairing discarded."""
    case_rows = cases.select("subject_id", F.lit(1).alias("is_case"))
    control_rows = sampled.select(F.col("control_id").alias("subject_id")).distinct().select(
        "subject_id", F.lit(0).alias("is_case")
    )
    return case_rows.unionByName(control_rows)


def cohort_counts(
    cases: DataFrame,
    controls: DataFrame,
    pairs: DataFrame,
    sampled: DataFrame,
    cohort: DataFrame,
) -> DataFrame:
    """Sizes behind a cohort, one row per metric: metric, value."""
    matched_cases = pairs.select("case_id").distinct()
    without = cases.join(matched_cases, cases["subject_id"] == matched_cases["case_id"], "left_anti")
    parts = [
        ("cases", cases),
        ("eligible_controls", controls),
        ("candidate_pairs", pairs),
        ("cases_without_controls", without),
        ("chosen_pairs", sampled),
        ("controls", cohort.filter(F.col("is_case") == 0)),
        ("cohort", cohort),
    ]
    out = None
    for metric, frame in parts:
        row = frame.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
            F.lit(metric).alias("metric"), "value"
        )
        out = row if out is None else out.unionByName(row)
    return out


def read_subject_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The cross-study subject log (study, subject_id); a missing log is empty."""
    try:
        df = spark.read.schema(LOG_SCHEMA).option("basePath", log_path).parquet(log_path)
        df.schema  # resolve now so a missing folder is detected here
        return df.select("study", "subject_id")
    except Exception as exc:  # a log that was never written
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def write_subject_log(cohort: DataFrame, log_path: str, study: str) -> None:
    """Replace ``study``'s partition of the log with the cohort's subjects; other studies stay.

    The log is partitioned by study and written with dynamic partition overwrite, so only
    this study's folder is replaced. Writing the same cohort twice gives the same log.
    """
    rows = cohort.select(F.col("subject_id").cast("long")).distinct().select(
        F.lit(study).alias("study"), "subject_id"
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("study")
        .parquet(log_path)
    )
