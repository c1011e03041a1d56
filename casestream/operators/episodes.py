"""Drug episodes: gaps between repeat prescriptions, episode numbering and episode events.

A patient's issues of one drug form a sequence of at most some hundred rows, whatever the size of
the data, so gaps and episode numbers are windows over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestream.operators.codes import product_code_map
from casestream.operators.lookup import broadcast_if_small
from casestream.operators.ranking import weight_before_in_group

GROUP = ["subject_id", "drug_group"]
#: About as many issues as one task sorts and numbers, however many there are in all.
ISSUES_PER_TASK = 100_000


def prescriptions(drug_events: DataFrame, product_dictionary: DataFrame) -> DataFrame:
    """Drug events whose product has a substance, with ``drug_group = PRESCRIPTION//<substance>``.

    ``drug_events`` has issueid, subject_id, time, code ('prodcodeid//<id>'), duration.
    Columns: issueid, subject_id, drug_group, drug_code, time, duration.
    """
    products = broadcast_if_small(product_code_map(product_dictionary))
    raw = F.regexp_extract(F.col("code"), r"^prodcodeid//(.*)$", 1)
    keyed = drug_events.withColumn("_raw", raw)
    joined = keyed.join(products, keyed["_raw"] == products["raw"], "inner")
    return joined.select("issueid", "subject_id", "drug_group", "drug_code", "time", "duration")


def issue_gaps(scripts: DataFrame) -> DataFrame:
    """Each issue with the days since the previous one of its group, by time, then issueid (null
    for the first). Adds column ``gap``."""
    issues = Window.partitionBy(*GROUP).orderBy("time", "issueid")
    dealt = scripts.repartition(scripts.count() // ISSUES_PER_TASK + 1, *GROUP)  # later steps keep these groups together
    return dealt.withColumn("gap", F.datediff(F.col("time"), F.lag("time").over(issues)))


def gap_stats(gaps: DataFrame) -> DataFrame:
    """Per (subject, drug): issues, median gap (null without gaps) and sample std of gaps
    (0 with fewer than two gaps). ``median`` merges value counts map-side."""
    return gaps.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("issues"),
        F.median("gap").cast("double").alias("median_gap"),
        F.coalesce(F.stddev_samp("gap"), F.lit(0.0)).alias("std_gap"),
    )


def assign_episodes(scripts: DataFrame, buffer_days: int = 14) -> DataFrame:
    """Number each (subject, drug)'s treatment episodes from 1.

    A new episode starts at the first issue and whenever ``gap > median + std + buffer``.
    Columns: input columns plus gap, episode.
    """
    gaps = issue_gaps(scripts)
    stats = gap_stats(gaps).select(*GROUP, "median_gap", "std_gap")
    flagged = gaps.join(stats, GROUP, "left").withColumn(
        "_start",
        F.when(
            F.col("gap").isNull() | (F.col("gap") > F.col("median_gap") + F.col("std_gap") + F.lit(buffer_days)),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    numbered = weight_before_in_group(flagged, GROUP, [F.col("time"), F.col("issueid")], "_start", "_before")
    return numbered.withColumn("episode", (F.col("_before") + F.col("_start")).cast("int")).drop(
        "_before", "_start", "median_gap", "std_gap"
    )


def drug_episodes(assigned: DataFrame, default_duration_days: int = 60) -> DataFrame:
    """One row per (subject, drug, episode): start, end and issues.

    The end is the last issue's date plus its duration (``default_duration_days`` when null);
    among same-day last issues the largest issueid counts.
    """
    last = F.max(F.struct(F.col("time"), F.col("issueid"), F.col("duration")))
    agg = assigned.groupBy(*GROUP, "episode").agg(
        F.min("time").alias("start_time"), last.alias("_last"), F.count(F.lit(1)).alias("issues")
    )
    end = F.date_add(
        F.col("_last.time"), F.coalesce(F.col("_last.duration"), F.lit(default_duration_days)).cast("int")
    )
    return agg.select(*GROUP, "episode", "start_time", end.alias("end_time"), "issues")


def episode_events(episodes: DataFrame) -> DataFrame:
    """Two events per episode: START_PRESCRIPTION//<substance> and END_PRESCRIPTION//<substance>."""
    substance = F.regexp_replace(F.col("drug_group"), r"^PRESCRIPTION//", "")
    pair = F.array(
        F.struct(F.col("start_time").alias("time"), F.concat(F.lit("START_PRESCRIPTION//"), substance).alias("code")),
        F.struct(F.col("end_time").alias("time"), F.concat(F.lit("END_PRESCRIPTION//"), substance).alias("code")),
    )
    return episodes.select("subject_id", "episode", F.explode(pair).alias("_e")).select(
        "subject_id", F.col("_e.time").alias("time"), F.col("_e.code").alias("code"), "episode"
    )
