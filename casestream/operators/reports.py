"""Diagnostic reports: raw-code inventory, mapping coverage, window audits and crosswalks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestream.functions.dates import day_first_date
from casestream.functions.codes import code_segment2, raw_source, starts_with_any
from casestream.operators.cleaning import identifier
from casestream.operators.keep import keep_first
from casestream.operators.lookup import broadcast_if_small
from casestream.params import EXCLUDED_READ_PREFIXES

COVERAGE_TIERS = ("primary", "read_list", "secondary", "read_code_only", "excluded", "unmapped")


def distinct_raw_codes(observation: DataFrame) -> DataFrame:
    """Each distinct non-null raw code with its row count and number of distinct patients.

    The distinct-patient count is planned as a two-level aggregate, so a code carried by a
    large share of rows is still reduced inside every task.
    """
    return (
        observation.filter(F.col("medcodeid").isNotNull())
        .groupBy("medcodeid")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("e_patid").alias("patients"))
    )


def mapping_coverage(observation: DataFrame, tiers: DataFrame,
                     excluded: tuple[str, ...] = EXCLUDED_READ_PREFIXES) -> DataFrame:
    """How distinct raw codes spread over the mapping tiers, excluded Read codes apart.

    ``tiers`` is the resolved tier lookup (raw, tier1, tier2, tier3, read_code). All six
    tiers are reported, zero counts included. Columns: tier, codes, share.
    """
    spark = observation.sparkSession
    codes = observation.filter(F.col("medcodeid").isNotNull()).select(F.col("medcodeid").alias("raw")).distinct()
    joined = codes.join(broadcast_if_small(tiers), "raw", "left")
    rc = F.col("read_code")
    tier = (
        F.when(F.col("tier1").isNotNull(), F.lit("primary"))
        .when(F.col("tier2").isNotNull(), F.lit("read_list"))
        .when(F.col("tier3").isNotNull(), F.lit("secondary"))
        .when(rc.isNotNull() & ~starts_with_any(rc, excluded), F.lit("read_code_only"))
        .when(rc.isNotNull(), F.lit("excluded"))
        .otherwise(F.lit("unmapped"))
    )
    counts = joined.groupBy(tier.alias("tier")).agg(F.count(F.lit(1)).alias("codes"))
    names = spark.createDataFrame([(t, i) for i, t in enumerate(COVERAGE_TIERS)], "tier string, _i int")
    full = F.broadcast(names).join(counts, "tier", "left").select(
        "tier", "_i", F.coalesce(F.col("codes"), F.lit(0)).cast("long").alias("codes")
    )
    # Six rows: one per tier.
    total = F.sum("codes").over(Window.partitionBy(F.lit(1)))
    return full.select("tier", "codes", F.try_divide(F.col("codes"), total).cast("double").alias("share"), "_i").orderBy(
        "_i"
    ).drop("_i")


def trajectory_audit(observation: DataFrame, windows: DataFrame) -> DataFrame:
    """Raw and kept first/last dates per subject against its window, with the kept span.

    Columns: subject_id, is_case, raw_first, raw_last, window_start, window_end, kept_first,
    kept_last, span_days, span_years (days / 365.25).
    """
    w = broadcast_if_small(windows.select("subject_id", "window_start", "window_end"))
    dated = observation.select(F.col("e_patid").alias("subject_id"), day_first_date("obsdate").alias("t")).filter(
        F.col("t").isNotNull()
    )
    inside = F.col("t").between(F.col("window_start"), F.col("window_end"))
    per = dated.join(w, "subject_id", "inner").groupBy("subject_id").agg(
        F.min("t").alias("raw_first"),
        F.max("t").alias("raw_last"),
        F.min(F.when(inside, F.col("t"))).alias("kept_first"),
        F.max(F.when(inside, F.col("t"))).alias("kept_last"),
    )
    out = windows.join(per, "subject_id", "left")
    span = F.datediff(F.col("kept_last"), F.col("kept_first"))
    return out.select(
        "subject_id", "is_case", "raw_first", "raw_last", "window_start", "window_end", "kept_first", "kept_last",
        span.alias("span_days"), (span / F.lit(365.25)).alias("span_years"),
    )


def best_crosswalk_rule(crosswalk: DataFrame) -> DataFrame:
    """Per concept, the active map rule with the lowest group, then priority, then target; nulls come last.

    ``crosswalk`` has referencedcomponentid, active, mapgroup, mappriority, maptarget.
    Columns: concept, map_group, map_priority, target.
    """
    rules = crosswalk.filter("active = 1 and referencedcomponentid is not null").select(
        F.col("referencedcomponentid").alias("concept"),
        F.col("mapgroup").alias("map_group"),
        F.col("mappriority").alias("map_priority"),
        F.col("maptarget").alias("target"),
    )
    fields = ["map_group", "map_priority", "target"]
    return keep_first(rules, ["concept"], [o for c in fields for o in (F.col(c).isNull(), F.col(c))], fields)


# Crosswalk targets that carry no classification: '#NIS' (not in scope) and '#NC' (not classifiable).
NOT_MEANINGFUL_TARGETS = ("#NIS", "#NC")


def crosswalk_codes(codes: DataFrame, dictionary: DataFrame, best_rules: DataFrame) -> DataFrame:
    """Raw medical codes to their concept and classification code, meaningful targets only.

    ``codes`` has medcodeid. Two inner hops: code to concept (first dictionary row with a
    concept), concept to target. Columns: medcodeid, concept, target.
    """
    concept = keep_first(
        dictionary.filter(F.col("snomedctconceptid").isNotNull()),
        ["medcodeid"],
        ["_file", "_row"],
        ["snomedctconceptid"],
    ).withColumnRenamed("snomedctconceptid", "concept")
    hop1 = codes.select("medcodeid").distinct().join(concept, "medcodeid", "inner")
    hop2 = hop1.join(best_rules.select("concept", "target"), "concept", "inner")
    return hop2.filter(~F.col("target").isin(list(NOT_MEANINGFUL_TARGETS))).select("medcodeid", "concept", "target")


def crosswalk_funnel(codes: DataFrame, dictionary: DataFrame, best_rules: DataFrame) -> DataFrame:
    """Counts of distinct codes checked, with a concept, with a target, with a meaningful target.

    Columns: stage, codes.
    """
    concept = keep_first(
        dictionary.filter(F.col("snomedctconceptid").isNotNull()),
        ["medcodeid"],
        ["_file", "_row"],
        ["snomedctconceptid"],
    ).withColumnRenamed("snomedctconceptid", "concept")
    distinct = codes.select("medcodeid").distinct()
    j = distinct.join(concept, "medcodeid", "left").join(best_rules.select("concept", "target"), "concept", "left")
    agg = j.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count("concept").alias("with_concept"),
        F.count("target").alias("with_target"),
        F.count_if(F.col("target").isNotNull() & ~F.col("target").isin(list(NOT_MEANINGFUL_TARGETS))).alias(
            "meaningful"
        ),
    )
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("codes"))
                    for s in ("checked", "with_concept", "with_target", "meaningful")
                ]
            )
        ).alias("_s")
    ).select("_s.stage", "_s.codes")


def diagnosis_history(events: DataFrame, dictionary: DataFrame, best_rules: DataFrame) -> DataFrame:
    """The classification codes that each subject's ``medcodeid//<id>`` events translate to.

    Events whose concept's best rule has no meaningful target are left out. Events are reduced to one
    for each subject, code and day before they are joined.
    Columns: subject_id, target, first_time, last_time, days (different dates).
    """
    days = events.select("subject_id", raw_source("code").alias("medcodeid"), "time").where("medcodeid is not null").distinct()
    targets = crosswalk_codes(days, dictionary, best_rules).select("medcodeid", "target")
    return days.join(targets, "medcodeid").groupBy("subject_id", "target").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.countDistinct("time").alias("days")
    )


BASELINE_COLS = ("gender", "birth_decade", "region", "ethnicity", "imd", "smokingstatus")


def cohort_baseline(subjects: DataFrame) -> DataFrame:
    """How cases and controls spread over demographic groups; an unknown level is a level of its own.

    Columns: characteristic, level, cases, controls, case_share, control_share (of all cases or controls).
    """
    decade = subjects.withColumn("birth_decade", (F.floor(F.col("yob") / 10) * 10).cast("int"))
    levels = F.array(*[F.struct(F.lit(c).alias("characteristic"), F.col(c).cast("string").alias("level")) for c in BASELINE_COLS])
    counts = decade.select("is_case", F.inline(levels)).groupBy("characteristic", "level").agg(
        F.count_if(F.col("is_case") == 1).alias("cases"), F.count_if(F.col("is_case") == 0).alias("controls")
    )
    everyone = Window.partitionBy("characteristic")  # a few hundred counts, not subjects
    return counts.select(
        "*",
        *[(F.col(c) / F.nullif(F.sum(c).over(everyone), F.lit(0))).alias(share)
          for c, share in (("cases", "case_share"), ("controls", "control_share"))],
    )


def label_events(events: DataFrame, term_label: DataFrame) -> DataFrame:
    """Each event's term with its display label: the smallest one if several are listed, null if none."""
    labels = term_label.groupBy(F.col("code").alias("term")).agg(F.min("term").alias("label"))
    termed = events.select("subject_id", "seq", "code", F.nullif(code_segment2("code"), F.lit("")).alias("term"))
    return termed.join(labels, "term", "left").select("subject_id", "seq", "code", "term", "label")


def quantile_tokens(events: DataFrame, profile: DataFrame) -> DataFrame:
    """Each value with a unit as a token: ``Q`` and how many of its group's nine deciles and maximum it reaches."""
    steps = [f"quantile_{i}0" for i in range(1, 10)] + ["max"]
    bounds = profile.select(F.col("identifier").alias("_term"), F.col("numunitid").alias("_unit"), F.array(*steps).alias("_steps"))
    valued = events.where("numeric_value is not null and numunitid is not null").withColumn("identifier", identifier("code"))
    joined = valued.join(bounds, F.col("identifier").eqNullSafe(F.col("_term")) & (F.col("numunitid") == F.col("_unit")))
    reached = F.size(F.filter("_steps", lambda step: step <= F.col("numeric_value").cast("double")))
    return joined.select(
        "subject_id", "seq", "identifier", "numunitid", "numeric_value", F.concat(F.lit("Q"), reached.cast("string")).alias("token")
    )
