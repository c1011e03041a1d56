"""Cases against controls: how often each had an exposure, and how their lab values moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestream.functions.codes import code_segment2
from casestream.functions.dates import day_first_date, years_before
from casestream.operators.cleaning import identifier


def term_exposures(events: DataFrame, outcome_code: str) -> DataFrame:
    """Who has which study term among their published events; births and the outcome are no exposures.

    Columns: kind ('term'), name, subject_id; repeats are left in.
    """
    named = events.select(F.lit("term").alias("kind"), code_segment2("code").alias("name"), "subject_id")
    return named.where(F.col("name").isNotNull() & (F.col("name") != code_segment2(F.lit(outcome_code))))


def drug_exposures(drug_issue: DataFrame, products: DataFrame, windows: DataFrame) -> DataFrame:
    """Who was issued which substance inside their observation window, both bounds included.

    Issues are reduced to one for each subject and product before products are looked up.
    Columns: kind ('drug'), name, subject_id; repeats are left in.
    """
    issued = drug_issue.select(F.col("e_patid").alias("subject_id"), "prodcodeid", day_first_date("issuedate").alias("time"))
    inside = issued.join(windows, "subject_id").where(F.col("time").between(F.col("window_start"), F.col("window_end")))
    substances = products.where("drugsubstancename is not null").select("prodcodeid", F.col("drugsubstancename").alias("name"))
    return inside.select("subject_id", "prodcodeid").distinct().join(substances, "prodcodeid").select(
        F.lit("drug").alias("kind"), "name", "subject_id")


def compare_exposures(subjects: DataFrame, exposures: DataFrame) -> DataFrame:
    """The two-by-two table of every exposure, with its odds ratio (null if a divisor is 0).

    ``subjects`` has subject_id and is_case; everyone counts once for an exposure, however often they
    had it, and exposures of other people are ignored.
    """
    totals = subjects.agg(F.count_if(F.col("is_case") == 1).alias("cases"), F.count_if(F.col("is_case") == 0).alias("controls")).first()
    exposed = exposures.distinct().join(subjects.select("subject_id", "is_case"), "subject_id")
    counts = exposed.groupBy("kind", "name").agg(
        F.count_if(F.col("is_case") == 1).alias("cases_exposed"), F.count_if(F.col("is_case") == 0).alias("controls_exposed"))
    table = counts.select(
        "kind", "name",
        "cases_exposed", (F.lit(totals.cases) - F.col("cases_exposed")).alias("cases_unexposed"),
        "controls_exposed", (F.lit(totals.controls) - F.col("controls_exposed")).alias("controls_unexposed"),
    )
    # as doubles: the products outgrow a long in very large cohorts
    a, b, c, d = (F.col(x).cast("double") for x in table.columns[2:])
    return table.withColumn("odds_ratio", F.try_divide(a * d, b * c))


def compare_lab_trends(cleaned: DataFrame, windows: DataFrame, years: int = 5) -> DataFrame:
    """Each lab value's mean in every year before the end of the observation window, cases against controls.

    ``years_before`` 0 is the last year; a date exactly one year before the end still belongs to it.
    Means are taken over each subject's own mean, so frequent testing gives nobody more weight.
    Columns: identifier, years_before, cases, controls, case_mean, control_mean.
    """
    labs = cleaned.where(F.col("code").startswith("LAB//") & F.col("numeric_value").isNotNull()).select(
        "subject_id", identifier("code").alias("identifier"), F.to_date("time").alias("day"), F.col("numeric_value").cast("double").alias("value"))
    steps = [F.when(F.col("day") >= years_before(F.col("window_end"), k + 1), k) for k in range(years)]
    placed = labs.join(windows.select("subject_id", "is_case", "window_end"), "subject_id").withColumn("years_before", F.coalesce(*steps))
    own = placed.where("years_before is not null").groupBy("identifier", "years_before", "is_case", "subject_id").agg(F.avg("value").alias("mean"))
    return own.groupBy("identifier", "years_before").agg(
        F.count_if(F.col("is_case") == 1).alias("cases"),
        F.count_if(F.col("is_case") == 0).alias("controls"),
        F.avg(F.when(F.col("is_case") == 1, F.col("mean"))).alias("case_mean"),
        F.avg(F.when(F.col("is_case") == 0, F.col("mean"))).alias("control_mean"),
    )
