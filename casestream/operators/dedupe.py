"""Lifestyle masking and de-duplication of events.

Both de-duplications keep one row per key under a total order and run as aggregates
(``keep_first``), so a hot subject or term is pre-reduced inside every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestream.functions.codes import code_key, code_term_key, contains_any
from casestream.operators.events import EVENT_COLS
from casestream.operators.keep import keep_first
from casestream.params import LIFESTYLE_TERMS


def mask_lifestyle_values(events: DataFrame, terms: tuple[str, ...] = LIFESTYLE_TERMS) -> DataFrame:
    """Null the value of every event whose code contains a smoking or drinking term."""
    hit = contains_any("code", terms)
    return events.withColumn(
        "numeric_value", F.when(F.coalesce(hit, F.lit(False)), F.lit(None).cast("double")).otherwise(F.col("numeric_value"))
    )


def dedupe_lifestyle(events: DataFrame, terms: tuple[str, ...] = LIFESTYLE_TERMS) -> DataFrame:
    """Keep each subject's first event per lifestyle term; all other events pass, repeats included.

    The term key is the code's text between the first ``//`` and the next ``//`` (that
    ``//`` included). First means earliest time (undated last), then code, then unit.
    """
    key = code_term_key("code")
    tagged = events.withColumn("_term", key).withColumn(
        "_life", F.coalesce(contains_any(F.col("_term"), terms), F.lit(False))
    )
    others = tagged.filter(~F.col("_life")).select(*events.columns)
    life = tagged.filter(F.col("_life"))
    first = keep_first(
        life,
        ["subject_id", "_term"],
        [F.col("time").isNull(), F.col("time"), F.col("code"), F.col("numunitid"), F.col("numeric_value")],
        [c for c in events.columns if c != "subject_id"],
    )
    return others.unionByName(first.select(*events.columns))


def dedupe_same_day(events: DataFrame) -> DataFrame:
    """One event per (subject, day, ``family//term//`` key), null time being one value.

    Keeps the row with a value if any, then the smallest code, value and unit.
    """
    keyed = events.withColumn("_key", code_key("code"))
    first = keep_first(
        keyed,
        ["subject_id", "time", "_key"],
        [F.col("numeric_value").isNull(), F.col("code"), F.col("numeric_value"), F.col("numunitid")],
        [c for c in EVENT_COLS if c not in ("subject_id", "time")],
    )
    return first.select(*EVENT_COLS)
