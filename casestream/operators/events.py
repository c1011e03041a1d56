"""Event tables: parsing raw records, observation windows, synthetic events and ordering.

Events use one schema throughout: subject_id, time (date), code, numeric_value, numunitid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestream.functions.codes import BIRTH_CODE, prefixed
from casestream.functions.dates import day_first_date, first_of_year, years_before
from casestream.operators.lookup import broadcast_if_small
from casestream.operators.ranking import position_in_group

EVENT_COLS = ["subject_id", "time", "code", "numeric_value", "numunitid"]


def date_problem(raw: Column, parsed: Column) -> Column:
    """Why a day-first date could not be read: null, blank or unreadable; null when it was read."""
    return (
        F.when(raw.isNull(), F.lit("null_date"))
        .when(F.btrim(raw) == "", F.lit("blank_date"))
        .when(parsed.isNull(), F.lit("unreadable_date"))
    )


def parse_observations(observation: DataFrame) -> DataFrame:
    """Observation records in event form, with the parsed date (null when unreadable).

    Columns: obsid, subject_id, time, code ('medcodeid//<id>', null without an id),
    numeric_value, numunitid, obsdate, problem.
    """
    t = day_first_date("obsdate")
    return observation.select(
        "obsid",
        F.col("e_patid").alias("subject_id"),
        t.alias("time"),
        prefixed("medcodeid", "medcodeid").alias("code"),
        F.col("value").alias("numeric_value"),
        "numunitid",
        "obsdate",
        date_problem(F.col("obsdate"), t).alias("problem"),
    )


def readable_observations(observation: DataFrame) -> DataFrame:
    """Observations whose date reads as day-first d/M/yyyy; repeats stay."""
    return parse_observations(observation).filter(F.col("problem").isNull()).select(
        "obsid", *EVENT_COLS
    )


def quarantined_observations(observation: DataFrame) -> DataFrame:
    """Observations whose date cannot be read, with the raw text and the reason."""
    return parse_observations(observation).filter(F.col("problem").isNotNull()).select(
        "obsid", "subject_id", "obsdate", "code", "numeric_value", "numunitid", F.col("problem").alias("reason")
    )


def parse_drug_issues(drug_issue: DataFrame) -> DataFrame:
    """Drug issues in event form: issueid, subject_id, time, code ('prodcodeid//<id>'),
    numeric_value (null), duration, issuedate, problem."""
    t = day_first_date("issuedate")
    return drug_issue.select(
        "issueid",
        F.col("e_patid").alias("subject_id"),
        t.alias("time"),
        prefixed("prodcodeid", "prodcodeid").alias("code"),
        F.lit(None).cast("double").alias("numeric_value"),
        "duration",
        "issuedate",
        date_problem(F.col("issuedate"), t).alias("problem"),
    )


def readable_drug_issues(drug_issue: DataFrame) -> DataFrame:
    return parse_drug_issues(drug_issue).filter(F.col("problem").isNull()).select(
        "issueid", "subject_id", "time", "code", "numeric_value", "duration"
    )


def union_sources(observations: DataFrame, drugs: DataFrame) -> DataFrame:
    """Bag union of parsed observations (duration null) and drug issues (value null); no null times."""
    obs = observations.select(
        "subject_id", "time", "code", "numeric_value", F.lit(None).cast("long").alias("duration")
    )
    drg = drugs.select("subject_id", "time", "code", "numeric_value", "duration")
    return obs.unionByName(drg).filter(F.col("time").isNotNull())


def last_record_dates(observation: DataFrame, subjects: DataFrame) -> DataFrame:
    """Latest readable observation date per subject over the whole history: subject_id, last_time.

    An aggregate with map-side partial reduction, reading two columns of the scan.
    """
    ids = subjects.select(F.col("subject_id").alias("e_patid"))
    return (
        observation.select("e_patid", day_first_date("obsdate").alias("t"))
        .join(ids, "e_patid", "left_semi")
        .groupBy(F.col("e_patid").alias("subject_id"))
        .agg(F.max("t").alias("last_time"))
    )


def trajectory_window(
    subjects: DataFrame,
    last_dates: DataFrame,
    case_years: int = 5,
    control_years: int = 5,
    control_gap_years: int = 1,
) -> DataFrame:
    """Observation window per subject.

    Cases: ``[cancerdate - case_years, cancerdate]``. Controls: ``[last - (gap + years),
    last - gap]`` with ``last`` the latest readable record. Calendar years; 29 February
    becomes 28 February. Null inputs give null bounds.
    Columns: subject_id, is_case, last_time, window_start, window_end.
    """
    s = subjects.select("subject_id", "is_case", "cancerdate").join(last_dates, "subject_id", "left")
    case = F.col("is_case") == 1
    start = F.when(case, years_before(F.col("cancerdate"), case_years)).otherwise(
        years_before(F.col("last_time"), control_gap_years + control_years)
    )
    end = F.when(case, F.col("cancerdate")).otherwise(years_before(F.col("last_time"), control_gap_years))
    return s.select("subject_id", "is_case", "last_time", start.alias("window_start"), end.alias("window_end"))


def extract_window_events(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Events inside their subject's window, bounds inclusive; null times never qualify.

    The window table has one row per cohort subject; it is broadcast when proven small,
    otherwise joined by shuffle on subject_id.
    """
    bounds = windows.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()).select(
        "subject_id", "window_start", "window_end"
    )
    bounds = broadcast_if_small(bounds)
    kept = events.join(bounds, "subject_id", "inner").filter(
        F.col("time").isNotNull() & F.col("time").between(F.col("window_start"), F.col("window_end"))
    )
    return kept.select(*EVENT_COLS)


def censor_at_index(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Older window rule: cohort events up to the diagnosis date, or all when there is none."""
    s = broadcast_if_small(subjects.select("subject_id", "cancerdate"))
    kept = events.join(s, "subject_id", "inner").filter(
        F.col("cancerdate").isNull() | (F.col("time") <= F.col("cancerdate"))
    )
    return kept.select(*EVENT_COLS)


def birth_events(subjects: DataFrame) -> DataFrame:
    """One MEDS_BIRTH event per subject on 1 January of yob (null time when yob is null)."""
    return subjects.select(
        "subject_id",
        first_of_year(F.col("yob")).alias("time"),
        F.lit(BIRTH_CODE).alias("code"),
        F.lit(None).cast("double").alias("numeric_value"),
        F.lit(None).cast("long").alias("numunitid"),
    )


def outcome_events(subjects: DataFrame, outcome_code: str) -> DataFrame:
    """One diagnosis event at cancerdate for each subject that has one; carries the split."""
    return subjects.filter(F.col("cancerdate").isNotNull()).select(
        "subject_id",
        F.col("cancerdate").alias("time"),
        F.lit(outcome_code).alias("code"),
        F.lit(None).cast("double").alias("numeric_value"),
        F.lit(None).cast("long").alias("numunitid"),
        "split",
    )


def event_order(with_value_first: bool = True, unit: bool = True) -> list[Column]:
    """The per-subject publication order (ascending, nulls first): birth, undated events,
    then time; ties by non-null value first, then code, value and unit."""
    order = [
        F.coalesce(F.col("code") != F.lit(BIRTH_CODE), F.lit(True)),
        F.col("time").isNotNull(),
        F.col("time"),
    ]
    if with_value_first:
        order.append(F.col("numeric_value").isNull())
    order += [F.col("code"), F.col("numeric_value")]
    if unit:
        order.append(F.col("numunitid"))
    return order


def order_events(events: DataFrame, name: str = "seq", unit: bool = True) -> DataFrame:
    """Number each subject's events from 1 in publication order (see ``event_order``)."""
    return position_in_group(events, ["subject_id"], event_order(unit=unit), name)


def order_in_shards(events: DataFrame, unit: bool = True) -> DataFrame:
    """As ``order_events``, for events with ``split`` and ``shard``: each shard is put in one task, sorted by subject.

    A shard holds a bounded number of whole subjects, so this one shuffle serves both the numbering
    and the writing of shards.
    """
    shards = events.repartition("split", "shard")
    return position_in_group(shards, ["split", "shard", "subject_id"], event_order(unit=unit), "seq")


def attach_split(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Inner join to the subject table: keeps cohort events and adds each subject's split."""
    s = broadcast_if_small(subjects.select("subject_id", "split"))
    return events.join(s, "subject_id", "inner")
