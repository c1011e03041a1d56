"""Measurement profiles, unit rules, lab-unit conversion and outlier removal.

Exact order statistics are selected in two rounds, so no task holds all values of a term: values
are counted by range first, and only the ranges that hold a wanted position are looked into. The
approximate variants use ``percentile_approx``, whose sketches merge map-side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestream.functions.codes import code_segment2
from casestream.operators.lookup import broadcast_if_small
from casestream.operators.ranking import weight_before_in_group
from casestream.params import LAB_TERMS, TEMPLATE_EXTRA_TERMS

DECILES = tuple(range(1, 10))
PROFILE_COLS = ["identifier", "numunitid", "count", "min", "max", "mean"] + [f"quantile_{i}0" for i in DECILES]
APPROX_ACCURACY = 10_000
#: Added to the ranges of numbers, so that those of the smallest ones are positive as well.
FIRST_RANGE = 70_000
RULE_COLUMNS = [
    "identifiertype", "identifier", "unitid", "unitname", "targetunit",
    "conversionfactor", "conversionbias", "validmin", "validmax",
]


def identifier(code: Column | str = "code") -> Column:
    """The term a cleaning rule or statistic is keyed on: the code's second segment, '/' removed; it may be empty."""
    return F.replace(code_segment2(code), F.lit("/"), F.lit(""))


def route(code: Column | str = "code", value: Column | str = "numeric_value") -> Column:
    """Cleaning route: no_value, lab, measurement or other."""
    c = F.col(code) if isinstance(code, str) else code
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit("no_value"))
        .when(c.startswith("LAB//"), F.lit("lab"))
        .when(c.startswith("MEASUREMENT//"), F.lit("measurement"))
        .otherwise(F.lit("other"))
    )


def value_range(value: Column) -> Column:
    """The 64th part of an octave that a number lies in, numbered in the order of the numbers.

    Published values have single precision, of which a range holds at most 131,072 different ones.
    """
    size = F.floor(F.log(F.abs(value)) / math.log(2) * 64) + FIRST_RANGE
    return F.when(value == 0, 0).when(value > 0, size).otherwise(-size).cast("int")


def exact_positions(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    targets: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """Per group: ``n`` and, for each target, the value at 0-based position ``target(n)`` of the
    group's values sorted ascending (nulls excluded).

    Columns: group columns, ``_n``, one column per target.
    """
    groups = list(group_cols)
    placed = values.filter(F.col(value_col).isNotNull()).select(*groups, value_col, value_range(F.col(value_col)).alias("_range"))
    ranges = placed.groupBy(*groups, "_range").agg(F.count("*").alias("_c"))
    ranges = weight_before_in_group(ranges, groups, [F.col("_range")], "_c", "_start")
    ranges = ranges.withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups)))  # a few hundred ranges

    def holds(position: Column, start: str) -> Column:
        return (F.col(start) <= position) & (position < F.col(start) + F.col("_c"))

    wanted = reduce(Column.__or__, [holds(fn(F.col("_n")), "_start") for fn in targets.values()])
    wanted = ranges.where(wanted).select(*[F.col(c).alias(f"_of_{c}") for c in groups], F.col("_range").alias("_in"), "_start", "_n")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in groups], F.col("_range") == F.col("_in"))
    counted = placed.join(wanted, same).groupBy(*groups, "_range", "_start", "_n", value_col).agg(F.count("*").alias("_c"))
    counted = weight_before_in_group(counted, [*groups, "_range"], [F.col(value_col)], "_c", "_earlier")
    counted = counted.withColumn("_before", F.col("_start") + F.col("_earlier"))
    picks = [F.min(F.when(holds(fn(F.col("_n")), "_before"), F.col(value_col))).alias(name) for name, fn in targets.items()]
    return counted.groupBy(*groups).agg(F.first("_n").alias("_n"), *picks)


def join_on(one: DataFrame, two: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join in which null keys are equal."""
    named = two.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return one.join(named, same).drop(*[f"_of_{k}" for k in keys])


def decile_position(i: int) -> Callable[[Column], Column]:
    """0-based position ``floor(((n - 1) * i + 5) / 10)`` of decile ``i``."""
    return lambda n: F.floor(((n - 1) * i + 5) / 10)


def measurement_values(streams: DataFrame) -> DataFrame:
    """Rows with a value and a unit, keyed for profiling: identifier, numunitid, v (double)."""
    return streams.filter(F.col("numeric_value").isNotNull() & F.col("numunitid").isNotNull()).select(
        identifier("code").alias("identifier"), "numunitid", F.col("numeric_value").cast("double").alias("v")
    )


def profile_measurements(streams: DataFrame) -> DataFrame:
    """Value distribution per (identifier, unit): count, min, max, mean and exact deciles.

    Decile ``i`` is the value at 0-based position ``floor(((n-1)*i + 5)/10)``.
    Ordered by identifier ascending, count descending.
    """
    vals = measurement_values(streams)
    basic = vals.groupBy("identifier", "numunitid").agg(
        F.count(F.lit(1)).alias("count"), F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean")
    )
    deciles = exact_positions(
        vals, ["identifier", "numunitid"], "v", {f"quantile_{i}0": decile_position(i) for i in DECILES}
    ).drop("_n")
    out = join_on(basic, deciles, ["identifier", "numunitid"]).select(*PROFILE_COLS)
    return out.orderBy(F.col("identifier").asc(), F.col("count").desc(), F.col("numunitid").asc())


def approx_profile_measurements(streams: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``profile_measurements`` with approximate deciles from mergeable sketches."""
    vals = measurement_values(streams)
    q = F.percentile_approx("v", [i / 10 for i in DECILES], accuracy)
    agg = vals.groupBy("identifier", "numunitid").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.avg("v").alias("mean"),
        q.alias("_q"),
    )
    out = agg.select(
        "identifier", "numunitid", "count", "min", "max", "mean",
        *[F.col("_q")[i - 1].alias(f"quantile_{i}0") for i in DECILES],
    )
    return out.orderBy(F.col("identifier").asc(), F.col("count").desc(), F.col("numunitid").asc())


def rules_template(profile: DataFrame, cleaning_rule: DataFrame,
                   terms: tuple[str, ...] = LAB_TERMS + TEMPLATE_EXTRA_TERMS) -> DataFrame:
    """A unit-rules sheet pre-filled from the profile for the given terms.

    UnitName comes from any rule row with that unit id (the smallest name if they disagree);
    the rule columns are left blank for a person to fill in.
    """
    units = broadcast_if_small(
        cleaning_rule.filter(F.col("unitid").isNotNull()).groupBy("unitid").agg(F.min("unitname").alias("UnitName"))
    )
    rows = profile.filter(F.col("identifier").isin(list(terms)))
    joined = rows.join(units, rows["numunitid"] == units["unitid"], "left")
    out = joined.select(
        F.lit("MedicalTerm").alias("IdentifierType"),
        F.col("identifier").alias("Identifier"),
        F.col("numunitid").alias("UnitID"),
        "UnitName",
        "mean",
        F.lit(None).cast("string").alias("TargetUnit"),
        F.lit(None).cast("float").alias("ConversionFactor"),
        F.lit(None).cast("float").alias("ConversionBias"),
        F.lit(None).cast("float").alias("ValidMin"),
        F.lit(None).cast("float").alias("ValidMax"),
        "count",
        "min",
        "max",
        "quantile_10",
        "quantile_90",
    )
    return out.orderBy(F.col("Identifier").asc(), F.col("count").desc(), F.col("UnitID").asc())


def rule_pairs(cleaning_rule: DataFrame) -> DataFrame:
    """One row per (identifier, unitid) of the 'MedicalTerm' rules, exact repeats counted once.

    Columns: identifier, unitid, rules (how many different ones), factor, bias, lo, hi.
    """
    rules = cleaning_rule.select(*RULE_COLUMNS).filter(F.col("identifiertype") == "MedicalTerm").distinct()
    return rules.groupBy("identifier", "unitid").agg(
        F.count(F.lit(1)).alias("rules"),
        F.first("conversionfactor").alias("factor"),
        F.first("conversionbias").alias("bias"),
        F.first("validmin").alias("lo"),
        F.first("validmax").alias("hi"),
    )


def unit_rules(cleaning_rule: DataFrame) -> DataFrame:
    """Usable rules: pairs with two different rules are left out. Columns: identifier, unitid, factor, bias, lo, hi."""
    return rule_pairs(cleaning_rule).filter(F.col("rules") == 1).drop("rules")


def judge_lab_values(events: DataFrame, cleaning_rule: DataFrame) -> DataFrame:
    """LAB events with their converted value and what became of it (``outcome``); rows are never dropped.

    ``new = value * factor + coalesce(bias, 0)`` in double; the value becomes ``new`` when
    inside ``[lo, hi]`` ('kept') and null otherwise ('out_of_range'), or when the pair of term and
    unit has no rule ('no_rule'), two different ones, or one without factor or bound ('unusable_rule').
    """
    rules = broadcast_if_small(rule_pairs(cleaning_rule))
    keyed = events.withColumn("_ident", identifier("code"))
    joined = keyed.join(
        rules,
        (keyed["_ident"] == rules["identifier"]) & (keyed["numunitid"] == rules["unitid"]),
        "left",
    )
    v = F.col("numeric_value").cast("double")
    new = v * F.col("factor").cast("double") + F.coalesce(F.col("bias").cast("double"), F.lit(0.0))
    unusable = (F.col("rules") > 1) | F.col("factor").isNull() | F.col("lo").isNull() | F.col("hi").isNull()
    outcome = (
        F.when(F.col("rules").isNull(), "no_rule").when(unusable, "unusable_rule")
        .when(new.between(F.col("lo").cast("double"), F.col("hi").cast("double")), "kept").otherwise("out_of_range")
    )
    judged = joined.select(*[c for c in events.columns if c != "numeric_value"], new.alias("_new"), outcome.alias("outcome"))
    value = F.when(F.col("outcome") == "kept", F.col("_new")).alias("numeric_value")
    return judged.withColumn("numeric_value", value).select(*events.columns, "outcome")


def convert_lab_values(events: DataFrame, cleaning_rule: DataFrame) -> DataFrame:
    """Convert each LAB event's value by its (term, unit) rule; see ``judge_lab_values``."""
    return judge_lab_values(events, cleaning_rule).drop("outcome")


def _measurement_values(events: DataFrame, fit_on: str | None, by_unit: bool) -> tuple[DataFrame, list[str]]:
    rows = events.filter(F.col("code").startswith("MEASUREMENT//") & F.col("numeric_value").isNotNull())
    if fit_on is not None:
        rows = rows.filter(F.col("split") == F.lit(fit_on))
    keys = ["identifier", "numunitid"] if by_unit else ["identifier"]
    cols = [identifier("code").alias("identifier")] + ([F.col("numunitid")] if by_unit else [])
    return rows.select(*cols, F.col("numeric_value").cast("double").alias("v")), keys


def measurement_stats(events: DataFrame, sigmas: float = 3.0, fit_on: str | None = None,
                      by_unit: bool = False) -> DataFrame:
    """Per identifier of MEASUREMENT events with values: count, exact median, sample std and
    the outlier bounds ``[max(0, median - k*std), median + k*std]``.

    By default the statistics pool every split and unit. ``fit_on`` (a published split name,
    e.g. 'train') fits them on one split only; ``by_unit`` keeps units apart.
    """
    vals, keys = _measurement_values(events, fit_on, by_unit)
    basic = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.stddev_samp("v").alias("std"))
    mid = exact_positions(
        vals, keys, "v",
        {"_lo": lambda n: F.floor((n - 1) / 2), "_hi": lambda n: F.ceil((n - 1) / 2)},
    )
    out = join_on(basic, mid.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias("median")), keys)
    return _with_bounds(out, sigmas, keys)


def approx_measurement_stats(events: DataFrame, sigmas: float = 3.0, accuracy: int = APPROX_ACCURACY,
                             fit_on: str | None = None, by_unit: bool = False) -> DataFrame:
    """As ``measurement_stats`` with an approximate median from a mergeable sketch."""
    vals, keys = _measurement_values(events, fit_on, by_unit)
    out = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("v", 0.5, accuracy).alias("median"),
        F.stddev_samp("v").alias("std"),
    )
    return _with_bounds(out, sigmas, keys)


def _with_bounds(stats: DataFrame, sigmas: float, keys: list[str]) -> DataFrame:
    lower = F.greatest(F.lit(0.0), F.col("median") - F.lit(sigmas) * F.col("std"))
    upper = F.col("median") + F.lit(sigmas) * F.col("std")
    return stats.select(
        *keys, "count", "median", "std",
        F.when(F.col("std").isNotNull(), lower).alias("lower"), upper.alias("upper"),
    )


def judge_measurements(events: DataFrame, stats: DataFrame) -> DataFrame:
    """MEASUREMENT events with values, and whether they are inside their identifier's bounds (``outcome``).

    An identifier with a single value has no spread: its rows are outliers, and so are all negative
    values. The statistics table has one row per identifier (or per identifier and unit, when it
    has a numunitid column).
    """
    units = [F.col("numunitid").alias("_unit")] if "numunitid" in stats.columns else []
    bounds = broadcast_if_small(stats.select(F.col("identifier").alias("_ident"), *units, "lower", "upper"))
    same = identifier("code").eqNullSafe(F.col("_ident"))
    if units:
        same &= F.col("numunitid").eqNullSafe(F.col("_unit"))
    inside = F.col("numeric_value").cast("double").between(F.col("lower"), F.col("upper"))
    outcome = F.when(inside, "kept").otherwise("outlier").alias("outcome")
    return events.join(bounds, same, "left").select(*events.columns, outcome)


def drop_measurement_outliers(events: DataFrame, stats: DataFrame) -> DataFrame:
    """Keep MEASUREMENT events with values inside their identifier's bounds; see ``judge_measurements``."""
    return judge_measurements(events, stats).filter(F.col("outcome") == "kept").drop("outcome")


OUTCOMES = ("kept", "no_rule", "unusable_rule", "out_of_range", "outlier")


def cleaning_effects(streams: DataFrame, cleaning_rule: DataFrame, stats: DataFrame, units: DataFrame) -> DataFrame:
    """What cleaning does to the values of each family, term and unit: one exclusive outcome per event.

    Columns: family, identifier, numunitid, unitname, events, and one count for each of ``OUTCOMES``.
    """
    routed = streams.withColumn("_route", route())
    labs = judge_lab_values(routed.where("_route = 'lab'"), cleaning_rule)
    judged = labs.unionByName(judge_measurements(routed.where("_route = 'measurement'"), stats))
    counts = judged.groupBy(
        F.when(F.col("_route") == "lab", "LAB").otherwise("MEASUREMENT").alias("family"), identifier().alias("identifier"), "numunitid"
    ).agg(F.count("*").alias("events"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    names = units.groupBy(F.col("unitid").alias("numunitid")).agg(F.min("unitname").alias("unitname"))
    return counts.join(names, "numunitid", "left").select("family", "identifier", "numunitid", "unitname", "events", *OUTCOMES)


def clean_events(streams: DataFrame, cleaning_rule: DataFrame, stats: DataFrame) -> DataFrame:
    """Apply the cleaning routes in one pass over the streams.

    no_value and other rows pass unchanged; lab rows take their converted value and stay;
    measurement rows stay only inside the outlier bounds.
    """
    r = route()
    routed = streams.withColumn("_route", r)
    passing = routed.filter(F.col("_route").isin("no_value", "other")).drop("_route")
    labs = convert_lab_values(routed.filter(F.col("_route") == "lab").drop("_route"), cleaning_rule)
    measurements = drop_measurement_outliers(routed.filter(F.col("_route") == "measurement").drop("_route"), stats)
    return passing.unionByName(labs).unionByName(measurements)

