"""Reports for the person who maintains the code list.

How an event is mapped depends only on its code and on whether it has a value. Both reports
therefore map the distinct codes, of which there are no more than the dictionary holds, and look at
the events only to count those that matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestream.functions.codes import code_key, raw_source
from casestream.operators.codes import apply_code_tiers, fallback_code
from casestream.operators.keep import keep_first_in_file
from casestream.params import EXCLUDED_READ_PREFIXES


def codelist_changes(events: DataFrame, old_tiers: DataFrame, new_tiers: DataFrame,
                     excluded: tuple[str, ...] = EXCLUDED_READ_PREFIXES) -> DataFrame:
    """Which events another code list would move to another term, add or lose.

    ``events`` carry raw ``medcodeid//<id>`` codes; the tiers are the two lists' lookups. A key is the
    mapped code up to its second ``//``, null where the list drops the event.
    Columns: old_key, new_key, events, subjects.
    """
    valued = F.col("numeric_value").isNotNull()
    kinds = events.where("code is not null").select(F.col("code").alias("seen"), valued.alias("valued")).distinct()
    # a value or none, as the mapping expects it
    probes = kinds.select("seen", "valued", F.col("seen").alias("code"), F.when(F.col("valued"), 0.0).alias("numeric_value"))

    def keys(tiers: DataFrame, name: str) -> DataFrame:
        mapped = apply_code_tiers(probes, tiers, raw_source("code"), excluded)
        return mapped.select("seen", "valued", code_key("code").alias(name))

    both = keys(old_tiers, "old_key").join(keys(new_tiers, "new_key"), ["seen", "valued"], "full")
    moved = both.where(~F.col("old_key").eqNullSafe(F.col("new_key")))
    affected = events.select("subject_id", F.col("code").alias("seen"), valued.alias("valued")).join(moved, ["seen", "valued"])
    own = affected.groupBy("old_key", "new_key", "subject_id").agg(F.count("*").alias("n"))
    return own.groupBy("old_key", "new_key").agg(F.sum("n").alias("events"), F.count("*").alias("subjects"))


def codes_missing_from_codelist(events: DataFrame, cohort: DataFrame, tiers: DataFrame, dictionary: DataFrame,
                                excluded: tuple[str, ...] = EXCLUDED_READ_PREFIXES) -> DataFrame:
    """The medical codes in a study's events that no code list covers, and what becomes of their records.

    ``fate`` is 'parent_code' if the records are kept under a parent Read code, else 'dropped'.
    Columns: medcodeid, term, read_code, fate, records, subjects, cases.
    """
    own = events.groupBy(raw_source("code").alias("medcodeid"), "subject_id").agg(F.count("*").alias("n"))
    listed = tiers.where("coalesce(tier1, tier2, tier3) is not null").select(F.col("raw").alias("medcodeid"))
    missing = own.where("medcodeid is not null").join(listed, "medcodeid", "left_anti")
    counts = missing.join(cohort.select("subject_id", "is_case"), "subject_id").groupBy("medcodeid").agg(
        F.sum("n").alias("records"), F.count("*").alias("subjects"), F.count_if(F.col("is_case") == 1).alias("cases"))
    terms = keep_first_in_file(dictionary, ["medcodeid"], ["term"])
    read = tiers.select(F.col("raw").alias("medcodeid"), "read_code")
    parent = fallback_code(F.col("read_code"), F.col("medcodeid"), F.lit(False), excluded)
    return counts.join(terms, "medcodeid", "left").join(read, "medcodeid", "left").select(
        "medcodeid", "term", "read_code", F.when(parent.isNotNull(), "parent_code").otherwise("dropped").alias("fate"),
        "records", "subjects", "cases",
    )
