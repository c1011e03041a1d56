"""Code lists, dictionary bridges and the tiered mapping of raw codes to study event codes.

The tiers are resolved once per distinct raw code (a lookup the size of the dictionary and
code lists, independent of the event volume) and applied to events with a single
broadcast join, instead of one join per tier over the event table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestream.functions.codes import mapped_code, prefixed, raw_source, starts_with_any
from casestream.operators.keep import keep_first, keep_first_in_file
from casestream.operators.lookup import broadcast_if_small
from casestream.params import EXCLUDED_READ_PREFIXES, LAB_TERMS

CODE_LISTS = ("medcodes", "readcodelist", "medcodes2")
# Characters stripped from both ends of each packed code: space, quotes and brackets.
CODE_STRIP_CHARS = " '\"[]"


def expand_codelist(codelist: DataFrame, lists: tuple[str, ...] = CODE_LISTS) -> DataFrame:
    """One row per code packed in each term's list cells.

    Cells are split on commas; spaces, quotes and brackets are stripped from both ends of
    each piece and empty pieces dropped. ``pos`` is the 1-based position among all pieces
    of the cell. Keeps the file position so "first occurrence" can be decided later.
    Columns: medicalterm, list, code, pos, _file, _row.
    """
    parts = []
    for name in lists:
        exploded = codelist.select(
            "medicalterm",
            F.lit(name).alias("list"),
            F.posexplode(F.split(F.col(name), ",")).alias("p0", "piece"),
            "_file",
            "_row",
        )
        parts.append(
            exploded.select(
                "medicalterm",
                "list",
                F.btrim(F.col("piece"), F.lit(CODE_STRIP_CHARS)).alias("code"),
                (F.col("p0") + 1).cast("int").alias("pos"),
                "_file",
                "_row",
            ).filter(F.col("code") != "")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def term_family(term: Column, lab_terms: tuple[str, ...] = LAB_TERMS) -> Column:
    return F.when(term.isin(list(lab_terms)), F.lit("LAB")).otherwise(F.lit("MEDICAL"))


def build_code_map(expanded: DataFrame, lab_terms: tuple[str, ...] = LAB_TERMS) -> DataFrame:
    """Per (list, code): the term of its first occurrence (file row, then position) and the
    event code ``<LAB|MEDICAL>//<term>//<code>``.

    Columns: list, code, term, mapped_code.
    """
    first = keep_first(expanded, ["list", "code"], ["_file", "_row", "pos"], ["medicalterm"])
    term = F.col("medicalterm")
    return first.select(
        "list",
        "code",
        term.alias("term"),
        mapped_code(term_family(term, lab_terms), term, F.col("code")).alias("mapped_code"),
    )


def bridge_dictionary(dictionary: DataFrame) -> DataFrame:
    """Medical code to one cleansed Read code: the first dictionary row with a non-null one.

    Columns: medcodeid, read_code.
    """
    rows = dictionary.filter(F.col("cleansedreadcode").isNotNull())
    first = keep_first_in_file(rows, ["medcodeid"], ["cleansedreadcode"])
    return first.withColumnRenamed("cleansedreadcode", "read_code")


def fallback_code(read_code: Column, raw: Column, has_value: Column,
                  excluded: tuple[str, ...] = EXCLUDED_READ_PREFIXES) -> Column:
    """Parent Read-code event code for an otherwise unmapped code, or null when excluded.

    ``<MEASUREMENT|MEDICAL>//<first 3 chars>..00//<raw>``; null when the Read code is null or
    starts (case-sensitively) with an excluded prefix.
    """
    family = F.when(has_value, F.lit("MEASUREMENT")).otherwise(F.lit("MEDICAL"))
    parent = F.concat(F.substring(read_code, 1, 3), F.lit("..00"))
    ok = read_code.isNotNull() & ~starts_with_any(read_code, excluded)
    return F.when(ok, mapped_code(family, parent, raw))


def parent_code_fallback(observation: DataFrame, bridge: DataFrame) -> DataFrame:
    """Fallback code for each distinct (medcodeid, has_value) seen in observations.

    Columns: medcodeid, has_value, read_code, fallback_code.
    """
    pairs = (
        observation.filter(F.col("medcodeid").isNotNull())
        .select("medcodeid", F.col("value").isNotNull().alias("has_value"))
        .distinct()
    )
    joined = pairs.join(broadcast_if_small(bridge), "medcodeid", "left")
    return joined.select(
        "medcodeid",
        "has_value",
        "read_code",
        fallback_code(F.col("read_code"), F.col("medcodeid"), F.col("has_value")).alias("fallback_code"),
    )


def parent_code_dictionary(dictionary: DataFrame) -> DataFrame:
    """Chapter-level parent Read codes with their terms: 7 characters, three then '..00', not
    starting with 0 or 9. Columns: code, term."""
    rc = F.col("cleansedreadcode")
    rows = dictionary.filter(rc.rlike(r"^[^09]..\.\.00$") & (F.length(rc) == 7))
    return rows.select(rc.alias("code"), "term").distinct()


def resolve_code_tiers(codelist: DataFrame, dictionary: DataFrame, lab_terms: tuple[str, ...] = LAB_TERMS) -> DataFrame:
    """Every raw code any tier can map, with each tier's answer.

    Columns: raw, tier1, tier2, tier3, read_code. Tier 1 is the primary code list, tier 2
    the Read-code list reached through the dictionary bridge, tier 3 the secondary code list;
    the parent-code fallback (tier 4) is derived from read_code and the event's value.
    Its size is bounded by the dictionary and code lists, not by the events.
    """
    maps = build_code_map(expand_codelist(codelist), lab_terms)
    t1 = maps.filter(F.col("list") == "medcodes").select(F.col("code").alias("raw"), F.col("mapped_code").alias("tier1"))
    t3 = maps.filter(F.col("list") == "medcodes2").select(F.col("code").alias("raw"), F.col("mapped_code").alias("tier3"))
    rl = maps.filter(F.col("list") == "readcodelist").select(
        F.col("code").alias("read_code"), F.col("mapped_code").alias("tier2")
    )
    bridge = bridge_dictionary(dictionary).select(F.col("medcodeid").alias("raw"), "read_code")
    via_read = bridge.join(rl, "read_code", "left")
    keys = t1.select("raw").unionByName(t3.select("raw")).unionByName(bridge.select("raw")).distinct()
    return (
        keys.join(t1, "raw", "left")
        .join(via_read, "raw", "left")
        .join(t3, "raw", "left")
        .select("raw", "tier1", "tier2", "tier3", "read_code")
    )


def apply_code_tiers(events: DataFrame, tiers: DataFrame, raw: Column,
                     excluded: tuple[str, ...] = EXCLUDED_READ_PREFIXES) -> DataFrame:
    """Replace each event's code by the first tier that maps its raw code; drop the rest.

    Adds ``tier`` (1-4). One broadcast join on the raw code.
    """
    lookup = broadcast_if_small(tiers)
    with_raw = events.withColumn("_raw", raw)
    joined = with_raw.join(lookup, with_raw["_raw"] == lookup["raw"], "left")
    t4 = fallback_code(F.col("read_code"), F.col("_raw"), F.col("numeric_value").isNotNull(), excluded)
    code = F.coalesce(F.col("tier1"), F.col("tier2"), F.col("tier3"), t4)
    tier = (
        F.when(F.col("tier1").isNotNull(), F.lit(1))
        .when(F.col("tier2").isNotNull(), F.lit(2))
        .when(F.col("tier3").isNotNull(), F.lit(3))
        .when(t4.isNotNull(), F.lit(4))
    )
    keep = [c for c in events.columns if c != "code"]
    out = joined.select(*keep, code.alias("code"), tier.alias("tier")).filter(F.col("code").isNotNull())
    return out.select(*events.columns, "tier")


#: Leads the code of an event that was kept although there was no code list to map it with.
UNMAPPED_PREFIX = "MEDICAL//MAPPING_FAILED"


def tag_unmapped(events: DataFrame) -> DataFrame:
    """All events, their raw code marked as unmapped; a null code stays null. ``tier`` is null."""
    tagged = prefixed(UNMAPPED_PREFIX, F.regexp_replace("code", "^medcodeid//", ""))
    return events.withColumn("code", tagged).withColumn("tier", F.lit(None).cast("int"))


def map_event_codes(events: DataFrame, codelist: DataFrame, dictionary: DataFrame,
                    lab_terms: tuple[str, ...] = LAB_TERMS) -> DataFrame:
    """Map ``medcodeid//<id>`` events through the four tiers; unmapped events are dropped."""
    return apply_code_tiers(events, resolve_code_tiers(codelist, dictionary, lab_terms), raw_source("code"))


def product_code_map(product_dictionary: DataFrame) -> DataFrame:
    """Product code to ``PRESCRIPTION//<substance>//<product>`` for products with a substance."""
    rows = product_dictionary.filter(F.col("drugsubstancename").isNotNull())
    return rows.select(
        F.col("prodcodeid").alias("raw"),
        F.concat(F.lit("PRESCRIPTION//"), F.col("drugsubstancename"), F.lit("//"), F.col("prodcodeid")).alias("drug_code"),
        F.concat(F.lit("PRESCRIPTION//"), F.col("drugsubstancename")).alias("drug_group"),
    )


def map_prescription_codes(events: DataFrame, codelist: DataFrame, dictionary: DataFrame,
                           product_dictionary: DataFrame, lab_terms: tuple[str, ...] = LAB_TERMS) -> DataFrame:
    """Map mixed observation and drug events, each code within its own namespace.

    ``medcodeid//`` events take the observation tiers; ``prodcodeid//`` events map through
    the product dictionary. Unmapped rows drop. Adds ``source`` ('observation' or 'drug').
    """
    family = F.element_at(F.split(F.col("code"), "//"), 1)
    obs = events.filter(family == "medcodeid")
    drugs = events.filter(family == "prodcodeid")
    mapped_obs = map_event_codes(obs, codelist, dictionary, lab_terms).drop("tier").withColumn(
        "source", F.lit("observation")
    )
    products = broadcast_if_small(product_code_map(product_dictionary))
    d = drugs.withColumn("_raw", raw_source("code"))
    mapped_drugs = (
        d.join(products, d["_raw"] == products["raw"], "inner")
        .withColumn("code", F.col("drug_code"))
        .select(*events.columns)
        .withColumn("source", F.lit("drug"))
    )
    return mapped_obs.unionByName(mapped_drugs)
