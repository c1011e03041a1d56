"""What each quality filter costs, in every order in which the filters could run.

A document's failures are kept as bits of a mask. Documents with equal masks behave alike in every
order, so a part of the corpus is described by at most 32 counts, and no order needs another pass.

The filter for repeated texts must know the least id that has a text. A counting Bloom filter goes
ahead: each text adds one to two counters, tasks add up their own counters first, and a text with a
counter that nobody else raised is unique. Only the others are shuffled and compared in full.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.tables import read_table, staged

#: Counters in a block of the Bloom filter, and texts that share them: one unique text in 20 is then compared in vain.
BLOCK_COUNTERS, BLOCK_TEXTS = 32_768, 4_096
#: Blocks of 4 KB that are broadcast at most. With more than 270 million texts, blocks get fuller: results
#: stay exact, but more unique texts are compared in full.
MAX_BLOCKS = 1 << 16
#: The filter that rejects a text which a document of smaller id has as well.
REPEATED = "E"

CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

#: What ``audit_filters`` returns, in DuckDB's dialect, for the tables ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t FROM documents),
w AS (SELECT *, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words FROM d),
f AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
    (CASE WHEN len(words) < 200 THEN 'A' ELSE '' END)
    || (CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END)
    || (CASE WHEN 100 * (length(t) - length(regexp_replace(t, '[A-Z]', '', 'g'))) > 2 * length(t) THEN 'C' ELSE '' END)
    || (CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END)
    || (CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY t) THEN 'E' ELSE '' END) AS fails
  FROM w LEFT JOIN labels USING (doc_id)
),
c AS (SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM f GROUP BY ALL),
letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (SELECT filter_order, CAST(s AS INTEGER) AS step, filter_order[s] AS x, filter_order[:s - 1] AS earlier FROM orders, range(1, 6) r(s)),
m AS (
  SELECT *, contains(fails, x) AS hit, len(fails) <> len(translate(fails, earlier, '')) AS gone FROM c, steps
),
s AS (
  SELECT part, filter_order, step, x, sum(CASE WHEN NOT hit AND NOT gone THEN n ELSE 0 END) AS kept,
    sum(CASE WHEN hit AND NOT gone THEN n ELSE 0 END) AS removed, sum(CASE WHEN hit AND gone THEN n ELSE 0 END) AS redundant,
    sum(CASE WHEN fails = x THEN n ELSE 0 END) AS unique_fails,
    sum(CASE WHEN hit AND NOT gone THEN good ELSE 0 END) AS good_lost, sum(CASE WHEN hit AND NOT gone THEN toxic ELSE 0 END) AS toxic_lost
  FROM m GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  sum(removed) OVER (PARTITION BY part, x) AS shapley FROM s
"""


def measure(texts: pd.Series) -> pd.DataFrame:
    """Words, different words, capitals A to Z, and symbols of each text."""
    rows = []
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass")
        words = raw.split()
        rows.append((len(words), len(set(words)), len(raw) - len(raw.translate(None, CAPITALS)), len(raw) - len(raw.translate(None, SYMBOLS))))
    return pd.DataFrame(rows, columns=["words", "kinds", "capitals", "symbols"])


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text is rejected as too short, repetitive, written in capitals, or holding symbols."""
    m = F.pandas_udf(measure, "words long, kinds long, capitals long, symbols long")(text)
    return {
        "A": m["words"] < 200, "B": 100 * m["kinds"] < 50 * m["words"],
        "C": 100 * m["capitals"] > 2 * F.char_length(text), "D": m["symbols"] > 0,
    }


def _bloom_places(text: Column, blocks: int) -> Column:
    """A text's hash, its block, and its two counters there."""
    key = F.xxhash64(text)
    more = F.xxhash64(key, F.lit(1))
    return F.struct(
        key.alias("key"), F.pmod(key, F.lit(blocks)).alias("block"),
        F.pmod(more, F.lit(BLOCK_COUNTERS)).alias("one"), F.pmod(F.shiftright(more, 20), F.lit(BLOCK_COUNTERS)).alias("two"),
    )


def _raised_twice(texts: DataFrame, blocks: int) -> DataFrame:
    """The merged filter: ``block`` and ``twice``, a bit for each counter that is 2 or more."""
    places = texts.select(_bloom_places(F.col("text"), blocks).alias("at"))
    counters = places.select("at.block", F.explode(F.array("at.one", "at.two")).alias("counter"))
    raised = counters.groupBy("block", "counter").agg(F.count("*").alias("n")).where("n > 1")
    return raised.groupBy("block").agg(F.bitmap_construct_agg("counter").alias("twice"))


def _is_set(bits: str, counter: str) -> Column:
    byte = F.conv(F.hex(F.expr(f"substring({bits}, cast({counter} div 8 as int) + 1, 1)")), 16, 10).cast("long")
    return byte.bitwiseAND(F.expr(f"shiftleft(1L, cast({counter} % 8 as int))")) != 0


def _steps(names: str) -> Column:
    """Every place in every order: the order, the step, the bit of its filter and those of the filters before it."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    places = [
        {"filter_order": "".join(order), "step": i + 1, "own": bit[name], "earlier": sum(bit[x] for x in order[:i])}
        for order in permutations(names) for i, name in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(places)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")


def failure_masks(docs: DataFrame, id_col: str, text_col: str, part_col: str, filters: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """One row for each document: ``id``, ``part``, ``mask``, ``key``, and ``text`` if it could be a repeat."""
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    blocks = min(MAX_BLOCKS, docs.count() // BLOCK_TEXTS + 1)
    twice = staged(_raised_twice(texts, blocks), "twice")
    placed = texts.withColumn("at", _bloom_places(F.col("text"), blocks)).withColumn("block", F.col("at.block"))
    looked_up = placed.join(F.broadcast(twice), "block", "left")  # at most MAX_BLOCKS rows
    possible = F.coalesce(_is_set("twice", "at.one") & _is_set("twice", "at.two"), F.lit(False))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters(F.col("text")).values())), F.lit(0))
    return staged(looked_up.select("id", "part", failed.alias("mask"), "at.key", F.when(possible, F.col("text")).alias("text")), "masks")


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Callable[[Column], dict[str, Column]] = text_filters,
    id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
) -> DataFrame:
    """One row for each part of the corpus, order of the filters and step in it.

    ``kept`` and ``removed`` count the documents after and at the step; ``redundant`` ones had gone
    before, ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are removed ones
    so labelled. ``shapley`` adds up what the filter removes over all orders.

    Null texts are empty texts, and a null part is the part of that empty name. Rows that repeat an id
    and its text are copies of one document and not repeats of each other. Rows without an id never
    count as repeats. Of several labels for an id, one is enough. No documents give no rows. Other
    columns of the input are ignored, whatever their names.
    """
    names = [*filters(F.lit("")), REPEATED]
    repeated = 1 << (len(names) - 1)
    rows = failure_masks(docs, id_col, text_col, part_col, filters)
    firsts = rows.where("text is not null").groupBy("text").agg(F.min("id").alias("id"), F.first("key").alias("key"))
    nothing = F.lit(None)
    marks = labels.select(F.col(id_col).alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"), nothing.cast("long").alias("first"))
    marks = marks.union(firsts.select("id", nothing.cast("boolean"), nothing.cast("boolean"), "key"))
    known = marks.where("id is not null").groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"), F.collect_set("first").alias("firsts"))
    is_first = F.coalesce(F.array_contains("firsts", F.col("key")), F.lit(False))
    again = F.when(F.col("text").isNotNull() & F.col("id").isNotNull() & ~is_first, repeated).otherwise(0)
    counts = (
        rows.select("id", "part", "mask", "key", F.when(F.col("text").isNotNull(), "").alias("text")).join(known, "id", "left")
        .groupBy("part", F.col("mask").bitwiseOR(again).alias("mask"))
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    places = parts.select("part", "masks", F.explode(_steps("".join(names))).alias("at")).select("part", "masks", "at.*")

    def total(value: Callable[[Column], Column], where: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("masks", where), F.lit(0).cast("long"), lambda summed, m: summed + value(m))

    def fails(m: Column) -> Column:
        return m["mask"].bitwiseAND(F.col("own")) != 0

    def gone(m: Column) -> Column:
        return m["mask"].bitwiseAND(F.col("earlier")) != 0

    def removed(m: Column) -> Column:
        return fails(m) & ~gone(m)

    # a document that fails k filters is removed by each of them in one k-th of all orders
    share = F.lit(math.factorial(len(names)))
    return places.select(
        "part", "filter_order", "step",
        total(lambda m: m["n"], lambda m: ~fails(m) & ~gone(m)).alias("kept"),
        total(lambda m: m["n"], removed).alias("removed"),
        total(lambda m: m["n"], lambda m: fails(m) & gone(m)).alias("redundant"),
        total(lambda m: m["n"], lambda m: m["mask"] == F.col("own")).alias("unique_fails"),
        total(lambda m: m["good"], removed).alias("good_lost"),
        total(lambda m: m["toxic"], removed).alias("toxic_lost"),
        total(lambda m: (m["n"] * share / F.bit_count(m["mask"])).cast("long"), fails).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the text filters over all documents, for each source."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
