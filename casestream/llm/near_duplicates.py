"""Near-duplicate documents by min-max hashing.

Each hash function ranks a document's word shingles once and yields two signature values, the
least and the greatest, so half as many functions are evaluated. Documents that agree in a band of
signature values are compared on their full shingle sets; confirmed links form components.

A band may be shared by thousands of different texts. Its members are first compared with one member,
the centre, which joins most of them. Those still apart are then compared completely: directly in
small bands, and in crowded ones by the rarest shingles in which they differ from a centre, since two
texts that are similar to each other but not to the centre must share one of those. Crowded bands that
share texts have one centre, so every text is described once, however many of its bands are crowded.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.tables import read_table, staged
from casestream.llm.word_windows import LOWER, distinct, hash_windows, hash_words, mixed

SHINGLE = 5
BAND_VALUES = 5
#: Percent of the union that two documents must share.
SIMILARITY = 85
#: Up to this many different texts in a band, all of them are compared with each other.
SMALL_BAND = 12

SIGNATURE = "n_shingles long, set_a long, set_b long, bands array<long>"


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Hashes of the distinct shingles, in order; a text of fewer words is one shingle."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else []
    return distinct(hash_windows(hash_words(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


def bands_needed(similarity: int) -> int:
    """The even number of bands that miss a pair of this similarity at most once in a million times."""
    agree = (min(similarity, 99) / 100) ** BAND_VALUES
    return 2 * math.ceil(math.log(1e-6) / math.log(1 - agree) / 2)


@cache
def multipliers(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd numbers for the hash functions and for the places of their values in the bands."""
    factors = np.random.default_rng(11).integers(0, 1 << 63, bands * BAND_VALUES // 2, np.uint64)
    places = np.random.default_rng(12).integers(0, 1 << 63, (bands, BAND_VALUES), np.uint64)
    return factors * np.uint64(2) + np.uint64(1), places * np.uint64(2) + np.uint64(1)


def band_hashes(own: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of the min-max signature."""
    factors, places = multipliers(bands)
    if len(own) <= 2_000:
        ranked = own[:, None] * factors
        values = np.concatenate((ranked.min(axis=0), ranked.max(axis=0)))
    else:
        ranks = [own * factor for factor in factors]
        values = np.array([r.min() for r in ranks] + [r.max() for r in ranks], np.uint64)
    summed = (values.reshape(bands, BAND_VALUES) * places).sum(axis=1, dtype=np.uint64)
    return mixed(summed + np.arange(bands, dtype=np.uint64))


def sign(texts: pd.Series, n_bands: int) -> pd.DataFrame:
    rows = []
    for text in texts:
        own = shingles(text)
        bands = band_hashes(own, n_bands).view(np.int64) if len(own) else np.zeros(0, np.int64)
        both = (own.sum(dtype=np.uint64), mixed(own).sum(dtype=np.uint64))
        rows.append((len(own), *(int(x.view(np.int64)) for x in both), bands))
    return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands"])


def list_shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(text).view(np.int64) for text in texts])


def all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a root or has one edge, which leads to a root."""
    ends = edges.select(F.col("b").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("a", F.lit(0), F.lit(1))
    )
    sums = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return sums.where("below > 1 or below = 1 and above = 1").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for links (``a``, ``b``), a < b.

    Alternates two steps until only stars are left: every node hands its greater neighbours, then
    its lesser ones, to the least node it knows. Both only need a minimum for each node.
    """
    edges = staged(links.select("a", "b").distinct(), "links")
    while not all_stars(edges):
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        moved = large.join(large.groupBy("b").agg(F.min("a").alias("m")), "b")
        small = moved.select(F.col("m").alias("a"), "b").union(moved.select("m", "a").where("m < a"))
        edges = staged(small.distinct(), "links")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    one = sets.select(F.col("rep").alias("a"), F.col("own").alias("own_a"))
    two = sets.select(F.col("rep").alias("b"), F.col("own").alias("own_b"))
    shared = F.size(F.array_intersect("own_a", "own_b"))
    total = F.size("own_a") + F.size("own_b") - shared
    return pairs.join(one, "a").join(two, "b").where(100 * shared >= similarity * total).select("a", "b")


def differing_mates(apart: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """All pairs (``a``, ``b``) of one centre that could be similar enough and are not known to be connected.

    ``apart`` has ``centre``, ``rep`` and ``root``. Every text is described by the shingles in which it
    differs from its centre. A text that is too far from the centre can only be similar to another one
    if they share a part of these differences, while what all texts of a template have in common plays
    no role. The pairs are found by prefix filtering: order the differences from rare to frequent;
    whatever stands before the first one that two texts share is missing from their overlap, so it must
    come early enough in both.
    """
    own = apart.where("centre != rep").join(sets, "rep")
    both = own.join(sets.select(F.col("rep").alias("centre"), F.col("own").alias("middle")), "centre")
    differences = F.concat(F.array_except("own", "middle"), F.array_except("middle", "own"))
    described = both.select("centre", "rep", "root", F.size("own").alias("size"), F.size("middle").alias("middle"), differences.alias("differ"))
    described = staged(described.withColumn("differing", F.size("differ")), "apart")
    single = described.select("centre", "rep", F.explode("differ").alias("shingle"))
    common = staged(single.groupBy("centre", "shingle").agg(F.count("*").alias("n")).where("n > 1"), "common")
    ranked = single.join(common, ["centre", "shingle"]).groupBy("centre", "rep").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    sized = ranked.join(described.drop("differ"), ["centre", "rep"])

    # Similar texts differ in at most this part of the sum of their sizes, and of the size of either one.
    part, own_part = (100 - similarity) / (100 + similarity), (100 - similarity) / similarity
    size, middle, differing = F.col("size"), F.col("middle"), F.col("differing")
    far = (100 + similarity) * differing > (100 - similarity) * (size + middle)

    def early(overlap):
        """How many of the common differences can be the first shared one, if more than ``overlap`` must be shared."""
        least = F.greatest(overlap, differing - own_part * size)
        needed = F.greatest(F.floor(least - 1e-6) + 1, F.lit(1))
        return F.greatest(F.size("ranked") - needed + 1, F.lit(0)).cast("int")

    # Texts near the centre are paired with it, so one of two other partners is far from it.
    near = described.where(~far).select(F.least("centre", "rep").alias("a"), F.greatest("centre", "rep").alias("b"))
    to_far = early((differing + part * (middle - size)) / 2)
    to_near = F.when(far, F.greatest(to_far, early((differing - part * (size + middle)) / 2))).otherwise(to_far)
    first = sized.select("centre", "rep", "root", "size", "differing", far.alias("far"), to_far.alias("to_far"),
                         F.size("ranked").alias("common"), F.posexplode(F.slice("ranked", 1, to_near)))
    # the most differences the text can share with another when this is the first that they share
    first = first.select("*", (F.col("common") - F.col("pos")).alias("left"), F.col("col.shingle").alias("shingle"))
    first = staged(first.drop("col", "common"), "rare")
    # texts of a shingle's most frequent root need no comparison among themselves
    roots = first.groupBy("centre", "shingle", "root").agg(F.count("*").alias("n"), F.bool_and("far").alias("far")).groupBy("centre", "shingle")
    mixed_roots = roots.agg(
        F.max_by("root", F.struct("n", "root")).alias("major"), F.count("*").alias("roots"), F.bool_and("far").alias("all_far"))
    several = first.join(mixed_roots.where("roots > 1"), ["centre", "shingle"]).where("pos < to_far or not all_far")
    x, y = several.where("root != major").alias("x"), several.alias("y")
    in_time = F.expr("(x.far or y.far) and (not x.far or y.pos < y.to_far) and (not y.far or x.pos < x.to_far)")
    needed = F.col("x.differing") + F.col("y.differing") - part * (F.col("x.size") + F.col("y.size"))
    enough = 2 * F.least("x.left", "y.left") >= needed - 1e-6
    met = x.join(y, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.shingle") == F.col("y.shingle"))).where(
        (F.col("x.root") != F.col("y.root")) & in_time & enough)
    return met.select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).union(near).distinct()


def with_roots(bands: DataFrame, links: DataFrame) -> DataFrame:
    """The members of bands whose texts are not all connected, with ``root`` and the band's ``members``."""
    roots = connected(links).withColumnRenamed("node", "rep")
    known = staged(bands.join(roots, "rep", "left").withColumn("root", F.coalesce("root", "rep")), "rooted")
    sizes = known.groupBy("band").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high"))
    return known.join(sizes.where("low < high").select("band", "members"), "band")


def link_sets(bands: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Components of the different texts that share bands: ``node`` and ``root``."""
    centres = bands.groupBy("band").agg(F.min("rep").alias("a"))
    pairs = bands.join(centres, "band").where("a < rep").select("a", F.col("rep").alias("b")).distinct()
    tested = staged(pairs, "pairs")
    links = staged(confirmed(tested, sets, similarity), "confirmed")

    rest = with_roots(bands, links)
    few = rest.where(F.col("members") <= SMALL_BAND).select("band", F.col("rep").alias("b"), "root")
    mates = few.select("band", F.col("b").alias("a"), F.col("root").alias("root_a"))
    new = few.join(mates, "band").where("a < b and root != root_a").select("a", "b")
    crowded = rest.where(F.col("members") > SMALL_BAND).join(centres, "band").select("a", "rep", "root").distinct()
    crowded = staged(crowded, "crowded")
    shared = connected(crowded.where("a < rep").select("a", F.col("rep").alias("b"))).toDF("rep", "centre")
    apart = crowded.select("rep", "root").distinct().join(shared, "rep", "left")
    apart = apart.select(F.coalesce("centre", "rep").alias("centre"), "rep", "root")
    new = new.union(differing_mates(apart, sets, similarity)).distinct().join(tested, ["a", "b"], "left_anti")
    found = staged(confirmed(staged(new, "pairs"), sets, similarity), "confirmed")
    return connected(links.union(found))


def group_near_duplicates(
    docs: DataFrame, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document: ``id_col``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the least id that can be reached over links. Texts that are null or have no
    word are linked with nothing. Rows without an id keep a null component unless an equal text has
    an id. Ids should be unique; rows that repeat one are compared by the least of their texts.
    """
    n_bands = bands_needed(similarity)

    def signatures(texts: pd.Series) -> pd.DataFrame:
        return sign(texts, n_bands)

    signed = docs.select(F.col(id_col).alias("id"), F.pandas_udf(signatures, SIGNATURE)(F.col(text_col)).alias("s"))
    signed = staged(signed.select("id", "s.*"), "signatures")
    kinds = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))
    kinds = staged(kinds, "texts")
    each = kinds.where("rep is not null").select("rep", F.explode("bands").alias("band"))
    crowded = staged(each.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "crowded")
    bands = staged(each.join(crowded, "band"), "bands")
    involved = staged(bands.select("rep").distinct(), "involved")
    texts = docs.select(F.col(id_col).alias("rep"), F.col(text_col).alias("text")).join(involved, "rep", "left_semi")
    own = F.pandas_udf(list_shingles, "array<long>")(F.col("text"))
    sets = staged(texts.groupBy("rep").agg(F.min("text").alias("text")).select("rep", own.alias("own")), "shingles")
    roots = link_sets(bands, sets, similarity)
    classes = kinds.select("set_a", "set_b", "rep").join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    classes = classes.select("set_a", "set_b", F.coalesce("root", "rep").alias("rep"))
    joined = signed.drop("bands").join(classes, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("rep")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))


def keep_representatives(
    docs: DataFrame, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group of near-duplicates: the one of least id, or any if none has an id.

    Rows are told apart by a key of their own, because ids may repeat or be missing. It is written
    with them, since a second reading could number them differently. Texts without a word all stay.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = group_near_duplicates(rows, similarity, "_row", text_col).select("_row", "component_id")
    members = staged(groups.join(rows.select("_row", F.col(id_col).alias("_id")), "_row"), "members")
    order = F.struct(F.col("_id").isNull(), "_id", "_row")
    first = members.groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    copies = staged(members.select("_row").join(first, "_row", "left_anti"), "copies")
    return rows.join(copies, "_row", "left_anti").drop("_row")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; its first document is kept."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
