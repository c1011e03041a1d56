"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The different fingerprints are joined with themselves as a binary trie: pairs of nodes are followed
down together, their differing bits are added up, and a pair over the limit is left. Tasks take the
subtries below a prefix. The prefix may be free of differences because the trie is built over three
orders of the bits, each with another third in front: two differing bits leave one third equal.
A subtrie that is still too large is cut the same way, by thirds of its remaining bits, so what a
task holds is bounded however alike the fingerprints are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.near_duplicates import connected
from casestream.llm.tables import read_table, staged
from casestream.llm.word_windows import LOWER

SHINGLE, SEED, BITS = 3, 42, 64
#: Fingerprints that differ in at most this many bits are linked. The three orders depend on it.
MAX_BITS = 2
#: Different fingerprints in a subtrie at most. After four cuts, 13 bits are left, which allow no more.
SUBTRIE = 1 << 13
#: Fingerprints whose subtries a task follows at the same time.
BATCH = 1 << 15
#: Shingles whose bits are counted at the same time.
BLOCK = 1 << 14


def fingerprint(text: str | None) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; a text without words gives 0."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else []
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.dtype("<u8"), n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts], dtype="int64")


def thirds(mask: int) -> list[int]:
    """The bits of ``mask`` in three nearly equal parts."""
    bits = [1 << i for i in range(BITS) if mask >> i & 1]
    ends = [len(bits) * i // 3 for i in range(4)]
    return [sum(bits[a:b]) for a, b in zip(ends, ends[1:])]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def trie_pairs(tries: np.ndarray, values: np.ndarray, limit: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of the same trie whose values differ in at most ``limit`` bits.

    Rows are sorted by trie and value, so a node is a range of rows: those with the same first bits.
    """
    starts = np.flatnonzero(np.concatenate(([True], tries[1:] != tries[:-1])))
    ends = np.append(starts[1:], len(tries))
    # node pairs: the ranges a and b, and the bits in which they differ so far
    a, a_end, b, b_end, bits = starts, ends, starts, ends, np.zeros(len(starts), np.int64)
    found = [(np.zeros(0, np.int64),) * 2]
    for place in range(BITS - 1, -1, -1):
        single = (a_end - a == 1) & (b_end - b == 1)
        one, two = a[single], b[single]
        near = (one != two) & (np.bitwise_count(values[one] ^ values[two]) <= limit)
        found.append((one[near], two[near]))
        a, a_end, b, b_end, bits = (x[~single] for x in (a, a_end, b, b_end, bits))
        if not len(a):
            break
        ones = np.concatenate(([0], np.cumsum(values >> np.uint64(place) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        children = [
            (a, a_mid, b, b_mid, bits), (a_mid, a_end, b_mid, b_end, bits), (a, a_mid, b_mid, b_end, bits + 1),
            tuple(x[~same] for x in (a_mid, a_end, b, b_mid, bits + 1)),  # the mirror image, if a and b are one node
        ]
        a, a_end, b, b_end, bits = (np.concatenate(x) for x in zip(*children))
        stay = (a < a_end) & (b < b_end) & (bits <= limit)
        a, a_end, b, b_end, bits = (x[stay] for x in (a, a_end, b, b_end, bits))
    one, two = (np.concatenate(x) for x in zip(*found))
    return one, two


def spanning(one: np.ndarray, two: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows, the first row that it is connected with over the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[one], root[two])
        new = root.copy()
        for ends in (one, two, root[one], root[two]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def link_subtries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each subtrie, as few as keep its groups together. Rows come sorted by subtrie."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        tries = rows.groupby(["mask", "prefix"], sort=False).ngroup().to_numpy()
        values = rows["value"].to_numpy().view(np.uint64)
        order = np.lexsort((values, tries))
        tries, values = tries[order], values[order]
        root = spanning(*trie_pairs(tries, values), len(values))
        ends = values.view(np.int64)
        linked = root != np.arange(len(root))
        one, two = ends[root[linked]], ends[linked]
        return pd.DataFrame({"a": np.minimum(one, two), "b": np.maximum(one, two)})

    held = pd.DataFrame()
    for frame in frames:
        held = pd.concat((held, frame), ignore_index=True)
        if len(held) >= BATCH:  # the last subtrie may go on in the next frame
            last = held.iloc[-1]
            whole = ((held["mask"] != last["mask"]) | (held["prefix"] != last["prefix"])).to_numpy()
            yield links(held[whole])
            held = held[~whole]
    if len(held):
        yield links(held)


def link_fingerprints(values: DataFrame) -> DataFrame:
    """Links (``a``, ``b``), a < b, that connect the different fingerprints ``value`` within the limit."""
    cuts = {0: thirds((1 << BITS) - 1)}  # equal bits so far: what they are extended by
    large = values.select("value", F.lit(0).cast("long").alias("mask"))
    found = None
    while cuts:
        masks = {mask: [mask | part for part in parts] for mask, parts in cuts.items()}
        onward = F.create_map(*[x for mask, more in masks.items() for x in (F.lit(signed(mask)), F.array(*[F.lit(signed(m)) for m in more]))])
        cut = large.select("value", F.explode(onward[F.col("mask")]).alias("mask"))
        cut = cut.select("value", "mask", F.col("value").bitwiseAND(F.col("mask")).alias("prefix"))
        sizes = cut.groupBy("mask", "prefix").agg(F.count("*").alias("size")).where("size > 1")
        sized = staged(cut.join(sizes, ["mask", "prefix"]), "subtries")
        small = sized.where(F.col("size") <= SUBTRIE).select("mask", "prefix", "value")
        ordered = small.repartition("mask", "prefix").sortWithinPartitions("mask", "prefix")
        links = staged(ordered.mapInPandas(link_subtries, "a long, b long").distinct(), "links")
        found = links if found is None else found.union(links)
        large = sized.where(F.col("size") > SUBTRIE).select("value", "mask")
        if large.isEmpty():
            break
        cuts = {m: thirds(~m & ((1 << BITS) - 1)) for more in masks.values() for m in more}
    return found


def group_by_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``id_col``, ``fingerprint`` in hexadecimal digits, and ``component_id``.

    ``component_id`` is the least id that can be reached over links between fingerprints. Null texts
    and texts without a word have the fingerprint zero and are linked like any other; texts of fewer
    than three words are one shingle. Repeated rows stay. Rows without an id are linked too and take
    the least id of their group, or null if it has none. Other columns are ignored, whatever their
    names.
    """
    marked = staged(docs.select(F.col(id_col).alias("id"), F.pandas_udf(fingerprints, "long")(F.col(text_col)).alias("value")), "fingerprints")
    values = staged(marked.groupBy("value").agg(F.min("id").alias("id")), "values")
    groups = staged(connected(link_fingerprints(values.select("value"))).withColumnRenamed("node", "value"), "groups")
    rooted = values.join(groups, "value", "left").withColumn("root", F.coalesce("root", "value"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    components = staged(rooted.select("value", "root").join(least, "root").select("value", "component_id"), "components")
    digits = F.lower(F.lpad(F.hex("value"), BITS // 4, "0"))
    return marked.join(components, "value").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return group_by_fingerprint(read_table(spark, data_dir, "documents"))
