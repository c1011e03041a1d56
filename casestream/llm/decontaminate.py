"""Benchmark decontamination: find test passages inside training documents.

The benchmark's word windows form a hash set that every task gets; documents are scanned against
it and each hit is confirmed word by word. A benchmark too large for one set is taken in blocks,
each of bounded size, with one scan of the documents for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.tables import read_table, staged

#: Words in a window. A shorter item is one window.
WINDOW = 13
#: The most windows that are sent to the tasks at once, counted once for each item that has them.
BLOCK_WINDOWS = 500_000
#: Maps A-Z to a-z, keeps digits, a-z and all bytes of other scripts, and blanks the rest.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []


def windows_of(text: str | None, size: int = WINDOW) -> list[str]:
    words = words_of(text)
    return [b" ".join(words[i : i + size]).decode("utf-8", "surrogatepass") for i in range(max(1, len(words) - size + 1))] if words else []


class WindowSet:
    """A hash set of word windows, each with the ids of the items that hold it."""

    def __init__(self, windows: list[tuple[str, list[str]]]):
        self.vocabulary: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[list[int], list[str]]]] = {}
        for window, items in windows:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in window.encode("utf-8", "surrogatepass").split()]
            by_length.setdefault(len(ids), []).append((ids, items))
        self.tables = {n: self._table(n, rows) for n, rows in by_length.items()}

    @staticmethod
    def _table(length: int, rows: list[tuple[list[int], list[str]]]):
        ids = np.array([x for x, _ in rows], np.uint64)
        for seed in range(1_000):  # until no two windows share a hash
            factors = np.random.default_rng(seed).integers(1, 1 << 63, length, np.uint64)
            hashes = (ids * factors).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            if len(np.unique(hashes)) == len(rows):
                break
        return factors, hashes[order], ids[order], [rows[i][1] for i in order]

    def scan(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """Word count, starts and ends of the hit stretches of words, and the items found."""
        words = words_of(text)
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words], np.uint64)
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        edges, items = np.zeros(len(words) + 1, np.int64), set()
        for length, (factors, hashes, exact, owners) in self.tables.items():
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            if not len(starts):
                continue
            sums = np.zeros(len(starts), np.uint64)
            for i, factor in enumerate(factors):
                sums += ids[starts + i] * factor
            at = np.minimum(np.searchsorted(hashes, sums), len(hashes) - 1)
            hit = np.flatnonzero(hashes[at] == sums)
            for i in hit:
                start, row = starts[i], at[i]
                if np.array_equal(ids[start : start + length], exact[row]):
                    edges[start] += 1
                    edges[start + length] -= 1
                    items.update(owners[row])
        if not items and not edges.any():
            return len(words), [], [], []
        turns = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(edges) > 0, [0])).astype(np.int8)))
        return len(words), turns[::2].tolist(), turns[1::2].tolist(), sorted(items)


SCAN = "n_words long, starts array<long>, ends array<long>, items array<string>"


def _scan(column: Column, windows: list[tuple[str, list[str]]]) -> Column:
    @F.pandas_udf(SCAN)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WindowSet(windows)
        for texts in batches:
            yield pd.DataFrame([known.scan(text) for text in texts], columns=["n_words", "starts", "ends", "items"])

    return scanned(column)


def benchmark_windows(benchmark: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Each distinct window with the ids of its items; items without an id still have windows."""
    cut = F.pandas_udf(lambda texts: texts.map(lambda t: windows_of(t, size)), "array<string>")
    rows = benchmark.select(F.col(id_col).cast("string").alias("item"), F.explode(cut(F.col(text_col))).alias("window"))
    return rows.groupBy("window").agg(F.collect_set("item").alias("items"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, block_windows: int = BLOCK_WINDOWS,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Add a struct column ``found``: ``n_words``, ``n_hit``, ``starts``, ``ends`` and ``items``.

    ``starts`` and ``ends`` (exclusive) give stretches of words inside benchmark windows; stretches
    from different blocks may overlap. Texts that are null or have no word have no hits, items
    without a word match nothing, and an empty benchmark leaves every document clean. All other
    columns pass unchanged.
    """
    windows = staged(benchmark_windows(benchmark, size, item_col, item_text_col), "benchmark_windows")
    total = windows.agg(F.sum(F.greatest(F.size("items"), F.lit(1)))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_windows))
    marked = docs
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        scan = _scan(F.col(text_col), [(row.window, row["items"]) for row in rows])
        if block == 0:
            marked = marked.withColumn("found", scan)
        else:
            both = staged(marked, "scanned").withColumn("_more", scan)
            marked = both.withColumn("found", F.struct(
                F.col("found.n_words").alias("n_words"),
                F.concat("found.starts", "_more.starts").alias("starts"),
                F.concat("found.ends", "_more.ends").alias("ends"),
                F.array_union("found.items", "_more.items").alias("items"),
            )).drop("_more")
    stretches = F.array_sort(F.arrays_zip(F.col("found.starts").alias("a"), F.col("found.ends").alias("b")))
    covered = F.aggregate(
        stretches, F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["to"], s["a"], s["b"]).alias("to"),
            (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(acc["to"], s["a"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return marked.withColumn("found", F.col("found").withField("n_hit", covered))


def is_contaminated(found: str = "found") -> Column:
    """A twentieth of the words or more lie in benchmark windows."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return find_contamination(docs, benchmark, text_col=text_col).where(~is_contaminated()).drop("found")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
