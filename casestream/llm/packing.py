"""Packing documents into fixed-length token sequences as a cutting-stock problem.

Documents are cut into full sequences and one rest each. The rests' lengths form a histogram of
bounded size, over which the driver solves a linear program: how often to use each pattern of
lengths that fits one sequence. Patterns are generated as needed, by a knapsack over the program's
prices. Rounded down, the solution is dealt out to the rests in the order of their rank.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestream.llm.tables import number_rows, read_table

CAPACITY = 1_024
#: Lengths are rounded up to multiples of this many tokens in the linear program.
UNIT = 8
#: The id that ends every document.
END_ID = 0
#: The vocabulary's one special string, and its id.
MARK, MARK_ID = "<|endoftext|>", 50_256
#: How the vocabulary cuts a text into pieces before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Encodes whole texts with byte-level BPE ranks.

    The rule that leaves the last of several blanks to the next word needs a slow kind of pattern;
    texts without such blanks give the same ids without it.
    """

    def __init__(self, ranks: str):
        table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.encode_spaced, self.encode_single = (
            tiktoken.Encoding(name, pat_str=pieces, mergeable_ranks=table, special_tokens={}).encode_ordinary
            for name, pieces in (("spaced", PIECES), ("single", PIECES.replace(r"|\s+(?!\S)", "")))
        )
        self.has_runs = re.compile(r"\s\s\S|[\x1c-\x1f]").search

    def encode(self, text: str | None) -> bytes:
        """The ids of a text and the closing id, as little-endian unsigned 32-bit integers."""
        ids: list[int] = []
        for place, part in enumerate((text or "").split(MARK)):
            if place:
                ids.append(MARK_ID)
            ids += (self.encode_spaced if self.has_runs(part) else self.encode_single)(part)
        return np.array([*ids, END_ID], "<u4").tobytes()


def cut_documents(docs: DataFrame, ranks: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """One row for each piece of each document, without its text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(ranks)
        for batch in batches:
            rows = []
            for key, text in zip(batch[id_col], batch[text_col], strict=True):
                ids = encoder.encode(text)
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((key, start, len(piece) // 4, zlib.crc32(piece), tokens))
            yield pd.DataFrame(rows, columns=[id_col, "start", "length", "ids_crc32", "doc_tokens"]).astype({id_col: batch[id_col].dtype})

    key = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {key}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(id_col, text_col).mapInPandas(cut, schema)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of sizes that fits the capacity at the highest price (unbounded knapsack)."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if k := fitting[room]:
            gains = value[room - sizes[:k]] + prices[:k]
            best = int(gains.argmax())
            if gains[best] > value[room]:
                value[room], taken[room] = gains[best], best
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, by column generation.

    Starts from patterns of one size each and lets the pattern of the best price enter until none
    is worth more than the sequence it fills. Every step keeps a valid solution.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    use = inverse @ demand
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(prices, sizes, capacity)
        if prices @ pattern <= 1 + 1e-7:
            break
        column = inverse @ pattern
        limits = np.where(column > 1e-9, use / np.where(column > 1e-9, column, 1), np.inf)
        out = int(limits.argmin())
        use -= limits[out] * column
        use[out] = limits[out]
        basis[:, out] = pattern
        inverse[out] /= column[out]
        column[out] = 0
        inverse -= np.outer(column, inverse[out])
    return basis.astype(np.int64), np.maximum(use, 0)


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Patterns as ((size, count), ...) with the number of sequences to fill by each.

    The program's solution is rounded down; what that leaves over, a few rests for each size, is
    packed largest first into the fullest sequence with room.
    """
    sizes = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[s] for s in sizes], np.int64)
    if not len(sizes):
        return []
    patterns, use = solve_patterns(sizes, left.astype(float), capacity)
    planned: Counter = Counter()
    for pattern, times in zip(patterns.T, np.floor(use + 1e-6).astype(np.int64), strict=True):
        some = pattern > 0
        times = int(min(times, (left[some] // pattern[some]).min()))
        if times > 0:
            left = left - times * pattern
            planned[tuple((int(s), int(n)) for s, n in zip(sizes[some], pattern[some], strict=True))] += times
    room: dict[int, list[Counter]] = {}
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist(), strict=True):
        for _ in range(count):
            free = min((r for r, open_ in room.items() if r >= size and open_), default=capacity)
            filled = room[free].pop() if room.get(free) else Counter()
            filled[size] += 1
            room.setdefault(free - size, []).append(filled)
    for rest in room.values():
        planned.update(tuple(sorted(filled.items())) for filled in rest)
    return list(planned.items())


def lay_out(histogram: dict[int, int], capacity: int, unit: int) -> dict[str, np.ndarray]:
    """Which ranks go where: runs of ranks with their first sequence, share a sequence and slot."""
    rounded: Counter = Counter()
    for length, count in histogram.items():
        rounded[-(-length // unit)] += count
    following, ahead = {}, 0
    for size in sorted(rounded):
        following[size], ahead = ahead, ahead + rounded[size]
    runs, sequence = [], 0
    for pattern, times in plan_patterns(dict(rounded), capacity // unit):
        slot = 0
        for size, count in pattern:
            runs.append((following[size], sequence, count, slot))
            following[size] += count * times
            slot += count
        sequence += times
    runs.sort()
    return dict(zip(("rank", "sequence", "count", "slot"), np.array(runs, np.int64).reshape(-1, 4).T, strict=True))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, unit: int = UNIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a file of byte-level BPE ranks. Returns one row for each piece:
    ``id_col``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Null and empty texts consist of the closing id alone. Repeated rows are packed each for itself.
    """
    ranks = Path(tokenizer).read_text(encoding="ascii")
    pieces = number_rows(cut_documents(docs, ranks, id_col, text_col, capacity), ["length", id_col, "start"], "_rank", "_total")
    pieces = pieces.drop("_total")
    lengths = {row.length: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    full = lengths.pop(capacity, 0)
    rests = sum(lengths.values())
    runs = lay_out(lengths, capacity, unit)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch["_rank"].to_numpy()
            sequence, slot = rank - rests, np.zeros(len(rank), np.int64)  # full pieces rank last
            if rests:
                run = np.searchsorted(runs["rank"], rank, "right") - 1
                nth, count = rank - runs["rank"][run], runs["count"][run]
                sequence = np.where(rank < rests, full + runs["sequence"][run] + nth // count, sequence)
                slot = np.where(rank < rests, runs["slot"][run] + nth % count, slot)
            yield batch.drop(columns="_rank").assign(sequence_id=sequence, _slot=slot)

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "_rank"]
    placed = pieces.mapInPandas(place, ", ".join([*columns, "sequence_id long", "_slot long"]))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
