"""Repeated passages: words inside any window of words that occurs more than once are removed.

Every window belongs to the minimiser among its word groups, the one with the least hash. Equal
windows have equal minimisers, and consecutive windows mostly share theirs, so a run of them
travels as one packed string (a super-k-mer) to the minimiser's bucket. There the windows are
sorted by hash, and neighbours are compared word by word.

Groups of words that are frequent in a sample rank last as minimisers, so that a phrase found in
many documents does not draw its surroundings into one bucket. Runs that are equal within a batch
of documents are known to repeat: one of them travels, without saying where they stand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.tables import read_table, row_keys
from casestream.llm.word_windows import hash_windows, hash_words, mixed

WINDOW = 35
#: Words in a minimiser.
GROUP = 4
#: Bytes of packed text that a bucket should hold; sets the number of buckets.
BUCKET_BYTES = 12_000_000
#: Bytes of packed text that a task gathers before it sends them on.
BATCH_BYTES = 24_000_000
#: Documents whose word groups are counted to find the frequent ones, and the share of all groups
#: from which one is frequent: at most its inverse can be.
SAMPLE_DOCUMENTS, FREQUENT = 2_000, 1 / 20_000

#: ``text`` holds runs, one a line; ``settled`` says which are known to repeat, and ``keys`` and
#: ``starts`` where the others stand. ``spans`` are stretches of words that are already decided.
PACKET = "bucket long, text binary, settled binary, keys binary, starts binary, spans binary"
SPAN = np.dtype([("key_a", "<i8"), ("key_b", "<i8"), ("first", "<i8"), ("stop", "<i8")])


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split() if text else []


def frequent_groups(docs: DataFrame, documents: int, text_col: str) -> np.ndarray:
    """Hashes of word groups that are frequent in a sample. They only affect how work is spread."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents))
    draw = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30))
    drawn = docs.select(text_col).where(draw < share * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = [np.unique(hash_windows(hash_words(words_of(text)), GROUP)) for text in batch[text_col]]
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *groups]), return_counts=True)
            often = n > 1
            yield pd.DataFrame({"part": found[often].view(np.int64), "n": n[often], "words": 0})
            yield pd.DataFrame({"part": [0], "n": [0], "words": [sum(map(len, groups))]})

    counts = drawn.select(text_col).mapInPandas(count, "part long, n long, words long")
    sums = counts.groupBy("part").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    size = counts.agg(F.sum("words")).first()[0] or 0
    often = sums.where(F.col("n") > max(3, FREQUENT * size)).select("part").collect()
    return np.sort(np.array([row.part for row in often], np.int64).view(np.uint64))


def minimisers(words: np.ndarray, frequent: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of every window: the least rank among its groups, frequent groups last."""
    groups = hash_windows(words, GROUP)
    ranks = mixed(groups) >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, groups), len(frequent) - 1)
        ranks = np.where(frequent[at] == groups, ranks | np.uint64(1 << 63), ranks)
    width, span = window - GROUP + 1, 1
    while 2 * span <= width:  # minima over 1, 2, 4, ... groups
        ranks = np.minimum(ranks[:-span], ranks[span:])
        span *= 2
    return np.minimum(ranks[: len(ranks) - (width - span)], ranks[width - span :])


def packets(runs: dict[bytes, tuple[int, list[tuple[int, int, int, int]]]]) -> pd.DataFrame:
    """Runs with their bucket and places, as one packet for each bucket."""
    by_bucket: dict[int, list[tuple[bytes, list]]] = {}
    for run, (bucket, places) in runs.items():
        by_bucket.setdefault(bucket, []).append((run, places))
    squeeze = zstandard.ZstdCompressor(level=3).compress
    rows, decided = [], []
    for bucket, own in by_bucket.items():
        single = np.array([places[0] for _, places in own if len(places) == 1], np.int64).reshape(-1, 4)
        decided += [place for _, places in own if len(places) > 1 for place in places]
        rows.append((
            bucket, squeeze(b"\n".join(run for run, _ in own)), np.array([len(p) > 1 for _, p in own]).tobytes(),
            single[:, :2].astype("<i8").tobytes(), single[:, 2].astype("<i8").tobytes(), b"",
        ))
    if decided:  # these only pass through a bucket, any one
        rows[0] = (*rows[0][:5], np.array(decided, "<i8").tobytes())
    return pd.DataFrame(rows, columns=["bucket", "text", "settled", "keys", "starts", "spans"])


def pack_runs(docs: DataFrame, id_col: str, text_col: str, frequent: np.ndarray, buckets: int, window: int) -> DataFrame:
    """Every window of every document, in runs that share a minimiser, packed for its bucket."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[bytes, tuple[int, list[tuple[int, int, int, int]]]] = {}
        held = 0
        for batch in batches:
            for key_a, key_b, text in zip(batch["key_a"], batch["key_b"], batch["text"], strict=True):
                words = words_of(text)
                if len(words) < window:
                    continue
                least = minimisers(hash_words(words), frequent, window)
                starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
                ends = np.append(starts[1:], len(least)) + window - 1
                homes = (mixed(least[starts]) % np.uint64(buckets)).tolist()
                for start, end, bucket in zip(starts.tolist(), ends.tolist(), homes, strict=True):
                    run = b" ".join(words[start:end])
                    if run not in runs:
                        runs[run] = (bucket, [])
                        held += len(run)
                    runs[run][1].append((key_a, key_b, start, end))
                if held > BATCH_BYTES:
                    yield packets(runs)
                    runs, held = {}, 0
        if runs:
            yield packets(runs)

    return docs.select(*row_keys(id_col, text_col), F.col(text_col).alias("text")).mapInPandas(cut, PACKET)


def repeated_windows(words: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """Numbers that are equal for equal windows; ``at`` lists where the windows start."""
    hashes = hash_windows(words, window)[at]
    order = np.argsort(hashes)
    first, second = at[order[:-1]], at[order[1:]]
    close = np.flatnonzero(hashes[order[:-1]] == hashes[order[1:]])
    differ = np.zeros(len(close), bool)
    for i in range(window):
        differ |= words[first[close] + i] != words[second[close] + i]
    new = np.ones(len(order), bool)
    if differ.any():  # different windows with one hash: sort by the words themselves
        order = np.lexsort([words[at + i] for i in range(window)])
        new[1:] = np.any([words[at[order[1:]] + i] != words[at[order[:-1]] + i] for i in range(window)], axis=0)
    else:
        new[close + 1] = False
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(new) - 1
    return groups


def count_bucket(packed: pd.DataFrame, window: int) -> pd.DataFrame:
    """The stretches of words, by document, that windows of this bucket found repeated cover."""
    known = np.frombuffer(b"".join(packed["spans"]), SPAN)
    runs = [run.split(b" ") for text in packed["text"] for run in zstandard.decompress(text).split(b"\n")]
    lengths = np.array(list(map(len, runs)), np.int64)
    words = hash_words([word for run in runs for word in run])
    del runs
    settled = np.frombuffer(b"".join(packed["settled"]), bool)
    windows = lengths - window + 1
    line = np.repeat(np.arange(len(lengths)), windows)
    within = np.arange(len(line)) - np.repeat(np.cumsum(windows) - windows, windows)
    groups = repeated_windows(words, (np.cumsum(lengths) - lengths)[line] + within, window)
    counts = np.bincount(groups, weights=1 + settled[line])
    hit = np.flatnonzero((counts[groups] > 1) & ~settled[line])
    if not len(hit):
        return pd.DataFrame(known)
    opens = np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (line[hit[1:]] != line[hit[:-1]])))
    first, last = hit[opens], hit[np.append(opens[1:], True)]
    place = (np.cumsum(~settled) - 1)[line[first]]
    keys = np.frombuffer(b"".join(packed["keys"]), "<i8").reshape(-1, 2)[place]
    starts = np.frombuffer(b"".join(packed["starts"]), "<i8")[place]
    found = pd.DataFrame({
        "key_a": keys[:, 0], "key_b": keys[:, 1], "first": starts + within[first], "stop": starts + within[last] + window,
    })
    return pd.concat([pd.DataFrame(known), found], ignore_index=True)


def cut_out(texts: pd.Series, firsts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    rows = []
    for text, first, stop in zip(texts, firsts, stops, strict=True):
        words = words_of(text)
        if first is None or not len(first):
            rows.append((len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")))
            continue
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, np.asarray(first, np.int64), 1)
        np.add.at(edges, np.asarray(stop, np.int64), -1)
        stays = np.cumsum(edges[:-1]) == 0
        left = [words[i] for i in np.flatnonzero(stays).tolist()]
        rows.append((len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a struct column ``passages``: ``n_words``, ``n_removed`` and ``kept``, the words left.

    A word goes if a window of ``window`` words that covers it starts anywhere else as well, in the
    same document or another; no occurrence is spared. Texts that are null or shorter than a window
    lose nothing. Repeated rows repeat each other's windows. Other columns pass unchanged.
    """
    size = docs.agg(F.count("*").alias("documents"), F.sum(F.octet_length(text_col)).alias("bytes")).first()
    runs_take = 3 * (size["bytes"] or 0)  # a run of some 16 windows repeats 34 words
    buckets = max(1, math.ceil(runs_take / BUCKET_BYTES))
    frequent = frequent_groups(docs, size["documents"], text_col)
    packed = pack_runs(docs, id_col, text_col, frequent, buckets, window)
    spans = packed.groupBy("bucket").applyInPandas(
        lambda packed: count_bucket(packed, window), "key_a long, key_b long, first long, stop long"
    )
    by_text = spans.groupBy("key_a", "key_b").agg(F.collect_set(F.struct("first", "stop")).alias("_spans"))
    keyed = docs.select("*", *[key.alias(f"_{name}") for key, name in zip(row_keys(id_col, text_col), ("key_a", "key_b"), strict=True)])
    found = keyed.join(by_text, (F.col("_key_a") == F.col("key_a")) & (F.col("_key_b") == F.col("key_b")), "left")
    cut = F.pandas_udf(cut_out, "n_words long, n_removed long, kept string")
    return found.withColumn("passages", cut(F.col(text_col), F.col("_spans.first"), F.col("_spans.stop"))).select(
        *[F.col(f"`{name}`") for name in docs.columns], "passages"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages found elsewhere, and what is left of it."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256")
    )
