"""Filter audit, fingerprint groups and manifest, on odd rows, against SQL or plain Python."""

from __future__ import annotations

import hashlib
import os
import re

import duckdb
import numpy as np
import pytest
import xxhash

from casestream.llm import filter_audit, manifest, simhash

ROWS = "doc_id long, text string, source string, lang string, n_chars long, digest string, n long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(data_dir, name="documents"):
    return duckdb.sql(f"SELECT * FROM '{os.path.join(data_dir, name)}.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_filter_audit_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(data_dir, name)}.parquet'")
    expected = [tuple(int(v) if i > 1 else v for i, v in enumerate(r)) for r in con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall()]
    got = filter_audit.document_filter_audit(spark, data_dir)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_repeats_in_the_audit(spark):
    """Made-up rows: text x has ids 1, 1, 2 and none; an empty and a null text are equal; names clash."""
    rows = [(1, "x"), (1, "x"), (2, "x"), (None, "x"), (3, ""), (4, None), (5, "y")]
    docs = spark.createDataFrame([(i, t, None, None, None, "d", 0) for i, t in rows], ROWS)
    labels = spark.createDataFrame([(2, 1, 0), (2, 0, None), (4, None, 1)], "doc_id long, quality int, toxic int")
    got = {(r.filter_order, r.step): r for r in filter_audit.audit_filters(docs, labels).collect()}
    assert len(got) == 600
    first, last = got["EABCD", 1], got["ABCDE", 5]
    assert (first.part, first.kept, first.removed, first.good_lost, first.toxic_lost) == ("", 5, 2, 1, 1)
    assert (last.kept, last.removed, last.redundant, last.shapley) == (0, 0, 2, 120)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def plain_fingerprint(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd):
    rows = [(r[0], r[1]) for r in rows_of(odd)] + [(-5, None), (-4, "one"), (-3, "ONE"), (None, "one")]
    prints = np.array([plain_fingerprint(text) for _, text in rows], np.uint64)
    root = np.arange(len(rows))
    near = [np.flatnonzero(np.bitwise_count(prints ^ own) <= 2) for own in prints]
    while (lower := np.array([root[own].min() for own in near])).tolist() != root.tolist():
        root = lower
    ids = {r: min(key for (key, _), other in zip(rows, root) if other == r and key is not None) for r in set(root)}
    docs = spark.createDataFrame([(k, t, None, None, None, "d", 0) for k, t in rows], ROWS)
    got = simhash.group_by_fingerprint(docs).collect()
    expected = [(key, f"{p:016x}", ids[r]) for (key, _), p, r in zip(rows, prints, root)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert simhash.group_by_fingerprint(docs.limit(0)).count() == 0


def test_alike_fingerprints_are_cut_into_small_subtries(spark, monkeypatch):
    """Numbers that differ only in their last bits, as those of one large group of near copies do."""
    monkeypatch.setattr(simhash, "SUBTRIE", 40)
    values = np.unique(np.random.default_rng(3).integers(0, 1 << 12, 600)) * 8
    links = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values], "value long")).collect()
    groups = simhash.spanning(*(np.searchsorted(values, [r[i] for r in links]) for i in (0, 1)), len(values))
    one, two = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    assert groups.tolist() == simhash.spanning(one, two, len(values)).tolist()


def plain_levels(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def plain_climb(levels, i, digest):
    siblings = []
    for level in levels[:-1]:
        left, right = level[i - i % 3 : i], level[i + 1 : i - i % 3 + 3]
        siblings, digest, i = siblings + left + right, sha("".join([*left, digest, *right])), i // 3
    return siblings, digest


def plain_manifest(rows):
    """``rows``: id, text, source, lang, n_chars and the copy's text."""
    def leaf(row, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], *row[2:5], text)))

    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[2] == s), key=lambda r: (r[0] is not None, r[0], leaf(r, r[1]))) for s in sources]
    trees = [plain_levels([leaf(r, r[1]) for r in group]) for group in members]
    top = plain_levels([tree[-1][0] for tree in trees])
    for n, (group, tree) in enumerate(zip(members, trees)):
        for i, row in enumerate(group):
            low, digest = plain_climb(tree, i, leaf(row, row[5]))
            high, digest = plain_climb(top, n, digest)
            yield row[0], tree[0][i], tree[-1][0], top[-1][0], sha("".join(low + high)), digest, digest == top[-1][0]


@pytest.mark.parametrize("sizes", [[], [1], [3], [28], [1, 1], [2, 27, 82, 9, 1]])
def test_manifest_and_copy(spark, sizes):
    """Made-up sources of several sizes, the first without a name; every third text is altered or lost in the copy."""
    rows = []
    for n, size in enumerate(sizes):
        for i in range(size):
            text = None if i % 5 == 4 else f"é {i // 2}\n"
            rows.append((i // 2, text, f"s{n}" if n else None, "en", None, text if i % 3 else "altered" if i % 2 else None))
    docs = spark.createDataFrame([(*r[:5], r[5], 0) for r in rows], ROWS)
    # leaves are made of id, source, language, length and text, in this order
    got = manifest.check_copy(docs, "digest", columns=("doc_id", "source", "lang", "n_chars", "text"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_manifest(rows), key=str)
