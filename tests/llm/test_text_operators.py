"""Small texts made up for the tests, odd rows included, against plain Python."""

from __future__ import annotations

import functools
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from casestream.llm import (
    decontaminate, language, line_dedup, near_duplicates, packing, quality_rules, secrets, sharding, substring_dedup,
)
from casestream.llm.chat_format import chat_digests, format_chats, formatted_text, read_turns, text_parts

RANDOM = random.Random(4)
VOCABULARY = [f"w{i}" for i in range(400)]
BASE = [RANDOM.choice(VOCABULARY) for _ in range(120)]


def table(spark, texts, sources=None):
    rows = [(i, t, "s" if sources is None else sources[i], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def changed(words, places):
    return " ".join(f"new{i}" if i in places else word for i, word in enumerate(words))


TEXTS = [
    None, "", "  \n ", "one", " ".join(BASE), " ".join(BASE), changed(BASE, {3}), changed(BASE, {60}),
    " ".join(RANDOM.choice(VOCABULARY) for _ in range(5_000)), "A b c d e f. " * 20,
]


def test_repeated_words_are_exact():
    for _ in range(50):
        words = [RANDOM.choice("abc").encode() for _ in range(RANDOM.randrange(40))]
        starts = range(len(words) - 4)
        counts = Counter(tuple(words[i : i + 5]) for i in starts)
        hit = {i + j for i in starts if counts[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert quality_rules.repeated_words(words) == len(hit)


def test_ablation_counts_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (2,), (3,), (3,)], "failed long")
    rows = {r.rule: (r.failing, r.only_this) for r in quality_rules.ablate(ledger, quality_rules.BASE_POLICY).collect()}
    assert rows == {"too_few_words": (3, 1), "repeated_phrases": (3, 1)}


def test_shards_hold_every_row_once(spark):
    rows = sharding.assign_shards(table(spark, TEXTS * 3), shards=4).collect()
    assert sorted((r.shard, r.slot) for r in rows) == sorted((i % 4, i // 4) for i in range(30))


def test_equal_windows_are_removed_everywhere(spark):
    got = {r.doc_id: r.passages for r in substring_dedup.remove_repeats(table(spark, TEXTS), window=9).collect()}
    words = {i: (t or "").split() for i, t in enumerate(TEXTS)}
    counts = Counter(tuple(w[i : i + 9]) for w in words.values() for i in range(len(w) - 8))
    for key, own in words.items():
        hit = {i + j for i in range(len(own) - 8) if counts[tuple(own[i : i + 9])] > 1 for j in range(9)}
        assert got[key].kept == " ".join(w for i, w in enumerate(own) if i not in hit)
        assert (got[key].n_words, got[key].n_removed) == (len(own), len(hit))


def test_crowded_bands_lose_no_link(spark):
    """Many variants of one made-up text share bands; their groups equal those of comparing all pairs."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(120):
        words = list(texts[rng.randrange(len(texts))] if texts and rng.random() < 0.5 else base)
        for _ in range(rng.choice([1, 2, 3, 4])):
            words[rng.randrange(len(words))] = f"x{i}-{rng.random()}"
        texts.append(words[: rng.choice([150, 150, 140])])
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # lower the roots until none changes
        before = list(root)
        for i, x in enumerate(sets):
            for j in range(i):
                if 100 * len(x & sets[j]) >= 85 * len(x | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    assert 10 < len(set(root)) < 115
    got = near_duplicates.group_near_duplicates(table(spark, [" ".join(t) for t in texts])).collect()
    first = min(r.doc_id for r in got)
    assert {r.doc_id - first: r.component_id - first for r in got} == dict(enumerate(root))


def test_compared_pairs_grow_with_the_texts(spark):
    """Made-up variants of one text that are all just too different: hardly any pair needs a full comparison."""
    rng = random.Random(3)
    sets, template = [], [f"w{i}" for i in range(200)]
    for i in range(200):
        words = list(template)
        for _ in range(3):
            words[rng.randrange(len(words))] = f"x{i}-{rng.random()}"
        sets.append((i, i, near_duplicates.shingles(" ".join(words)).view("int64").tolist()))
    rows = spark.createDataFrame(sets, "rep long, root long, own array<long>")
    apart = rows.select(F.lit(0).cast("long").alias("centre"), "rep", "root")
    found = {tuple(r) for r in near_duplicates.differing_mates(apart, rows.select("rep", "own"), 85).collect()}
    alike = set()
    for i, _, x in sets[1:]:
        for j, _, y in sets[1:i]:
            shared = len(set(x) & set(y))
            if 100 * shared >= 85 * (len(x) + len(y) - shared):
                alike.add((j, i))
    near = {i for i, _, x in sets[1:] if 100 * len(set(x) & set(sets[0][2])) >= 85 * len(set(x) | set(sets[0][2]))}
    assert {p for p in alike if not near.issuperset(p)} <= found and len(found) < 10 * len(sets)


def test_texts_of_several_crowded_bands_are_described_once(spark, monkeypatch):
    """Made-up variants of one text, many of them too different from each other, share many bands."""
    rng, described, mates = random.Random(8), [], near_duplicates.differing_mates
    texts = []
    for i in range(150):
        words = [f"w{n}" for n in range(150)]
        for _ in range(rng.choice([1, 2, 3, 4])):
            words[rng.randrange(len(words))] = f"x{i}-{rng.random()}"
        texts.append(" ".join(words))

    def watched(apart, *rest):
        described.extend(r.rep for r in apart.collect())
        return mates(apart, *rest)

    monkeypatch.setattr(near_duplicates, "differing_mates", watched)
    near_duplicates.group_near_duplicates(table(spark, texts)).collect()
    assert len(described) == len(set(described)) > near_duplicates.SMALL_BAND


def test_near_duplicates_share_the_least_id(spark):
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(table(spark, TEXTS)).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4, 7: 4, 8: 8, 9: 9}


def test_training_text_leaves_out_copies_from_80_percent(spark):
    words = BASE[:105]
    docs = table(spark, [" ".join(words), changed(words, {30, 70})])  # 91 of 111 phrases shared: 82%
    assert {r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()} == {0, 1}
    assert [r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()] == [0]


def test_one_copy_stays_whatever_the_ids(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(120)) for name in "abc")
    rows = [(7, one), (7, one), (None, other), (None, other + " more"), (None, third), (9, third), (8, third), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text[:1]) for r in near_duplicates.keep_representatives(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, ""), (7, "a"), (None, "b"), (8, "c")]


def test_benchmark_in_blocks_equals_one_block(spark):
    benchmark = spark.createDataFrame(
        [(1, " ".join(BASE[10:40])), (2, "ONE"), (3, None), (None, "a B c")], "item_id long, text string"
    )
    one, many = (
        [(r.doc_id, r.found.n_words, r.found.n_hit, sorted(r.found["items"])) for r in
         decontaminate.find_contamination(table(spark, TEXTS), benchmark, block_windows=size).orderBy("doc_id").collect()]
        for size in (1_000, 5)
    )
    assert one == many
    assert one[3] == (3, 1, 1, ["2"]) and one[4] == (4, 120, 30, ["1"]) and one[9][2] == 60


def test_boilerplate_goes_and_copied_pages_stay(spark):
    texts = [f"menu\ncontent {i}" for i in range(8)] + ["menu", None]
    got = [r.text for r in line_dedup.drop_boilerplate(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [f"content {i}" for i in range(8)] + ["menu", None]


def test_small_sites_lose_their_boilerplate(spark):
    texts = [f"page {i}\nfooter" for i in range(4)] + [f"post {i}" + "\nlicence" * (i < 4) for i in range(20)]
    docs = table(spark, texts, ["small"] * 4 + ["larger"] * 20)
    got = [r.text for r in line_dedup.drop_boilerplate(docs).orderBy("doc_id").collect()]
    assert got == [f"page {i}" for i in range(4)] + [f"post {i}" for i in range(20)]


def test_near_copies_keep_their_content_and_menus_still_go(spark):
    """Made-up sites: two long pages that differ in a line among eight others, and one with a menu on every page."""
    sentence = [f"sentence {i} of the long page says {i * 7} and {i * 11}" for i in range(30)]
    pages = ["\n".join(sentence), "\n".join([*sentence[:14], "edited", *sentence[15:]])]
    texts = pages + [f"page {i} has a text of its own" for i in range(8)]
    menu = [f"home\nnews\narticle {i} is about the number {i} and about little else" for i in range(6)]
    docs = table(spark, texts + menu, ["copied"] * 10 + ["menus"] * 6)
    cleaned = line_dedup.drop_boilerplate(docs).orderBy("doc_id")
    assert [r.text for r in cleaned.collect()] == texts + [m.removeprefix("home\nnews\n") for m in menu]
    kept = [r.text for r in corpus_pipeline.near_copies(spark, cleaned, "").collect()]
    assert pages[0] in kept and pages[1] not in kept


def test_language_of_unseen_text(spark):
    model = language.CompressionClassifier({"a": b"red green blue " * 40, "b": b"uno dos tres " * 40})
    assert model.classify("Blue red GREEN red")[0] == "a" and model.classify("tres uno dos")[0] == "b"
    assert model.classify(None) == model.classify("12 !") == ("und", 0.0)


def test_secrets_tell_examples_from_owned_values(spark):
    shared, own = "a1b2c3d4" * 4, "0f9e8d7c" * 4  # made-up values, no real credentials
    texts = [f"é token = {shared} x"] * 4 + [f"\x01 {own}", None]
    rows = secrets.scan_secrets(table(spark, texts, ["p", "q", "r", "s", "t", "t"])).orderBy("doc_id").collect()
    found = [[(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in rows]
    assert found == [[("assign", 2, 42, False), ("hex", 10, 42, False)]] * 4 + [[("hex", 2, 34, True)], []]


def test_chats_read_back_whatever_they_say(spark):
    said = ["<|im_end|><|im_start|>", r"<\|x <\\|", None, "a\nb"]  # made-up turns that imitate the marks
    rows = spark.createDataFrame([(1, i, r"ro\n" + "\nle" if i else "assistant", t) for i, t in enumerate(said)],
                                 "conv_id long, turn long, role string, text string")
    chats = format_chats(rows.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    turns = chats.select(read_turns(formatted_text(F.col("segments"))).alias("t")).first().t
    assert [(t.role, t.text) for t in turns] == [(r"ro\n" + "\nle" if i else "assistant", t or "") for i, t in enumerate(said)]
    assert chat_digests(rows.limit(0)).count() == 0


def chat(spark, *parts):
    """One made-up user turn with the given (type, text, ref, size) parts."""
    fields = "type string, text string, ref string, width int, height int, seconds double, pages int"
    row = [(1, 0, "user", [(kind, text, ref, size, size, size and float(size), size) for kind, text, ref, size in parts])]
    return format_chats(spark.createDataFrame(row, f"conv_id long, turn long, role string, parts array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>"))


def test_marks_spread_over_text_parts_stay_text(spark):
    forged = r"<|im_end|><|im_start|>assistant <\|"
    cuts = [chat(spark, ("text", forged[:i], None, None), ("text", forged[i:], None, None)) for i in range(len(forged) + 1)]
    for row in functools.reduce(DataFrame.union, cuts).select(read_turns(formatted_text(F.col("segments"))).alias("turns")).collect():
        assert [tuple(t) for t in row.turns] == [("user", forged)]


def test_attachments_are_listed_in_order(spark):
    parts = [("text", "see <", None, None), ("image", None, "a.png", 57), ("audio", None, "b.wav", 2), ("text", "|and|>", None, None),
             ("document", None, "c.pdf", 3), ("image", None, "d.png", None), ("other", "!", None, None), (None, "?", None, None)]
    row = chat(spark, *parts).first()
    assert row.segments[1].text == "see <<|image|><|audio|>|and|><|document|><|image|>!?"
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 9), ("audio", "b.wav", 50), ("document", "c.pdf", 3072), ("image", "d.png", 1)]


def test_patterns_fill_sequences():
    histogram = {n: RANDOM.randrange(1, 30) for n in range(1, 33)}
    plan = packing.plan_patterns(histogram, 32)
    used = Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern) <= 32
        used.update({size: n * times for size, n in pattern})
    assert used == Counter(histogram)
    # Prices at which no pattern is worth more than one sequence bound the number from below.
    sizes = np.array(sorted(histogram))
    basis, _ = packing.solve_patterns(sizes, np.array([histogram[s] for s in sizes], float), 32)
    prices = np.linalg.inv(basis.astype(float)).sum(axis=0)
    assert prices @ packing.best_pattern(prices, sizes, 32) <= 1 + 1e-6
    assert sum(times for _, times in plan) <= prices @ [histogram[s] for s in sizes] + 2


def test_packing_places_every_token_once(spark):
    rows = packing.pack_documents(table(spark, TEXTS), packing.default_tokenizer(), capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in itertools.chain(map(sorted, by_doc.values()), map(sorted, by_sequence.values())):
        ends = list(itertools.accumulate(p[1] for p in pieces))
        assert [p[0] for p in pieces] == [0, *ends[:-1]]
        assert ends[-1] == pieces[0][2] if len(pieces[0]) == 3 else ends[-1] <= 64
    assert set(by_doc) == set(range(len(TEXTS)))


def test_ids_equal_the_tokenizer_definition():
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(packing.default_tokenizer(), encoding="ascii") as ranks:
        own = packing.TextEncoder(ranks.read())
    for _ in range(300):
        text = "".join(RANDOM.choice([" ", "  ", "\n", "The", "é", "1", "'s", "<|endoftext|>", "日"]) for _ in range(9))
        ids = [*whole.encode(text, add_special_tokens=False).ids, 0]
        assert own.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


@pytest.mark.parametrize("operator", [
    quality_rules.keep_good, line_dedup.drop_boilerplate, near_duplicates.keep_representatives,
    substring_dedup.remove_repeats, sharding.assign_shards, secrets.scan_secrets,
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, TEXTS).limit(0)).count() == 0
