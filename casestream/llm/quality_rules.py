"""Quality rules as a ledger: each rule is evaluated once and leaves one bit per document.

Policies are sets of bits with a version. Applying one, or asking what a policy would keep without
one of its rules, only combines bits; the texts are not read again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.tables import read_table

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\v\f\r"
#: Length of the word windows that repetition is measured on.
WINDOW = 5

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long"
)

#: Each rule is true for a text that fails it. A rule's place is its bit; add new rules at the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_phrases"))
#: Repeated lines alone reject no document: most such texts are sound once the lines themselves are removed.
DEFAULT_POLICY = Policy("default-2", tuple(rule for rule in RULES if rule != "repeated_lines"))


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found at least twice."""
    if len(words) <= size:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    n = len(words) - size + 1
    window, kinds = ids[:n], len(seen)
    for i in range(1, size):  # number the windows exactly, one more word at a time
        if kinds * len(seen) >= 1 << 62:
            found, window = np.unique(window, return_inverse=True)
            kinds = len(found)
        window = window * len(seen) + ids[i : i + n]
        kinds *= len(seen)
    _, inverse, counts = np.unique(window, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def capitals(text: str) -> int:
    """Characters that lower-casing changes."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals lower-case to two characters
        return sum(map(str.isupper, text))
    both = [np.frombuffer(x.encode("utf-32-le", "surrogatepass"), np.uint32) for x in (text, lower)]
    return int(np.count_nonzero(both[0] != both[1]))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES; a null text measures as empty."""
    if not text:
        return (0,) * 7
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        capitals(text),
    )


def measure_texts(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return pd.DataFrame([measure_text(text) for text in texts], columns=names, dtype="int64")


def with_ledger(docs: DataFrame, text_col: str = "text", into: str = "ledger") -> DataFrame:
    """Add a struct column with every measurement and ``failed``, the bits of the failed rules.

    A null, empty or blank text has no words: all its measurements are 0 and only rules that ask
    for a minimum fail. All other columns pass unchanged.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]
    rows = docs.withColumn(into, F.pandas_udf(measure_texts, MEASURES)(F.col(text_col)))

    def bit(place: int, rule: str) -> Column:
        for name in names:
            rule = rule.replace(name, f"`{into}`.{name}")
        return F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)).cast("long")

    bits = [bit(place, rule) for place, rule in enumerate(RULES.values())]
    failed = bits[0]
    for other in bits[1:]:
        failed = failed.bitwiseOR(other)
    return rows.withColumn(into, F.col(into).withField("failed", failed))


def passes(failed: Column, policy: Policy) -> Column:
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablate(ledger: DataFrame, policy: Policy, failed_col: str = "failed") -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and those it alone rejects.

    Documents are first counted by their combination of failed bits, of which there are at most
    two to the power of the number of rules, whatever the size of the ledger.
    """
    masked = F.col(failed_col).bitwiseAND(F.lit(policy.mask))
    combos = ledger.groupBy(masked.alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("long").alias("bit"))
        for name in policy.rules
    ]))
    fails = F.col("bits").bitwiseAND(F.col("one.bit")) != 0
    return (
        combos.select("bits", "docs", rules.alias("one"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("one.rule").alias("rule"))
        .agg(
            F.sum(F.when(fails, F.col("docs")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("one.bit"), F.col("docs")).otherwise(0)).alias("only_this"),
        )
    )


def keep_good(docs: DataFrame, policy: Policy = DEFAULT_POLICY, text_col: str = "text") -> DataFrame:
    """The documents that pass the policy, with their own columns."""
    return with_ledger(docs, text_col, "_ledger").where(passes(F.col("_ledger.failed"), policy)).drop("_ledger")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the default policy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = with_ledger(docs).select("doc_id", "ledger.*")
    failed = F.col("failed")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(failed, BASE_POLICY)).alias("base_failed"),
        (passes(failed, BASE_POLICY) & passes(failed, DEFAULT_POLICY)).alias("kept"),
        failed.alias("failed_rules"), F.lit(DEFAULT_POLICY.version).alias("policy"),
    )
