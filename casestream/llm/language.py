"""Language identification by compression: a text belongs where it compresses best.

Each language has a dictionary of raw training text. A text is encoded once per language with that
dictionary at hand; the smallest result wins, and a narrow win is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.tables import read_table

UNDETERMINED = "und"
#: Dictionary size for each language, in bytes.
DICTIONARY_BYTES = 112_640
#: About how many labelled texts of each language are sampled for its dictionary, and how much of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 2_000
#: Texts are encoded in pieces of this many bytes, so that the dictionary counts throughout a long text.
PIECE_BYTES = 8_192
LEVEL = 3


def learn_dictionaries(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id"
) -> dict[str, bytes]:
    """One dictionary for each language, from a bounded sample of the labelled texts.

    Texts are drawn by a hash of their id, SAMPLE_TEXTS of each language on average; the driver
    receives SAMPLE_CHARS of each. Rows without text or language teach nothing.
    """
    usable = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.lit(3), id_col).alias("draw")
    ).where("lang is not null and text is not null")
    sizes = {row.lang: row["n"] for row in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))])
    drawn = usable.where(F.pmod("draw", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    start = F.pmod(F.shiftright("draw", 30), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)) + 1
    pieces: dict[str, dict[bytes, None]] = {lang: {} for lang in sorted(sizes)}
    for row in drawn.select("lang", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("piece")).orderBy(
        "draw", "piece"
    ).collect():
        pieces[row.lang][letters_of(row.piece)] = None
    return {lang: b"\n".join(own)[-DICTIONARY_BYTES:] for lang, own in pieces.items() if any(own)}


def letters_of(text: str) -> bytes:
    """The text in small letters, with everything between words reduced to one space."""
    return re.sub(r"[\W\d_]+", " ", text.lower()).encode("utf-8", "surrogatepass")


class CompressionClassifier:
    """Chooses the language whose dictionary encodes a text in the fewest bytes."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.encoders = {}
        for lang, content in dictionaries.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.encoders[lang] = zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and how much smaller its encoding is than the runner-up's, from 0 to 1."""
        if not text or not self.encoders or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = letters_of(text)
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(e.compress(p)) for p in pieces), lang) for lang, e in self.encoders.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01, text_col: str = "text"
) -> DataFrame:
    """Add a struct column ``language`` with ``pred``, ``margin`` and ``accepted``.

    Null texts and texts without a letter get ``und``, margin 0. Ties go to the language that sorts
    first and are not accepted. Only the text is looked at; other columns pass unchanged.
    """

    @F.pandas_udf("pred string, margin double")
    def classified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = CompressionClassifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([model.classify(text) for text in texts], columns=["pred", "margin"])

    guess = docs.withColumn("language", classified(F.col(text_col)))
    return guess.withColumn("language", F.col("language").withField("accepted", F.col("language.margin") >= min_margin))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by their id, that no dictionary learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), learn_dictionaries(docs.where(~is_held_out())))
    return found.select(
        "doc_id", is_held_out().alias("held_out"), F.col("language.pred").alias("lang_pred"),
        F.col("language.margin").alias("score"), F.col("language.accepted").alias("accepted"),
    )
