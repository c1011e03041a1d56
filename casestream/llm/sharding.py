"""A reproducible global shuffle into shards whose every position can be computed.

A keyed Feistel network permutes the row numbers 0..n-1. Its two halves range over a and b with
a * b just above n; an image at or past n is fed in again until it falls below n (cycle walking),
so the result is a permutation of exactly the rows. Shard and slot follow from the image alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.tables import number_rows, read_table

#: Steps after which a walk has surely ended: up to 4,096 rows fewer images lie outside than this;
#: beyond, a walk this long has a chance below 1e-100.
WALK_STEPS = 64


def _permuted(x: Column, a: Column, b: Column, seed: int) -> Column:
    """One pass of four Feistel rounds over the pairs (x div b, x mod b)."""

    def mixed(half: Column, turn: int, size: Column) -> Column:
        return F.pmod(F.xxhash64(half, F.lit(seed), F.lit(turn)), size)

    left, right = F.floor(x / b).cast("long"), F.pmod(x, b)
    left = F.pmod(left + mixed(right, 0, a), a)
    right = F.pmod(right + mixed(left, 1, b), b)
    left = F.pmod(left + mixed(right, 2, a), a)
    right = F.pmod(right + mixed(left, 3, b), b)
    return left * b + right


def shuffle_positions(rows: DataFrame, number: str, total: str, into: str, seed: int) -> DataFrame:
    """Map row numbers 0..total-1 one to one onto shuffled positions 0..total-1."""
    n = F.col(total)
    a = F.ceil(F.sqrt(n.cast("double"))).cast("long")
    sized = rows.withColumn("_a", a).withColumn("_b", F.ceil(n / F.col("_a")).cast("long"))
    first = sized.withColumn("_p", _permuted(F.col(number), F.col("_a"), F.col("_b"), seed))
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK_STEPS)),
        F.col("_p"),
        lambda p, _: F.when(p < n, p).otherwise(_permuted(p, F.col("_a"), F.col("_b"), seed)),
    )
    return first.withColumn(into, F.when(F.col("_p") < n, F.col("_p")).otherwise(walked)).drop("_a", "_b", "_p")


def assign_shards(
    docs: DataFrame, shards: int = 8, seed: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give each document a shard and a slot; shard sizes differ by one row at most.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``position``, ``shard`` and
    ``slot``. The order before the shuffle is that of id, size and checksum, so the result does not
    depend on how files are laid out. Null texts count as empty; null and repeated ids are ordinary
    rows; an empty table gives an empty result. Only ids, sizes and checksums are moved.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    light = docs.select(
        F.col(id_col),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered = number_rows(light, [id_col, "size", "text_crc32"], "_number", "_total")
    return (
        shuffle_positions(numbered, "_number", "_total", "position", seed)
        .withColumn("shard", F.pmod("position", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("position") / shards).cast("long"))
        .drop("_number", "_total")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, in a reproducible random order."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
