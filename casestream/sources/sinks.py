"""Writers for study outputs.

Large outputs are written by many tasks and never funnelled through one; only the small
report tables (profiles, templates) are coalesced into a single CSV file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table_csv(df: DataFrame, path: str) -> None:
    """A small report as one headered CSV file in ``path`` (replaced on each run)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_events(df: DataFrame, path: str) -> None:
    """Snappy Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_bounded(df: DataFrame, path: str, max_rows: int) -> None:
    """Parquet files of at most ``max_rows`` rows each."""
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(path)


def write_subject_shards(df: DataFrame, root: str) -> None:
    """Write ``split=<split>/shard=<shard>/`` Parquet.

    Rows are written as they are dealt out and sorted; ``order_in_shards`` gives every shard one
    file. The new shards are written beside ``root`` and take its place when they are complete, so a
    run that stops early leaves the earlier shards as they were, and no shard of an earlier run stays
    among them.
    """
    written = f"{root}.next-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy("split", "shard").parquet(written)
    put_in_place(df.sparkSession, written, root)


def replace_shards(df: DataFrame, root: str, keys: tuple[str, ...] = ("split", "shard")) -> None:
    """Write the shards that ``df`` holds into ``root`` in place of the old ones; all others stay untouched.

    The old files go when all new ones are written, so ``df`` may read from ``root``.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(root)


def put_in_place(spark: SparkSession, written: str, root: str) -> None:
    """Rename the finished folder ``written`` to ``root``.

    A folder that stands there already is kept beside it as ``<root>.before-<id>``, for its owner
    to delete.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(root)) and not files.rename(path(root), path(f"{root}.before-{uuid.uuid4().hex[:12]}")):
        raise OSError(f"could not set the earlier folder aside: {root}")
    if not files.rename(path(written), path(root)):
        raise OSError(f"could not move {written} to {root}")


def read_subject_shards(spark: SparkSession, root: str, shard: int | None = None) -> DataFrame:
    """Read shards back with ``split`` as text and ``shard`` as int.

    With ``shard``, only the folders of that number are listed, in every split.
    """
    df = spark.read.option("basePath", root).parquet(root if shard is None else f"{root}/split=*/shard={shard}")
    return df.withColumn("split", F.col("split").cast("string")).withColumn("shard", F.col("shard").cast("int"))
