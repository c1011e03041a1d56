"""Reading the text tables, writing stage tables, and numbering rows across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestream.plans.workspace import Workspace

#: monotonically_increasing_id() keeps the partition above this bit and the position below it.
POSITION_BITS = 33


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation. The file sizes
    also tell Spark how large the table is, so it broadcasts only what is really small.
    """
    spark = df.sparkSession
    path = Workspace.fresh(spark, "text").path(name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: list[str], into: str, total: str) -> DataFrame:
    """Add each row's position in the order of ``order`` (from 0, without gaps) and the row count.

    Rows are range-partitioned and sorted, so no task holds more than its range. Rows that tie in
    every ordering column are spread over ranges by their place in the input; they take
    consecutive positions, in no promised order. One small row per partition carries the offsets.
    """
    # written first, because finding the ranges reads the rows once more
    spread = staged(df.withColumn("_tie", F.monotonically_increasing_id()), "unnumbered")
    ranged = spread.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    placed = staged(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", POSITION_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(everywhere).alias(total),
    )
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")  # one row for each partition of the table
        .withColumn(into, F.col("_start") + F.col("_place").bitwiseAND((1 << POSITION_BITS) - 1))
        .drop("_part", "_place", "_start")
    )


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Two hashes that name a document by id and text, for joins where ids may be null or repeat."""
    both = [F.col(id_col), F.col(text_col)]
    return [F.xxhash64(*both).alias("key_a"), F.xxhash64(F.lit(1), *both).alias("key_b")]
