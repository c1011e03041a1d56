"""Positions and running totals inside groups.

Groups that belong to one subject stay small however much data there is, so plain windows serve
them. Groups that grow with the data (all cases, all subjects of a split) are numbered in buckets:
every bucket in its own task, shifted by a small table of how many rows the buckets before it hold.

Order columns are ascending with nulls first; express "nulls last" with ``col.isNull()`` placed
before the column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_in_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, for groups of bounded size.

    Rows that tie on every order column get distinct consecutive positions.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))


def weight_before_in_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], weight_col: str, name: str = "before"
) -> DataFrame:
    """Add ``name``: the total ``weight_col`` of earlier rows of the group, for groups of bounded size."""
    earlier = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(weight_col).over(earlier), F.lit(0)))


def position_in_large_group(
    df: DataFrame, group_col: str, bucket: Column, order: Sequence[Column], name: str = "seq"
) -> DataFrame:
    """As ``position_in_group`` for groups that grow with the data.

    ``bucket`` must follow the order: no row of a later bucket comes before one of an earlier
    bucket. It should take a few thousand values at most.
    """
    placed = df.withColumn("_bucket", bucket)
    sizes = placed.groupBy(group_col, "_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(group_col).alias("_group"), F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"),
    )
    within = Window.partitionBy(group_col, "_bucket").orderBy(*order)
    numbered = placed.withColumn("_place", F.row_number().over(within))
    same = F.col(group_col).eqNullSafe(F.col("_group")) & F.col("_bucket").eqNullSafe(F.col("_of"))
    return (
        numbered.join(shifts, same)
        .withColumn(name, (F.col("_place") + F.col("_shift")).cast("long"))
        .drop("_bucket", "_place", "_group", "_of", "_shift")
    )
