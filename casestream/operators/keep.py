"""Keep one row per key under a total order.

A row-number window sends every row of a key to one task. Taking the minimum of a struct
led by the ordering columns is an ordinary aggregate instead: each task pre-reduces its
rows (map-side partial aggregation) and only one candidate per key and task is shuffled,
so a key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that is smallest under ``order`` (ascending, nulls first).

    ``order`` entries are columns or expressions; for "nulls last" pass ``col.isNull()``
    before the column. ``payload`` lists the columns to return besides the keys (default:
    every other column). The order should be total; on a tie any tied row may win.
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)
    ]
    payload_fields = [F.col(c).alias(c) for c in payload]
    best = F.min(F.struct(*order_fields, *payload_fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def keep_first_in_file(df: DataFrame, keys: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: its first row in file order (needs the ``_file``/``_row`` position)."""
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in ("_file", "_row")]
    return keep_first(df, keys, ["_file", "_row"], payload)
