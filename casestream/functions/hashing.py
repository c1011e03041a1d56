"""Reproducible pseudo-random keys.

Sampling and splitting rank rows by the lowercase hex MD5 of ``'<seed>:<id>[:<id>]'``: the
result depends only on the ids, never on partitioning or row order, and any engine with
MD5 computes the same ranks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, *ids: Column | str) -> Column:
    parts = [F.lit(str(seed))] + [(F.col(i) if isinstance(i, str) else i).cast("string") for i in ids]
    return F.md5(F.concat_ws(":", *parts))
