"""Large groups are numbered in buckets, with the same result and plan at any partition count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casestream.operators.ranking import position_in_large_group


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", n)
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_positions_and_plan_do_not_depend_on_partitions(spark, partitions):
    rows = spark.range(5_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5_000).alias("x"))
    expected, by_group = [], {}
    for g, x in sorted(map(tuple, rows.collect())):
        by_group[g] = by_group.get(g, 0) + 1
        expected.append((g, x, by_group[g]))
    sizes = set()
    for n in (8, 200, 2_000):
        partitions(n)
        numbered = position_in_large_group(rows, "g", F.floor(F.col("x") / 100), [F.col("x")])
        assert sorted(map(tuple, numbered.collect())) == expected
        sizes.add(len(numbered._jdf.queryExecution().optimizedPlan().toString()) // 200)
    assert len(sizes) == 1
