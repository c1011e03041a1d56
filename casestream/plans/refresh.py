"""Bringing published event streams up to date without writing every shard again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestream.plans.study import StudyRun, stream_rows
from casestream.sources import sinks

#: What makes two events equal; their number in the stream does not count.
EVENT = ["time", "code", "numeric_value", "numunitid"]


def _comparable(events: DataFrame) -> DataFrame:
    """Events in the types of the published streams."""
    return events.select(
        "subject_id", F.col("time").cast("timestamp_ntz").alias("time"), "code", F.col("numeric_value").cast("float").alias("numeric_value"), "numunitid")


def _fingerprints(events: DataFrame, name: str) -> DataFrame:
    """One row for each subject: their events as a count and two sums of hashes, whatever the order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *EVENT).cast("decimal(20,0)")) for seed in (0, 1)]
    return events.groupBy("subject_id").agg(F.struct(F.count("*"), *sums).alias(name))


def changed_subjects(old: DataFrame, new: DataFrame) -> DataFrame:
    """Subjects whose events differ: ``subject_id``, ``added`` and ``removed``.

    Only the fingerprints of all subjects are compared; events are compared for those that differ.
    """
    old, new = _comparable(old), _comparable(new)
    both = _fingerprints(old, "old").join(_fingerprints(new, "new"), "subject_id", "full")
    differ = both.where(~F.col("old").eqNullSafe(F.col("new"))).select("subject_id")
    signed = new.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1))).join(differ, "subject_id", "left_semi")
    changes = signed.groupBy("subject_id", *EVENT).agg(F.sum("n").alias("n"))
    return changes.groupBy("subject_id").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"))


def refresh_streams(run: StudyRun, published: str) -> DataFrame:
    """Bring the event streams in the folder ``published`` to the state of ``run``'s tables.

    Returns one row for each subject whose events changed. Only the shards of these subjects are
    written; afterwards the folder holds what ``run.streams`` would. Cohort, splits and shards must be
    those of the published streams.
    """
    changes = changed_subjects(sinks.read_subject_shards(run.spark, published), run.sharded_events)
    sinks.write_events(changes.join(run.shards, "subject_id").select("subject_id", "split", "shard", "added", "removed"), run.ws.path("changes"))
    report = run.spark.read.parquet(run.ws.path("changes"))
    outdated = run.sharded_events.join(report.select("split", "shard").distinct(), ["split", "shard"], "left_semi")
    sinks.replace_shards(stream_rows(outdated), published)
    return report
