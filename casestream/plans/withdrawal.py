"""Deleting people who withdrew their consent from what a study has published.

Nothing is computed again: no control is replaced, and everyone else's rows keep their values, splits,
shards and numbers. Removing the same people twice changes nothing more, so a run that stopped can
simply be repeated.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.operators.cohort import read_subject_log
from casestream.plans.workspace import Workspace
from casestream.sources import sinks

SHARD = ("split", "shard")


def remove_from_table(spark: SparkSession, path: str, withdrawn: DataFrame) -> None:
    """Rewrite a Parquet table without the withdrawn people; it stays untouched if it holds none.

    The remaining rows are first written beside it, as ``<path>.remaining-<id>``. That copy is deleted at
    the end; if the run stops while it replaces the table, the copy is complete.
    """
    table = spark.read.parquet(path)
    if table.join(withdrawn, "subject_id", "left_semi").isEmpty():
        return
    copy = f"{path}.remaining-{uuid.uuid4().hex[:12]}"
    sinks.write_events(table.join(withdrawn, "subject_id", "left_anti"), copy)
    sinks.write_events(spark.read.parquet(copy), path)
    place = spark._jvm.org.apache.hadoop.fs.Path(copy)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def remove_from_folders(rows: DataFrame, root: str, keys: tuple[str, ...], withdrawn: DataFrame, found_path: str) -> None:
    """Rewrite those ``<key>=<value>`` folders under ``root`` that hold withdrawn people, and no others.

    ``rows`` is the table under ``root``. A folder that loses all its rows keeps an empty file.
    """
    spark = rows.sparkSession
    sinks.write_events(rows.join(withdrawn, "subject_id", "left_semi").select(*keys).distinct(), found_path)
    found = spark.read.parquet(found_path)
    rest = rows.join(found, list(keys), "left_semi").join(withdrawn, "subject_id", "left_anti")
    emptied = found.join(rest.select(*keys).distinct(), list(keys), "left_anti").collect()
    if set(keys) == set(SHARD):  # a shard is one file, sorted by subject
        rest = rest.repartition(*keys).sortWithinPartitions(*keys, "subject_id", "seq")
    sinks.replace_shards(rest, root, keys)
    nothing = rows.drop(*keys).where(F.lit(False)).schema
    for folder in emptied:
        sinks.write_events(spark.createDataFrame([], nothing), posixpath.join(root, *(f"{k}={folder[k]}" for k in keys)))


def remove_withdrawn(spark: SparkSession, published: Workspace, log_path: str, withdrawn: DataFrame) -> None:
    """Delete the people in ``withdrawn`` (subject_id) from a study's five published tables.

    These are the cohort, the subject table, the subject log, the event streams and the cleaned streams.
    Intermediate tables of the run are not published; their folders are for their owner to delete.
    """
    gone = withdrawn.select("subject_id").distinct()
    for table in (published.cohort, published.subjects):
        remove_from_table(spark, table, gone)
    note = f"withdrawn-{uuid.uuid4().hex[:12]}"
    remove_from_folders(read_subject_log(spark, log_path), log_path, ("study",), gone, published.path(f"{note}-log"))
    for name, root in (("events", published.streams), ("cleaned", published.cleaned_streams)):
        remove_from_folders(sinks.read_subject_shards(spark, root), root, SHARD, gone, published.path(f"{note}-{name}"))
