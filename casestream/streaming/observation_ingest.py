"""Continuous ingest of arriving observation files into a standardised event table.

Two streaming queries read the same file source:

* records whose date reads as day-first ``d/M/yyyy`` are de-duplicated on ``obsid`` (copies
  of a record are identical, so the first copy seen is the record) and appended to a
  Parquet table;
* records with unreadable dates are appended to a quarantine table with their raw text
  and the reason.

Each query has its own checkpoint, and the file sink commits through its metadata log, so a
restart after a failure neither loses nor repeats records. No watermark is used: a record
entered years after its event date is still kept. The de-duplication state holds one key
per record and lives in RocksDB, on the executors' disks rather than in their memory.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casestream.functions.dates import day_first_date
from casestream.sources.tables import SCHEMAS

INGEST_COLS = ["obsid", "subject_id", "time", "code", "numeric_value", "numunitid", "entered"]
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation files under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["observation"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoints: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the record and quarantine queries; returns both handles.

    With ``available_now`` the queries process everything present and stop; otherwise they
    keep running and pick up new files as they arrive.
    """
    stream = observation_stream(spark, source, max_files_per_trigger)
    t = day_first_date("obsdate")
    base = stream.select(
        "obsid",
        F.col("e_patid").alias("subject_id"),
        t.alias("time"),
        F.concat(F.lit("medcodeid//"), F.col("medcodeid")).alias("code"),
        F.col("value").alias("numeric_value"),
        "numunitid",
        day_first_date("enterdate").alias("entered"),
        "obsdate",
    )
    records = base.filter(F.col("time").isNotNull()).select(*INGEST_COLS).dropDuplicates(["obsid"])
    bad = base.filter(F.col("time").isNull()).select(
        "obsid", "subject_id", "obsdate", "code", "numeric_value", "numunitid",
        F.when(F.col("obsdate").isNull(), F.lit("null_date"))
        .when(F.btrim("obsdate") == "", F.lit("blank_date"))
        .otherwise(F.lit("unreadable_date"))
        .alias("reason"),
    )

    def _start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", posixpath.join(checkpoints, name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    earlier = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)  # a query takes the session's settings when it starts
    try:
        return [_start(records, output, "records"), _start(bad, quarantine, "quarantine")]
    finally:
        spark.conf.set(STATE_PROVIDER, earlier)


def run_ingest_once(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoints: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file currently under ``source`` and return the record table."""
    for q in start_ingest(spark, source, output, quarantine, checkpoints, True, max_files_per_trigger):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return spark.read.parquet(output).select(*INGEST_COLS)
