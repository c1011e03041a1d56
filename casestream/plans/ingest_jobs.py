"""Ingest jobs (streaming observations, statistics-package files) and the full study build."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.plans.study import StudyRun
from casestream.plans.workspace import Workspace
from casestream.sources.delimited import read_with_damage
from casestream.sources.stata import STATA_SCHEMAS, ingest_stata
from casestream.sources.tables import SCHEMAS
from casestream.streaming.observation_ingest import run_ingest_once


def stream_observation_ingest(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Ingest the observation files as a stream; one row per distinct record with a readable date."""
    ws = workspace or Workspace.fresh(spark, "stream")
    # The file source lists a folder or a glob; a one-alternative glob accepts the table
    # whether it is one Parquet file or a folder of files, and matches nothing else.
    source = posixpath.join(data_dir, "{observation.parquet}")
    return run_ingest_once(
        spark,
        source,
        ws.path("observations"),
        ws.quarantine,
        ws.path("checkpoints"),
    )


def ingest_stata_sources(spark: SparkSession, stata_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Convert ``<stata_dir>/<table>/*.dta`` for registry, demographics and ethnicity codes to
    Parquet; returns the row count written per table."""
    ws = workspace or Workspace.fresh(spark, "stata")
    out = None
    for name in STATA_SCHEMAS:
        df = ingest_stata(spark, posixpath.join(stata_dir, name), name, ws.path(name))
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def ingest_damaged_files(
    spark: SparkSession, text_dir: str, table: str, workspace: Workspace | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a table's text files into Parquet; damaged lines go to a quarantine table.

    Returns both tables as written. They have the same columns: ``reason``, ``file`` and ``line`` are
    null for sound records, the table's own columns but the id for damaged lines.
    """
    ws = workspace or Workspace.fresh(spark, "ingest")
    lines = read_with_damage(spark, text_dir, SCHEMAS[table])
    lines.write.parquet(ws.path("parsed_lines"))  # both tables choose from it, so every line is parsed once
    rows = spark.read.schema(lines.schema).parquet(ws.path("parsed_lines"))
    paths = ws.path(table), ws.quarantine
    for path, part in zip(paths, (rows.where("reason is null"), rows.where("reason is not null"))):
        part.write.parquet(path)
    return tuple(spark.read.schema(rows.schema).parquet(path) for path in paths)


def full_study_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to a finished study: cohort and log, subject table, streams, profile,
    rules template and cleaned streams. Returns one row per written table with its size."""
    run = StudyRun(spark, data_dir)
    outputs = [
        ("cohort", run.cohort),
        ("subject_info", run.subjects),
        ("windowed_events", run.windowed_events),
        ("sorted_events", run.sorted_events),
        ("event_streams", run.streams),
        ("measurement_profile", run.profile),
        ("rules_template", run.template),
        ("cleaned_event_streams", run.cleaned),
    ]
    log = spark.read.parquet(run.log_path)
    outputs.append(("subject_log", log))
    out = None
    for name, df in outputs:
        row = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("output"), "rows", F.lit(run.ws.path(name)).alias("path")
        )
        out = row if out is None else out.unionByName(row)
    return out
