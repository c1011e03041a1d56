"""Streaming ingest restarts without loss or repeats; .dta files round-trip to Parquet."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from casestream.sources.stata import STATA_SCHEMAS, read_stata
from casestream.streaming.observation_ingest import run_ingest_once


def _split_copy(src: str, dst: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_stream_restart_neither_loses_nor_repeats(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, arrived = os.path.join(work, "source"), os.path.join(work, "arrived")
    os.makedirs(source)
    os.makedirs(arrived)
    parts = _split_copy(os.path.join(odd, "observation.parquet"), arrived, 4)
    out, bad, ck = (os.path.join(work, x) for x in ("out", "bad", "ck"))
    # First two files arrive; the first run processes them and stops.
    for p in parts[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    run_ingest_once(spark, source, out, bad, ck, max_files_per_trigger=1)
    # The rest arrive, plus a second copy of an already ingested file.
    for p in parts[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    os.link(parts[0], os.path.join(source, "again-" + os.path.basename(parts[0])))
    result = run_ingest_once(spark, source, out, bad, ck, max_files_per_trigger=1)

    raw = pd.read_parquet(os.path.join(odd, "observation.parquet"))
    parsed = pd.to_datetime(raw["obsdate"], format="%d/%m/%Y", errors="coerce")
    expected_ids = set(raw.loc[parsed.notna(), "obsid"])
    rows = result.select("obsid").collect()
    assert len(rows) == len({r.obsid for r in rows}) == len(expected_ids)
    assert {r.obsid for r in rows} == expected_ids
    quarantined = spark.read.parquet(bad).select("obsid").distinct().count()
    assert quarantined == raw.loc[parsed.isna(), "obsid"].nunique()


def test_stata_round_trip(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(work, "registry")
    os.makedirs(folder)
    # Invented registry rows for the test.
    frame = pd.DataFrame(
        {"epatid": [1, 2, 3], "site": ["pancreas", "lung", ""],
         "cancerdate": pd.to_datetime(["2014-02-20", "2010-01-01", None])}
    )
    frame.iloc[:2].to_stata(os.path.join(folder, "a.dta"), write_index=False)
    frame.iloc[2:].to_stata(os.path.join(folder, "b.dta"), write_index=False)
    got = read_stata(spark, folder, STATA_SCHEMAS["registry"]).orderBy("epatid").collect()
    assert [(r.epatid, r.site) for r in got] == [(1, "pancreas"), (2, "lung"), (3, "")]
    assert str(got[0].cancerdate.date()) == "2014-02-20" and got[2].cancerdate is None


def test_results_do_not_depend_on_file_layout(spark, odd):
    """The same rows split over several files give the same cohort and streams."""
    from casestream.plans.study import StudyRun

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(odd):
        src = os.path.join(odd, name)
        if name.startswith("observation"):
            os.makedirs(os.path.join(work, name))
            _split_copy(src, os.path.join(work, name), 3)
        else:
            shutil.copyfile(src, os.path.join(work, name))
    a = StudyRun(spark, odd)
    b = StudyRun(spark, work)
    cols = ["subject_id", "seq", "code", "numeric_value", "split", "shard"]
    left = sorted(tuple(r) for r in a.streams.select(*cols).collect())
    right = sorted(tuple(r) for r in b.streams.select(*cols).collect())
    assert left == right
    assert a.streams.groupBy("subject_id").agg(F.countDistinct("split", "shard").alias("n")).filter("n > 1").count() == 0
