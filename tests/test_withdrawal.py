"""Withdrawn people leave every published table; all other rows and shards stay as they were."""

from __future__ import annotations

import os

import pytest

from casestream.params import StudyParams
from casestream.plans.study import StudyRun
from casestream.plans.withdrawal import remove_withdrawn


def rows(spark, path):
    return sorted(map(repr, spark.read.parquet(path).collect()))


def shard_files(root):
    root = root.removeprefix("file:")
    return {
        os.path.relpath(folder, root): sorted((n, os.stat(os.path.join(folder, n)).st_mtime_ns) for n in names)
        for folder, _, names in os.walk(root) if "shard=" in folder
    }


@pytest.mark.parametrize("shard_size", [1, 3])
def test_withdrawn_people_leave_every_table(spark, odd, shard_size):
    run = StudyRun(spark, odd, params=StudyParams(shard_size=shard_size))
    run.cleaned
    tables = [run.ws.cohort, run.ws.subjects, run.log_path, run.ws.streams, run.ws.cleaned_streams]
    people = sorted(r.subject_id for r in run.shards.where("split = 'train'").collect())[:2]
    before = {path: spark.read.parquet(path).collect() for path in tables}
    files = shard_files(run.ws.streams)
    gone = spark.createDataFrame([(p,) for p in people + people[:1] + [-5]], "subject_id long")

    remove_withdrawn(spark, run.ws, run.log_path, gone)
    for path in tables:
        kept = sorted(repr(r) for r in before[path] if r.subject_id not in people)
        assert len(kept) < len(before[path]) and rows(spark, path) == kept
    after = shard_files(run.ws.streams)
    touched = {f"split={r.split}/shard={r.shard}" for r in before[run.ws.streams] if r.subject_id in people}
    assert {f for f in files if files[f] != after[f]} == touched != set(files)

    remove_withdrawn(spark, run.ws, run.log_path, gone)
    assert shard_files(run.ws.streams) == after
    assert not [n for n in os.listdir(run.ws.root.removeprefix("file:")) if ".remaining-" in n]
