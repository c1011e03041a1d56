"""Discovery mode, cleaning again from saved streams, and the reports on a study."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
import pytest

from casestream.operators import reports
from casestream.plans import report_jobs
from casestream.plans.study import StudyRun, reclean
from casestream.plans.workspace import Workspace
from casestream.sources import sinks


@pytest.fixture(scope="module")
def registry_study(spark, odd):
    """A study on tables without a case file, where every case has an earlier diagnosis as well."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(odd):
        if name not in ("case_list.parquet", "registry.parquet"):
            shutil.copyfile(os.path.join(odd, name), os.path.join(work, name))
    registry = pd.read_parquet(os.path.join(odd, "registry.parquet"))
    early = registry.assign(cancerdate=pd.Timestamp("2001-05-06"))
    pd.concat([early, registry]).to_parquet(os.path.join(work, "registry.parquet"), coerce_timestamps="us")
    qualifying = registry[(registry.site == "pancreas") & (registry.cancerdate >= "2011-01-01")]
    return StudyRun(spark, work, mode="registry"), qualifying.groupby("epatid").cancerdate.min().dt.date.to_dict()


def test_discovery_takes_the_qualifying_diagnosis(registry_study):
    run, dates = registry_study
    rows = run.subjects.collect()
    cases = {r.subject_id: r for r in rows if r.is_case == 1}
    assert cases and all(r.cancerdate == dates[key] and r.site == "pancreas" for key, r in cases.items())
    assert all(r.cancerdate is None and r.site is None for r in rows if r.is_case == 0)
    assert all(r.imd is None and r.smokingstatus is None and r.ethnicity for r in rows)


def test_streams_are_cleaned_again_from_the_sheet_alone(spark):
    """Two made-up subjects; the sheet doubles glucose in unit 1 and has a blank line for unit 2."""
    day = dt.datetime(2012, 3, 4)
    rows = [
        (1, day, "LAB//glucose//7", 4.0, None, 1, "train", 0, 1), (1, day, "LAB//glucose//7", 90.0, None, 1, "train", 0, 2),
        (2, day, "LAB//glucose//7", 4.0, None, 2, "tuning", 0, 1), (2, None, "MEDS_BIRTH", None, None, None, "tuning", 0, 2),
    ]
    schema = ("subject_id long, time timestamp_ntz, code string, numeric_value float, text_value string, numunitid long, "
              "split string, shard int, seq int")
    ws = Workspace.fresh(spark, "test")
    spark.createDataFrame(rows, schema).write.partitionBy("split", "shard").parquet(ws.streams)
    sheet = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sheet.csv")
    with open(sheet, "w") as out:
        out.write("IdentifierType, Identifier ,UnitID,UnitName,mean,TargetUnit,ConversionFactor ,ConversionBias,ValidMin,ValidMax\n"
                  "MedicalTerm,glucose,1,a,4.0,b,2,,0,100\nMedicalTerm,glucose,2,c,4.0,,,,,\n")
    got = reclean(spark, ws.streams, sheet, Workspace.fresh(spark, "test")).collect()
    assert sorted((r.subject_id, r.seq, r.code, r.numeric_value) for r in got if r.subject_id == 1) == [
        (1, 1, "LAB//glucose//7", 8.0), (1, 2, "LAB//glucose//7", None)]
    assert sorted((r.seq, r.code, r.numeric_value) for r in got if r.subject_id == 2) == [
        (1, "MEDS_BIRTH", None), (2, "LAB//glucose//7", None)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        reclean(spark, ws.streams, sheet + ".missing", Workspace.fresh(spark, "test"))


def test_labels_and_tokens(spark):
    events = spark.createDataFrame(
        [(1, 1, "MEDS_BIRTH", None, None), (1, 2, "MEDICAL//a/b//12", None, None), (1, 3, "LAB//x//1", 1.0, 5),
         (1, 4, "LAB//x//1", 2.0, 5), (1, 5, "LAB//x//1", 3.0, 5), (1, 6, "LAB//x//1", 4.0, 5), (1, 7, "LAB//x//1", 4.0, None)],
        "subject_id long, seq int, code string, numeric_value float, numunitid long",
    )
    labels = spark.createDataFrame([("a/b", "Two"), ("a/b", "One"), ("a/b", None), ("X", "no")], "code string, term string")
    got = {r.seq: (r.term, r.label) for r in reports.label_events(events, labels).collect()}
    assert got == {1: (None, None), 2: ("a/b", "One"), **{i: ("x", None) for i in range(3, 8)}}
    from casestream.operators.cleaning import profile_measurements

    tokens = {r.seq: r.token for r in reports.quantile_tokens(events, profile_measurements(events)).collect()}
    assert tokens == {3: "Q1", 4: "Q4", 5: "Q8", 6: "Q10"}


def test_baseline_counts_everyone_once_per_characteristic(spark):
    subjects = spark.createDataFrame(
        [(1, 1957, 1, "a"), (0, 1950, None, "a"), (0, None, 2, "A")], "is_case int, yob int, region int, ethnicity string"
    ).selectExpr("*", "1 gender", "cast(null as long) imd", "'no' smokingstatus")
    got = {(r.characteristic, r.level): tuple(r)[2:] for r in reports.cohort_baseline(subjects).collect()}
    assert got["birth_decade", "1950"] == (1, 1, 1.0, 0.5) and got["birth_decade", None] == (0, 1, 0.0, 0.5)
    assert got["region", None] == (0, 1, 0.0, 0.5) and got["ethnicity", "A"] == (0, 1, 0.0, 0.5)
    assert got["imd", None] == (1, 2, 1.0, 1.0)


def test_nobody_serves_in_two_studies(spark, odd):
    rows = report_jobs.define_all_study_cohorts(spark, odd).collect()
    assert len({r.subject_id for r in rows}) == len(rows)
    assert [r.subject_id for r in rows if r.study == "pancreas"] and len({r.study for r in rows}) > 1


def test_diagnosis_history_counts_days_of_the_best_rule(spark):
    """Made-up events: codes 1 and 2 share a target, 3 has no meaningful one, 4 has no active rule."""
    day = [dt.date(2012, 3, d) for d in range(1, 5)]
    rows = [(7, day[1], "medcodeid//1"), (7, day[1], "medcodeid//2"), (7, day[1], "medcodeid//1"), (7, day[3], "medcodeid//2"),
            (7, day[0], "medcodeid//3"), (7, day[0], "medcodeid//4"), (7, day[0], "medcodeid//9"), (7, day[0], None), (8, day[2], "medcodeid//1")]
    dictionary = [("1", None, "a", 0), ("1", "c1", "a", 1), ("1", "c3", "a", 2), ("2", "c2", "a", 3), ("3", "c3", "a", 4), ("4", "c4", "a", 5)]
    crosswalk = [("c1", 1, 1, None, "B2"), ("c1", 1, 1, 2, "A1"), ("c1", 0, 0, 0, "Z9"), ("c1", 1, None, 1, "Y8"),
                 ("c2", 1, 1, 1, None), ("c2", 1, 1, 1, "A1"), ("c3", 1, 1, 1, "#NC"), ("c3", 1, 2, 1, "A1"), ("c4", 0, 1, 1, "A1")]
    best = reports.best_crosswalk_rule(spark.createDataFrame(
        crosswalk, "referencedcomponentid string, active int, mapgroup int, mappriority int, maptarget string"))
    got = reports.diagnosis_history(
        spark.createDataFrame(rows, "subject_id long, time date, code string"),
        spark.createDataFrame(dictionary, "medcodeid string, snomedctconceptid string, _file string, _row long"), best)
    assert sorted(map(tuple, got.collect())) == [(7, "A1", day[1], day[3], 2), (8, "A1", day[2], day[2], 1)]


def test_a_stopped_run_leaves_the_earlier_shards(spark):
    """Made-up events in two shards, then a run that fails and one that writes a single shard."""
    path = Workspace.fresh(spark, "test").streams
    rows = spark.range(10).selectExpr("'train' split", "int(id % 2) shard", "id subject_id", "1 seq")
    sinks.write_subject_shards(rows, path)
    with pytest.raises(Exception, match="stopped"):
        sinks.write_subject_shards(rows.withColumn("code", rows.seq + 0).selectExpr(
            "split", "shard", "subject_id", "seq", "if(subject_id = 9, raise_error('stopped'), code) code"), path)
    assert sorted(r.subject_id for r in sinks.read_subject_shards(spark, path).collect()) == list(range(10))
    sinks.write_subject_shards(rows.where("shard = 0"), path)
    assert sorted(r.subject_id for r in sinks.read_subject_shards(spark, path).collect()) == [0, 2, 4, 6, 8]
