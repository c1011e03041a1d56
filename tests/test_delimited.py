"""Delimited files are bound by column name, whatever each file's column order."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import types as T

from casestream.plans.ingest_jobs import ingest_damaged_files
from casestream.plans.workspace import Workspace
from casestream.sources.delimited import read_delimited, read_lookup_csv, read_with_damage
from casestream.sources.tables import SCHEMAS


def test_observation_files_round_trip_with_drifting_headers(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    obs = pd.read_parquet(os.path.join(odd, "observation.parquet")).head(3000)
    a, b, c = obs.iloc[:1000], obs.iloc[1000:2000], obs.iloc[2000:]
    a.to_csv(os.path.join(work, "obs_a.txt"), sep="\t", index=False)
    # The second file lists its columns in another order.
    b[list(reversed(obs.columns))].to_csv(os.path.join(work, "obs_b.txt"), sep="\t", index=False)
    # The third names its patient column differently.
    c.rename(columns={"e_patid": "patid"}).to_csv(os.path.join(work, "obs_c.txt"), sep="\t", index=False)
    got = read_delimited(spark, work, SCHEMAS["observation"], aliases={"e_patid": ["patid"]}).toPandas()
    assert len(got) == 3000
    merged = got.sort_values("obsid").reset_index(drop=True)
    expected = obs.sort_values("obsid").reset_index(drop=True)
    assert (merged["e_patid"].values == expected["e_patid"].values).all()
    assert merged["obsdate"].fillna("").tolist() == expected["obsdate"].fillna("").tolist()
    assert merged["medcodeid"].fillna("").tolist() == expected["medcodeid"].fillna("").tolist()


def test_lookup_csv_trims_header_and_drops_bom(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(work, "units.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('\ufeff unitid ,unitname\n1,"mg/L"\n\n2,"a, b"\nx,none\n')
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("unitid", T.LongType()), T.StructField("unitname", T.StringType())])
    rows = {r.unitname: r.unitid for r in read_lookup_csv(spark, path, schema).collect() if r.unitname}
    assert rows == {"mg/L": 1, "a, b": 2, "none": None}


def test_header_quotes_and_case_do_not_lose_files(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, header in (("a", "e_patid\tyob"), ("b", '"e_patid"\t"yob"'), ("c", "E_PATID\tYOB")):
        with open(os.path.join(work, f"{name}.txt"), "w", encoding="utf-8") as fh:
            fh.write(f"{header}\n{ord(name)}\t1950\n")
    rows = read_delimited(spark, work, SCHEMAS["patient"]).select("e_patid", "yob").collect()
    assert sorted(map(tuple, rows)) == [(97, 1950), (98, 1950), (99, 1950)]


def test_files_without_an_id_column_are_named(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(work, "odd.txt"), "w", encoding="utf-8") as fh:
        fh.write("person\tyob\n1\t1950\n")
    with pytest.raises(ValueError, match=r"odd\.txt"):
        read_delimited(spark, work, SCHEMAS["patient"])
    assert read_delimited(spark, work, SCHEMAS["patient"], skip_unidentified=True).count() == 0


def test_lookup_header_in_other_case(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "terms.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('MedicalTerm,MedCodes\nheight,"[1, 2]"\n')
    row = read_lookup_csv(spark, path, SCHEMAS["codelist"]).first()
    assert (row.medicalterm, row.medcodes) == ("height", "[1, 2]")


def test_positions_follow_the_files_and_empty_text_is_not_null(spark):
    """Made-up files whose blocks are read by different tasks."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, start in (("b", 3000), ("a", 0)):
        with open(os.path.join(work, f"{name}.txt"), "w", encoding="utf-8") as fh:
            fh.write("e_patid\tgen_ethnicity\n" + "".join(f'{start + i}\t{chr(34) * 2 if i % 2 else ""}\n' for i in range(3000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = read_delimited(spark, work, SCHEMAS["hes_patient"], with_position=True).orderBy("_file", "_row").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [(r.e_patid, r.gen_ethnicity) for r in rows] == [(i, "" if i % 2 else None) for i in range(6000)]


def test_damaged_lines_keep_their_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "patients.txt")
    lines = ["1\t2\t1\t1950", "2\t2\t1", "3\t2\t1\t1950\t", "4\t2\tmale\t1950", "5\t\t\t", "x\t2\t1\t1950"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(["e_patid\te_pracid\tgender\tyob", *lines]))
    rows = read_with_damage(spark, os.path.dirname(path), SCHEMAS["patient"]).collect()
    assert [tuple(r)[:5] for r in rows] == [
        (1, 2, 1, 1950, None), (2, None, None, None, "too few fields"), (3, None, None, None, "too many fields"),
        (4, None, None, None, "not a number"), (5, None, None, None, None), (None, None, None, None, "not a number")]
    assert [r.line for r in rows] == [None, lines[1], lines[2], lines[3], None, lines[5]]


def test_each_damaged_or_sound_line_is_parsed_into_one_row(spark, tmp_path):
    """The lines are made up, some of them damaged on purpose."""
    schema = T.StructType([T.StructField("obsid", T.LongType()), T.StructField("obsdate", T.StringType())])
    (tmp_path / "bars.txt").write_text('\ufeffobsid|obsdate\n1|"a|b"\n2\n3|c|d\n')
    rows = read_with_damage(spark, str(tmp_path), schema, sep="|").select("obsid", "obsdate", "reason").collect()
    assert {tuple(r) for r in rows} == {(1, "a|b", None), (2, None, "too few fields"), (3, None, "too many fields")}
    names = SCHEMAS["observation"].names
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "lines.txt").write_text("\t".join(names) + "\n7\t1\t2\t\t\t\t\t\n8\t1\n")
    ws = Workspace(str(tmp_path / "out"))
    sound, damaged = ingest_damaged_files(spark, str(tmp_path / "raw"), "observation", ws)
    assert [r.obsid for r in sound.collect()] == [7] and [r.obsid for r in damaged.collect()] == [8]
    assert spark.read.parquet(ws.path("parsed_lines")).count() == 2
