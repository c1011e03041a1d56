"""Hand-worked cases for the operators, on small frames built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import Row
from pyspark.sql import functions as F

from casestream.operators import cleaning, codes, cohort, dedupe, episodes, events, subjects
from casestream.operators.keep import keep_first
from casestream.operators.ranking import position_in_group, weight_before_in_group
from casestream.plans.study import assign_shards
from casestream.sources import sinks

D = dt.date


def test_band_join_is_inclusive_and_ignores_nulls(spark):
    cases = spark.createDataFrame(
        [(1, 10, 1, 1950), (2, None, 1, 1950), (3, 10, 1, None)], "subject_id long, e_pracid long, gender int, yob int"
    )
    controls = spark.createDataFrame(
        [(11, 10, 1, 1946), (12, 10, 1, 1947), (13, 10, 1, 1953), (14, 10, 1, 1954), (15, 10, 2, 1950),
         (16, None, 1, 1950), (17, 10, 1, None)],
        "subject_id long, e_pracid long, gender int, yob int",
    )
    pairs = cohort.match_controls(cases, controls, 3).collect()
    assert sorted((r.case_id, r.control_id) for r in pairs) == [(1, 12), (1, 13)]


def test_sampling_keeps_min_k_and_all_cases(spark):
    pairs = [(2, 100 + i) for i in range(2)] + [(3, 200 + i) for i in range(9)]
    df = spark.createDataFrame(pairs, "case_id long, control_id long")
    sampled = cohort.sample_controls(df, 5, 42)
    counts = {r.case_id: r.n for r in sampled.groupBy("case_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {2: 2, 3: 5}
    cases = spark.createDataFrame([(1,), (2,), (3,)], "subject_id long")
    cohort_rows = cohort.assemble_cohort(cases, sampled).collect()
    assert sum(r.is_case for r in cohort_rows) == 3 and len(cohort_rows) == 10
    # The five chosen for case 3 are those with the smallest seeded hashes.
    import hashlib

    best = sorted(range(200, 209), key=lambda c: hashlib.md5(f"42:3:{c}".encode()).hexdigest())[:5]
    assert sorted(r.control_id for r in sampled.filter("case_id = 3").collect()) == sorted(best)


def test_stratified_split_sizes(spark):
    rows = [(i, 1) for i in range(100)] + [(1000 + i, 0) for i in range(500)]
    df = spark.createDataFrame(rows, "subject_id long, is_case int")
    out = subjects.stratified_split(df, 42)
    got = {(r.is_case, r.split): r.n for r in out.groupBy("is_case", "split").agg(F.count("*").alias("n")).collect()}
    assert got == {(1, "train"): 80, (1, "val"): 10, (1, "test"): 10, (0, "train"): 400, (0, "val"): 50, (0, "test"): 50}


def test_window_bounds_leap_day_and_controls(spark):
    subj = spark.createDataFrame(
        [(1, 1, D(2016, 2, 29)), (2, 0, None), (3, 1, None)], "subject_id long, is_case int, cancerdate date"
    )
    last = spark.createDataFrame([(2, D(2020, 6, 15)), (1, D(2019, 1, 1))], "subject_id long, last_time date")
    w = {r.subject_id: r for r in events.trajectory_window(subj, last).collect()}
    assert (w[1].window_start, w[1].window_end) == (D(2011, 2, 28), D(2016, 2, 29))
    assert (w[2].window_start, w[2].window_end) == (D(2014, 6, 15), D(2019, 6, 15))
    assert w[3].window_start is None and w[3].window_end is None


def test_day_first_dates_and_quarantine(spark):
    obs = spark.createDataFrame(
        [(1, 9, 1, "3/4/2012", None, "7", 1.0, 1), (2, 9, 1, "31/02/2015", None, "7", None, None),
         (3, 9, 1, "2016-03-04", None, None, None, None), (4, 9, 1, "", None, "8", None, None),
         (5, 9, 1, None, None, "8", None, None), (6, 9, 1, "03/04/2012 ", None, "8", None, None)],
        "obsid long, e_patid long, e_pracid long, obsdate string, enterdate string, medcodeid string, value double, numunitid long",
    )
    good = events.readable_observations(obs).collect()
    assert [(r.obsid, r.time, r.code) for r in good] == [(1, D(2012, 4, 3), "medcodeid//7")]
    bad = {r.obsid: r.reason for r in events.quarantined_observations(obs).collect()}
    assert bad == {2: "unreadable_date", 3: "unreadable_date", 4: "blank_date", 5: "null_date", 6: "unreadable_date"}


def test_expand_codelist_strips_and_counts_positions(spark):
    cl = spark.createDataFrame(
        [("t", "['12', '34', '']", None, " 5 ,,6,"), ("u", "", "[]", "'7'")],
        "medicalterm string, medcodes string, readcodelist string, medcodes2 string",
    ).withColumn("_file", F.lit("f")).withColumn("_row", F.monotonically_increasing_id())
    got = sorted((r.medicalterm, r.list, r.code, r.pos) for r in codes.expand_codelist(cl).collect())
    assert got == [
        ("t", "medcodes", "12", 1), ("t", "medcodes", "34", 2), ("t", "medcodes2", "5", 1),
        ("t", "medcodes2", "6", 3), ("u", "medcodes2", "7", 1),
    ]


def test_first_term_wins_and_lab_family(spark):
    exp = spark.createDataFrame(
        [("CRP", "medcodes", "1", 1, "f", 0), ("fatigue", "medcodes", "1", 1, "f", 1), ("fatigue", "medcodes", "2", 1, "f", 1)],
        "medicalterm string, list string, code string, pos int, _file string, _row long",
    )
    got = {r.code: r.mapped_code for r in codes.build_code_map(exp).collect()}
    assert got == {"1": "LAB//CRP//1", "2": "MEDICAL//fatigue//2"}


def test_parent_code_fallback_exclusions(spark):
    df = spark.createDataFrame(
        [("42W5.00",), ("9N1..00",), ("0AB..00",), ("EMIS1",), ("^ESCT1",), ("ESCT1",), (None,)], "rc string"
    )
    out = df.select(
        "rc",
        codes.fallback_code(F.col("rc"), F.lit("7"), F.lit(True)).alias("v"),
        codes.fallback_code(F.col("rc"), F.lit("7"), F.lit(False)).alias("nv"),
    ).collect()
    got = {r.rc: (r.v, r.nv) for r in out}
    assert got["42W5.00"] == ("MEASUREMENT//42W..00//7", "MEDICAL//42W..00//7")
    assert got["ESCT1"] == ("MEASUREMENT//ESC..00//7", "MEDICAL//ESC..00//7")
    assert all(got[k] == (None, None) for k in ("9N1..00", "0AB..00", "EMIS1", "^ESCT1", None))


def test_lifestyle_mask_and_first_per_term(spark):
    ev = spark.createDataFrame(
        [(1, D(2020, 1, 1), "MEDICAL//ex-smoker//1", 5.0, 1), (1, D(2019, 1, 1), "MEDICAL//ex-smoker//2", 3.0, 1),
         (1, D(2021, 1, 1), "MEDICAL//non-smoker//3", 1.0, None), (1, D(2021, 1, 1), "LAB//BP//4", 120.0, 2),
         (1, D(2021, 1, 1), "LAB//BP//4", 120.0, 2)],
        "subject_id long, time date, code string, numeric_value double, numunitid long",
    )
    out = dedupe.dedupe_lifestyle(dedupe.mask_lifestyle_values(ev)).collect()
    life = sorted((r.code, r.numeric_value) for r in out if "smoker" in r.code)
    assert life == [("MEDICAL//ex-smoker//2", None), ("MEDICAL//non-smoker//3", None)]
    assert sum(1 for r in out if r.code == "LAB//BP//4") == 2


def test_same_day_keeps_one_valued_row(spark):
    ev = spark.createDataFrame(
        [(1, D(2020, 1, 1), "LAB//CRP//2", 5.0, 1), (1, D(2020, 1, 1), "LAB//CRP//1", None, None),
         (1, None, "LAB//CRP//3", 1.0, 1), (1, None, "LAB//CRP//4", 2.0, 1), (1, D(2020, 1, 1), "MEDS_BIRTH", None, None)],
        "subject_id long, time date, code string, numeric_value double, numunitid long",
    )
    out = sorted((str(r.time), r.code) for r in dedupe.dedupe_same_day(ev).collect())
    assert out == [("2020-01-01", "LAB//CRP//2"), ("2020-01-01", "MEDS_BIRTH"), ("None", "LAB//CRP//3")]


def test_lab_conversion_keeps_rows(spark):
    rules = spark.createDataFrame(
        [("MedicalTerm", "CRP", 1, "mg/L", "x", 10.0, None, 50.0, 200.0),
         ("MedicalTerm", "CRP", 1, "mg/L", "x", 10.0, None, 50.0, 200.0),
         ("MedicalTerm", "ALT", 2, "a", "x", 1.0, None, 0.0, 10.0), ("MedicalTerm", "ALT", 2, "b", "x", 2.0, None, 0.0, 10.0)],
        "identifiertype string, identifier string, unitid long, unitname string, targetunit string, "
        "conversionfactor float, conversionbias float, validmin float, validmax float",
    )
    ev = spark.createDataFrame(
        [(1, 1, "LAB//CRP//9", 5.0, 1), (1, 2, "LAB//CRP//9", 20.0, 1), (1, 3, "LAB//CRP//9", 21.0, 1),
         (1, 4, "LAB//ALT//9", 1.0, 2), (1, 5, "LAB//CRP//9", 7.0, None)],
        "subject_id long, seq int, code string, numeric_value double, numunitid long",
    )
    got = {r.seq: r.numeric_value for r in cleaning.convert_lab_values(ev, rules).collect()}
    assert got == {1: 50.0, 2: 200.0, 3: None, 4: None, 5: None}


def test_outliers_drop_single_value_terms(spark):
    ev = spark.createDataFrame(
        [(1, 1, "MEASUREMENT//A..00//1", 5.0), (1, 2, "MEASUREMENT//B..00//1", 5.0),
         (1, 3, "MEASUREMENT//B..00//1", 5.0), (1, 4, "MEASUREMENT//B..00//1", 5.0)],
        "subject_id long, seq int, code string, numeric_value double",
    )
    stats = cleaning.measurement_stats(ev)
    kept = sorted(r.seq for r in cleaning.drop_measurement_outliers(ev, stats).collect())
    assert kept == [2, 3, 4]


def test_profile_deciles(spark):
    ev = spark.createDataFrame(
        [(f"LAB//CRP//{i}", float(v), 1) for i, v in enumerate([4, 1, 3, 2])],
        "code string, numeric_value double, numunitid long",
    )
    row = cleaning.profile_measurements(ev).collect()[0]
    assert [row[f"quantile_{i}0"] for i in range(1, 10)] == [1, 2, 2, 2, 3, 3, 3, 3, 4]
    assert (row["count"], row["min"], row["max"], row["mean"]) == (4, 1.0, 4.0, 2.5)


def test_more_issues_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(episodes, "ISSUES_PER_TASK", 5)
    issues = spark.range(100).selectExpr(
        "id issueid", "id div 4 subject_id", "concat('PRESCRIPTION//', id div 4) drug_group", "date_add(date'2020-01-01', cast(id as int)) time", "28L duration")
    assigned = episodes.assign_episodes(issues)
    assert assigned.rdd.getNumPartitions() == 21
    assert {(r.subject_id, r.issues) for r in episodes.drug_episodes(assigned).collect()} == {(i, 4) for i in range(25)}


def test_events_of_many_episodes_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(episodes, "ISSUES_PER_TASK", 2)
    issues = spark.range(40).selectExpr(
        "id issueid", "id subject_id", "concat('PRESCRIPTION//', id) drug_group", "date'2020-01-01' time", "28L duration")
    made = episodes.episode_events(episodes.drug_episodes(episodes.assign_episodes(issues)))
    assert made.rdd.getNumPartitions() == 21
    assert {r.code for r in made.collect()} == {f"{side}_PRESCRIPTION//{i}" for side in ("START", "END") for i in range(40)}


def test_episodes_threshold_and_ends(spark):
    base = D(2020, 1, 1)
    rows = [(i, 1, "PRESCRIPTION//x", "PRESCRIPTION//x//9", base + dt.timedelta(days=d), None)
            for i, d in enumerate([0, 30, 60, 90, 400])]
    df = spark.createDataFrame(rows, "issueid long, subject_id long, drug_group string, drug_code string, time date, duration long")
    assigned = episodes.assign_episodes(df)
    assert sorted(r.episode for r in assigned.collect()) == [1, 1, 1, 1, 2]
    eps = sorted(episodes.drug_episodes(assigned).collect(), key=lambda r: r.episode)
    assert [(r.start_time - base).days for r in eps] == [0, 400]
    assert [(r.end_time - base).days for r in eps] == [150, 460]


def test_order_birth_then_undated_then_dated(spark):
    ev = spark.createDataFrame(
        [(1, D(1901, 1, 1), "medcodeid//5", None, None), (1, None, "medcodeid//6", None, None),
         (1, D(1950, 1, 1), "MEDS_BIRTH", None, None), (1, D(1960, 1, 1), None, 1.0, None)],
        "subject_id long, time date, code string, numeric_value double, numunitid long",
    )
    out = sorted(events.order_events(ev).collect(), key=lambda r: r.seq)
    assert [r.code for r in out] == ["MEDS_BIRTH", "medcodeid//6", "medcodeid//5", None]


def test_shards_of_a_thousand(spark):
    subj = spark.createDataFrame([(i, "train") for i in range(2001)], "subject_id long, split string")
    shards = assign_shards(subj, subj.select("subject_id"), 1000)
    sizes = sorted(r.n for r in shards.groupBy("shard").agg(F.count("*").alias("n")).collect())
    assert sizes == [1, 1000, 1000]
    assert shards.filter("shard = 0").agg(F.max("subject_id")).first()[0] == 999


def test_positions_match_brute_force_with_a_hot_group(spark):
    rnd = random.Random(3)
    # A third of the rows in one group, repeated order keys and null keys included.
    rows = [("hot", rnd.choice([None, 1, 2, 3, 4, 5]), rnd.random()) for _ in range(3000)]
    rows += [(f"g{rnd.randint(0, 300)}", rnd.choice([None, 1, 2]), rnd.random()) for _ in range(6000)]
    df = spark.createDataFrame(rows, "g string, k int, v double")
    out = position_in_group(df, ["g"], [F.col("k"), F.col("v")], "pos").collect()
    got = {(r.g, r.k, r.v): r.pos for r in out}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for i, r in enumerate(members, 1):
            expected[r] = i
    assert got == expected
    weights = df.groupBy("g", "k").agg(F.count("*").alias("c"))
    before = weight_before_in_group(weights, ["g"], [F.col("k")], "c", "b").collect()
    for r in before:
        assert r.b == sum(1 for x in rows if x[0] == r.g and (x[1], r.k) != (None, None)
                          and (x[1] is None and r.k is not None or (x[1] is not None and r.k is not None and x[1] < r.k)))


def test_keep_first_is_an_aggregate(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 5, None)], "k int, o int, p string")
    got = {r.k: r.p for r in keep_first(df, ["k"], ["o"], ["p"]).collect()}
    assert got == {1: "a", 2: None}
    plan = keep_first(df, ["k"], ["o"], ["p"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_case_demographics_parse_and_truncate(spark):
    rows = spark.createDataFrame(
        [(1, 5, "20FEB2014", 60.5, "male"), (2, 5, "2014-02-20", 60.0, "Male"), (3, 5, "20feb2014", None, None)],
        "subject_id long, e_pracid long, cancerdate_text string, ageatindex double, gender_text string",
    )
    got = {r.subject_id: (r.gender, r.yob, r.cancerdate) for r in cohort.case_demographics(rows).collect()}
    assert got == {1: (1, 1953, D(2014, 2, 20)), 2: (2, None, None), 3: (2, None, D(2014, 2, 20))}


def test_region_lookup_trims_and_keeps_first(spark):
    practice = spark.createDataFrame(
        [(" 00123", 4, "f", 0), ("123 ", 5, "f", 1), ("PRAC-3", 6, "f", 2), ("n/a", 1, "f", 3), ("7", None, "f", 4)],
        "e_pracid string, region int, _file string, _row long",
    )
    got = {r.e_pracid: r.region for r in subjects.practice_regions(practice).collect()}
    assert got == {123: 4, 7: None}


def test_only_coded_observations_are_shuffled(spark, capsys):
    people = spark.range(20).toDF("subject_id").union(spark.range(1).toDF("subject_id"))  # one of them twice
    seen = spark.range(1000).selectExpr("id % 40 e_patid", "'01/02/2003' obsdate", "string(id % 100) medcodeid")
    coded = spark.createDataFrame([("7", "A"), ("60", "B")], "medcodeid string, ethnicity string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many subjects
    try:
        first = subjects.first_coded_ethnicity(people, seen, coded)
        found = {(r.subject_id, r.ethnicity) for r in first.collect()}
        first.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {(7, "A"), (0, "B")}
    shuffled = [float(n) for n in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out)]
    assert shuffled and max(shuffled) <= 21


def test_pool_keeps_first_record(spark):
    patient = spark.createDataFrame(
        [Row(e_patid=1, e_pracid=None, gender=1, yob=1950, _file="a", _row=0),
         Row(e_patid=1, e_pracid=9, gender=2, yob=1951, _file="a", _row=1),
         Row(e_patid=2, e_pracid=3, gender=2, yob=1960, _file="a", _row=2)],
    )
    got = {r.subject_id: (r.e_pracid, r.gender, r.yob) for r in cohort.patient_pool(patient).collect()}
    assert got == {1: (None, 1, 1950), 2: (3, 2, 1960)}


def test_outlier_statistics_can_fit_on_train_by_unit(spark):
    ev = spark.createDataFrame(
        [(1, 1, "MEASUREMENT//A..00//1", 5.0, 1, "train"), (1, 2, "MEASUREMENT//A..00//1", 7.0, 1, "train"),
         (2, 1, "MEASUREMENT//A..00//1", 500.0, 1, "held_out"), (1, 3, "MEASUREMENT//A..00//1", 6.0, 2, "train")],
        "subject_id long, seq int, code string, numeric_value double, numunitid long, split string",
    )
    pooled = cleaning.measurement_stats(ev).collect()
    assert len(pooled) == 1 and pooled[0]["count"] == 4
    fitted = {(r.identifier, r.numunitid): r for r in cleaning.measurement_stats(ev, fit_on="train", by_unit=True).collect()}
    assert fitted[("A..00", 1)]["count"] == 2 and fitted[("A..00", 1)].median == 6.0
    assert fitted[("A..00", 2)].std is None
    kept = sorted((r.subject_id, r.seq) for r in cleaning.drop_measurement_outliers(
        ev, cleaning.measurement_stats(ev, fit_on="train", by_unit=True)).collect())
    assert kept == [(1, 1), (1, 2)]


def test_one_shard_is_read_without_the_others(spark, tmp_path):
    rows = spark.range(12).selectExpr("id subject_id", "if(id < 6, 'train', 'held_out') split", "cast(id % 3 as int) shard")
    root = str(tmp_path / "shards")
    sinks.write_subject_shards(rows, root)
    one = sinks.read_subject_shards(spark, root, shard=0)
    assert {(r.subject_id, r.split, r.shard) for r in one.collect()} == {(0, "train", 0), (3, "train", 0), (6, "held_out", 0), (9, "held_out", 0)}
    assert all("shard=0" in file for file in one.inputFiles())
