"""The subject table: diagnosis, practice, region, demographics, ethnicity and split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestream.functions.dates import day_first_date
from casestream.functions.hashing import seeded_md5
from casestream.operators.keep import keep_first, keep_first_in_file
from casestream.operators.lookup import broadcast_if_small
from casestream.operators.ranking import position_in_large_group


def study_diagnosis(registry: DataFrame, case_dates: DataFrame, site: str) -> DataFrame:
    """Per case: the earliest non-null registry date at ``site``, else the case-file date.

    ``case_dates`` has subject_id and cancerdate (from the case file, may be null).
    Columns: subject_id, cancerdate, site (``site`` when a date was found, else null).
    """
    reg = (
        registry.filter((F.col("site") == F.lit(site)) & F.col("cancerdate").isNotNull())
        .groupBy(F.col("epatid").alias("subject_id"))
        .agg(F.to_date(F.min("cancerdate")).alias("reg_date"))
    )
    both = case_dates.select("subject_id", F.col("cancerdate").alias("file_date")).join(reg, "subject_id", "left")
    date = F.coalesce(F.col("reg_date"), F.col("file_date"))
    return both.select(
        "subject_id",
        date.alias("cancerdate"),
        F.when(date.isNotNull(), F.lit(site)).alias("site"),
    )


def enrich_subjects(cohort: DataFrame, pool: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Attach practice, gender and birth year (pool) and the cases' diagnosis date and site.

    Every lookup has one row per subject, so joins never multiply subjects.
    Columns: subject_id, is_case, e_pracid, gender, yob, cancerdate, site.
    """
    out = cohort.join(pool, "subject_id", "left").join(
        diagnosis.withColumnRenamed("subject_id", "d_subject"),
        (F.col("subject_id") == F.col("d_subject")) & (F.col("is_case") == 1),
        "left",
    )
    return out.select("subject_id", "is_case", "e_pracid", "gender", "yob", "cancerdate", "site")


def practice_regions(practice: DataFrame) -> DataFrame:
    """Practice lookup: ids whose trimmed text is all digits, first row per id in file order.

    Columns: e_pracid (bigint), region (null if the first row's region is null).
    """
    trimmed = F.btrim(F.col("e_pracid"))
    numeric = practice.filter(trimmed.rlike(r"^[0-9]+$")).withColumn(
        "prac_id", F.expr("try_cast(btrim(e_pracid) AS BIGINT)")
    ).filter(F.col("prac_id").isNotNull())
    first = keep_first_in_file(numeric, ["prac_id"], ["region"])
    return first.withColumnRenamed("prac_id", "e_pracid")


def attach_region(subjects: DataFrame, practice: DataFrame) -> DataFrame:
    """Left-join each subject's practice region; practices are a small, size-checked lookup."""
    regions = broadcast_if_small(practice_regions(practice))
    return subjects.join(regions, "e_pracid", "left")


def case_file_attributes(case_list: DataFrame) -> DataFrame:
    """First case-file row per subject in file order (any cancer flag).

    Columns: subject_id, case_ethnicity, smokingstatus, imd.
    """
    first = keep_first_in_file(case_list, ["epatid"], ["ethnicity", "smokingstatus", "imd"])
    return first.select(
        F.col("epatid").alias("subject_id"),
        F.col("ethnicity").alias("case_ethnicity"),
        "smokingstatus",
        "imd",
    )


def attach_case_attributes(subjects: DataFrame, case_list: DataFrame) -> DataFrame:
    return subjects.join(case_file_attributes(case_list), "subject_id", "left")


def hospital_ethnicity(hes_patient: DataFrame) -> DataFrame:
    """First hospital record per patient in file order: subject_id, hospital."""
    first = keep_first_in_file(hes_patient, ["e_patid"], ["gen_ethnicity"])
    return first.select(F.col("e_patid").alias("subject_id"), F.col("gen_ethnicity").alias("hospital"))


def first_coded_ethnicity(subjects: DataFrame, observation: DataFrame, ethnicity_code: DataFrame) -> DataFrame:
    """Each subject's ethnicity from the earliest observation carrying an ethnicity code.

    The whole history counts (no window). Dates are read day-first; unreadable dates come
    after readable ones; ties go to the smallest code.
    Columns: subject_id, ethnicity, first_time (null when the chosen row's date is unreadable).

    Only coded observations are shuffled. A semi-join with the subjects would not do: Spark moves it
    before the join with the codes, where it shuffles every observation.
    """
    codes = broadcast_if_small(ethnicity_code.select("medcodeid", "ethnicity"))
    ids = subjects.select(F.col("subject_id").alias("e_patid")).distinct()
    coded = (
        observation.select("e_patid", "obsdate", "medcodeid")
        .join(codes, "medcodeid", "inner")
        .join(ids, "e_patid", "inner")
        .withColumn("t", day_first_date("obsdate"))
    )
    first = keep_first(
        coded,
        ["e_patid"],
        [F.col("t").isNull(), F.col("t"), F.col("medcodeid")],
        ["ethnicity", "t"],
    )
    return first.select(F.col("e_patid").alias("subject_id"), "ethnicity", F.col("t").alias("first_time"))


def coded_ethnicity_candidates(subjects: DataFrame, case_list: DataFrame, hes_patient: DataFrame) -> DataFrame:
    """Subjects lacking a case-file ethnicity whose hospital value is absent, null or 'Unknown'."""
    attrs = subjects.select("subject_id").join(case_file_attributes(case_list), "subject_id", "left").join(
        hospital_ethnicity(hes_patient), "subject_id", "left"
    )
    return attrs.filter(
        F.col("case_ethnicity").isNull()
        & (F.col("hospital").isNull() | (F.col("hospital") == "Unknown"))
    ).select("subject_id")


def resolve_ethnicity(
    subjects: DataFrame,
    case_list: DataFrame,
    hes_patient: DataFrame,
    observation: DataFrame,
    ethnicity_code: DataFrame,
    unknown_is_missing: bool = True,
) -> DataFrame:
    """Ethnicity by priority: case file, hospital record, first coded record, 'Unknown'.

    A hospital 'Unknown' counts as missing, so a coded value beats it; with
    ``unknown_is_missing=False`` a hospital 'Unknown' wins over the coded value instead.
    Columns: subject_id, ethnicity, source ('case_file', 'hospital', 'coded', 'default').
    """
    attrs = subjects.select("subject_id").join(case_file_attributes(case_list), "subject_id", "left").join(
        hospital_ethnicity(hes_patient), "subject_id", "left"
    )
    need = attrs.filter(
        F.col("case_ethnicity").isNull() & (F.col("hospital").isNull() | (F.col("hospital") == "Unknown"))
    ).select("subject_id")
    coded = first_coded_ethnicity(need, observation, ethnicity_code).select(
        "subject_id", F.col("ethnicity").alias("coded")
    )
    both = attrs.join(coded, "subject_id", "left")
    hospital_ok = F.col("hospital").isNotNull() & (F.col("hospital") != "Unknown")
    if not unknown_is_missing:
        hospital_ok = F.col("hospital").isNotNull()
    source = (
        F.when(F.col("case_ethnicity").isNotNull(), F.lit("case_file"))
        .when(hospital_ok, F.lit("hospital"))
        .when(F.col("coded").isNotNull(), F.lit("coded"))
        .otherwise(F.lit("default"))
    )
    value = (
        F.when(F.col("case_ethnicity").isNotNull(), F.col("case_ethnicity"))
        .when(hospital_ok, F.col("hospital"))
        .when(F.col("coded").isNotNull(), F.col("coded"))
        .otherwise(F.lit("Unknown"))
    )
    return both.select("subject_id", value.alias("ethnicity"), source.alias("source"))


def stratified_split(cohort: DataFrame, seed: int, holdout_denominator: int = 5) -> DataFrame:
    """Split each ``is_case`` group 80/10/10 into train, val and test, reproducibly.

    Subjects are ordered by the MD5 of ``'<seed>:<subject_id>'`` (ties by id). With
    ``h = ceil(n/5)``, the first ``n - h`` are train, the next ``h - ceil(h/2)`` val and the
    last ``ceil(h/2)`` test. The MD5's first three digits cut a large group into buckets that
    are numbered in parallel.
    Columns: input columns plus split.
    """
    keyed = cohort.withColumn("_h", seeded_md5(seed, "subject_id"))
    ranked = position_in_large_group(
        keyed, "is_case", F.substring("_h", 1, 3), [F.col("_h"), F.col("subject_id")], "_pos"
    )
    sizes = F.broadcast(cohort.groupBy("is_case").agg(F.count(F.lit(1)).alias("_n")))
    out = ranked.join(sizes, "is_case", "left")
    h = F.ceil(F.col("_n") / F.lit(holdout_denominator))
    test = F.ceil(h / F.lit(2))
    split = (
        F.when(F.col("_pos") <= F.col("_n") - h, F.lit("train"))
        .when(F.col("_pos") <= F.col("_n") - test, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return out.withColumn("split", split).drop("_h", "_pos", "_n")
