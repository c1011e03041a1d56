"""Studies that choose subjects from one patient pool at the same time, without sharing anyone.

A study chooses its cohort from the people whom nobody had claimed when it looked. It then claims the
next turn by giving a finished file a name that must still be free. If another study took that turn in
the meantime, it looks again and chooses afresh. A claim names the folder of the written cohort, so
these people count as taken from the claim on, even if the study stops before they are in the log.
"""

from __future__ import annotations

import posixpath
import threading
import uuid
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.operators import cohort
from casestream.params import StudyParams
from casestream.plans.study import StudyRun
from casestream.plans.workspace import Workspace

#: Local disks would let two threads take one name; shared file systems refuse the second by themselves.
_one_at_a_time = threading.Lock()


def read_claims(spark: SparkSession, log_path: str) -> list[tuple[str, str]]:
    """Study and cohort folder of every claim, in the order of their turns."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(log_path, "_claims"))
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return []
    lines = spark.read.text(posixpath.join(log_path, "_claims", "turn-*")).collect()  # one for each cohort chosen
    return [(study, cohort_path) for _, study, cohort_path in sorted((int(t), s, p) for t, s, p in (r.value.split("\t") for r in lines))]


def claim_turn(spark: SparkSession, log_path: str, turn: int, study: str, cohort_path: str) -> bool:
    """Claim a turn for the written cohort; False if another study has it already."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    draft = hadoop.Path(posixpath.join(log_path, "_claims", f".draft-{uuid.uuid4().hex}"))
    wanted = hadoop.Path(posixpath.join(log_path, "_claims", f"turn-{turn}"))
    files = draft.getFileSystem(conf)
    out = files.create(draft, False)
    out.write(bytearray(f"{turn}\t{study}\t{cohort_path}\n", "utf-8"))
    out.close()
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    no_overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    with _one_at_a_time:
        try:
            context.rename(draft, wanted, no_overwrite)
        except Exception as refused:
            if not files.exists(wanted):
                raise
            files.delete(draft, False)
            if "FileAlreadyExists" not in str(refused):
                raise
            return False
    return True


def taken_subjects(spark: SparkSession, log_path: str, claims: list[tuple[str, str]]) -> DataFrame:
    """``study`` and ``subject_id`` of everyone in a logged or claimed cohort; a study's last claim counts."""
    latest = dict(claims)
    taken = cohort.read_subject_log(spark, log_path).where(~F.col("study").isin(list(latest)))
    for study, path in latest.items():
        taken = taken.unionByName(spark.read.parquet(path).select(F.lit(study).alias("study"), "subject_id"))
    return taken


def define_cohort_in_turn(spark: SparkSession, data_dir: str, params: StudyParams, log_path: str) -> StudyRun:
    """Choose, write and log a study's cohort while other studies may do the same with this log.

    The result is that of studies which run one after another in the order of their claims. Every
    refusal means that another study has finished, so the last of n studies chooses at most n times.
    """
    while True:
        claims = read_claims(spark, log_path)
        run = StudyRun(spark, data_dir, params=params, taken=taken_subjects(spark, log_path, claims))
        chosen = run.cohort
        if claim_turn(spark, log_path, len(claims) + 1, params.study, run.ws.cohort):
            cohort.write_subject_log(chosen, log_path, params.study)
            return run


def define_cohorts_together(spark: SparkSession, data_dir: str, studies: tuple[str, ...], log_path: str) -> DataFrame:
    """The cohorts of studies that start at the same time: subject_id, study, is_case."""
    with ThreadPool(len(studies)) as threads:
        runs = threads.map(lambda s: define_cohort_in_turn(spark, data_dir, StudyParams(study=s), log_path), studies, chunksize=1)
    chosen = [run.cohort.select("subject_id", F.lit(run.p.study).alias("study"), F.col("is_case").cast("int").alias("is_case")) for run in runs]
    everyone = chosen[0]
    for other in chosen[1:]:
        everyone = everyone.unionByName(other)
    return everyone


def define_two_cohorts_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pancreas and the liver study, started together over an empty log."""
    return define_cohorts_together(spark, data_dir, ("pancreas", "liver"), Workspace.fresh(spark, "shared").subject_log)
