"""Studies that choose at the same time end up as if they had run one after another."""

from __future__ import annotations

import pytest

from casestream.params import StudyParams
from casestream.plans import shared_log
from casestream.plans.study import StudyRun
from casestream.plans.workspace import Workspace


def test_a_turn_is_claimed_once(spark):
    log = Workspace.fresh(spark, "test").subject_log
    assert shared_log.read_claims(spark, log) == []
    assert shared_log.claim_turn(spark, log, 1, "liver", "/a b")
    assert not shared_log.claim_turn(spark, log, 1, "lung", "/c")
    assert shared_log.claim_turn(spark, log, 2, "lung", "/c")
    assert shared_log.read_claims(spark, log) == [("liver", "/a b"), ("lung", "/c")]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_two_studies_at_once_share_nobody(spark, request, folder, monkeypatch):
    data_dir = request.getfixturevalue(folder)
    log = Workspace.fresh(spark, "test").subject_log
    tries = []
    claim = shared_log.claim_turn
    monkeypatch.setattr(shared_log, "claim_turn", lambda *a: tries.append((a[3], a[2], claim(*a))) or tries[-1][2])
    got = shared_log.define_cohorts_together(spark, data_dir, ("pancreas", "liver"), log).collect()
    assert len({r.subject_id for r in got}) == len(got)

    first, second = (study for study, _ in shared_log.read_claims(spark, log))
    assert sorted(tries) == sorted([(first, 1, True), (second, 1, False), (second, 2, True)])
    shared = Workspace.fresh(spark, "test")
    expected = set()
    for study in (first, second):
        run = StudyRun(spark, data_dir, Workspace(shared.path(study)), StudyParams(study=study), log_path=shared.subject_log)
        expected |= {(r.subject_id, study, r.is_case) for r in run.cohort.collect()}
    assert {tuple(r) for r in got} == expected
    logged = {(r.subject_id, r.study) for r in spark.read.parquet(log).collect()}
    assert logged == {(s, study) for s, study, _ in expected}
