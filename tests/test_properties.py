"""Properties of the statistics on the ten-subject study."""

from __future__ import annotations

import pytest

from cohortscope.plans import matrix_checks, ranking
from cohortscope.sources.tables import load_inputs
from tests.fixture_tables import SUBJECTS, matrix_rows, write_study


# The study with P03's missing cell filled, so no value is missing.
COMPLETE = [(s, c, ["2.5" if v == "NA" else v for v in cells]) for s, c, cells in SUBJECTS]


def _t_by_set(df):
    return {r["set_id"]: r["t_score"] for r in df.collect()}


@pytest.fixture()
def complete_study(spark, scratch):
    return write_study(spark, scratch + "/complete", rows=matrix_rows(COMPLETE))


def test_swapping_arms_negates_t(spark, complete_study):
    forward = _t_by_set(ranking.rank_clusters_any_arms(spark, complete_study, ["4", "5"], ["1"], k=100))
    backward = _t_by_set(ranking.rank_clusters_any_arms(spark, complete_study, ["1"], ["4", "5"], k=100))
    assert forward.keys() == backward.keys()
    for set_id, t in forward.items():
        assert (t is None and backward[set_id] is None) or t == pytest.approx(-backward[set_id])


def test_positive_scaling_leaves_t_unchanged(spark, scratch, complete_study):
    scaled = [(s, c, [f"{3.0 * float(v):.3f}" for v in cells]) for s, c, cells in COMPLETE]
    folder = write_study(spark, scratch + "/scaled", rows=matrix_rows(scaled))
    base = _t_by_set(ranking.t_scores(spark, complete_study))
    times3 = _t_by_set(ranking.t_scores(spark, folder))
    assert base.keys() == times3.keys()
    for set_id, t in base.items():
        assert (t is None and times3[set_id] is None) or t == pytest.approx(times3[set_id])


def test_missing_policies_agree_on_complete_data(spark, complete_study):
    inputs = load_inputs(spark, complete_study)
    zero = {r["set_id"]: tuple(r) for r in ranking.cluster_report(inputs).collect()}
    strict = {r["set_id"]: tuple(r) for r in ranking.cluster_report(inputs, strict=True).collect()}
    assert zero.keys() == strict.keys()
    for set_id in zero:
        assert all((a is None and b is None) or a == pytest.approx(b)
                   for a, b in zip(zero[set_id], strict[set_id]))


def test_cohorts_partition_the_rows(spark, complete_study):
    labelled = matrix_checks.assign_cohort(spark, complete_study).collect()
    assert len(labelled) == len(SUBJECTS)
    assert {r["cohort"] for r in labelled} <= {"nci", "mci", "ad", "other"}
    counts = {r["cohort"]: r["n_rows"] for r in matrix_checks.cohort_counts(spark, complete_study).collect()}
    assert sum(counts.values()) == len(SUBJECTS)
    assert counts == {"nci": 3, "mci": 2, "ad": 3, "other": 2}
