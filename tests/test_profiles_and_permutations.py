"""Permutation p-values, false discovery rates, enrichment and outliers on studies made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortscope.operators.rows import data_rows
from cohortscope.plans import enrichment, profiles, ranking
from cohortscope.sources.tables import load_inputs
from tests.fixture_tables import CLUSTERS, SUBJECTS, matrix_rows, write_study


def t_of(case, control):
    root = math.sqrt(np.var(case) / len(case) + np.var(control) / len(control))
    return abs(np.mean(case) - np.mean(control)) / root if root > 1e-9 else math.inf


def running_sum(ranked, hits):
    total, others, at, sums = sum(abs(t) for gene, t in ranked if gene in hits), len(ranked) - len(hits), 0.0, []
    for gene, t in ranked:
        at += abs(t) / total if gene in hits else -1 / others
        sums.append(at)
    return sums


def test_enrichment_equals_the_running_sum(spark):
    # Made up: 40 genes with tied scores, and clusters of 1 to 39 of them.
    chance = np.random.default_rng(3)
    scores = [(i, f"g{i}", float(round(chance.normal(), 1))) for i in range(40)] + [(40, "without", None)]
    ranked = enrichment.gene_ranking(spark.createDataFrame(scores, "position int, feature_id string, t_score double"))
    order = [(r["position"], r["t_score"]) for r in ranked.orderBy("rank").collect()]
    assert [p for p, _ in order] == [p for p, _, t in sorted((s for s in scores if s[2] is not None), key=lambda s: (-s[2], s[0]))]
    sets = {n: set(chance.choice(40, n, replace=False).tolist()) for n in range(1, 40)} | {40: set(range(40))}
    members = spark.createDataFrame([(n, p) for n, hits in sets.items() for p in hits], "set_id long, position int")
    got = {r["set_id"]: r for r in enrichment.enrichment_scores(ranked, members, 40).collect()}
    assert got[40]["enrichment_score"] is None and got[40]["leading_edge"] is None and got[40]["n_hits"] == 40
    for n in range(1, 40):
        sums = running_sum(order, sets[n])
        high, low = max(sums), min(sums)
        peak = high if high >= -low - 1e-12 else low
        at = next(i for i, x in enumerate(sums) if abs(x - peak) < 1e-12)
        edge = [f"g{p}" for i, (p, _) in enumerate(order) if p in sets[n] and (i <= at) == (peak > 0)]
        assert got[n]["enrichment_score"] == pytest.approx(peak) and got[n]["leading_edge"] == edge


def test_profiles_without_spread_have_no_correlation(spark, scratch):
    # Made up: one profile of equal values, one with a single value, one empty and one opposed to the others.
    odd = [("FLAT", "1", ["0.1"] * 5), ("ONE", "1", ["NA", "2.0", "", "x", "nan"]), ("NONE", "1", ["NA"] * 5), ("SWAPPED", "1", ["9", "9", "9", "9", "0"])]
    folder = write_study(spark, scratch, rows=matrix_rows(SUBJECTS + odd))
    got = {r["subject_id"]: r for r in profiles.profile_outlier_report(spark, folder).collect()}
    assert len(got) == 14 and got["FLAT"]["n_values"] == 5 and got["ONE"]["n_values"] == 1
    assert all(got[s]["correlation"] is got[s]["deviation"] is None for s in ("FLAT", "ONE", "NONE"))
    known = [r["correlation"] for r in got.values() if r["correlation"] is not None]
    assert got["SWAPPED"]["deviation"] == pytest.approx((got["SWAPPED"]["correlation"] - np.mean(known)) / np.std(known))


def test_changes_from_first_to_last_profile(spark, scratch):
    # Made up: one subject advances, one has a later profile without a stage, one has two profiles of the same time.
    rows = [*matrix_rows([("A", "1", ["1", "1", "1", "1", "1"]), ("A", "NA", ["9"] * 5), ("A", "3", ["3", "NA", "0", "2", "1"]),
                          ("B", "1", ["1"] * 5), ("B", "6", ["5"] * 5), ("C", "5", ["1"] * 5)])]
    rows.append((*rows[-1][:2], ["7"] * 5, *rows[-1][3:]))
    folder = write_study(spark, scratch, rows=rows)
    got = {(r["set_id"], r["course"]): (r["n_subjects"], r["mean_change"], r["t_score"]) for r in profiles.cluster_progression_changes(spark, folder).collect()}
    assert got == {(i, "advanced"): (1, change, None) for i, change in {1: 2.0, 2: -1.0, 3: 4.0, 4: 0.0, 6: 1.0, 7: 0.0}.items()}


def test_batches_without_reference_sample_stay_as_they_are(spark, scratch):
    # Made up: the reference measures 1 too much in one batch and 1 too little in another.
    first = matrix_rows([("REF_POOL", "NA", ["5"] * 5), ("P1", "1", ["2"] * 5), ("P2", "4", ["4"] * 5)], batch="high")
    second = matrix_rows([("REF_POOL", "NA", ["3"] * 5), ("P3", "1", ["2"] * 5), ("P4", "4", ["4"] * 5)], batch="low")
    third = matrix_rows([("P5", "1", ["2"] * 5), ("P6", "4", ["NA"] * 5)], batch="unmeasured")
    folder = write_study(spark, scratch, rows=first + second + third, clusters=CLUSTERS[:1])
    report = profiles.batch_adjusted_cluster_report(spark, folder).first()
    assert (report["mean_control"], report["mean_case"]) == (pytest.approx((2 + 6 + 4) / 3), pytest.approx((6 + 10 + 0) / 3))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_standardised_scores_are_read_from_whole_profiles(spark, scratch):
    assert "scores:array<double>" in plan_of(profiles.subject_cluster_zscores(spark, write_study(spark, scratch)))


def test_only_subjects_profiled_again_are_moved(spark, scratch):
    inputs = load_inputs(spark, write_study(spark, scratch))
    assert "LeftSemi" in plan_of(profiles.stage_changes(data_rows(inputs.matrix, inputs.layout)))


@pytest.mark.parametrize("job", [profiles.batch_adjusted_cluster_report, ranking.feature_t_scores])
def test_tasks_send_statistics_instead_of_scores(spark, scratch, job):
    plan = plan_of(job(spark, write_study(spark, scratch)))
    assert any("MapInArrow" in line and "variance" in line for line in plan.splitlines())
