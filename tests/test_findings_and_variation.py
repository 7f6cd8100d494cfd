"""Distinct findings, normalisation, main directions and modules, compared with plain loops."""

from __future__ import annotations

import numpy as np
import pytest

from cohortscope.operators.rows import data_rows
from cohortscope.plans import findings, ranking, variation
from cohortscope.sources.tables import load_inputs, read_catalogue, table_path
from tests.conftest import data_folder
from tests.fixture_tables import matrix_rows, write_study


def value(text):
    try:
        return float(text) if np.isfinite(float(text)) else np.nan
    except ValueError:
        return np.nan


def made_up_study(spark, folder, n=40, seed=5):
    """Made-up profiles of 12 genes: groups that move together, gaps, ties, one gene without spread, odd rows."""
    chance = np.random.default_rng(seed)
    base = chance.normal(8, 2, (n, 3))
    values = np.hstack([base[:, [0, 0, 0, 1, 1, 2, 2]] + chance.normal(0, 0.5, (n, 7)), chance.normal(5, 1, (n, 4)), np.full((n, 1), 3.0)]).round(1)
    rows = [(f"S{i}", "145"[i % 3], [str(v) if chance.random() > 0.05 else "NA" for v in row]) for i, row in enumerate(values)]
    odd = [("EMPTY", "1", ["NA"] * 12), ("ONE", "4", ["2.0", *["x"] * 11]), ("FLAT", "1", ["4"] * 12), ("SHORT", "1", ["1"]), rows[0]]
    names = ["g0", "g1", "g2", "g3", "g3", "NA", "g5", "g6", "g7", "g8", "g9", "g10"]
    write_study(spark, folder, rows=matrix_rows(rows + odd), header=["PATIENT_ID", "DIAGNOSIS", *names])
    return names, np.array([[value(c) for c in cells] for _, _, cells in rows + odd if len(cells) == 12])


@pytest.mark.parametrize("threshold", [0.1, 0.5])
def test_clusters_join_the_first_similar_representative(spark, threshold):
    folder = data_folder("odd")
    got = {r["set_id"]: r for r in findings.rank_distinct_clusters(spark, folder, threshold).collect()}
    inputs = load_inputs(spark, folder)
    genes, names = {}, set(inputs.layout.feature_names)
    for r in inputs.catalogue.collect():
        genes.setdefault(r["cluster_id"], set()).update(names.intersection((r["subunits"] or "").split(";")))
    scores = {r["set_id"]: r["t_score"] for r in ranking.t_scores(spark, folder).collect()}
    leaders, expected = [], {}
    for c in sorted(scores, key=lambda c: (scores[c] is None, -round(scores[c] or 0, 9), c)):
        like = (a for a in leaders if len(genes[a] & genes[c]) >= threshold * len(genes[a] | genes[c]) - 1e-12)
        expected[c] = next(like, c)
        if expected[c] == c:
            leaders.append(c)
    assert {c: r["representative"] for c, r in got.items()} == expected
    assert len(leaders) < len(expected)


def test_normalised_profiles_follow_the_average_curve(spark, scratch):
    names, values = made_up_study(spark, scratch)
    width, profiles = len(names), [row[~np.isnan(row)] for row in values]
    stretched = [np.interp(np.linspace(0, 1, width), np.linspace(0, 1, len(p)), np.sort(p)) for p in profiles if len(p) > 1]
    curve = np.mean(stretched, axis=0)
    expected = []
    for row in values:
        present = np.sort(row[~np.isnan(row)])
        for i, v in enumerate(row):
            rank = np.mean(np.flatnonzero(present == v)) if len(present) > 1 and not np.isnan(v) else None
            expected.append((i + 2, names[i], None if rank is None else float(np.interp(rank / (len(present) - 1), np.linspace(0, 1, width), curve))))
    got = [(r["position"], r["feature_id"], r["normalised"]) for r in variation.quantile_normalised_matrix(spark, scratch).collect()]

    def order(r):
        return r[0], r[2] is None, round(r[2] or 0, 6)

    for a, b in zip(sorted(got, key=order), sorted(expected, key=order), strict=True):
        assert a[:2] == b[:2] and a[2] == (None if b[2] is None else pytest.approx(b[2]))


def test_components_equal_a_singular_value_decomposition(spark, scratch):
    _, values = made_up_study(spark, scratch)
    varied = np.nanmax(values, axis=0) > np.nanmin(values, axis=0)
    z = np.nan_to_num((values - np.nanmean(values, axis=0))[:, varied] / np.nanstd(values, axis=0)[varied])
    _, sizes, vectors = np.linalg.svd(z, full_matrices=False)
    got = variation.profile_principal_components(spark, scratch, k=3).collect()
    for i in range(3):
        weights = vectors[i] * np.sign(vectors[i][np.abs(vectors[i]).argmax()])
        here = [r for r in got if r["component"] == i + 1]
        assert sorted(r["score"] for r in here) == pytest.approx(sorted(z @ weights), abs=1e-8)
        assert {round(r["variance_share"], 10) for r in here} == {round(sizes[i] ** 2 / (sizes ** 2).sum(), 10)}


def test_components_without_variance_are_absent(spark, scratch):
    # Made up: all genes rise together, so one direction explains everything.
    write_study(spark, scratch, rows=matrix_rows([(f"S{i}", "1", [str(i)] * 5) for i in range(4)]))
    got = variation.profile_principal_components(spark, scratch, k=5).collect()
    assert {r["component"] for r in got} == {1} and got[0]["variance_share"] == pytest.approx(1)
    write_study(spark, scratch, rows=matrix_rows([("S", "1", ["1"] * 5)]))
    assert variation.profile_principal_components(spark, scratch).collect() == []


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_modules_connect_correlated_genes_and_can_be_ranked(spark, scratch, threshold):
    names, values = made_up_study(spark, scratch)
    module = list(range(len(names)))
    for i in range(len(names)):
        for j in range(i):
            x, y = values[~np.isnan(values[:, i] + values[:, j])][:, [i, j]].T
            if "NA" not in (names[i], names[j]) and np.ptp(x) > 0 and np.ptp(y) > 0 and np.corrcoef(x, y)[0, 1] >= threshold:
                module = [module[j] if m == module[i] else m for m in module]
    expected = {}
    for m in set(module):
        places = [i for i, other in enumerate(module) if other == m]
        genes = list(dict.fromkeys(names[i] for i in places))
        if len(genes) > 1:
            expected[places[0] + 2] = (len(genes), ";".join(genes))
    got = variation.coexpression_modules(spark, scratch, threshold, output=f"{scratch}/modules").collect()
    assert {r["cluster_id"]: (r["n_genes"], r["subunits"]) for r in got} == expected and expected
    inputs = load_inputs(spark, scratch)
    inputs.catalogue = read_catalogue(spark, table_path(f"{scratch}/modules", "gene_clusters"))
    assert ranking.cluster_report(inputs).count() == len(expected)


def test_no_profiles_give_empty_results(spark, scratch):
    write_study(spark, scratch, rows=matrix_rows([("SHORT", "1", ["1"])]))
    assert data_rows(load_inputs(spark, scratch).matrix, load_inputs(spark, scratch).layout).count() == 0
    for job in (variation.quantile_normalised_matrix, variation.profile_principal_components, variation.coexpression_modules):
        assert job(spark, scratch).collect() == []
    assert all(r["t_score"] is r["t_without"] is None for r in findings.cluster_driver_genes(spark, scratch).collect())
