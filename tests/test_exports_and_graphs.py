"""Round trips of the exports, graph jobs against brute force, estimate bounds."""

from __future__ import annotations

import glob
import math
from collections import defaultdict

import duckdb
import pytest

from cohortscope.plans import catalogue, matrix_checks, ranking
from cohortscope.sources.tables import load_inputs
from cohortscope.operators.members import matched_gene_sets
from cohortscope.operators.overlap import similar_pairs
from tests.conftest import data_folder
from tests.frames import assert_same_rows, duckdb_result


def _brute_pairs(gene_sets, threshold):
    out = {}
    ids = sorted(gene_sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(gene_sets[a] & gene_sets[b])
            if shared:
                j = shared / len(gene_sets[a] | gene_sets[b])
                if j >= threshold:
                    out[(a, b)] = (shared, j)
    return out


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.9])
def test_similar_pairs_equal_brute_force(spark, threshold):
    inputs = load_inputs(spark, data_folder("odd"))
    sets_df = matched_gene_sets(inputs.catalogue, inputs.header)
    gene_sets = defaultdict(set)
    for r in sets_df.collect():
        gene_sets[r["set_id"]].add(r["member"])
    expected = _brute_pairs(gene_sets, threshold)
    got = {(r["set_a"], r["set_b"]): (r["shared"], r["jaccard"])
           for r in similar_pairs(sets_df, threshold).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and math.isclose(got[k][1], expected[k][1]) for k in got)


def test_overlap_pairs_match_reference_sql(spark):
    from cohortscope.plans import reference_sql
    folder = data_folder("odd")
    assert_same_rows(catalogue.cluster_overlap_pairs(spark, folder).toPandas(),
                     duckdb_result(folder, reference_sql.CLUSTER_OVERLAP_PAIRS), ["set_a", "set_b"])


def test_components_equal_union_find(spark):
    folder = data_folder("odd")
    inputs = load_inputs(spark, folder)
    pairs = matched_gene_sets(inputs.catalogue, inputs.header).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_gene = defaultdict(list)
    for r in pairs:
        parent.setdefault(r["set_id"], r["set_id"])
        by_gene[r["member"]].append(r["set_id"])
    for members in by_gene.values():
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["set_id"]: (r["component"], r["component_size"])
           for r in catalogue.cluster_overlap_components(spark, folder).collect()}
    assert got == expected


def test_approx_distinct_subjects_within_five_percent(spark):
    folder = data_folder("odd")
    est = {(r["cohort"], r["batch_id"]): r for r in matrix_checks.approx_distinct_subjects(spark, folder).collect()}
    exact = duckdb.sql(f"""
        SELECT CASE WHEN diagnosis = '1' THEN 'nci' WHEN diagnosis IN ('2','3') THEN 'mci'
                    WHEN diagnosis IN ('4','5') THEN 'ad' ELSE 'other' END AS cohort, batch_id,
               count(*) AS n_rows, count(DISTINCT subject_id) AS n
        FROM '{folder}/expression_matrix.parquet'
        WHERE subject_id IS DISTINCT FROM 'PATIENT_ID'
          AND len(cells) = (SELECT count(*) - 2 FROM '{folder}/matrix_header.parquet')
        GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(est)
    for cohort, batch, n_rows, n in exact:
        row = est[(cohort, batch)]
        assert row["n_rows"] == n_rows
        assert abs(row["n_subjects_est"] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark):
    folder = data_folder("odd")
    scores = ranking.cluster_score_table(spark, folder).toPandas()
    got = ranking.approx_score_quantiles(spark, folder).toPandas()
    groups = {k: sorted(g["score"]) for k, g in scores.groupby(["set_id", "arm"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.set_id, r.arm)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
