"""Known answers on the ten-subject study, and one change at a time around it."""

from __future__ import annotations

import os

import pytest

from cohortscope.plans import catalogue, ranking
from cohortscope.sources.tables import load_inputs
from tests.fixture_tables import CLUSTERS, SUBJECTS, header_line, matrix_rows, write_study

# Expected report with missing values read as 0:
# set_id, t_score, mean_case, mean_control, n_case, n_control, std_case, std_control
EXPECTED_REPORT = {
    1: (5.744563, 11.333333, 4.0, 3, 3, 1.699673, 1.414214),
    3: (5.034878, 12.666667, 4.0, 3, 3, 2.494438, 1.632993),
    6: (4.743416, 6.0, 1.0, 3, 3, 1.632993, 0.816497),
    4: (4.5, 5.0, 2.0, 3, 3, 0.816497, 0.816497),
    2: (-4.5, 2.0, 5.0, 3, 3, 0.816497, 0.816497),
    7: (None, 7.0, 7.0, 3, 3, 0.0, 0.0),
}


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, abs=1e-6))


def _same(a: dict, b: dict) -> bool:
    return a.keys() == b.keys() and all(
        all(_approx(x, y) for x, y in zip(a[k], b[k])) for k in a)


def _report(spark, folder, strict=False):
    rows = ranking.cluster_report(load_inputs(spark, folder), strict=strict).collect()
    return {r["set_id"]: tuple(r[c] for c in ("t_score", "mean_case", "mean_control", "n_case",
                                                "n_control", "std_case", "std_control"))
            for r in rows}


@pytest.fixture()
def study(spark, scratch):
    return write_study(spark, scratch)


def test_report_matches_known_answers(spark, study):
    report = _report(spark, study)
    assert set(report) == set(EXPECTED_REPORT)
    for set_id, expected in EXPECTED_REPORT.items():
        assert all(_approx(a, b) for a, b in zip(report[set_id], expected)), (set_id, report[set_id])


def test_ranking_orders_by_signed_t_with_null_last(spark, study):
    top = ranking.rank_clusters_top_k(spark, study, k=10).orderBy("rank").collect()
    assert [r["set_id"] for r in top] == [1, 3, 6, 4, 2, 7]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5, 6]


def test_k_zero_and_k_past_the_end(spark, study):
    answers = ranking.rank_clusters_top_ks(spark, study, [0, 2, 100])
    assert answers[0].count() == 0
    assert [r["set_id"] for r in answers[2].orderBy("rank").collect()] == [1, 3]
    assert answers[100].count() == 6
    with pytest.raises(ValueError):
        ranking.rank_clusters_top_k(spark, study, k=-1)


def test_strict_scores_drop_the_subject_with_a_missing_cell(spark, study):
    strict = _report(spark, study, strict=True)
    expected = (4.469072, 6.0, 1.5, 3, 2, 1.632993, 0.5)
    assert all(_approx(a, b) for a, b in zip(strict[6], expected))
    assert all(_approx(x, y) for x, y in zip(strict[1], _report(spark, study)[1]))


def test_bottom_k_skips_null_t(spark, study):
    bottom = ranking.bottom_k_clusters(spark, study, k=10).orderBy("rank").collect()
    assert [r["set_id"] for r in bottom] == [2, 4, 6, 3, 1]


def test_repeated_header_line_changes_nothing(spark, scratch, study):
    rows = matrix_rows()
    rows.insert(4, ("PATIENT_ID", "DIAGNOSIS", header_line()[2:], "W10R1", rows[0][4], rows[0][5]))
    write_study(spark, scratch + "/with_header", rows=rows)
    assert _same(_report(spark, scratch + "/with_header"), _report(spark, study))


def test_undocumented_code_is_ignored_by_allow_lists_and_a_case_under_the_deny_list(spark, scratch):
    rows = matrix_rows(SUBJECTS + [("P11", "7", ["9.0", "9.0", "0.0", "9.0", "7.0"])])
    folder = write_study(spark, scratch + "/code7", rows=rows)
    assert _report(spark, folder)[1][3] == 3
    deny = {r["set_id"]: r for r in ranking.rank_clusters_deny_list(spark, folder, k=10).collect()}
    assert deny[1]["n_case"] == 4


def test_repeated_row_doubles_that_subjects_scores_but_not_n(spark, scratch):
    rows = matrix_rows()
    rows.append(rows[0])
    folder = write_study(spark, scratch + "/repeat", rows=rows)
    scores = {(r["set_id"], r["subject_id"]): r["score"]
              for r in ranking.set_scores(spark, folder).collect()}
    assert scores[(1, "P01")] == pytest.approx(6.0)
    assert _report(spark, folder)[1][4] == 3


def test_copied_cluster_ties_break_by_id(spark, scratch):
    clusters = CLUSTERS + [(8, "copy of 4", "Human", None, "102;999")]
    folder = write_study(spark, scratch + "/tie", clusters=clusters)
    top = [r["set_id"] for r in ranking.rank_clusters_top_k(spark, folder).orderBy("rank").collect()]
    assert top.index(4) + 1 == top.index(8)


def test_second_catalogue_row_pools_members(spark, scratch):
    clusters = CLUSTERS + [(2, "lower in cases, second release", "Human", None, "101")]
    folder = write_study(spark, scratch + "/pooled", clusters=clusters)
    scores = {(r["set_id"], r["subject_id"]): r["score"]
              for r in ranking.set_scores(spark, folder).collect()}
    assert scores[(2, "P01")] == pytest.approx(6.0)


def test_no_controls_gives_null_t(spark, scratch):
    subjects = [s for s in SUBJECTS if s[1] != "1"]
    folder = write_study(spark, scratch + "/nocontrols", rows=matrix_rows(subjects))
    report = _report(spark, folder)
    assert all(v[0] is None and v[4] == 0 for v in report.values())


def test_unparsable_cells_are_missing(spark, scratch):
    subjects = list(SUBJECTS)
    # Cells Python would parse as nan or inf, a Java-only literal and an empty text.
    subjects[3] = ("P04", "4", ["nan", "inf", "1d", "", "7.0"])
    folder = write_study(spark, scratch + "/odd_cells", rows=matrix_rows(subjects))
    strict = _report(spark, folder, strict=True)
    for set_id in (1, 2, 3, 4, 6):
        assert strict[set_id][3] == 2


def test_wrong_width_rows_are_quarantined(spark, scratch, study):
    rows = matrix_rows()
    rows.append(("P12", "4", ["1.0", "1.0"], "W10R1", rows[0][4], rows[0][5]))
    folder = write_study(spark, scratch + "/ragged", rows=rows)
    assert _same(_report(spark, folder), _report(spark, study))


def test_lookup_reports_unknown_ids(spark, study):
    found = {r["set_id"]: r for r in ranking.cluster_report_lookup(spark, study, [6, 42, 5]).collect()}
    assert found[42]["found"] is False and found[42]["t_score"] is None
    assert found[5]["found"] is True and found[5]["n_case"] is None
    assert found[6]["t_score"] == pytest.approx(4.469072, abs=1e-6)
    members = {r["set_id"]: r for r in catalogue.lookup_sets(spark, study, [3, 42]).collect()}
    assert members[3]["members"] == ["101", "101"] and members[42]["members"] is None


def test_hot_subject_takes_the_skew_safe_path_and_agrees_with_sql(spark, scratch):
    from cohortscope.operators import scoring
    from cohortscope.plans import reference_sql
    from tests.frames import assert_same_rows, duckdb_result
    rows = matrix_rows()
    hot = rows[3]
    # One case subject re-profiled so often that it holds a third of all rows.
    rows += [(hot[0], hot[1], hot[2], f"W11R{i}", hot[4], hot[5]) for i in range(6)]
    folder = write_study(spark, scratch + "/hot", rows=rows)
    inputs = load_inputs(spark, folder)
    keys = inputs.matrix.select("subject_id", "diagnosis")
    hot_keys = [tuple(r) for r in scoring.hot_observations(keys, ["subject_id", "diagnosis"]).collect()]
    assert (hot[0], hot[1]) in hot_keys
    actual = ranking.cluster_report(inputs).toPandas()
    assert_same_rows(actual, duckdb_result(folder, reference_sql.CLUSTER_T_REPORT), ["set_id"])
    assert actual.loc[actual.set_id == 1, "n_case"].item() == 3


def test_original_csv_files_give_the_known_answers(spark, scratch):
    from cohortscope.sources.csv_files import load_csv_inputs
    # The ten-subject study written as the original comma-separated files, with a
    # repeated header line inside the matrix and a quoted comma in a cluster name.
    header = ",".join(header_line())
    lines = [header]
    for i, (subject, code, cells) in enumerate(SUBJECTS):
        lines.append(",".join([subject, code, *cells]))
        if i == 4:
            lines.append(header)
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(folder + "/matrix.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(folder + "/sets.csv", "w") as f:
        f.write("ClusterID,attr_1,attr_2,attr_3,subunits(Entrez IDs)\n")
        for set_id, name, _, _, members in CLUSTERS:
            f.write(f'{set_id},"{name}, quoted",x,x,{members}\n')
    inputs = load_csv_inputs(spark, folder + "/matrix.csv", folder + "/sets.csv")
    report = {r["set_id"]: r for r in ranking.cluster_report(inputs).collect()}
    assert set(report) == set(EXPECTED_REPORT)
    for set_id, expected in EXPECTED_REPORT.items():
        got = tuple(report[set_id][c] for c in ("t_score", "mean_case", "mean_control", "n_case",
                                                 "n_control", "std_case", "std_control"))
        assert all(_approx(a, b) for a, b in zip(got, expected)), (set_id, got)
