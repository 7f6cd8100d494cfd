"""The original comma-separated files with quotes, in awkward folders, and without their header."""

from __future__ import annotations

import os

import pytest

from cohortscope.plans.ranking import rank_clusters_from_csv, top_cluster_reports
from cohortscope.sources.csv_files import read_matrix_csv
from tests.fixture_tables import SUBJECTS, header_line, write_study

CATALOGUE = 'ClusterID,ClusterName,Organism,Synonyms,Members\n1,"a ""quoted"", name\nin two lines",Human,,101;102\n2,b,,,103\n'


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write(text)
    return f"{folder}/{name}"


@pytest.mark.parametrize("quote", ["", '"'])
def test_ranking_from_quoted_files_in_a_folder_with_spaces(spark, scratch, quote):
    # Made-up files, whose every field is quoted or none.
    lines = [",".join(f"{quote}{c}{quote}" for c in row) for row in [header_line(), *([s, d, *cells] for s, d, cells in SUBJECTS), header_line()]]
    folder = f"{scratch}/two words & 100%"
    matrix, clusters = write(folder, "matrix.csv", "\r\n".join(lines) + "\r\n"), write(folder, "clusters.csv", CATALOGUE)
    got = rank_clusters_from_csv(spark, matrix, clusters).collect()
    expected = top_cluster_reports(spark, write_study(spark, f"{scratch}/tables", clusters=[(1, "a", None, None, "101;102"), (2, "b", None, None, "103")]))
    assert [tuple(r) for r in got] == [(r["rank"], *tuple(r)[:-1]) for r in expected.collect()] and len(got) == 2


def test_quoted_fields_keep_commas_and_quotes(spark, scratch):
    path = write(scratch, "matrix.csv", 'PATIENT_ID,DIAGNOSIS,101,102\n"A,1",1,"x ""y"", z",2\nB,,"",""""\n')
    rows, _ = read_matrix_csv(spark, path)
    assert [(r["subject_id"], r["diagnosis"], r["cells"]) for r in rows.collect()] == [("A,1", "1", ['x "y", z', "2"]), ("B", "", ["", '"'])]


def test_a_file_without_header_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="must start with a header line"):
        read_matrix_csv(spark, write(scratch, "matrix.csv", "A,1,2,3\n"))
