"""Scorecard rows of one repository, on hand-made tables with two repositories of one name."""

from __future__ import annotations

import pytest

from commitscope import runs
from commitscope.schemas import GIT_COMMIT


@pytest.fixture(scope="module")
def namesakes(spark, scratch):
    folder = f"{scratch}/namesakes"
    spark.createDataFrame([(1, "api"), (2, "api"), (3, "web"), (4, None)], "id bigint, name string").write.parquet(f"{folder}/repository.parquet")
    spark.createDataFrame([(7, "Ann")], "id bigint, name string").write.parquet(f"{folder}/git_author.parquet")
    # Made-up commits: repository, author, lines in each of the three counts, churn.
    made = [(1, 7, 2, 5), (1, 7, 3, None), (1, 99, 1, 1), (1, None, 1, 2), (2, 7, 10, 10), (8, 7, 1, 1)]
    rows = []
    for i, (repository, author, lines, churn) in enumerate(made):
        known = {"id": i, "repository_id": repository, "author_id": author, "sha": str(i), "churn": churn}
        rows.append(tuple(lines if f.name.startswith("number_of") else known.get(f.name) for f in GIT_COMMIT.fields))
    spark.createDataFrame(rows, GIT_COMMIT).write.parquet(f"{folder}/git_commit.parquet")
    return folder


def _rows(df):
    columns = ("repo_name", "contributor_name", "total_commits", "code_lines_changed", "total_churn", "contributor_id")
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_slice_by_id_keeps_namesakes_apart(spark, namesakes):
    def by_id(repository):
        return _rows(runs.repository_scorecard_slice_by_id(spark, namesakes, repository))

    assert by_id(1) == [("api", "Ann", 2, 15, 5, 7), ("api", None, 2, 6, 3, None)]
    assert by_id(2) == [("api", "Ann", 1, 30, 10, 7)]
    assert by_id(4) == [(None, None, 0, None, None, None)]
    assert by_id(8) == []


def test_slice_by_name_merges_namesakes(spark, namesakes):
    found = _rows(runs.repository_scorecard_slice(spark, namesakes, "api"))
    assert found == [("api", "Ann", 3, 45, 15, 7), ("api", None, 2, 6, 3, None)]
