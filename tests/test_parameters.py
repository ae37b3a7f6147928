"""Queries take their parameters from callers and from the command line."""

from __future__ import annotations

import pytest

from commitscope import runs
from commitscope.__main__ import query_parameters


def test_settings_take_the_types_of_the_defaults():
    assert query_parameters("top_authors", ["n=3"]) == {"n": 3}
    assert query_parameters("daily_fix_feature_trend", ["start=2022-01-01"]) == {"start": "2022-01-01"}
    with pytest.raises(ValueError, match="no parameter"):
        query_parameters("top_authors", ["k=3"])


def test_parameters_reach_the_result(spark, sf001):
    assert runs.top_authors(spark, sf001, n=3).count() == 3
    assert runs.top_unstable_repositories(spark, sf001, k=2).count() == 2
    day = {"start": "2023-03-01", "end": "2023-03-02"}
    assert {str(r.date.date()) for r in runs.commit_log_in_date_range(spark, sf001, **day).collect()} <= {"2023-03-01"}
    assert runs.daily_fix_feature_trend(spark, sf001, **day).count() <= 1
    assert runs.repository_quality(spark, sf001, **day).agg({"commit_frequency": "max"}).first()[0] in (None, 1)
    docs = runs.messages_mentioning(spark, sf001, word="docs").collect()
    assert docs and all("docs" in r.msg.lower() for r in docs)
    assert {r.status.lower() for r in runs.pull_requests_with_status(spark, sf001, status="open").collect()} == {"open"}
    assert runs.dump_commit_rows(spark, sf001, table="no_such_table").count() == 0
