"""Changes of pace: planted ones are found, and the stretches follow their definition."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import numpy as np

from commitscope import runs
from commitscope.plans import trends


def _plain_stretches(values):
    """Cut at the largest stray from the mean, in exact fractions, until chance explains the rest."""
    n, mean = len(values), Fraction(sum(values), len(values))
    stray = [abs(sum(values[:k]) - k * mean) for k in range(1, n)]
    variance = sum((v - mean) ** 2 for v in values) / n
    if n > 1 and max(stray) ** 2 > Fraction(136, 100) ** 2 * variance * n:
        cut = stray.index(max(stray)) + 1
        return [*_plain_stretches(values[:cut]), *_plain_stretches(values[cut:])]
    return [n]


def test_stretches_equal_a_plain_split():
    rng = random.Random(3)
    for _ in range(60):
        values = [rng.randrange(level + 1) for level in rng.choices([0, 1, 5, 40], k=4) for _ in range(rng.randrange(1, 25))]
        found = sorted(trends.steady_stretches(np.array(values)))
        assert [end - start for start, end in found] == _plain_stretches(values)
        assert [start for start, _ in found] == [0, *[end for _, end in found[:-1]]]


def test_counts_of_any_size_are_split_exactly():
    for level in (1, 2**20, 2**31, 2**36):
        values = [level] * 30 + [level * 3] * 30 + [level * 2]
        assert [end - start for start, end in trends.steady_stretches(np.array(values))] == _plain_stretches(values)


def test_repositories_are_split_without_pandas_frames(spark):
    commits = spark.createDataFrame([], "id bigint, repository_id bigint, date timestamp_ntz")
    stretches = trends.activity_change_points(commits)
    assert stretches.collect() == []
    plan = stretches._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan


def test_a_planted_change_is_found(spark):
    first = dt.datetime(2024, 1, 1, 12)
    # One commit a day for fifty days, then five a day; every commit comes twice, and some rows lack a date or repository.
    days = [first + dt.timedelta(days=d) for d in range(80) for _ in range(1 if d < 50 else 5)]
    rows = [(i, 7, day) for i, day in enumerate(days)] * 2 + [(9001, None, first), (9002, 7, None), (9003, 8, first)]
    commits = spark.createDataFrame(rows, "id bigint, repository_id bigint, date timestamp_ntz")
    found = sorted(tuple(r) for r in trends.activity_change_points(commits).collect())
    change, end = dt.date(2024, 2, 20), dt.date(2024, 3, 20)
    assert found == [
        (7, first.date(), change - dt.timedelta(days=1), 50, 1.0),
        (7, change, end, 150, 5.0),
        (8, first.date(), first.date(), 1, 1.0),
    ]


def test_survival_never_rises(spark, sf001):
    rows = sorted(runs.contributor_survival(spark, sf001, as_of="2023-06-01", idle_days=30).collect())
    assert rows and all(a.survival >= b.survival for a, b in zip(rows, rows[1:]))
    assert rows[0].at_risk == sum(r.left_authors + r.active_authors for r in rows)
