"""The levels of the commit cube, against a plain computation."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from commitscope.plans import rollups

SCHEMA = (
    "id bigint, repository_id bigint, author_id bigint, date timestamp_ntz, churn bigint,"
    " number_of_inserted_line bigint, number_of_deleted_line bigint, number_of_modified_line bigint"
)


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _plain_cube(commits):
    """Every level from the distinct commits themselves."""
    keyed = [(c[1], c[2], c[3] and c[3].date().replace(day=1), c) for c in set(commits)]
    for kept in (k for size in range(4) for k in combinations(range(3), size)):
        groups = {} if kept else {(None, None, None): []}
        for row in keyed:
            groups.setdefault(tuple(row[i] if i in kept else None for i in range(3)), []).append(row[3])
        for key, found in groups.items():
            distinct = [len({c[i] for c in found} - {None}) for i in (1, 2)]
            lines = [_total(c[i] for c in found) for i in (5, 6, 7)]
            yield (
                "+".join(("repository", "author", "month")[i] for i in kept) or "all",
                *key,
                len(found),
                *distinct,
                len({c[3].date() for c in found if c[3]}),
                None if None in lines else sum(lines),
                _total(c[4] for c in found),
            )


def test_cube_equals_a_plain_computation(spark):
    days = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31, 23, 59), dt.datetime(2024, 2, 1), dt.datetime(2023, 1, 31)]
    # Made-up commits over few repositories, authors and days, with NULLs everywhere but in the id; a third come twice.
    commits = [
        (i, [1, 2, None][i % 3], [7, 8, 9, None][i // 3 % 4], days[i // 5 % 5], [i, None][i % 2], i, [None, i][i % 7 > 2], 1)
        for i in range(120)
    ]
    commits += commits[::3]
    for part in (commits, commits[:1], []):
        cube = rollups.commit_activity_cube(spark.createDataFrame(part, SCHEMA))
        assert sorted(map(tuple, cube.collect()), key=str) == sorted(_plain_cube(part), key=str)


def test_cube_levels_build_on_each_other(spark):
    cube = rollups.commit_activity_cube(spark.createDataFrame([(1, 1, 1, dt.datetime(2024, 1, 1), 1, 1, 1, 1)], SCHEMA))
    # Counting distinct values level by level would repeat every row for each counted column.
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
