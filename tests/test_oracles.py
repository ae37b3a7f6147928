"""Every query with a SQL statement of its result is compared with DuckDB.

The statements are the ``*_SQL`` constants of the plan modules; the query of
the same name in :mod:`commitscope.runs` must return the same rows and
columns, on the regular tables and on the tables with odd rows.
"""

from __future__ import annotations

import pytest

from commitscope import runs
from commitscope.plans import analytics, charts, corrected, events, links, metrics, rollups, search, trends
from tests.compare import duckdb_rows, same_rows


def _statements() -> list[tuple[str, str]]:
    out = []
    for module in (metrics, corrected, analytics, charts, rollups, events, links, search, trends):
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                out.append((attr[: -len("_SQL")].lower(), getattr(module, attr)))
    return sorted(out)


STATEMENTS = _statements()


def test_every_statement_has_a_query():
    missing = [name for name, _ in STATEMENTS if not hasattr(runs, name)]
    assert not missing


@pytest.mark.parametrize("name,sql", STATEMENTS, ids=[n for n, _ in STATEMENTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    source = f"{data_root}/{folder}"
    df = getattr(runs, name)(spark, source)
    cols, expected = duckdb_rows(source, sql)
    assert df.columns == cols
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
