"""Run one named query and write its result as a report.

    python -m commitscope QUERY SOURCE_DIR OUTPUT [--format parquet|csv|json] [--mode MODE]
    python -m commitscope top_authors SOURCE_DIR OUTPUT --set n=25
    python -m commitscope --list
    spark-submit --py-files commitscope.zip commitscope/__main__.py QUERY SOURCE_DIR OUTPUT

``SOURCE_DIR`` holds one Parquet dataset per source table; ``OUTPUT`` is
where the report is written (an existing path is an error unless ``--mode``
says otherwise).  ``--set NAME=VALUE`` passes a parameter of the query and may repeat.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from commitscope import runs
from commitscope.sources.sinks import write_report


def query_names() -> list[str]:
    """Names of the queries that take ``(spark, source_dir)``."""
    out = []
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out.append(name)
    return sorted(out)


def query_parameters(query: str, settings: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as arguments of ``query``, in the types of its defaults; commas separate a list."""
    known = {n: p.default for n, p in inspect.signature(getattr(runs, query)).parameters.items() if p.default is not p.empty}
    out = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"{query} has no parameter {name!r}; it takes {sorted(known) or 'none'}")
        kind = type(known[name])
        out[name] = kind(value.split(",")) if kind is tuple else kind(value)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commitscope", description="Run a named commitscope query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)
    names = query_names()
    if args.list:
        print("\n".join(names))
        return 0
    if not (args.query and args.source_dir and args.output):
        parser.error("QUERY, SOURCE_DIR and OUTPUT are required")
    if args.query not in names:
        parser.error(f"unknown query {args.query!r}; use --list")
    try:
        parameters = query_parameters(args.query, args.set)
    except ValueError as error:
        parser.error(str(error))
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"commitscope-{args.query}").getOrCreate()
    df = getattr(runs, args.query)(spark, args.source_dir, **parameters)
    write_report(df, args.output, args.format, args.mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
