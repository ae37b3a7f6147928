"""commitscope: software-development analytics on Apache Spark.

The library reads repositories, authors, commits, pull requests and SQL dump
text, and computes contributor scorecards, tenure, pull-request activity, code
churn, instability, complexity and commit trends as lazy DataFrame
transformations.  Every metric takes DataFrames and returns a DataFrame; no
function collects table data to the driver (iterative jobs read back only
one number per round).

Layout:

* ``commitscope.schemas``    declared schemas of the source tables
* ``commitscope.sources``    table loading, JDBC reads, SQL dump parsing, sinks
* ``commitscope.functions``  Column -> Column helpers (predicates, ratios, labels)
* ``commitscope.operators``  joins, aggregates, ranking, graph and table helpers
* ``commitscope.plans``      the metrics, chart tables, analytics and jobs
* ``commitscope.streaming``  Structured Streaming versions of the trend jobs
* ``commitscope.runs``       one entry point per named query, taking
                             ``(spark, source_dir)``
"""

__version__ = "0.1.0"
