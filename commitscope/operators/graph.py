"""Graph algorithms over bipartite edge tables, as iterative DataFrame jobs.

The algorithms work on edges between two kinds of node (authors and
repositories, or commit hashes and repositories) and never build the
one-kind projection, which would emit every pair of repositories sharing a
node.  Each iteration is a join of the edge table with the current node
values followed by an aggregate.  The edges are stored twice, bucketed by
either end, so the join leaves them where they are and only what a node tells
its neighbours is shuffled.  The node values are written to a run
folder under the shared folder every iteration and read back: that cuts the
lineage, lets a lost executor be recovered from the last iteration rather
than from scratch, and resets the optimizer's size estimate to the real file
size (a checkpoint keeps the estimate of the plan it came from, which grows
with every iterated join).  The run folder's older iterations are removed as
the loop advances; nothing else is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitscope.session import new_run_dir


class _RunTables:
    """Tables an iterative job writes into its own run folder, removed once superseded."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_run_dir(spark, purpose)
        self.count = 0
        self.written: list[str] = []

    def put(self, df: DataFrame, keep: int = 2) -> DataFrame:
        self.count += 1
        path = f"{self.root}/t{self.count:05d}"
        df.write.mode("errorifexists").parquet(path)
        self.written.append(path)
        while len(self.written) > keep:
            self._remove(self.written.pop(0))
        return self.spark.read.parquet(path)

    @contextmanager
    def edges(self, df: DataFrame) -> Iterator[dict[str, DataFrame]]:
        """The edges ``df`` with ends ``l`` and ``r``, stored bucketed by each of them.

        Buckets need a name in the catalog, which is dropped at the end; the files stay in the run folder.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        names, stored = {end: f"edges_by_{end}_{uuid.uuid4().hex}" for end in ("l", "r")}, {}
        try:
            for end, name in names.items():
                placed = stored.get("l", df).repartition(buckets, end)
                writer = placed.write.format("parquet").bucketBy(buckets, end).option("path", f"{self.root}/{name}")
                writer.saveAsTable(name)
                stored[end] = self.spark.table(name)
            yield stored
        finally:
            for name in names.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph, labelled on the right-hand nodes.

    ``edges`` has columns ``left`` and ``right`` (non-NULL).  Returns
    ``(right, component)`` where ``component`` is the smallest right-hand id
    reachable through chains of shared left-hand nodes.  Each iteration first
    replaces every label by that label's own label, which doubles the distance a
    label has travelled, and then takes the smallest label among neighbours.
    Labels only ever decrease, so the loop ends; it stops when an iteration changes none.
    """
    tables = _RunTables(edges.sparkSession, "components")
    with tables.edges(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()) as by:
        labels = tables.put(by["r"].select("r").distinct().select("r", F.col("r").alias("label")))
        while True:
            above = labels.where("label < r").select(F.col("r").alias("via"), F.col("label").alias("above"))
            nearer = labels.join(above, F.col("label") == F.col("via"), "left").select(
                "r", F.coalesce("above", "label").alias("label")
            )
            left_labels = by["r"].join(nearer, "r").groupBy("l").agg(F.min("label").alias("label"))
            fresh = by["l"].join(left_labels, "l").groupBy("r").agg(F.min("label").alias("label"))
            compared = fresh.join(labels.withColumnRenamed("label", "old"), "r")
            step = tables.put(compared.select("r", "label", (F.col("label") < F.col("old")).alias("changed")))
            labels = step.select("r", "label")
            if step.where("changed").limit(1).count() == 0:
                return labels.withColumnRenamed("r", right).withColumnRenamed("label", "component")


def bipartite_pagerank(
    edges: DataFrame,
    left: str,
    right: str,
    weight: str,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Weighted PageRank on an undirected bipartite graph.

    Solves ``r(v) = (1 - d)/N + d * sum_u r(u) w(u,v) / W(u)`` over all
    ``N`` nodes of both kinds, with ``W(u)`` the total edge weight at ``u``.
    Every node has an edge, so no rank leaks and the scores sum to 1.

    Updates alternate between the two kinds (right-hand nodes from the
    current left-hand scores, then left-hand nodes from the new right-hand
    ones), and each goes somewhat further than the equation says (Chebyshev
    acceleration, see :func:`_step_sizes`).  The fixed point is the same as for
    plain updates, but at the usual damping the error shrinks to a third
    per sweep instead of three quarters, so the edges are read far fewer times.  Stops when
    a sweep changes no score by more than ``tolerance`` of itself, which
    every ``damping`` below 1 reaches.
    Returns ``(side, id, score)`` with ``side`` ``'left'`` or ``'right'``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = edges.sparkSession
    tables = _RunTables(spark, "pagerank")
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r"), F.col(weight).cast("double").alias("w"))
    with tables.edges(e) as by:
        ranks = {end: tables.put(by[end].groupBy(end).agg(F.sum("w").alias("total"))) for end in ("r", "l")}
        n = sum(nodes.count() for nodes in ranks.values())
        if n == 0:
            return spark.createDataFrame([], "side string, id bigint, score double")
        ranks = {end: nodes.withColumn("score", F.lit(1.0 / n)) for end, nodes in ranks.items()}
        sizes = _step_sizes(damping)
        moving = True
        while moving:
            for known, wanted in (("l", "r"), ("r", "l")):
                given = F.sum(F.col("w") * F.col("score") / F.col("total"))
                due = by[known].join(ranks[known], known).groupBy(wanted).agg((given * damping + (1.0 - damping) / n).alias("due"))
                change = (F.col("due") - F.col("score")) * next(sizes)
                moved = due.join(ranks[wanted], wanted).select(wanted, "total", (F.col("score") + change).alias("score"), change.alias("change"))
                ranks[wanted] = tables.put(moved)
            moving = any(nodes.where(F.abs("change") > F.abs("score") * tolerance).limit(1).count() for nodes in ranks.values())
            ranks = {end: nodes.drop("change") for end, nodes in ranks.items()}
    found = [ranks[end].select(F.lit(side).alias("side"), F.col(end).alias("id"), "score") for end, side in (("l", "left"), ("r", "right"))]
    return found[0].unionByName(found[1])


def _step_sizes(damping: float) -> Iterator[float]:
    """How far each update goes towards its new value: 1, then the factors of the Chebyshev recurrence."""
    yield 1.0
    size = 2.0
    while True:
        size = 1.0 / (1.0 - damping**2 * size / 4.0)
        yield size


def bipartite_cores(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``side, id, links, core`` of every node of a bipartite graph.

    ``core`` is the largest number c such that the node belongs to a set of nodes that each have at least c links
    within the set.  ``edges`` has columns ``left`` and ``right`` (non-NULL) and no repeated rows.

    Every node starts with its number of links and is lowered to the largest c for which c neighbours still have c or
    more; what no step lowers any further is the core number.  Neighbours are counted by value before the shuffle, so
    a node with very many links sends few rows, and the values of each round are a stored table.
    """
    tables = _RunTables(edges.sparkSession, "cores")
    with tables.edges(edges.select(F.col(left).alias("l"), F.col(right).alias("r"))) as by:
        links = {end: by[end].groupBy(end).agg(F.count(F.lit(1)).alias("links")) for end in ("l", "r")}
        held = tables.put(links["r"].select("r", F.col("links").alias("core")))
        while True:
            near = _supported(by["r"], held, "r", "l")
            lowered = _supported(by["l"], near, "l", "r")
            compared = lowered.join(held.withColumnRenamed("core", "old"), "r")
            step = tables.put(compared.select("r", "core", (F.col("core") < F.col("old")).alias("changed")))
            held = step.select("r", "core")
            if step.where("changed").limit(1).count() == 0:
                break
        cores = {"l": _supported(by["r"], held, "r", "l"), "r": held}
        found = [
            cores[end].join(links[end], end).select(F.lit(side).alias("side"), F.col(end).alias("id"), "links", "core")
            for end, side in (("l", "left"), ("r", "right"))
        ]
        return tables.put(found[0].unionByName(found[1]))


def _supported(edges: DataFrame, cores: DataFrame, known: str, wanted: str) -> DataFrame:
    """For each ``wanted`` node the largest c such that c of its neighbours have a core of at least c."""
    by_value = edges.join(cores, known).groupBy(wanted, "core").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy(wanted).orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = by_value.select(wanted, F.least("core", F.sum("n").over(above)).alias("core"))
    return reached.groupBy(wanted).agg(F.max("core").alias("core"))
