"""Relational building blocks: stored intermediates, joins, orders, row numbers, unions.

These are thin, declarative wrappers; Catalyst chooses the physical plan.  Two
rules hold throughout:

* Joins whose many side is the commit table aggregate that side first, so a
  hot repository or author is absorbed by partial (map-side) aggregation
  before any shuffle.
* No helper hints a broadcast.  Spark broadcasts a side only when its
  measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
  adaptive execution re-plans from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.columns import status_is
from commitscope.session import new_run_dir

def materialize(df: DataFrame, purpose: str = "materialize") -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and read it from there.

    Used where one intermediate result (an aggregate, much smaller than the
    commit table) feeds two branches of a plan: without it each branch
    would recompute the intermediate, scans and shuffles included.  The
    table is written once (an RDD checkpoint would compute its input twice,
    once to count and once to write), cuts the lineage so a lost executor is
    recovered from it, and gives the optimizer the real size.  The table
    stays in a run folder under ``spark.checkpoint.dir``.  Runs one job when
    called.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- joins -------------------------------------------------------------------


def known_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``key``, aggregated before any shuffle."""
    return df.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull()).distinct()


def keep_matching(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals some ``other_key`` (inner join to a key set)."""
    keys = known_keys(other, other_key, "__key")
    return df.join(keys, df[key] == keys["__key"], "left_semi")


def drop_matching(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NULL or equals no ``other_key``.

    Rows with a NULL key pass around the join, which would send them all to one task.
    """
    keys = known_keys(other, other_key, "__key")
    keyed = df.where(F.col(key).isNotNull())
    return keyed.join(keys, keyed[key] == keys["__key"], "left_anti").unionByName(df.where(F.col(key).isNull()))


def flag_matching(df: DataFrame, key: str, other: DataFrame, other_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``key`` equal some ``other_key``?

    Rows with a NULL key pass around the join, which would send them all to one task.
    """
    keys = known_keys(other, other_key, "__key").withColumn("__hit", F.lit(True))
    keyed = df.where(F.col(key).isNotNull())
    joined = keyed.join(keys, keyed[key] == keys["__key"], "left")
    flagged = joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__key", "__hit")
    return flagged.unionByName(df.where(F.col(key).isNull()).withColumn(flag, F.lit(False)))


def commits_with_authors(commit_stats: DataFrame, authors: DataFrame) -> DataFrame:
    """Attach the matched author (``matched_author_id``, ``author_name``); unknown authors kept."""
    a = authors.select(F.col("id").alias("matched_author_id"), F.col("name").alias("author_name"))
    return commit_stats.join(a, commit_stats["author_id"] == a["matched_author_id"], "left")


def members_to_pull_requests(members: DataFrame, links: DataFrame, prs: DataFrame) -> DataFrame:
    """Per contributor id: links whose commit id equals the contributor id.

    Returns ``contributor_id, member_rows, links, pull_requests``.  The bridge
    is aggregated per commit id and the membership per contributor before the
    join, so the result has one row per contributor and nothing fans out.
    """
    members_agg = members.groupBy("contributor_id").agg(F.count(F.lit(1)).alias("member_rows"))
    flagged = flag_matching(links.select("pull_request_id", "log_commit_id"), "pull_request_id", prs, "id", "pr_known")
    link_agg = (
        flagged.where(F.col("log_commit_id").isNotNull())
        .groupBy("log_commit_id")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.count_distinct(F.when(F.col("pr_known"), F.col("pull_request_id"))).alias("pull_requests"),
        )
    )
    return members_agg.join(link_agg, members_agg["contributor_id"] == link_agg["log_commit_id"], "left").select(
        "contributor_id",
        "member_rows",
        F.coalesce(F.col("links"), F.lit(0)).alias("links"),
        F.coalesce(F.col("pull_requests"), F.lit(0)).alias("pull_requests"),
    )


def member_counts(members: DataFrame) -> DataFrame:
    """Per repository: membership rows (repeats and NULL contributors included)."""
    return members.groupBy("repository_id").agg(F.count(F.lit(1)).alias("member_rows"))


def with_member_counts(df: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join to the per-repository membership count; repositories without members drop."""
    counts = member_counts(members)
    return df.join(counts, "repository_id", "inner")


def pull_request_counts(prs: DataFrame) -> DataFrame:
    """Per repository: total, merged and closed pull requests (status case folded)."""
    return prs.groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("p"),
        F.count_if(status_is("status", "merged")).alias("pm"),
        F.count_if(status_is("status", "closed")).alias("pc"),
    )


def with_pull_request_counts(df: DataFrame, prs: DataFrame) -> DataFrame:
    """Left join to the per-repository pull-request counts (0 where none)."""
    counts = pull_request_counts(prs).where(F.col("repository_id").isNotNull())
    joined = df.join(counts, "repository_id", "left")
    return joined.fillna(0, subset=["p", "pm", "pc"])


# --- aggregates --------------------------------------------------------------


def distinct_commits(commits: DataFrame, *cols: str) -> DataFrame:
    """One row per commit id.  Repeated rows of an id are exact copies, so any copy serves."""
    use = list(dict.fromkeys(["id", *cols])) if cols else commits.columns
    return commits.select(*use).dropDuplicates(["id"])


# --- ordering ----------------------------------------------------------------


def by_measure(col: str, keys: Sequence[str] = ()) -> list[Column]:
    """Largest ``col`` first and NULL last; ties by ``keys`` ascending with NULL first."""
    return [F.col(col).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]


def by_time(col: str) -> list[Column]:
    """Earliest first, NULL before all."""
    return [F.col(col).asc_nulls_first()]


def by_measure_within(group: str, col: str, keys: Sequence[str] = ()) -> list[Column]:
    """Group after group in ascending order, each by :func:`by_measure`."""
    return [F.col(group).asc_nulls_first(), *by_measure(col, keys)]


def keep_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``order``, computed once and kept on the executors' disks until it is unpersisted.

    Spark deals persisted rows to the configured number of partitions unless it is allowed to join small
    ones, so it is allowed to here: a short result stays in one partition, and is written as one file.
    """
    conf, key = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return df.orderBy(*order).persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(key, before)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one partition.

    The rows are range partitioned and sorted, each row takes its place within its partition (the
    placed rows are stored once), and a prefix sum over the per-partition counts (one row per
    partition, so its size is bounded by the partition count) shifts the places into global
    numbers.  ``order`` must be a total order for the numbering to be deterministic.

    An empty ``order`` numbers the rows as they lie and returns them so, without another sort or table.
    ``df`` must then come from :func:`keep_sorted`: no row may move between the counting and the numbering.
    """
    # The id holds the partition above bit 33 and the row's place in it, from 0, below.
    place = F.monotonically_increasing_id()
    if order:
        ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
        placed = materialize(ordered.withColumn("__place", place))
    else:
        placed = df.withColumn("__place", place)
    partition = F.shiftright("__place", 33)
    counts = placed.groupBy(partition.alias("__partition")).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__partition", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    place = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.join(F.broadcast(offsets), partition == F.col("__partition"))
        .withColumn(name, F.col("__offset") + place + 1)
        .drop("__place", "__partition", "__offset")
    )


# --- unions ------------------------------------------------------------------


def append_total_row(df: DataFrame, label_col: str, label: str, value_col: str, **fixed) -> DataFrame:
    """Detail rows followed by one labelled grand total of ``value_col`` (a UNION ALL).

    The total is 0 on empty input, unlike a rollup, which gives no total row
    there.  ``fixed`` sets other columns of the total row; the rest are NULL.
    """
    total = df.agg(F.coalesce(F.sum(value_col), F.lit(0)).cast(df.schema[value_col].dataType).alias(value_col))
    total = total.withColumn(label_col, F.lit(label))
    for name, value in fixed.items():
        total = total.withColumn(name, F.lit(value))
    for field in df.schema.fields:
        if field.name not in total.columns:
            total = total.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.unionByName(total.select(*df.columns))
