"""Reports kept current from stored summaries, so that a refresh reads only what is new.

* :func:`add_commit_batch` adds a batch of commits to stored totals and publishes the contributor
  scorecard from them.
* :func:`add_author_days` adds commits to stored daily sketches of their authors, from which
  :func:`authors_in_period` answers any period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.functions.columns import commit_day
from commitscope.plans.metrics import DEFAULT_END, DEFAULT_START, repo_author_stats, scorecard_from_stats
from commitscope.sources.sinks import current_path, mark_complete, next_version_path, replace_table

# --- scorecard -------------------------------------------------------------------------


def merged_stats(stats: DataFrame) -> DataFrame:
    """Rows of several :func:`repo_author_stats` results as one row per repository and author."""
    merge = {"first_date": F.min, "last_date": F.max}
    keys = ["repository_id", "author_id"]
    return stats.groupBy(*keys).agg(*[merge.get(c, F.sum)(c).alias(c) for c in stats.columns if c not in keys])


def add_commit_batch(
    spark: SparkSession, batch: str, commits: DataFrame, repos: DataFrame, authors: DataFrame, out_root: str
) -> DataFrame:
    """Count ``commits`` once under the name ``batch`` and return the contributor scorecard of all batches so far.

    ``scorecard_totals`` keeps one row per repository and author and the names of the batches in it.  Both
    are written together as a new version, which readers see once it is complete: a run that stops before
    that leaves the old totals, and a batch that is delivered again is recognised by its name and not read.
    Names of repositories and authors are matched at every refresh, so a late or renamed one takes its old
    commits along.  The scorecard is published as table ``contributor_scorecard``.
    """
    root = f"{out_root.rstrip('/')}/scorecard_totals"
    current = current_path(spark, root)
    counted = spark.createDataFrame([(batch,)], "batch string")
    if current is not None:
        earlier = spark.read.parquet(f"{current}/batches")
        counted = None if earlier.where(F.col("batch") == batch).take(1) else counted.unionByName(earlier)
    if counted is not None:
        totals = repo_author_stats(commits)
        if current is not None:
            totals = merged_stats(totals.unionByName(spark.read.parquet(f"{current}/totals")))
        current = next_version_path(spark, root)
        totals.write.parquet(f"{current}/totals")
        counted.coalesce(1).write.parquet(f"{current}/batches")
        mark_complete(spark, current)
    scorecard = scorecard_from_stats(repos, spark.read.parquet(f"{current}/totals"), authors)
    return spark.read.parquet(replace_table(scorecard, f"{out_root.rstrip('/')}/contributor_scorecard"))


# --- authors in any period ---------------------------------------------------------------

# 2^14 registers: a standard error below 1%, and at most 16 KB for a repository's busiest day.
SKETCH_BITS = 14


def add_author_days(commits: DataFrame, root: str) -> None:
    """Add a sketch of the authors of each repository and day to the table at ``root``.

    Sketches of the same day are united when they are read, so later and backdated commits need no
    rewrite, and commits that are added again change nothing.  A day is kept also when none of its
    commits has an author.
    """
    days = commits.where(F.col("date").isNotNull()).groupBy("repository_id", commit_day("date").alias("day"))
    sketches = days.agg(F.hll_sketch_agg("author_id", SKETCH_BITS).alias("authors"))
    # Days lie together in the files, so a period reads only its own part.
    sketches.repartitionByRange("day").sortWithinPartitions("day").write.mode("append").parquet(root)


def authors_in_period(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """``repository_id, approx_authors``: different authors with commits from day ``start`` to before ``end``.

    One row per repository with commits in that time, and one with a NULL id for all commits together,
    with or without a repository.  Only the sketches are read.
    """
    day = F.col("day")
    period = spark.read.parquet(root).where((day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date")))
    united = F.hll_union_agg("authors")
    found = period.where(F.col("repository_id").isNotNull()).groupBy("repository_id").agg(united.alias("authors"))
    overall = period.agg(united.alias("authors")).select(F.lit(None).cast("bigint").alias("repository_id"), "authors")
    estimate = F.coalesce(F.hll_sketch_estimate("authors"), F.lit(0)).cast("double")
    return found.unionByName(overall).select("repository_id", estimate.alias("approx_authors"))
