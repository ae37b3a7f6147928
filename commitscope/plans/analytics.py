"""Analytics over the commit, author, repository and pull-request tables.

These go beyond the dashboard: data-quality views (orphans, dangling links,
repeated rows), per-repository and per-author profiles, time series, cohorts,
sessions, concentration measures and one-pass sketches.

Conventions:

* "Distinct commits" means one row per ``git_commit.id``; repeated rows of an
  id are exact copies (:func:`commitscope.operators.relations.distinct_commits`).
* Every per-group window in this module is bounded by calendar days, months
  or authors of one repository, never by the number of commits of a hot key.
  Where a time-ordered pass over all commits of an author is needed
  (:func:`coding_sessions`), the work is split by day and stitched back
  together on a per-day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.columns import (
    commit_day,
    commit_month,
    days_between,
    in_half_open_range,
    iso_weekday,
    message_contains,
    normalised_key,
    ratio_half_up,
    status_is,
)
from commitscope.operators.relations import distinct_commits, drop_matching, flag_matching, materialize
from commitscope.plans.metrics import DEFAULT_END, DEFAULT_START

# --- filters ---------------------------------------------------------------------


def commit_log_in_date_range(log: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """``commit_log`` rows with ``start <= date < end``, unchanged."""
    return log.where(in_half_open_range("date", start, end))


def messages_mentioning(log: DataFrame, word: str = "fix") -> DataFrame:
    """``id, msg`` of commits whose message contains ``word``, case folded."""
    return log.where(message_contains("msg", word)).select("id", "msg")


def pull_requests_with_status(prs: DataFrame, status: str = "merged") -> DataFrame:
    """Pull requests whose status equals ``status``, case folded, white space significant."""
    return prs.where(status_is("status", status)).select("id", "repository_id", "status")


# --- data quality ------------------------------------------------------------------


def orphan_git_commits(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Commit rows whose repository is NULL or unknown (what inner joins to repositories drop)."""
    return drop_matching(commits, "repository_id", repos, "id").select("id", "repository_id", "author_id", "date")


def git_commits_unknown_author(commits: DataFrame, authors: DataFrame) -> DataFrame:
    """Commit rows whose author is NULL or unknown; ``dangling`` when the id is set."""
    return drop_matching(commits, "author_id", authors, "id").select(
        "id", "repository_id", "author_id", F.col("author_id").isNotNull().alias("dangling")
    )


def idle_authors(authors: DataFrame, commits: DataFrame) -> DataFrame:
    """Author rows with no commit; the commit side is reduced to its distinct author ids first."""
    return drop_matching(authors, "id", commits, "author_id").select("id", "name")


def empty_repositories(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Repository rows with no commit."""
    return drop_matching(repos, "id", commits, "repository_id").select("id", "name")


def dangling_pull_commit_links(links: DataFrame, prs: DataFrame, log: DataFrame) -> DataFrame:
    """Bridge rows whose pull request or commit is missing."""
    with_pr = flag_matching(links, "pull_request_id", prs, "id", "__pr")
    with_both = flag_matching(with_pr, "log_commit_id", log, "id", "__log")
    return with_both.select(
        "id",
        "pull_request_id",
        "log_commit_id",
        (~F.col("__pr")).alias("missing_pull_request"),
        (~F.col("__log")).alias("missing_commit"),
    ).where(F.col("missing_pull_request") | F.col("missing_commit"))


def duplicate_git_commit_rows(commits: DataFrame) -> DataFrame:
    """Commit ids occurring in two or more rows, with the number of copies.

    ``identical`` is true when all copies agree in every column (NULLs equal):
    per column, either every copy is NULL, or none is and the smallest equals
    the largest.  This needs no distinct count over whole rows.
    """
    cols = [c for c in commits.columns if c != "id"]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in cols:
        aggs += [F.count(c).alias(f"__n_{c}"), F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}")]
    grouped = commits.groupBy("id").agg(*aggs).where(F.col("copies") >= 2)
    same = F.lit(True)
    for c in cols:
        n = F.col(f"__n_{c}")
        same = same & ((n == 0) | ((n == F.col("copies")) & F.col(f"__lo_{c}").eqNullSafe(F.col(f"__hi_{c}"))))
    return grouped.select("id", "copies", same.alias("identical"))


# --- per repository ----------------------------------------------------------------


def commits_per_repository(commits: DataFrame) -> DataFrame:
    """Per repository id (NULL and dangling included): rows, distinct commits, distinct authors.

    Rows are first grouped per ``(repository_id, id)``; copies share their
    author, so distinct authors over those groups equal distinct authors over
    rows.
    """
    per_commit = commits.groupBy("repository_id", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("author_id", ignorenulls=True).alias("author_id")
    )
    return per_commit.groupBy("repository_id").agg(
        F.sum("rows").alias("commit_rows"),
        F.count(F.lit(1)).alias("distinct_commits"),
        F.count_distinct("author_id").alias("distinct_authors"),
    )


def active_days_per_repository(log: DataFrame) -> DataFrame:
    """Per repository id of ``commit_log``: rows, distinct days with commits, distinct authors."""
    # Several distinct counts repeat their input rows, so commits are first reduced to author days.
    author_days = log.groupBy("repository_id", "author_id", commit_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return author_days.groupBy("repository_id").agg(
        F.sum("rows").alias("commits"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("author_id").alias("distinct_authors"),
    )


def repository_member_counts(members: DataFrame) -> DataFrame:
    """Per repository: membership rows and distinct non-NULL contributors."""
    return members.groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("member_rows"), F.count_distinct("contributor_id").alias("distinct_contributors")
    )


def repository_pull_request_counts(prs: DataFrame) -> DataFrame:
    """Per repository: total, merged and closed pull requests (case folded, white space significant)."""
    return (
        prs.where(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(
            F.count(F.lit(1)).alias("total_pull_requests"),
            F.count_if(status_is("status", "merged")).alias("merged_pull_requests"),
            F.count_if(status_is("status", "closed")).alias("closed_pull_requests"),
        )
    )


def pull_request_status_by_repository(prs: DataFrame) -> DataFrame:
    """Per repository: pull requests by trimmed, case-folded status, and the merge rate."""
    key = normalised_key("status")
    per = (
        prs.where(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(
            F.count_if(key == "merged").alias("merged"),
            F.count_if(key == "closed").alias("closed"),
            F.count_if(key == "open").alias("open"),
            F.count_if(key.isNull() | ~key.isin("merged", "closed", "open")).alias("other"),
        )
    )
    decided = F.col("merged") + F.col("closed")
    return per.withColumn("merge_rate", F.when(decided > 0, ratio_half_up(F.col("merged"), decided, 4)))


def repository_health_summary(
    repos: DataFrame, commits: DataFrame, prs: DataFrame, members: DataFrame
) -> DataFrame:
    """One row per repository: commits, authors, lines, churn per commit, complexity,
    active days, members, pull requests and merge rate."""
    c = distinct_commits(
        commits.where(F.col("repository_id").isNotNull()),
        "repository_id",
        "author_id",
        "date",
        "number_of_inserted_line",
        "number_of_deleted_line",
        "number_of_modified_line",
        "churn",
        "cyclomatic_complexity",
    )
    size = (
        F.coalesce(F.col("number_of_inserted_line"), F.lit(0))
        + F.coalesce(F.col("number_of_deleted_line"), F.lit(0))
        + F.coalesce(F.col("number_of_modified_line"), F.lit(0))
    )
    author_days = c.groupBy("repository_id", "author_id", commit_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum(size).alias("lines_changed"),
        F.sum("churn").alias("__churn"),
        F.sum("cyclomatic_complexity").alias("complexity"),
    )
    per_repo = author_days.groupBy("repository_id").agg(
        *[F.sum(name).alias(name) for name in ("commits", "lines_changed", "__churn", "complexity")],
        F.count_distinct("author_id").alias("authors"),
        F.count_distinct("day").alias("active_days"),
    )
    mem = (
        members.where(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(F.count_distinct("contributor_id").alias("members"))
    )
    key = normalised_key("status")
    pr = (
        prs.where(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(
            F.count(F.lit(1)).alias("pull_requests"),
            F.count_if(key == "merged").alias("__merged"),
            F.count_if(key == "closed").alias("__closed"),
        )
    )
    out = (
        repos.join(per_repo, repos["id"] == per_repo["repository_id"], "left")
        .drop("repository_id")
        .join(mem, repos["id"] == mem["repository_id"], "left")
        .drop("repository_id")
        .join(pr, repos["id"] == pr["repository_id"], "left")
        .drop("repository_id")
    )
    commits_n = F.coalesce(F.col("commits"), F.lit(0))
    decided = F.col("__merged") + F.col("__closed")
    return out.select(
        "id",
        "name",
        commits_n.alias("commits"),
        F.coalesce(F.col("authors"), F.lit(0)).alias("authors"),
        F.coalesce(F.col("lines_changed"), F.lit(0)).alias("lines_changed"),
        F.when(commits_n > 0, ratio_half_up(F.coalesce(F.col("__churn"), F.lit(0)), commits_n, 4)).alias(
            "churn_per_commit"
        ),
        "complexity",
        F.coalesce(F.col("active_days"), F.lit(0)).alias("active_days"),
        F.coalesce(F.col("members"), F.lit(0)).alias("members"),
        F.coalesce(F.col("pull_requests"), F.lit(0)).alias("pull_requests"),
        F.when(decided > 0, ratio_half_up(F.col("__merged"), decided, 4)).alias("merge_rate"),
    )


def monthly_repository_activity(commits: DataFrame) -> DataFrame:
    """Per repository and calendar month: distinct commits, authors and line sums."""
    c = distinct_commits(
        commits.where(F.col("date").isNotNull()),
        "repository_id",
        "author_id",
        "date",
        "number_of_inserted_line",
        "number_of_deleted_line",
    )
    return c.groupBy("repository_id", commit_month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("author_id").alias("authors"),
        F.sum("number_of_inserted_line").alias("inserted"),
        F.sum("number_of_deleted_line").alias("deleted"),
    )


def cumulative_lines_per_repository(commits: DataFrame) -> DataFrame:
    """Per repository and day: commits, lines inserted that day, and the running total.

    The running-sum window is partitioned by repository over one row per
    day, so its size is bounded by the calendar, not by the commits of a hot
    repository.
    """
    c = distinct_commits(
        commits.where(F.col("repository_id").isNotNull() & F.col("date").isNotNull()),
        "repository_id",
        "date",
        "number_of_inserted_line",
    )
    per_day = c.groupBy("repository_id", commit_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum(F.coalesce(F.col("number_of_inserted_line"), F.lit(0))).alias("day_inserted"),
    )
    w = Window.partitionBy("repository_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "repository_id", "day", "commits", "day_inserted", F.sum("day_inserted").over(w).alias("cumulative_inserted")
    )


def _author_repo_counts(commits: DataFrame) -> DataFrame:
    c = distinct_commits(
        commits.where(F.col("repository_id").isNotNull() & F.col("author_id").isNotNull()), "repository_id", "author_id"
    )
    return c.groupBy("repository_id", "author_id").agg(F.count(F.lit(1)).alias("commits"))


def bus_factor_per_repository(commits: DataFrame) -> DataFrame:
    """Per repository: the fewest authors whose commits make up at least half of its commits.

    Authors are grouped by their commit count first, so the running sum
    walks one row per distinct count value of a repository (at most about
    ``sqrt(2 * commits)`` rows), not one row per author.  In the level where
    the running total first reaches half, only as many authors as needed are
    taken.
    """
    per_author = _author_repo_counts(commits)
    levels = per_author.groupBy("repository_id", F.col("commits").alias("cnt")).agg(F.count(F.lit(1)).alias("k"))
    w_all = Window.partitionBy("repository_id")
    w_before = Window.partitionBy("repository_id").orderBy(F.col("cnt").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    walk = levels.select(
        "repository_id",
        "cnt",
        "k",
        F.sum(F.col("cnt") * F.col("k")).over(w_all).alias("total"),
        F.sum("k").over(w_all).alias("authors"),
        F.coalesce(F.sum(F.col("cnt") * F.col("k")).over(w_before), F.lit(0)).alias("before"),
        F.coalesce(F.sum("k").over(w_before), F.lit(0)).alias("authors_before"),
    )
    crossing = walk.where(
        (F.lit(2) * F.col("before") < F.col("total"))
        & (F.lit(2) * (F.col("before") + F.col("cnt") * F.col("k")) >= F.col("total"))
    )
    need = F.col("total") - F.lit(2) * F.col("before")
    take = F.call_function("div", need + F.lit(2) * F.col("cnt") - F.lit(1), F.lit(2) * F.col("cnt"))
    return crossing.select(
        "repository_id",
        F.col("total").alias("commits"),
        "authors",
        (F.col("authors_before") + take).cast("bigint").alias("bus_factor"),
    )


def top_contributors_per_repository(commits: DataFrame, n: int = 3) -> DataFrame:
    """Per repository: its ``n`` authors with the most distinct commits, ranked from 1.

    The ``row_number() <= n`` filter lets Spark insert a per-partition group
    limit before the window's shuffle, so a repository with many authors
    ships only ``n`` candidates from each partition.
    """
    per_author = materialize(_author_repo_counts(commits))
    w_rank = Window.partitionBy("repository_id").orderBy(F.col("commits").desc(), F.col("author_id").asc())
    ranked = per_author.withColumn("rank", F.row_number().over(w_rank)).where(F.col("rank") <= n)
    totals = per_author.groupBy("repository_id").agg(F.sum("commits").alias("__total"))
    return ranked.join(totals, "repository_id").select(
        "repository_id",
        F.col("rank").cast("int").alias("rank"),
        "author_id",
        "commits",
        ratio_half_up("commits", "__total", 4).alias("share"),
    )


def hashes_in_several_repositories(commits: DataFrame) -> DataFrame:
    """Commit hashes found in two or more repositories, with the smallest repository id.

    The smallest and largest repository of a hash differ exactly when it has several, so the
    search keeps two numbers a hash however many repositories hold it.
    """
    per_sha = (
        commits.where(F.col("repository_id").isNotNull())
        .groupBy("sha")
        .agg(F.min("repository_id").alias("first_repository_id"), F.max("repository_id").alias("__last"))
    )
    return per_sha.where(F.col("first_repository_id") < F.col("__last")).drop("__last")


def fork_shared_commits(commits: DataFrame) -> DataFrame:
    """Commit hashes present in two or more repositories, a sign of forks.

    Repositories and commit ids are counted exactly, and only for the hashes found in several
    repositories.  ``commit_ids`` counts the distinct ids of all rows with the hash.
    """
    shared = commits.select("sha", "repository_id", "id").join(hashes_in_several_repositories(commits), "sha")
    return shared.groupBy("sha", "first_repository_id").agg(
        F.count_distinct("repository_id").alias("repositories"), F.count_distinct("id").alias("commit_ids")
    ).select("sha", "repositories", "commit_ids", "first_repository_id")


# --- per author --------------------------------------------------------------------


GIT_COMMIT_MEASURES = (
    "number_of_inserted_line",
    "number_of_deleted_line",
    "number_of_modified_line",
    "churn",
    "help_others",
    "legacy_refactor",
    "new_work",
    "impact",
    "cyclomatic_complexity",
)


def git_commit_measure_totals(commits: DataFrame) -> DataFrame:
    """One row: commit rows (repeats included) and the sum of every stored measure."""
    return commits.agg(F.count(F.lit(1)).alias("commit_rows"), *[F.sum(c).alias(c) for c in GIT_COMMIT_MEASURES])


def author_first_last_commit(commits: DataFrame) -> DataFrame:
    """Per author id (NULL included): distinct commits, first and last commit, days between."""
    per_author = commits.groupBy("author_id").agg(
        F.count_distinct("id").alias("distinct_commits"),
        F.min("date").alias("first_commit"),
        F.max("date").alias("last_commit"),
    )
    return per_author.withColumn("span_days", days_between("first_commit", "last_commit"))


def author_cross_repository_profile(authors: DataFrame, commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Per author row: commits, known repositories, orphan commits, first and last commit."""
    c = distinct_commits(commits.where(F.col("author_id").isNotNull()), "author_id", "repository_id", "date")
    per_pair = c.groupBy("author_id", "repository_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    flagged = flag_matching(per_pair, "repository_id", repos, "id", "__known")
    per_author = flagged.groupBy("author_id").agg(
        F.sum("n").alias("commits"),
        F.count_if("__known").alias("repositories"),
        F.sum(F.when(~F.col("__known"), F.col("n"))).alias("orphan_commits"),
        F.min("first").alias("first_commit"),
        F.max("last").alias("last_commit"),
    )
    joined = authors.join(per_author, authors["id"] == per_author["author_id"], "left")
    return joined.select(
        "id",
        "name",
        F.coalesce(F.col("commits"), F.lit(0)).alias("commits"),
        F.coalesce(F.col("repositories"), F.lit(0)).alias("repositories"),
        F.coalesce(F.col("orphan_commits"), F.lit(0)).alias("orphan_commits"),
        "first_commit",
        "last_commit",
        days_between("first_commit", "last_commit").alias("span_days"),
    )


def author_longest_inactivity_gap(commits: DataFrame) -> DataFrame:
    """Per author: distinct commit days and the longest gap between consecutive ones.

    The window runs over one row per (author, day): its size is bounded by
    the calendar however many commits an author makes.  ``gap_end`` is the
    later day of the longest gap, the earliest on ties.
    """
    days = (
        commits.where(F.col("author_id").isNotNull() & F.col("date").isNotNull())
        .select("author_id", commit_day("date").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("author_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff(F.col("day"), F.lag("day").over(w)))
    return gaps.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("commit_days"),
        F.max("gap").cast("int").alias("longest_gap_days"),
        F.min_by(F.col("day"), F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), F.col("day")))).alias("__end"),
    ).select(
        "author_id",
        "commit_days",
        "longest_gap_days",
        F.when(F.col("longest_gap_days").isNotNull(), F.col("__end")).alias("gap_end"),
    )


def coding_sessions(commits: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Per author: working sessions, runs of commits with no gap over ``gap_hours``.

    Commits sharing an author, an instant and a repository are first collapsed into one row by a
    map-side-combined aggregate, so a bot that stamps millions of commits with one time becomes
    one row a repository.  Sessions are then found per (author, day) with a lag window, and
    stitched across midnight on a table with one row per (author, day): a day's first local
    session continues the previous day's last one when the gap is short enough, and a forward
    fill finds where each chain began.  No task orders all commits of one author, and
    repositories stay rows until they are counted, however long a session lasts.
    """
    gap = F.expr(f"INTERVAL {int(gap_hours)} HOURS")
    c = distinct_commits(
        commits.where(F.col("author_id").isNotNull() & F.col("date").isNotNull()), "author_id", "date", "repository_id"
    )
    instants = (
        c.groupBy("author_id", "date", "repository_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", commit_day("date"))
    )
    w_local = Window.partitionBy("author_id", "day").orderBy("date")
    so_far = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("date").over(w_local)
    starts = instants.withColumn("__start", F.when(prev.isNull() | (F.col("date") > prev + gap), F.col("date")))
    local = starts.select(
        "*", F.count("__start").over(so_far).alias("local_no"), F.max("__start").over(so_far).alias("first")
    )
    sessions = materialize(
        local.groupBy("author_id", "day", "local_no", "first", "repository_id").agg(
            F.max("date").alias("last"), F.sum("n").alias("commits")
        )
    )
    per_day = sessions.groupBy("author_id", "day").agg(
        F.max("local_no").alias("k"),
        F.min("first").alias("day_first"),
        F.max("last").alias("day_last"),
        F.max("first").alias("last_session_first"),
    )
    w_day = Window.partitionBy("author_id").orderBy("day")
    prev_last = F.lag("day_last").over(w_day)
    chained = per_day.withColumn("cont", prev_last.isNotNull() & (F.col("day_first") <= prev_last + gap))
    anchored = chained.withColumn(
        "anchor", F.when((F.col("k") >= 2) | ~F.col("cont"), F.col("last_session_first"))
    ).withColumn(
        "root", F.last("anchor", ignorenulls=True).over(w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    roots = anchored.select("author_id", "day", "cont", F.lag("root").over(w_day).alias("prev_root"))
    keyed = sessions.join(roots, ["author_id", "day"]).withColumn(
        "session_start", F.when((F.col("local_no") == 1) & F.col("cont"), F.col("prev_root")).otherwise(F.col("first"))
    )
    return keyed.groupBy("author_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("commits").alias("commits"),
        F.count_distinct("repository_id").alias("repositories"),
    )


def new_contributors_per_month(commits: DataFrame) -> DataFrame:
    """Per repository and month: authors whose first commit to that repository falls in it."""
    first = (
        commits.where(F.col("repository_id").isNotNull() & F.col("author_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("repository_id", "author_id")
        .agg(F.min("date").alias("first"))
    )
    return first.groupBy("repository_id", commit_month("first").alias("month")).agg(
        F.count(F.lit(1)).alias("new_authors")
    )


def contributor_retention_cohorts(commits: DataFrame) -> DataFrame:
    """Monthly cohorts of authors by first commit month, and how many are active in each later month."""
    active = materialize(
        commits.where(F.col("author_id").isNotNull() & F.col("date").isNotNull())
        .select("author_id", commit_month("date").alias("month"))
        .distinct()
    )
    cohort = active.groupBy("author_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohort, "author_id")
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = joined.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_authors")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_authors", "cohort_size")


def commit_hour_weekday_profile(commits: DataFrame) -> DataFrame:
    """Distinct dated commits by ISO weekday (1 Monday) and hour of day, times as stored."""
    c = distinct_commits(commits.where(F.col("date").isNotNull()), "date")
    return c.groupBy(iso_weekday("date").cast("int").alias("weekday"), F.hour("date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("commits")
    )


# --- commit_log ----------------------------------------------------------------------


def commit_type_monthly_mix(log: DataFrame) -> DataFrame:
    """Per month and normalised commit type: commits and their share of the month.

    The share window is partitioned by month over one row per type, so it
    stays small.
    """
    per = (
        log.where(F.col("date").isNotNull())
        .groupBy(commit_month("date").alias("month"), normalised_key("type").alias("type_key"))
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    month_total = F.sum("commits").over(Window.partitionBy("month"))
    return per.select("month", "type_key", "commits", ratio_half_up(F.col("commits"), month_total, 4).alias("share"))


# --- sketches ---------------------------------------------------------------------


def approx_distinct_authors_per_repository(commits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per repository: exact row count and a HyperLogLog++ estimate of distinct authors.

    With ``rsd = 0.01`` a 5% error is five standard errors away.  The sketch
    is merged across partitions, so the estimate costs one pass and a fixed
    amount of memory per repository however many commits it has.
    """
    return (
        commits.where(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(
            F.count(F.lit(1)).alias("commit_rows"),
            F.approx_count_distinct("author_id", rsd).cast("double").alias("approx_authors"),
        )
    )


def approx_commit_size_quantiles(commits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per repository: distinct commits and approximate median and 90th percentile of their size.

    Size is inserted + deleted + modified lines with NULL as 0.  The
    percentile sketch has rank error ``1/accuracy`` (0.0001 by default).
    """
    c = distinct_commits(
        commits.where(F.col("repository_id").isNotNull()),
        "repository_id",
        "number_of_inserted_line",
        "number_of_deleted_line",
        "number_of_modified_line",
    )
    size = (
        F.coalesce(F.col("number_of_inserted_line"), F.lit(0))
        + F.coalesce(F.col("number_of_deleted_line"), F.lit(0))
        + F.coalesce(F.col("number_of_modified_line"), F.lit(0))
    )
    q = c.groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("commits"), F.percentile_approx(size, [0.5, 0.9], accuracy).alias("__q")
    )
    return q.select(
        "repository_id", "commits", F.col("__q")[0].cast("bigint").alias("p50"), F.col("__q")[1].cast("bigint").alias("p90")
    )


def approx_heavy_hitter_authors(commits: DataFrame, share: float = 0.01) -> DataFrame:
    """Authors with at least ``share`` of all commit rows, in one scan.

    The per-author counts are combined map-side, so the scan ships at most
    one row per author per partition; they are materialized once, and the
    total row count is a scalar subquery over them, so the table is read
    once.  The counts are exact, which meets any approximation
    bound.
    """
    per_author = materialize(commits.groupBy("author_id").agg(F.count(F.lit(1)).alias("est_rows")))
    total = per_author.agg(F.sum("est_rows")).scalar()
    return per_author.where(F.col("author_id").isNotNull() & (F.col("est_rows") >= F.lit(share) * total)).select(
        "author_id", "est_rows"
    )


# --- SQL statements of the same results, run by the tests in DuckDB ------------------------
# Tables are views named as the sources.  Ratios use the exact integer form of
# half-up rounding: (20000 * a + b) // (2 * b) / 10000.

COMMIT_LOG_IN_DATE_RANGE_SQL = """
SELECT * FROM commit_log WHERE date >= TIMESTAMP '2023-01-01' AND date < TIMESTAMP '2024-06-01'
"""

MESSAGES_MENTIONING_SQL = """
SELECT id, msg FROM commit_log WHERE contains(lower(msg), 'fix')
"""

PULL_REQUESTS_WITH_STATUS_SQL = """
SELECT id, repository_id, status FROM pull_request WHERE lower(status) = 'merged'
"""

ORPHAN_GIT_COMMITS_SQL = """
SELECT id, repository_id, author_id, date FROM git_commit gc
WHERE gc.repository_id IS NULL OR gc.repository_id NOT IN (SELECT id FROM repository)
"""

GIT_COMMITS_UNKNOWN_AUTHOR_SQL = """
SELECT id, repository_id, author_id, author_id IS NOT NULL AS dangling FROM git_commit
WHERE author_id IS NULL OR author_id NOT IN (SELECT id FROM git_author)
"""

IDLE_AUTHORS_SQL = """
SELECT id, name FROM git_author
WHERE id NOT IN (SELECT author_id FROM git_commit WHERE author_id IS NOT NULL)
"""

EMPTY_REPOSITORIES_SQL = """
SELECT id, name FROM repository
WHERE id NOT IN (SELECT repository_id FROM git_commit WHERE repository_id IS NOT NULL)
"""

DANGLING_PULL_COMMIT_LINKS_SQL = """
SELECT * FROM (
  SELECT pc.id, pc.pull_request_id, pc.log_commit_id,
    pc.pull_request_id NOT IN (SELECT id FROM pull_request) AS missing_pull_request,
    (pc.log_commit_id IS NULL OR pc.log_commit_id NOT IN (SELECT id FROM commit_log)) AS missing_commit
  FROM pull_commit pc) t
WHERE missing_pull_request OR missing_commit
"""

DUPLICATE_GIT_COMMIT_ROWS_SQL = """
SELECT id, CAST(COUNT(*) AS BIGINT) AS copies,
  COUNT(DISTINCT (repository_id, author_id, date, sha, number_of_inserted_line, number_of_deleted_line,
    number_of_modified_line, churn, help_others, legacy_refactor, new_work, impact, cyclomatic_complexity)) = 1
    AS identical
FROM git_commit GROUP BY id HAVING COUNT(*) >= 2
"""

COMMITS_PER_REPOSITORY_SQL = """
SELECT repository_id, CAST(COUNT(*) AS BIGINT) AS commit_rows, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_commits,
  CAST(COUNT(DISTINCT author_id) AS BIGINT) AS distinct_authors
FROM git_commit GROUP BY repository_id
"""

ACTIVE_DAYS_PER_REPOSITORY_SQL = """
SELECT repository_id, CAST(COUNT(*) AS BIGINT) AS commits, CAST(COUNT(DISTINCT CAST(date AS DATE)) AS BIGINT) AS active_days,
  CAST(COUNT(DISTINCT author_id) AS BIGINT) AS distinct_authors
FROM commit_log GROUP BY repository_id
"""

GIT_COMMIT_MEASURE_TOTALS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS commit_rows,
  CAST(SUM(number_of_inserted_line) AS BIGINT) AS number_of_inserted_line,
  CAST(SUM(number_of_deleted_line) AS BIGINT) AS number_of_deleted_line,
  CAST(SUM(number_of_modified_line) AS BIGINT) AS number_of_modified_line,
  CAST(SUM(churn) AS BIGINT) AS churn, CAST(SUM(help_others) AS BIGINT) AS help_others,
  CAST(SUM(legacy_refactor) AS BIGINT) AS legacy_refactor, CAST(SUM(new_work) AS BIGINT) AS new_work,
  SUM(impact) AS impact, CAST(SUM(cyclomatic_complexity) AS BIGINT) AS cyclomatic_complexity
FROM git_commit
"""

AUTHOR_FIRST_LAST_COMMIT_SQL = """
SELECT author_id, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_commits, MIN(date) AS first_commit, MAX(date) AS last_commit,
  CAST(date_diff('day', CAST(MIN(date) AS DATE), CAST(MAX(date) AS DATE)) AS INTEGER) AS span_days
FROM git_commit GROUP BY author_id
"""

REPOSITORY_MEMBER_COUNTS_SQL = """
SELECT repository_id, CAST(COUNT(*) AS BIGINT) AS member_rows, CAST(COUNT(DISTINCT contributor_id) AS BIGINT)
  AS distinct_contributors
FROM repository_contributor GROUP BY repository_id
"""

REPOSITORY_PULL_REQUEST_COUNTS_SQL = """
SELECT repository_id, CAST(COUNT(*) AS BIGINT) AS total_pull_requests,
  CAST(COUNT(*) FILTER (WHERE lower(status) = 'merged') AS BIGINT) AS merged_pull_requests,
  CAST(COUNT(*) FILTER (WHERE lower(status) = 'closed') AS BIGINT) AS closed_pull_requests
FROM pull_request WHERE repository_id IS NOT NULL GROUP BY repository_id
"""

PULL_REQUEST_STATUS_BY_REPOSITORY_SQL = """
WITH p AS (SELECT repository_id, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS s
           FROM pull_request WHERE repository_id IS NOT NULL),
c AS (SELECT repository_id, COUNT(*) FILTER (WHERE s = 'merged') AS merged, COUNT(*) FILTER (WHERE s = 'closed') AS closed,
        COUNT(*) FILTER (WHERE s = 'open') AS open,
        COUNT(*) FILTER (WHERE s IS NULL OR s NOT IN ('merged', 'closed', 'open')) AS other
      FROM p GROUP BY repository_id)
SELECT repository_id, CAST(merged AS BIGINT) AS merged, CAST(closed AS BIGINT) AS closed, CAST(open AS BIGINT) AS open,
  CAST(other AS BIGINT) AS other,
  CASE WHEN merged + closed > 0 THEN ((20000 * merged + merged + closed) // (2 * (merged + closed))) / 10000.0 END
    AS merge_rate
FROM c
"""

MONTHLY_REPOSITORY_ACTIVITY_SQL = """
WITH c AS (SELECT DISTINCT id, repository_id, author_id, date, number_of_inserted_line, number_of_deleted_line
           FROM git_commit WHERE date IS NOT NULL)
SELECT repository_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS commits,
  CAST(COUNT(DISTINCT author_id) AS BIGINT) AS authors, CAST(SUM(number_of_inserted_line) AS BIGINT) AS inserted,
  CAST(SUM(number_of_deleted_line) AS BIGINT) AS deleted
FROM c GROUP BY 1, 2
"""

CUMULATIVE_LINES_PER_REPOSITORY_SQL = """
WITH c AS (SELECT DISTINCT id, repository_id, date, number_of_inserted_line FROM git_commit
           WHERE repository_id IS NOT NULL AND date IS NOT NULL),
d AS (SELECT repository_id, CAST(date AS DATE) AS day, COUNT(*) AS commits,
        SUM(COALESCE(number_of_inserted_line, 0)) AS day_inserted FROM c GROUP BY 1, 2)
SELECT repository_id, day, CAST(commits AS BIGINT) AS commits, CAST(day_inserted AS BIGINT) AS day_inserted,
  CAST(SUM(day_inserted) OVER (PARTITION BY repository_id ORDER BY day) AS BIGINT) AS cumulative_inserted
FROM d
"""

BUS_FACTOR_PER_REPOSITORY_SQL = """
WITH c AS (SELECT DISTINCT id, repository_id, author_id FROM git_commit
           WHERE repository_id IS NOT NULL AND author_id IS NOT NULL),
a AS (SELECT repository_id, author_id, COUNT(*) AS n FROM c GROUP BY 1, 2),
r AS (SELECT repository_id, n,
        SUM(n) OVER (PARTITION BY repository_id ORDER BY n DESC, author_id ROWS UNBOUNDED PRECEDING) AS run,
        ROW_NUMBER() OVER (PARTITION BY repository_id ORDER BY n DESC, author_id) AS b,
        SUM(n) OVER (PARTITION BY repository_id) AS total, COUNT(*) OVER (PARTITION BY repository_id) AS authors
      FROM a)
SELECT repository_id, CAST(MAX(total) AS BIGINT) AS commits, CAST(MAX(authors) AS BIGINT) AS authors,
  CAST(MIN(b) FILTER (WHERE 2 * run >= total) AS BIGINT) AS bus_factor
FROM r GROUP BY repository_id
"""

TOP_CONTRIBUTORS_PER_REPOSITORY_SQL = """
WITH c AS (SELECT DISTINCT id, repository_id, author_id FROM git_commit
           WHERE repository_id IS NOT NULL AND author_id IS NOT NULL),
a AS (SELECT repository_id, author_id, COUNT(*) AS n FROM c GROUP BY 1, 2),
r AS (SELECT repository_id, author_id, n, SUM(n) OVER (PARTITION BY repository_id) AS total,
        ROW_NUMBER() OVER (PARTITION BY repository_id ORDER BY n DESC, author_id) AS rk FROM a)
SELECT repository_id, CAST(rk AS INTEGER) AS rank, author_id, CAST(n AS BIGINT) AS commits,
  ((20000 * n + total) // (2 * total)) / 10000.0 AS share
FROM r WHERE rk <= 3
"""

FORK_SHARED_COMMITS_SQL = """
SELECT sha, CAST(COUNT(DISTINCT repository_id) AS BIGINT) AS repositories, CAST(COUNT(DISTINCT id) AS BIGINT) AS commit_ids,
  MIN(repository_id) AS first_repository_id
FROM git_commit GROUP BY sha HAVING COUNT(DISTINCT repository_id) >= 2
"""

NEW_CONTRIBUTORS_PER_MONTH_SQL = """
WITH f AS (SELECT repository_id, author_id, MIN(date) AS first FROM git_commit
           WHERE repository_id IS NOT NULL AND author_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT repository_id, CAST(date_trunc('month', first) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS new_authors
FROM f GROUP BY 1, 2
"""

CONTRIBUTOR_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT author_id, CAST(date_trunc('month', date) AS DATE) AS month FROM git_commit
           WHERE author_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT author_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
  CAST(COUNT(*) AS BIGINT) AS active_authors, CAST(ANY_VALUE(s.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN c USING (author_id) JOIN s USING (cohort_month) GROUP BY 1, 2
"""

COMMIT_HOUR_WEEKDAY_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT id, date FROM git_commit WHERE date IS NOT NULL)
SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS commits
FROM c GROUP BY 1, 2
"""

COMMIT_TYPE_MONTHLY_MIX_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month,
             NULLIF(lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')), '') AS type_key
           FROM commit_log WHERE date IS NOT NULL),
g AS (SELECT month, type_key, COUNT(*) AS commits FROM t GROUP BY 1, 2)
SELECT month, type_key, CAST(commits AS BIGINT) AS commits,
  ((20000 * commits + SUM(commits) OVER (PARTITION BY month)) // (2 * SUM(commits) OVER (PARTITION BY month))) / 10000.0
    AS share
FROM g
"""

AUTHOR_LONGEST_INACTIVITY_GAP_SQL = """
WITH d AS (SELECT DISTINCT author_id, CAST(date AS DATE) AS day FROM git_commit
           WHERE author_id IS NOT NULL AND date IS NOT NULL),
g AS (SELECT author_id, day, date_diff('day', LAG(day) OVER (PARTITION BY author_id ORDER BY day), day) AS gap FROM d),
h AS (SELECT *, MAX(gap) OVER (PARTITION BY author_id) AS mg FROM g)
SELECT author_id, CAST(COUNT(*) AS BIGINT) AS commit_days, CAST(MAX(gap) AS INTEGER) AS longest_gap_days,
  MIN(day) FILTER (WHERE gap = mg) AS gap_end
FROM h GROUP BY author_id
"""

CODING_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT id, author_id, date, repository_id FROM git_commit
           WHERE author_id IS NOT NULL AND date IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(date) OVER w IS NULL OR date > LAG(date) OVER w + INTERVAL 2 HOUR THEN 1 ELSE 0 END AS nw
      FROM c WINDOW w AS (PARTITION BY author_id ORDER BY date, id)),
s AS (SELECT *, SUM(nw) OVER (PARTITION BY author_id ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT author_id, MIN(date) AS session_start, MAX(date) AS session_end, CAST(COUNT(*) AS BIGINT) AS commits,
  CAST(COUNT(DISTINCT repository_id) AS BIGINT) AS repositories
FROM s GROUP BY author_id, sid
"""

AUTHOR_CROSS_REPOSITORY_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT id, author_id, repository_id, date FROM git_commit WHERE author_id IS NOT NULL),
k AS (SELECT c.*, r.id IS NOT NULL AS known FROM c LEFT JOIN repository r ON r.id = c.repository_id),
p AS (SELECT author_id, COUNT(*) AS commits, COUNT(DISTINCT CASE WHEN known THEN repository_id END) AS repositories,
        COUNT(*) FILTER (WHERE NOT known) AS orphan_commits, MIN(date) AS first_commit, MAX(date) AS last_commit
      FROM k GROUP BY author_id)
SELECT ga.id, ga.name, CAST(COALESCE(p.commits, 0) AS BIGINT) AS commits,
  CAST(COALESCE(p.repositories, 0) AS BIGINT) AS repositories, CAST(COALESCE(p.orphan_commits, 0) AS BIGINT) AS orphan_commits,
  p.first_commit, p.last_commit,
  CAST(date_diff('day', CAST(p.first_commit AS DATE), CAST(p.last_commit AS DATE)) AS INTEGER) AS span_days
FROM git_author ga LEFT JOIN p ON p.author_id = ga.id
"""

REPOSITORY_HEALTH_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT id, repository_id, author_id, date, number_of_inserted_line, number_of_deleted_line,
             number_of_modified_line, churn, cyclomatic_complexity FROM git_commit WHERE repository_id IS NOT NULL),
pc AS (SELECT repository_id, COUNT(*) AS commits, COUNT(DISTINCT author_id) AS authors,
         SUM(COALESCE(number_of_inserted_line, 0) + COALESCE(number_of_deleted_line, 0)
             + COALESCE(number_of_modified_line, 0)) AS lines_changed,
         COALESCE(SUM(churn), 0) AS churn, SUM(cyclomatic_complexity) AS complexity,
         COUNT(DISTINCT CAST(date AS DATE)) AS active_days FROM c GROUP BY 1),
m AS (SELECT repository_id, COUNT(DISTINCT contributor_id) AS members FROM repository_contributor GROUP BY 1),
p AS (SELECT repository_id, COUNT(*) AS pull_requests,
        COUNT(*) FILTER (WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'merged') AS merged,
        COUNT(*) FILTER (WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'closed') AS closed
      FROM pull_request GROUP BY 1)
SELECT r.id, r.name, CAST(COALESCE(pc.commits, 0) AS BIGINT) AS commits, CAST(COALESCE(pc.authors, 0) AS BIGINT) AS authors,
  CAST(COALESCE(pc.lines_changed, 0) AS BIGINT) AS lines_changed,
  CASE WHEN pc.commits > 0 THEN ((20000 * pc.churn + pc.commits) // (2 * pc.commits)) / 10000.0 END AS churn_per_commit,
  CAST(pc.complexity AS BIGINT) AS complexity, CAST(COALESCE(pc.active_days, 0) AS BIGINT) AS active_days,
  CAST(COALESCE(m.members, 0) AS BIGINT) AS members, CAST(COALESCE(p.pull_requests, 0) AS BIGINT) AS pull_requests,
  CASE WHEN p.merged + p.closed > 0
       THEN ((20000 * p.merged + p.merged + p.closed) // (2 * (p.merged + p.closed))) / 10000.0 END AS merge_rate
FROM repository r LEFT JOIN pc ON pc.repository_id = r.id LEFT JOIN m ON m.repository_id = r.id
LEFT JOIN p ON p.repository_id = r.id
"""
