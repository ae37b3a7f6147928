"""Graph views of the commit table: collaboration components, fork families, PageRank, cores.

All of them start from a bipartite edge table (author-repository or
hash-repository) built with aggregates, then run the iterative operators of
:mod:`commitscope.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.operators.graph import bipartite_components, bipartite_cores, bipartite_pagerank
from commitscope.operators.relations import distinct_commits
from commitscope.plans.analytics import hashes_in_several_repositories


def _with_component_size(labels: DataFrame, node: str, label: str, size: str) -> DataFrame:
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).alias(size))
    return labels.join(sizes, label).select(node, label, size)


def _who_commits_where(commits: DataFrame) -> DataFrame:
    both = F.col("repository_id").isNotNull() & F.col("author_id").isNotNull()
    return commits.where(both).select("author_id", "repository_id").distinct()


def repository_collaboration_components(commits: DataFrame) -> DataFrame:
    """Repositories linked, directly or through a chain, by authors who committed to both.

    ``component_id`` is the smallest repository id of the component.  A
    repository whose authors commit nowhere else is a component of size 1.
    """
    labels = bipartite_components(_who_commits_where(commits), "author_id", "repository_id").withColumnRenamed("component", "component_id")
    return _with_component_size(labels, "repository_id", "component_id", "component_size")


def fork_families(commits: DataFrame) -> DataFrame:
    """Repositories connected, directly or through a chain, by sharing a commit hash.

    Only hashes present in two or more repositories can link anything, so
    the edge table keeps just those before the iteration starts.  Returns
    the repositories linked to at least one other, with the smallest
    repository id of the family and its size.
    """
    pairs = commits.where(F.col("repository_id").isNotNull()).select("sha", "repository_id")
    edges = pairs.join(hashes_in_several_repositories(commits), "sha", "left_semi").distinct()
    labels = bipartite_components(edges, "sha", "repository_id").withColumnRenamed("component", "family_id")
    return _with_component_size(labels, "repository_id", "family_id", "family_size")


def author_repository_rank(commits: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over authors and repositories joined by commits.

    Edges are weighted by distinct commits of the author in the repository.
    Returns ``kind`` (``author`` or ``repository``), ``node_id`` and ``score``.
    """
    c = distinct_commits(
        commits.where(F.col("author_id").isNotNull() & F.col("repository_id").isNotNull()), "author_id", "repository_id"
    )
    edges = c.groupBy("author_id", "repository_id").agg(F.count(F.lit(1)).alias("w"))
    ranks = bipartite_pagerank(edges, "author_id", "repository_id", "w", damping)
    return ranks.select(_kind(), F.col("id").alias("node_id"), "score")


def core_contributors(commits: DataFrame) -> DataFrame:
    """How deep each author and repository sits in the network of who commits where.

    Returns ``kind`` (``author`` or ``repository``), ``node_id``, ``links`` (distinct repositories of an author, or
    authors of a repository) and ``core``, see :func:`commitscope.operators.graph.bipartite_cores`.
    """
    cores = bipartite_cores(_who_commits_where(commits), "author_id", "repository_id")
    return cores.select(_kind(), F.col("id").alias("node_id"), "links", F.col("core").cast("int").alias("core"))


def _kind() -> Column:
    return F.when(F.col("side") == "left", F.lit("author")).otherwise(F.lit("repository")).alias("kind")
