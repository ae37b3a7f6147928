"""Repositories a contributor is likely to join next, learned from who joined which."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitscope.functions.columns import normalised_key
from commitscope.operators.relations import global_row_number, materialize
from commitscope.plans.learning import write_metrics
from commitscope.plans.metrics import DEFAULT_END
from commitscope.sources.sinks import next_version_path


def first_joins(events: DataFrame) -> DataFrame:
    """``contributor_id, repository_id, joined``: when each contributor first joined each repository."""
    joins = events.where((normalised_key("kind") == "joined") & F.col("contributor_id").isNotNull() & F.col("date").isNotNull())
    return joins.where("repository_id IS NOT NULL").groupBy("contributor_id", "repository_id").agg(F.min("date").alias("joined"))


def repository_suggestions(
    spark: SparkSession, events: DataFrame, model_dir: str, start: str = DEFAULT_END, k: int = 10
) -> DataFrame:
    """``contributor_id, rank, repository_id``: up to ``k`` repositories that each contributor has not joined before ``start``.

    A matrix factorisation learns from the memberships that began before ``start`` only.  It is saved in a new
    version folder under ``model_dir`` with the number of later memberships that were suggested, beside the number
    reached by offering everyone the repositories with the most members.  Contributors are asked in classes of about as
    many known repositories, so those with very many do not lengthen the lists of all others.  Without
    earlier memberships there are no suggestions and no model.
    """
    pairs = materialize(first_joins(events), "first-joins")
    early = F.col("joined") < F.lit(start).cast("timestamp_ntz")
    known = pairs.where(early)
    if not known.take(1):
        return spark.createDataFrame([], "contributor_id bigint, rank int, repository_id bigint")
    # The factorisation needs small whole numbers as ids: repositories by falling number of members, contributors by id.
    popular = known.groupBy("repository_id").agg(F.count(F.lit(1)).alias("members"))
    items = materialize(global_row_number(popular, [F.desc("members"), F.col("repository_id")], "item"), "suggestion-items")
    people = known.groupBy("contributor_id").agg(F.count(F.lit(1)).alias("known"))
    users = materialize(global_row_number(people, [F.col("contributor_id")], "user"), "suggestion-users")
    numbered = pairs.join(items, "repository_id").join(users, "contributor_id").select(
        F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"), early.alias("early")
    )
    numbered = materialize(numbered, "suggestion-pairs")
    learned = numbered.where("early").select("user", "item", F.lit(1.0).alias("joined"))
    als = ALS(rank=16, maxIter=8, regParam=0.1, alpha=20.0, implicitPrefs=True, seed=1, userCol="user", itemCol="item", ratingCol="joined")
    model = als.fit(learned)
    version = next_version_path(spark, model_dir)
    model.write().save(f"{version}/model")

    size = F.floor(F.log2("known") / 2).cast("int")
    asked = []
    for row in users.select(size.alias("size")).distinct().collect():
        some = users.where(size == row["size"]).select(F.col("user").cast("int").alias("user"))
        asked.append(model.recommendForUserSubset(some, k + 4 ** (row["size"] + 1)))
    offered = reduce(DataFrame.union, asked).select("user", F.posexplode("recommendations").alias("place", "offer"))
    new = offered.select("user", "place", F.col("offer.item").alias("item")).join(learned, ["user", "item"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user").orderBy("place"))
    suggested = materialize(new.withColumn("rank", rank).where(F.col("rank") <= k), "suggestions")

    later = numbered.where("NOT early")
    hits = later.join(suggested, ["user", "item"], "left_semi").count()
    write_metrics(spark, version, {"hits": hits, "hits_of_most_joined": most_joined_hits(numbered, k)}, later.count())
    return suggested.join(items, "item").join(users, "user").select("contributor_id", "rank", "repository_id")


def most_joined_hits(numbered: DataFrame, k: int) -> int:
    """Later memberships among the ``k`` repositories with the most members that the contributor did not know.

    Items are numbered by falling number of members, so an item's place among those open to a contributor is its
    number less the known ones before it.
    """
    before = Window.partitionBy("user").orderBy("item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.col("item") - F.sum(F.col("early").cast("int")).over(before)
    return numbered.select("early", place.alias("place")).where(~F.col("early") & (F.col("place") <= k)).count()
