"""Learned models with Spark ML: commit types, pull-request merge odds and commit forecasts.

The first two follow the same protocol: rows whose id is divisible by 5 are
held out of training, the fitted pipeline is saved in a new version folder
under ``model_dir`` (``_versions/v=000001/model`` ...), and the held-out score
(accuracy, or ROC AUC) is written next to it as a one-row metrics table.  A
version counts once its marker is written, after both parts.  The forecast saves its model and errors
the same way, and learns only from months before the first one it forecasts.  Training and scoring are distributed Spark ML jobs;
features are built with DataFrame aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.functions.columns import normalised_key
from commitscope.operators.relations import materialize
from commitscope.sources.sinks import current_path, mark_complete, next_version_path

HOLDOUT_MODULUS = 5
# Splits on white space and punctuation only, so CJK text and emoji stay tokens.
TOKEN_PATTERN = r"[\s\p{Punct}]+"


def is_held_out(id_col: str = "id"):
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


def write_metrics(spark: SparkSession, version: str, metrics: dict[str, float], rows: int) -> None:
    found = [(metric, float(value), int(rows)) for metric, value in metrics.items()]
    spark.createDataFrame(found, "metric string, value double, rows bigint").write.parquet(f"{version}/metrics")
    mark_complete(spark, version)


# --- commit type from message -------------------------------------------------------------


def commit_type_pipeline(num_features: int = 1 << 15) -> Pipeline:
    """Tokens and word pairs of the message, hashed, IDF-weighted, then multinomial logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, toLowercase=True, minTokenLength=1),
            NGram(n=2, inputCol="tokens", outputCol="pairs"),
            HashingTF(inputCol="tokens", outputCol="tf_tokens", numFeatures=num_features),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features),
            VectorAssembler(inputCols=["tf_tokens", "tf_pairs"], outputCol="tf"),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(maxIter=30, regParam=0.001, elasticNetParam=0.0, family="multinomial"),
        ]
    )


def commit_type_classifier(spark: SparkSession, log: DataFrame, model_dir: str) -> DataFrame:
    """Learn the normalised commit type from the message; predict it for every row.

    Labels are the trimmed, lower-cased type (NULL or empty is unlabelled).
    Rows with ``id % 5 == 0`` are held out.  Saves the model and the
    held-out accuracy in a new version folder under ``model_dir``.
    Returns ``id, predicted_type`` for every row, a NULL message included.
    """
    data = log.select("id", F.coalesce(F.col("msg"), F.lit("")).alias("text"), normalised_key("type").alias("label_text"))
    train = data.where(F.col("label_text").isNotNull() & ~is_held_out())
    model = commit_type_pipeline().fit(train)
    version = next_version_path(spark, model_dir)
    model.write().save(f"{version}/model")
    return score_commit_types(spark, model, data, version)


def score_commit_types(spark: SparkSession, model: PipelineModel, data: DataFrame, version: str) -> DataFrame:
    indexer = model.stages[0]
    scoring = PipelineModel(model.stages[1:])
    scored = scoring.transform(data)
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels).transform(scored)
    held = named.where(F.col("label_text").isNotNull() & is_held_out())
    acc = held.agg(F.avg((F.col("predicted_type") == F.col("label_text")).cast("double")), F.count(F.lit(1))).first()
    write_metrics(spark, version, {"held_out_accuracy": acc[0] or 0.0}, acc[1])
    return named.select("id", "predicted_type")


# --- pull-request merge odds ----------------------------------------------------------------

MERGE_FEATURES = (
    "links",
    "linked_commits",
    "known_commits",
    "log_inserted",
    "log_deleted",
    "log_modified",
    "bug_share",
    "feat_share",
    "fix_share",
    "repo_pull_requests",
    "repo_links",
)


def pull_request_features(prs: DataFrame, links: DataFrame, log: DataFrame) -> DataFrame:
    """Per pull request: link counts, linked commit sizes and types, and repository volume.

    Nothing is derived from any status.  Counts and sizes are log-scaled.
    """
    keyed = links.where("log_commit_id IS NOT NULL").join(
        log.select(
            F.col("id").alias("log_commit_id"),
            "number_of_inserted_line",
            "number_of_deleted_line",
            "number_of_modified_line",
            normalised_key("type").alias("t"),
            F.lower(F.col("msg")).alias("m"),
        ),
        "log_commit_id",
        "left",
    )
    # Links without a commit pass around the join, which would send them all to one task.
    linked = keyed.unionByName(links.where("log_commit_id IS NULL"), allowMissingColumns=True)
    per_pr = linked.groupBy("pull_request_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("log_commit_id").alias("linked_commits"),
        F.count("t").alias("known_commits"),
        F.sum("number_of_inserted_line").alias("log_inserted"),
        F.sum("number_of_deleted_line").alias("log_deleted"),
        F.sum("number_of_modified_line").alias("log_modified"),
        F.avg((F.col("t") == "bug").cast("double")).alias("bug_share"),
        F.avg((F.col("t") == "feat").cast("double")).alias("feat_share"),
        F.avg(F.col("m").contains("fix").cast("double")).alias("fix_share"),
    )
    base = prs.select("id", "repository_id").join(per_pr, prs["id"] == per_pr["pull_request_id"], "left").drop(
        "pull_request_id"
    )
    repo = base.groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("repo_pull_requests"), F.sum(F.coalesce(F.col("links"), F.lit(0))).alias("repo_links")
    )
    out = base.join(repo, "repository_id", "left")
    logged = {c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in MERGE_FEATURES}
    for share in ("bug_share", "feat_share", "fix_share"):
        logged[share] = F.coalesce(F.col(share), F.lit(0.0))
    return out.select("id", *[logged[c].alias(c) for c in MERGE_FEATURES])


def merge_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(MERGE_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=200, regParam=0.0001),
        ]
    )


def pull_request_merge_model(
    spark: SparkSession, prs: DataFrame, links: DataFrame, log: DataFrame, model_dir: str
) -> DataFrame:
    """Learn whether a decided pull request gets merged and score every pull request.

    Labels: trimmed, lower-cased status ``merged`` is 1 and ``closed`` is 0;
    others are unlabelled.  Pull requests with ``id % 5 == 0`` are held out.
    Saves the model and the held-out ROC AUC under ``model_dir``.  Returns
    ``id, merge_probability``.
    """
    feats = pull_request_features(prs, links, log)
    status = normalised_key("status")
    labels = prs.select(
        "id", F.when(status == "merged", F.lit(1.0)).when(status == "closed", F.lit(0.0)).alias("label")
    )
    data = materialize(feats.join(labels, "id"), "merge-features")
    train = data.where(F.col("label").isNotNull() & ~is_held_out())
    model = merge_pipeline().fit(train)
    version = next_version_path(spark, model_dir)
    model.write().save(f"{version}/model")
    scored = model.transform(data).withColumn("merge_probability", vector_to_array("probability")[1])
    held = scored.where(F.col("label").isNotNull() & is_held_out())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC")
    n_held = held.count()
    auc = evaluator.evaluate(held) if n_held else 0.0
    write_metrics(spark, version, {"held_out_roc_auc": auc}, n_held)
    return scored.select("id", "merge_probability")


# --- commits of the coming months ---------------------------------------------------------------

# Monthly means over so many months before a forecast.
FORECAST_WINDOWS = (1, 3, 6, 12)


def month_number(date: str):
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def recent_means(monthly: DataFrame, first: int, last: int) -> DataFrame:
    """Mean monthly commits over each window before every month from ``first`` to ``last``.

    ``monthly`` is ``(repository_id, month, commits)``.  Repositories without commits in the longest
    window before a month have no row for it.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(max(FORECAST_WINDOWS))))
    seen = monthly.select("repository_id", "commits", ahead.alias("age"), (F.col("month") + F.col("age")).alias("origin"))
    return (
        seen.where(F.col("origin").between(first, last))
        .groupBy("repository_id", "origin")
        .agg(*[(F.sum(F.when(F.col("age") <= n, F.col("commits")).otherwise(0)) / n).alias(f"mean_{n}") for n in FORECAST_WINDOWS])
    )


def repository_commit_forecast(
    spark: SparkSession, repos: DataFrame, log: DataFrame, model_dir: str, first_month: str, months: int = 3
) -> DataFrame:
    """Forecast each repository's commits for ``months`` months from ``first_month``, beside the real number.

    A linear model weighs the repository's recent monthly means.  It is fitted on the year before
    ``first_month``, each month of which is forecast from the months before it, and errors count
    in proportion to the expected number.  The forecast is the median of a Poisson distribution with the
    modelled mean, which keeps absolute errors small for quiet repositories.  Without earlier
    commits every forecast is 0 and no model is saved.  The summed absolute error, and that of
    repeating the last month, are written next to the model.
    """
    year, month = (int(part) for part in first_month.split("-")[:2])
    start = year * 12 + month - 1
    dated = log.where(F.col("date").isNotNull() & F.col("repository_id").isNotNull())
    monthly = materialize(
        dated.groupBy("repository_id", month_number("date").alias("month")).agg(F.count(F.lit(1)).alias("commits"))
    )
    history = monthly.where(F.col("month") < start)
    means = materialize(recent_means(history, start - 12, start))

    ahead = means.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    past = ahead.withColumn("month", F.col("origin") + F.col("step")).where(F.col("month") < start)
    training = past.join(history, ["repository_id", "month"], "left").fillna(0, ["commits"])
    training = training.withColumn("weight", 1 / (1 + F.col("mean_12")))
    features = VectorAssembler(inputCols=[f"mean_{n}" for n in FORECAST_WINDOWS], outputCol="features")
    regression = LinearRegression(labelCol="commits", weightCol="weight", fitIntercept=False, regParam=0.001)

    version = next_version_path(spark, model_dir)
    latest = means.where(F.col("origin") == start)
    expected = latest.select("repository_id", F.lit(0.0).alias("prediction"), "mean_1")
    if training.take(1):
        model = Pipeline(stages=[features, regression]).fit(training)
        model.write().save(f"{version}/model")
        expected = model.transform(latest).select("repository_id", "prediction", "mean_1")

    asked = repos.select(F.col("id").alias("repository_id"), F.explode(F.sequence(F.lit(start), F.lit(start + months - 1))).alias("month"))
    median = F.greatest(F.floor(F.col("prediction") + 1 / 3), F.lit(0)).cast("double")
    result = materialize(
        asked.join(expected, "repository_id", "left")
        .join(monthly, ["repository_id", "month"], "left")
        .select(
            "repository_id",
            F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
            F.coalesce(median, F.lit(0.0)).alias("predicted_commits"),
            F.coalesce("commits", F.lit(0)).alias("actual_commits"),
            F.coalesce("mean_1", F.lit(0.0)).alias("last_month"),
        )
    )
    error, repeated, rows = result.agg(
        F.sum(F.abs(F.col("predicted_commits") - F.col("actual_commits"))),
        F.sum(F.abs(F.col("last_month") - F.col("actual_commits"))),
        F.count(F.lit(1)),
    ).first()
    write_metrics(spark, version, {"absolute_error": error or 0.0, "absolute_error_of_last_month": repeated or 0.0}, rows)
    return result.drop("last_month")


def held_out_metric(spark: SparkSession, model_dir: str) -> DataFrame:
    """The metrics table of the latest complete training run under ``model_dir``."""
    return spark.read.parquet(f"{current_path(spark, model_dir)}/metrics")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """The pipeline of the latest complete training run under ``model_dir``."""
    return PipelineModel.load(f"{current_path(spark, model_dir)}/model")
