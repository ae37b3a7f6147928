"""Mixing of sources to target weights, by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.llm.ordering import with_total_before
from commitscope.llm.storage import keep

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_EPOCHS = 2.0


def mix_plan(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each row: ``<id>, size, source_size, target, taken, repeats, quality``.

    Sizes are words.  Sources, in order of their names with null last, have ``weights`` in turn
    and share ``share`` times all words; a source gives at most ``most_epochs`` times its own
    size, and what that leaves over goes to the others by weight.

    Within a source every document is taken whole once per complete epoch of the target.  The
    fraction that remains is a sample: each document draws an exponential key with its
    quality as the rate, keys are sorted, and documents are taken while their running total fits,
    the last one if at least half of it does.  Quality is lexical variety, distinct words over the root of all words.

    Keys come from ids and ``seed``, so reruns agree.  Null or empty texts have size 0 and take 0
    words; a null source is a source of its own; an empty table gives an empty plan.
    """
    return _taken(documents, id_col, text_col, source_col, weights, share, most_epochs, seed).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("repeats")).alias("taken"),
        "repeats",
        "quality",
    )


def mixed_rows(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``documents``, each as often as :func:`mix_plan` takes it.

    The sampled documents of a source are those up to a last key, so a row is settled where it is read,
    by its own key and its source's last one; texts are not shuffled.  Rows that repeat the id and text
    at that key are all taken.
    """
    taken = _taken(documents, id_col, text_col, source_col, weights, share, most_epochs, seed)
    last = F.max(F.when(F.col("sampled") == 1, F.struct("key", "id")))
    cuts = keep(taken.groupBy("source").agg(F.max("epochs").alias("_mix_epochs"), last.alias("_mix_last")), "mix-cuts")
    cuts = cuts.withColumnRenamed("source", "_mix_source")
    number = F.col(id_col).cast("bigint")
    drawn = F.struct(_key(number, F.col("_mix_quality"), seed).alias("key"), number.alias("id"))
    times = F.col("_mix_epochs") + F.coalesce((drawn <= F.col("_mix_last")).cast("bigint"), F.lit(0))
    return (
        documents.withColumn("_mix_quality", _quality(text_col))
        .join(cuts, F.col(source_col).cast("string").eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
        .select(*documents.columns)
    )


def _key(number: Column, quality: Column, seed: int) -> Column:
    """The exponential key of a document, with its quality as the rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), number), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / quality


def _taken(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    source_col: str,
    weights: Sequence[float],
    share: float,
    most_epochs: float,
    seed: int,
) -> DataFrame:
    """Every document with its source's target, its key, and the epochs and sample that take it."""
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).cast("string").alias("source")
    )
    sized = keep(rows.mapInArrow(_sizes, "id bigint, source string, size bigint, quality double"), "mix-sizes")
    sources = keep(_targets(sized, weights, share, most_epochs), "mix-targets")
    drawn = sized.join(sources.select("source", "source_rank"), sized["source"].eqNullSafe(sources["source"])).select(
        "id", "size", "quality", "source_rank", _key(F.col("id"), F.col("quality"), seed).alias("key")
    )
    ordered = with_total_before(drawn, "source_rank", [F.col("key"), F.col("id")], "size", "mix-order")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budget = F.col("target") - epochs * F.col("source_size")
    sampled = ((F.col("total_before") + F.col("size") / 2 <= budget) & (budget > 0)).cast("bigint")
    return (
        ordered.join(sources, "source_rank")
        .withColumn("epochs", epochs)
        .withColumn("sampled", sampled)
        .withColumn("repeats", F.col("epochs") + F.col("sampled"))
    )


def _measure(text: str | None) -> tuple[int, float]:
    """Words of a text, and its distinct words over the root of all words."""
    words = (text or "").encode("utf-8", "replace").split()
    return len(words), float(len(set(words)) / np.sqrt(len(words))) if words else 1.0


def _quality(text_col: str) -> Column:
    """The quality of each text.  Marked as not deterministic, so that Spark computes it only once a row."""

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series([_measure(text)[1] for text in texts], dtype="float64")

    return quality.asNondeterministic()(F.col(text_col))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, qualities = [], []
        for text in batch.column("text"):
            size, quality = _measure(text.as_py())
            sizes.append(size)
            qualities.append(quality)
        columns = [batch.column("id"), batch.column("source"), pa.array(sizes, pa.int64()), pa.array(qualities, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "source", "size", "quality"])


def _targets(sized: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """``source, source_size, source_rank, target`` with one row per source.

    A source is full when its limit is at most its weight's part of what the sources
    with higher limits per weight leave; the others then split the rest by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    all_sources = Window.orderBy("per_weight", "source_rank")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_rank") % len(weights) + 1).cast("int"))
    ranked = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", F.row_number().over(by_name).cast("bigint") - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(most_epochs))
        .withColumn("per_weight", F.col("most") / F.col("weight"))
    )
    before = all_sources.rowsBetween(Window.unboundedPreceding, -1)
    after = all_sources.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    rated = ranked.withColumn("rate", rate).withColumn("full", F.col("per_weight") <= F.col("rate"))
    open_rate = F.min(F.when(~F.col("full"), F.struct("per_weight", "source_rank", "rate"))).over(everything)["rate"]
    return rated.select(
        "source",
        "source_size",
        "source_rank",
        F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * open_rate).alias("target"),
    )
