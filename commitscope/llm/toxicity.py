"""Severity of toxic text by cumulative-link ordinal regression on sparse word features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.llm.storage import keep
from commitscope.llm.worker_cache import let_go

SAMPLE_PER_GRADE = 4000
LEAST_DOCUMENTS = 5
MOST_FEATURES = 5000
LEAST_DEVIATIONS = 3.0
PREFIXES = (4, 5, 6, 7)
_LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The whole word, and its beginnings of a few lengths, which inflected forms share."""
    return [f"={word}", *[word[:n] for n in PREFIXES if len(word) > n]]


@dataclass
class SeverityModel:
    """One weight per feature, shared by all thresholds; ``cuts[k]`` belongs to grades above ``k``."""

    weights: dict[str, float]
    cuts: list[float]

    def expected(self, margin: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of the probability to lie above."""
        return _logistic(margin[:, None] + np.array(self.cuts, float)[None, :]).sum(axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_severity(
    documents: DataFrame,
    grades: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    sample_per_grade: int = SAMPLE_PER_GRADE,
    most_features: int | None = MOST_FEATURES,
) -> SeverityModel:
    """Fit on at most ``sample_per_grade`` labelled documents of each grade, picked by a hash of their ids.

    ``grades`` holds grades 0, 1, 2, ... by id; rows with a null id or grade are ignored.  Spark
    draws the sample, extracts its features and keeps the ``most_features`` most telling ones, or all telling
    ones where it is None.  The rows that reach the fit are bounded by the sample whatever the size of the tables.
    Sampled grades are weighted back to their frequency.  With fewer than two grades the expected
    severity is that grade, or 0 without labels.
    """
    grades = grades.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
    counts = {row["grade"]: row["count"] for row in grades.groupBy("grade").count().collect()}
    top = max(counts, default=0)
    if len(counts) < 2:
        return SeverityModel({}, [500.0] * top)
    parts = [
        grades.where(F.col("grade") == grade).orderBy(F.xxhash64("id"), "id").limit(sample_per_grade) for grade in counts
    ]
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = keep(
        rows.join(reduce(DataFrame.union, parts), "id").select("grade", "text").mapInArrow(
            _extract, "grade int, features array<string>"
        ),
        "severity-sample",
    )
    sizes = {row["grade"]: row["count"] for row in sample.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        return SeverityModel({}, [500.0] * max(sizes, default=0))
    telling = _telling(sample.select("grade", F.explode(F.array_distinct("features")).alias("feature")), sizes, most_features)
    names = sorted(row["feature"] for row in telling.collect())
    rows, columns, values, sampled = [], [], [], []
    for i, row in enumerate(sample.mapInArrow(_index(names), "grade int, columns array<int>, n array<int>").collect()):
        sampled.append(row["grade"])
        rows.append(np.full(len(row["columns"]), i))
        columns.append(np.array(row["columns"], int))
        values.append(np.sqrt(np.array(row["n"], float)))
    weights, cuts = fit_ordinal(
        np.array(sampled),
        np.array([counts[grade] / sizes[grade] for grade in sampled]),
        *(np.concatenate(parts) for parts in (rows, columns, values)),
        len(names),
    )
    return SeverityModel(dict(zip(names, weights.tolist(), strict=True)), cuts.tolist())


def _index(names: list[str]):
    """Sampled documents as column numbers of ``names`` and how many of their words have each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: i for i, name in enumerate(names)}
        for batch in batches:
            found = [Counter(number[f] for f in features if f in number) for features in batch.column("features").to_pylist()]
            lists = [[sorted(c) for c in found], [[c[i] for i in sorted(c)] for c in found]]
            arrays = [pa.array(part, pa.list_(pa.int32())) for part in lists]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), *arrays], names=["grade", "columns", "n"])

    return run


def _telling(found: DataFrame, sizes: dict[int, int], most: int | None) -> DataFrame:
    """Features whose share of documents differs most between grade 0 and the grades above, in standard errors."""
    clean = max(1, sizes.get(0, 0))
    graded = max(1, sum(n for grade, n in sizes.items() if grade > 0))
    pooled = F.col("documents") / (clean + graded)
    difference = F.col("above") / graded - (F.col("documents") - F.col("above")) / clean
    deviations = F.abs(difference) / F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(1e-9)) * (1 / clean + 1 / graded))
    telling = (
        found.groupBy("feature")
        .agg(F.count("*").alias("documents"), F.count_if(F.col("grade") > 0).alias("above"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .withColumn("deviations", deviations)
        .where(F.col("deviations") >= LEAST_DEVIATIONS)
    )
    if most is not None:
        telling = telling.orderBy(F.desc("deviations"), "feature").limit(most)
    return telling.select("feature")


def fit_ordinal(
    grades: np.ndarray,
    weights: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    features: int,
    penalty: float = 1e-4,
    steps: int = 400,
    rate: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and descending cuts of P(grade > k) = logistic(w x + c_k), by maximum likelihood.

    The sparse matrix x is given as ``rows, columns, values``.  The likelihood of a grade is the
    difference of its two neighbouring thresholds; gaps between cuts are exponentials, so
    they keep their order.  Adam steps with an L2 ``penalty`` on ``w``.
    """
    top = int(grades.max())
    share = weights / weights.sum()
    above = np.array([share[grades > k].sum() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    first = np.log(above / (1 - above))
    gaps = np.log(np.maximum(-np.diff(first), 1e-3))
    state = np.r_[np.zeros(features), first[0], gaps]
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        w, gap = state[:features], np.exp(state[features + 1 :])
        cuts = state[features] - np.r_[0, np.cumsum(gap)]
        margin = np.bincount(rows, w[columns] * values, len(grades))
        over = np.column_stack([np.ones(len(grades)), _logistic(margin[:, None] + cuts), np.zeros(len(grades))])
        slope = over * (1 - over)
        here = np.arange(len(grades))
        chance = np.maximum(over[here, grades] - over[here, grades + 1], 1e-12)
        lower, upper = share * slope[here, grades] / chance, share * slope[here, grades + 1] / chance
        by_cut = np.bincount(grades, lower, top + 2)[1 : top + 1] - np.bincount(grades + 1, upper, top + 2)[1 : top + 1]
        by_gap = -np.cumsum(by_cut[::-1])[::-1][1:] * gap
        by_weight = np.bincount(columns, (lower - upper)[rows] * values, features) - penalty * w
        gradient = np.r_[by_weight, by_cut.sum(), by_gap]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        state = state + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return state[:features], state[features] - np.r_[0, np.cumsum(np.exp(state[features + 1 :]))]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text"):
            words = set(_LETTERS.findall((text.as_py() or "").lower()))
            found.append(sorted(feature for word in words for feature in word_features(word)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.array(found, pa.list_(pa.string()))], names=["grade", "features"]
        )


class _Hits(dict):
    """Maps a word to those of its features that have a weight."""

    def __init__(self, weights: dict[str, float], limit: int = 500_000):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= self.limit:
            self.clear()
        self[word] = hits = tuple(f for f in word_features(word) if f in self.weights)
        return hits


def severity_of(model: SeverityModel, text_col: str = "text") -> Column:
    """The expected grade of a text, as a column.

    A feature counts by the root of the number of distinct words that have it.  Whole texts
    are read; a null one counts as empty and gets the severity of a text without any known feature.
    """

    @F.pandas_udf("double")
    def expected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        let_go()
        hits = _Hits(model.weights)
        for texts in batches:
            margins = []
            for text in texts:
                words = set(_LETTERS.findall((text or "").lower()))
                found = Counter(chain.from_iterable(map(hits.__getitem__, words)))
                margins.append(sum(model.weights[f] * n**0.5 for f, n in sorted(found.items())))
            yield pd.Series(model.expected(np.array(margins, float)))

    return expected(F.coalesce(F.col(text_col), F.lit("")))


def severity(
    documents: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text", toxic_from: float = 0.5
) -> DataFrame:
    """``<id>, severity, toxic`` for every row, in one pass without a shuffle."""
    graded = documents.select(id_col, severity_of(model, text_col).alias("severity"))
    return graded.withColumn("toxic", F.col("severity") >= toxic_from)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from 0/1 labels: 0 clean, 1 toxic, 2 toxic in a text that is also of low quality."""
    worse = F.coalesce(F.col("quality"), F.lit(1)) == 0
    return labels.select("doc_id", (F.col("toxic") * F.when(worse, 2).otherwise(1)).alias("grade"))
