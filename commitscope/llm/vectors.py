"""Near-duplicate embeddings by sorted passes over random hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.components import smallest_reachable
from commitscope.llm.hot_keys import look_up
from commitscope.llm.storage import keep

PASSES = 12
WINDOW = 2048
SAMPLE = 4000
HASH_BITS = 63
BLOCK_VECTORS = 4096
_STEP = 256


class Sample(NamedTuple):
    """Sampled vectors of one length: ids, unit rows, and the first sampled id that each is linked with."""

    ids: np.ndarray
    units: np.ndarray
    first: np.ndarray


def similar_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    passes: int = PASSES,
    window: int = WINDOW,
    recall: float = 0.995,
) -> DataFrame:
    """``<id>, n_links, component_id, kept`` for every row.

    Vectors are linked when their cosine, in double precision, is at least ``cosine``.  Equal vectors are
    combined first.  In each pass the others are sorted by 63 random hashes in a row and compared with the
    ``window`` before them; components are the union over all passes.  A hash tells on which side of a random plane
    through a sampled vector a vector lies, so that a topic with many vectors is divided further than a small one.

    After every ``passes`` passes the links of ``SAMPLE`` vectors, found by comparing these with all others, are
    looked up in the components.  More passes follow until at least the share ``recall`` of the sampled groups is
    complete, so denser and larger tables get more passes.  Links are then counted exactly within components, in
    pairs of blocks: that work grows with the square of a component's different vectors.

    A null, empty or zero vector, or one with null or non-finite parts, has no links and is its own component;
    vectors of different lengths are never linked.  A row with a null id has no links.  Rows that repeat an
    id get one result: the most links and the smallest component among them.  An empty table gives an empty result.
    """
    kind = embeddings.select(vector_col).schema[0].dataType.simpleString()
    exact = kind if kind == "array<float>" else "array<double>"
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast(exact).alias("vector"))
    good = F.size("vector") > 0
    good &= F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good &= F.exists("vector", lambda x: x != 0)
    usable = rows.where("id is not null").where(F.coalesce(good, F.lit(False)))
    vectors = keep(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    components = _components(vectors, exact, cosine, passes, window, recall)
    counts = _link_counts(vectors, components, cosine)
    found = (
        vectors.join(components.join(counts, "node"), F.col("id") == F.col("node"), "left")
        .where("copies > 1 or node is not null")
        .select(
            "vector",
            "copies",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    results = look_up(usable, keep(found, "vector-groups"), "vector", "copies", usable.count())
    results = results.groupBy(F.col("id").alias("found")).agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.select("id").join(results, F.col("id") == F.col("found"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Rows of one length, scaled to unit length in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def near_pairs(left: np.ndarray, right: np.ndarray, left32: np.ndarray, right32: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit rows of ``left`` and ``right`` have a cosine of at least ``cosine``.

    Single precision settles all but the cosines within its rounding error of the limit.
    """
    error = (left.shape[1] + 4) * np.finfo(np.float32).eps
    cosines = left32 @ right32.T
    near = cosines >= np.float32(cosine - error)
    maybe = np.flatnonzero(near.any(axis=1))
    unsure = maybe[(near[maybe] & (cosines[maybe] <= np.float32(cosine + error))).any(axis=1)]
    near[unsure] = left[unsure] @ right.T >= cosine
    return near


def _components(vectors: DataFrame, kind: str, cosine: float, passes: int, window: int, recall: float) -> DataFrame:
    """``node, component`` of all linked vectors, after as many passes as the sampled links need."""
    sample = _draw(vectors, cosine)
    ids = [(int(i),) for part in sample.values() for i in part.ids]
    sampled = F.broadcast(vectors.sparkSession.createDataFrame(ids, "a bigint"))
    wanted = keep(vectors.select("id", "vector").mapInArrow(_sampled_links(sample, cosine), "a bigint, b bigint"), "sampled-links")
    components, done = None, 0
    while True:
        links = (
            vectors.select("id", "vector")
            .mapInArrow(_keys(sample, range(done, done + passes)), f"pass bigint, key bigint, id bigint, vector {kind}")
            .repartitionByRange("pass", "key", "id")
            .sortWithinPartitions("pass", "key", "id")
            .mapInArrow(_windows(cosine, window), "a bigint, b bigint")
        )
        if components is not None:
            links = links.union(components.select("node", "component"))
        components, done = keep(smallest_reachable(links), "vector-components"), done + passes
        of_sample = sampled.join(components, F.col("a") == F.col("node")).select("a", F.col("component").alias("group"))
        reached = F.coalesce(F.col("group") == F.col("component"), F.lit(False))
        share = (
            wanted.join(components, F.col("b") == F.col("node"), "left")
            .join(F.broadcast(of_sample), "a", "left")
            .groupBy("a")
            .agg(F.min(reached.cast("int")).alias("complete"))
            .agg(F.avg("complete"))
            .first()[0]
        )
        if share is None or share >= recall:
            return components


def _draw(vectors: DataFrame, cosine: float) -> dict[int, Sample]:
    """At most ``SAMPLE`` vectors by a hash of their ids, by length."""
    drawn: dict[int, list] = {}
    for row in vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect():
        drawn.setdefault(len(row["vector"]), []).append(row)
    sample = {}
    for length, rows in drawn.items():
        ids = np.array([row["id"] for row in rows])
        units = unit_rows(pa.array([row["vector"] for row in rows], pa.list_(pa.float64())))
        groups = np.arange(len(ids))
        spanning_links(units, groups, 0, cosine, len(ids))
        first = np.unique(groups, return_index=True, return_inverse=True)
        sample[length] = Sample(ids, units, ids[first[1][first[2]]])
    return sample


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = np.array([len(v) for v in batch.column("vector")])
    for length in np.unique(lengths).tolist():
        yield length, batch.filter(pa.array(lengths == length))


def _sampled_links(sample: dict[int, Sample], cosine: float):
    """Each vector that is linked with sampled ones, once for every group of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles = {length: part.units.astype(np.float32) for length, part in sample.items()}
        for length, part in (found for batch in batches for found in _by_length(batch)):
            if length not in sample:
                continue
            ids, units = part.column("id").to_numpy(), unit_rows(part.column("vector"))
            for start in range(0, len(ids), _STEP):
                rows = slice(start, start + _STEP)
                near = near_pairs(units[rows], sample[length].units, units[rows].astype(np.float32), singles[length], cosine)
                i, j = np.nonzero(near)
                pairs = np.unique(np.stack([sample[length].first[j], ids[rows][i]]), axis=1)
                yield _links(*pairs[:, pairs[0] != pairs[1]])

    return run


def _keys(sample: dict[int, Sample], numbers: range):
    """Every vector once for each pass, with its hashes in that pass as one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        places = np.int64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
        for length, part in (found for batch in batches for found in _by_length(batch)):
            units = unit_rows(part.column("vector"))
            for number in numbers:
                if (length, number) not in planes:
                    rng = np.random.default_rng([length, number])
                    directions = rng.standard_normal((length, HASH_BITS))
                    through = np.zeros((HASH_BITS, length))
                    if length in sample:
                        through = sample[length].units[rng.integers(0, len(sample[length].ids), HASH_BITS)]
                    planes[length, number] = directions, (through * directions.T).sum(axis=1)
                directions, offsets = planes[length, number]
                keys = (units @ directions > offsets) @ places
                label = pa.array(np.full(len(units), (number << 32) + length))
                yield pa.RecordBatch.from_arrays(
                    [label, pa.array(keys), part.column("id"), part.column("vector")], names=["pass", "key", "id", "vector"]
                )

    return run


def spanning_links(units: np.ndarray, groups: np.ndarray, fresh: int, cosine: float, window: int) -> list[tuple[int, int]]:
    """Links of at least ``cosine`` between rows at most ``window`` apart that join two ``groups``; merges them in place.

    Only pairs whose later row is at or after ``fresh`` are looked at.
    """
    links, units32 = [], units.astype(np.float32)
    for start in range(fresh, len(units), _STEP):
        end, low = min(start + _STEP, len(units)), max(0, start - window)
        near = near_pairs(units[start:end], units[low:end], units32[start:end], units32[low:end], cosine)
        near[np.arange(end - start), np.arange(start, end) - low] = False
        for i in np.flatnonzero(near.any(axis=1)):
            found = np.flatnonzero(near[i]) + low
            others, places = np.unique(groups[found], return_index=True)
            for group, place in zip(others, found[places], strict=True):
                if group != groups[start + i]:
                    links.append((int(place), int(start + i)))
                    groups[groups == groups[start + i]] = group
    return links


def _windows(cosine: float, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids, units, groups, number = None, np.empty(0, np.int64), None, np.empty(0, np.int64), 0
        for batch in batches:
            labels = batch.column("pass").to_numpy()
            for label in np.unique(labels):
                part = batch.filter(pa.array(labels == label))
                new = unit_rows(part.column("vector"))
                if label != last:
                    last, ids, units, groups = label, ids[:0], new[:0], groups[:0]
                fresh = len(ids)
                ids, units = np.r_[ids, part.column("id").to_numpy()], np.vstack([units, new])
                groups = np.r_[groups, np.arange(number, number + len(new))]
                number += len(new)
                links = np.array(spanning_links(units, groups, fresh, cosine, window), np.int64).reshape(-1, 2)
                yield _links(ids[links[:, 0]], ids[links[:, 1]])
                ids, units, groups = ids[-window:], units[-window:], groups[-window:]

    return run


def _link_counts(vectors: DataFrame, components: DataFrame, cosine: float) -> DataFrame:
    """``node, others``: how many rows with another vector each vector of a component is linked with.

    A component is dealt into blocks, and every two blocks meet in a task of their own.
    """
    sizes = keep(components.groupBy("component").agg(F.count("*").alias("size")), "component-sizes")
    dealt = (
        look_up(components, sizes, "component", "size", components.count())
        .withColumn("blocks", F.ceil(F.col("size") / F.lit(BLOCK_VECTORS)))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")
    )
    task = ["component", "low", "high"]
    return (
        vectors.join(dealt, F.col("id") == F.col("node"))
        .select(*task, "block", "id", "copies", "vector")
        .repartition(*task)
        .sortWithinPartitions(*task)
        .mapInArrow(_counts(cosine), "node bigint, n bigint")
        .groupBy("node")
        .agg(F.sum("n").alias("others"))
    )


def _counts(cosine: float):
    def counted(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Links inside a block where a task has one block, else across its two blocks."""
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, copies, blocks = (table.column(name).to_numpy() for name in ("id", "copies", "block"))
        units = unit_rows(table.column("vector").combine_chunks())
        units32, counts = units.astype(np.float32), np.zeros(len(ids), np.int64)
        own = table.column("low")[0] == table.column("high")[0]
        for start in range(0, len(ids), _STEP):
            rows = slice(start, start + _STEP)
            near = near_pairs(units[rows], units, units32[rows], units32, cosine)
            if own:
                near[np.arange(len(near)), np.arange(start, start + len(near))] = False
            else:
                near &= blocks[rows, None] != blocks[None, :]
            counts[rows] = near @ copies
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], names=["node", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []
        for batch in batches:
            tasks = np.stack([batch.column(name).to_numpy() for name in ("component", "low", "high")], axis=1)
            starts = np.flatnonzero(np.r_[True, (tasks[1:] != tasks[:-1]).any(axis=1)]) if len(tasks) else []
            for start, end in zip(starts, [*starts[1:], len(tasks)], strict=True):
                if held and tuple(tasks[start]) != task:
                    yield counted(held)
                    held = []
                task = tuple(tasks[start])
                held.append(batch.slice(start, end - start))
        if held:
            yield counted(held)

    return run


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
