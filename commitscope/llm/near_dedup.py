"""Near-duplicate documents by word shingles: SetSketch candidates, verified on full sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.components import smallest_reachable
from commitscope.llm.hot_keys import look_up
from commitscope.llm.setsketch import may_reach, multipliers, sketch
from commitscope.llm.storage import keep
from commitscope.llm.words import folded_words, shingle_hashes
from commitscope.llm.worker_cache import let_go

SHINGLE_WORDS = 5
BAND_ROWS = 6
BANDS = 40
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 400_000
FILTER_SLOTS = 1 << 20


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 75,
    shingle_words: int = SHINGLE_WORDS,
    band_rows: int = BAND_ROWS,
    bands: int = BANDS,
) -> DataFrame:
    """The component of every row: ``<id>, n_shingles, component_id, kept``.

    Two documents are linked when at least ``percent`` of the union of their
    sets of ``shingle_words``-word shingles is shared.  ``component_id`` is the
    smallest id reachable by links, and that document is kept.

    1. Each text becomes a digest of its set and ``band_rows * bands`` SetSketch registers.
       Equal sets are one class from here on, so copies cost nothing more.
    2. Classes that agree on a whole band of registers are candidates.  The
       smallest id of a band is its host, and every class visits its hosts once, however
       many bands they share.
    3. All visitors of a host are compared with each other by the joint likelihood of their
       registers.  A host with many visitors is split into blocks, and each pair of blocks is
       one task key of bounded size.
    4. Only documents with a likely partner move with their texts, to the same task keys, and are
       compared on full shingle sets.
    5. Links are joined into components.

    At the threshold the default bands miss one pair in 10,000, fewer above it.
    Ids are expected to be unique: rows that repeat an id with another text share its component.
    A null id or a text without words is linked with nothing; its ``component_id`` is its own id.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = keep(
        rows.mapInArrow(
            _sketches(shingle_words, band_rows * bands), "id bigint, n_shingles bigint, digest binary, registers binary"
        ),
        "shingle-sketches",
    )
    classes = keep(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
        "shingle-classes",
    )
    links = _verified_links(rows, classes, percent / 100, shingle_words, band_rows, bands)
    reached = smallest_reachable(links)
    labels = keep(
        classes.join(reached, classes["rep"] == reached["node"], "left").select(
            "digest", "copies", F.coalesce("component", "rep").alias("component_id")
        ),
        "shingle-components",
    )
    found = look_up(sketches.where("n_shingles > 0 and id is not null"), labels, "digest", "copies", sketches.count())
    alone = sketches.where("n_shingles = 0 or id is null").withColumn("component_id", F.col("id"))
    columns = ["id", "n_shingles", "component_id"]
    return (
        found.select(*columns)
        .union(alone.select(*columns))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def _verified_links(
    rows: DataFrame, classes: DataFrame, similarity: float, shingle_words: int, band_rows: int, bands: int
) -> DataFrame:
    bands_of = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * band_rows + 1, F.lit(band_rows))),
    )
    banded = classes.select("rep", F.explode(bands_of).alias("band"))
    hosts = banded.groupBy("band").agg(F.min("rep").alias("host"), F.max("rep").alias("last")).where("host < last")
    visits = keep(banded.join(hosts.select("band", "host"), "band").select("host", "rep").distinct(), "near-visits")
    load = keep(
        visits.join(classes.select("rep", "n_shingles"), "rep")
        .groupBy("host")
        .agg(
            F.count("*").alias("visitors"),
            F.ceil(
                F.greatest(F.count("*") / F.lit(BLOCK_DOCUMENTS), F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))
            ).alias("blocks"),
        ),
        "near-hosts",
    )
    dealt = (
        look_up(visits, load, "host", "visitors", visits.count())
        .join(classes.select("rep", "n_shingles", "registers"), "rep")
        .withColumn("block", F.pmod(F.xxhash64("rep", "host"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .where("other != block or blocks = 1")
        .select(
            F.xxhash64("host", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
            "rep", "n_shingles", "registers",
        )
    )
    likely = keep(
        dealt.repartition("task")
        .sortWithinPartitions("task", "rep")
        .mapInArrow(_likely(similarity), "task bigint, rep bigint"),
        "near-likely",
    )
    # Most texts have no likely partner.  A set of at most FILTER_SLOTS hash slots keeps them out of the shuffle.
    slots = likely.select(F.pmod(F.xxhash64("rep"), F.lit(FILTER_SLOTS)).alias("slot")).distinct()
    wanted = rows.join(F.broadcast(slots), F.pmod(F.xxhash64("id"), F.lit(FILTER_SLOTS)) == F.col("slot"), "left_semi")
    texts = wanted.join(likely, wanted["id"] == likely["rep"]).select("task", "id", "text")
    return (
        texts.repartition("task")
        .sortWithinPartitions("task", "id")
        .mapInArrow(_links(shingle_words, similarity), "a bigint, b bigint")
    )


def _sketches(shingle_words: int, registers: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        odd, add = multipliers(registers)
        for batch in batches:
            sizes, digests, sketched = [], [], []
            for text in batch.column("text"):
                found = shingle_hashes(folded_words(text.as_py()), shingle_words)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                sketched.append(sketch(found, odd, add).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketched, pa.binary())],
                names=["id", "n_shingles", "digest", "registers"],
            )

    return run


def _by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each task key without it; they arrive together, and are bounded."""
    task, rows = None, []
    for batch in batches:
        for key, *row in zip(*batch.columns, strict=True):
            if key.as_py() != task:
                yield rows
                task, rows = key.as_py(), []
            rows.append((task, *(value.as_py() for value in row)))
    yield rows


def _long_batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _likely(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tasks, reps = [], []
        for rows in _by_task(batches):
            if len(rows) > 1:
                sizes = np.array([size for _, _, size, _ in rows])
                sketches = np.stack([np.frombuffer(registers, np.uint8) for *_, registers in rows])
                for i in np.flatnonzero(with_partner(sizes, sketches, similarity)):
                    tasks.append(rows[i][0])
                    reps.append(rows[i][1])
            if len(tasks) > 10_000:
                yield _long_batch([tasks, reps], ["task", "rep"])
                tasks, reps = [], []
        yield _long_batch([tasks, reps], ["task", "rep"])

    return run


def with_partner(sizes: np.ndarray, sketches: np.ndarray, similarity: float) -> np.ndarray:
    """Which sets may reach ``similarity`` with another one, judged by their sizes and registers."""
    found = np.zeros((len(sizes), len(sizes)), bool)
    least = (similarity - 6 * (similarity * (1 - similarity) / sketches.shape[1]) ** 0.5) * sketches.shape[1]
    for i in range(1, len(sizes)):
        near = np.minimum(sizes[:i], sizes[i]) >= similarity * np.maximum(sizes[:i], sizes[i]) - 1e-9
        others = np.flatnonzero(near)
        others = others[np.count_nonzero(sketches[others] == sketches[i], axis=1) >= least]
        if len(others):
            mine = np.broadcast_to(sketches[i], (len(others), sketches.shape[1]))
            likely = may_reach(sketches[others], mine, sizes[others], np.full(len(others), sizes[i]), similarity)
            found[i, others[likely]] = True
    return found.any(axis=0) | found.any(axis=1)


def _links(shingle_words: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for rows in _by_task(batches):
            ids = [id_ for _, id_, _ in rows]
            sets = [shingle_hashes(folded_words(text), shingle_words) for *_, text in rows]
            pairs = link_sets(sets, similarity)
            yield _long_batch([[ids[i] for i, _ in pairs], [ids[j] for _, j in pairs]], ["a", "b"])

    return run


def link_sets(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that join the sets exactly as all pairs of at least ``similarity`` would.

    A pair is skipped once links already join its two sets; empty sets have no links.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) < 2 or not sizes.any():
        return []
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(values), bool)
    group = np.arange(len(sets))
    percent, links = round(100 * similarity), []
    for i in range(1, len(sets)):
        open_ = (group[:i] != group[i]) & (sizes[:i] > 0)
        open_ &= 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        if not open_.any():
            continue
        start = ends[i] - sizes[i]
        own = codes[start : ends[i]]
        present[own] = True
        shared = np.bincount(owner[:start][present[codes[:start]]], minlength=i)
        present[own] = False
        for j in np.flatnonzero(open_ & (100 * shared >= percent * (sizes[:i] + sizes[i] - shared))):
            if group[j] != group[i]:
                links.append((int(j), i))
                group[group == group[i]] = group[j]
    return links
