"""Balanced shards by vector bin packing of groups of equal texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.ordering import with_total_before
from commitscope.llm.storage import keep

SHARDS = 16
UNITS_PER_CELL = 50_000
PARTS_PER_SHARD = 50
PARTS_PER_LIMIT = 8
# Bytes must come out near equal; tokens and rows follow as far as that allows.
WEIGHTS = (1.0, 0.05, 0.05)


def balanced_shards(
    documents: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id>, size, text_crc32, law, shard, slot, grown_shard`` for every row.

    The law is ``bytes``: shards have near-equal sums of ``size``, the UTF-8 bytes of a text
    (null: none) plus 1.  Equal texts form a group and stay together, unless no shard has room left for all
    of them.  Each group goes where the dot product of its bytes, tokens and rows with the shard's residual
    capacity is highest, largest first.  Groups above a fiftieth of a shard, of which there are few, are
    placed before all others; one that fits nowhere is cut into parts of an eighth of that size.  The other groups
    are dealt to cells by hash, and a cell is packed by one task into its share of the room left.  Each cell turns
    its shards by its own number, so small differences do not add up.

    ``slot`` numbers a shard's rows from 0 by id.  ``grown_shard`` is null, as this law moves rows
    when the number of shards changes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = keep(
        documents.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            (F.length(text) - F.length(F.translate(text, " ", "")) + 1).cast("bigint").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "shard-rows",
    )
    measures = ["size", "tokens", "rows"]
    group = ["group", "text_crc32"]
    groups = keep(
        rows.groupBy(*group).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")),
        "shard-groups",
    )
    totals = [total or 0 for total in groups.agg(*(F.sum(c) for c in measures)).first()]
    limit = max(1, totals[0] // (shards * PARTS_PER_SHARD))
    # At most shards * PARTS_PER_SHARD groups can be larger than the limit.
    large = groups.where(F.col("size") > limit).orderBy(F.desc("size"), *group).collect()
    whole, room = _place_large([[g[c] for c in measures] for g in large], totals, shards)
    known = [(g["group"], g["text_crc32"], at, PARTS_PER_LIMIT * -(-g["size"] // limit)) for g, at in zip(large, whole, strict=True)]
    chosen = F.broadcast(rows.sparkSession.createDataFrame(known, "group bigint, text_crc32 bigint, shard int, parts bigint"))
    marked = rows.join(chosen, group, "left")
    parted = marked.where("shard IS NULL").withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))).drop("shard")
    unit = [*group, "part"]
    units = keep(
        parted.groupBy(*unit).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")),
        "shard-units",
    )
    cells = max(1, -(-units.count() // UNITS_PER_CELL))
    dealt = units.withColumn("cell", F.pmod(F.xxhash64(*unit, F.lit(1)), F.lit(cells)).cast("int"))
    loads = {row["cell"]: tuple(row[c] for c in measures) for row in dealt.groupBy("cell").agg(*(F.sum(c).alias(c) for c in measures)).collect()}
    schema = "group bigint, text_crc32 bigint, part bigint, shard int"
    placed = (
        dealt.repartition(cells, "cell")
        .sortWithinPartitions("cell", F.desc("size"), *unit)
        .mapInArrow(_pack(loads, room), schema)
    )
    found = ["id", "size", "text_crc32", "shard", F.lit(1).alias("one")]
    located = marked.where("shard IS NOT NULL").select(*found).unionByName(parted.join(placed, unit).select(*found))
    numbered = with_total_before(
        located,
        "shard", [F.col("id"), F.col("text_crc32")], "one", "shard-slots",
    )
    return numbered.select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("total_before").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def place(vectors: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """A bin for each row of ``vectors`` in turn: that with the highest dot product with its ``residual`` row.

    ``residual`` is updated in place; the first of equal bins wins.
    """
    bins = np.empty(len(vectors), np.int32)
    for i, vector in enumerate(vectors):
        bins[i] = best = int((residual @ vector).argmax())
        residual[best] -= vector
    return bins


def _place_large(groups: list[list[int]], totals: list[int], shards: int) -> tuple[list[int | None], np.ndarray]:
    """A shard for each group, or None where no shard has the bytes left, and each shard's weighted share of the room that remains."""
    scale = np.maximum(np.array(totals, float), 1)
    residual = np.full((shards, 3), 1 / shards)
    found: list[int | None] = []
    for group in groups:
        vector = np.array(group) / scale
        fits = residual[:, 0] >= vector[0]
        best = int(np.where(fits, residual @ (vector * WEIGHTS), -np.inf).argmax())
        found.append(best if fits.any() else None)
        if fits.any():
            residual[best] -= vector
    # Tokens and rows fill a shard as its bytes do, and weigh less the fewer bytes are left to even out.
    left = residual[:, 0].sum()
    return found, residual[:, :1] / max(left, 1e-12) * np.sqrt([WEIGHTS[0], *(left * w for w in WEIGHTS[1:])])


def _pack(loads: dict[int, tuple[int, int, int]], room: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        residual: dict[int, np.ndarray] = {}
        weights, shards = room.sum(axis=0), len(room)
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            sizes = np.column_stack([batch.column(c).to_numpy() for c in ("size", "tokens", "rows")])
            found = np.empty(len(cells), np.int32)
            for cell in np.unique(cells):
                if cell not in residual:
                    residual = {cell: np.roll(room, -int(cell), axis=0)}
                mine = cells == cell
                vectors = sizes[mine] / np.array(loads[int(cell)], float) * weights
                found[mine] = (place(vectors, residual[cell]) + cell) % shards
            columns = [*(batch.column(c) for c in ("group", "text_crc32", "part")), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, names=["group", "text_crc32", "part", "shard"])

    return run
