"""Running totals over a globally ordered table, without one task that sees every row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.llm.storage import keep


def with_total_before(df: DataFrame, group: str, order: Sequence[Column], value: str, purpose: str) -> DataFrame:
    """Add ``total_before``: the sum of ``value`` over earlier rows of the same ``group``.

    ``df`` must be cheap to read and give the same rows each time (a stored table),
    ``order`` must leave no ties that matter, ``value`` must not be null, and
    ``group`` must be a column of non-null integers.  Rows are range-partitioned by group and order, so a large
    group spreads over many tasks; each task sums its own rows, and what lies
    before a task's part of a group is added from one row per task and group.
    The result is read from a stored table.
    """
    keys = [F.col(group), *order]
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema)}, part int, within bigint"
    parts = keep(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_running(group, value), schema), purpose
    )
    ends = parts.groupBy(group, "part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select(group, "part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    return parts.join(offsets, [group, "part"]).select(
        *df.columns, (F.col("within") + F.col("_offset")).alias("total_before")
    )


def _running(group: str, value: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, carried = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group).to_numpy(zero_copy_only=False)
            values = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.cumsum(values) - values
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            base = before[starts].copy()
            if groups[0] == last:
                base[0] -= carried
            lengths = np.diff(np.r_[starts, len(groups)])
            within = before - np.repeat(base, lengths)
            last, carried = groups[-1], int(within[-1] + values[-1])
            columns = [*batch.columns, pa.array(np.full(len(groups), part, np.int32)), pa.array(within)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "within"])

    return run
