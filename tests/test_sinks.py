"""The change table of the streaming jobs: latest row per key, and no effect of a replayed batch."""

from __future__ import annotations

from commitscope.sources.sinks import append_changes, read_changes


def test_replayed_batches_change_nothing(spark, scratch):
    root = f"{scratch}/changes"
    schema = spark.createDataFrame([], "k bigint, v bigint").schema
    assert read_changes(spark, root, ["k"], schema).count() == 0
    first = spark.createDataFrame([(1, 10), (None, 20)], schema)
    second = spark.createDataFrame([(1, None), (2, 5)], schema)
    append_changes(first, 0, root)
    append_changes(second, 1, root)
    expected = {(1, None), (None, 20), (2, 5)}
    assert {tuple(r) for r in read_changes(spark, root, ["k"], schema).collect()} == expected
    append_changes(second, 1, root)
    assert spark.read.parquet(root).count() == 4
    assert sorted(map(str, read_changes(spark, root, ["k"], schema).collect())) == sorted(
        str(r) for r in spark.createDataFrame(list(expected), schema).collect()
    )
