"""Exact de-duplication of texts, safe for texts with any number of copies."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """The group of every row: ``<id>, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after folding ``A``-``Z``; a null text counts as
    empty.  The largest id of a group stays.  Copies are combined three times,
    always by digest and full text: within each task before anything moves, then
    per digest and salt (the salt is the task's, so the copies of one text meet
    in ``salts`` places), then over the salts.  Every row then looks its group up by
    digest, byte length and a second hash.

    A null id never stays unless its whole group has none; rows that repeat the
    staying id are all marked kept.  An empty table gives an empty result.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    folded = documents.select(F.col(id_col).alias("_id"), text.alias("_text"))
    keyed = folded.select(
        "_id",
        "_text",
        F.unhex(F.sha2("_text", 256)).alias("_digest"),
        F.xxhash64("_text").alias("_hash"),
        F.octet_length("_text").alias("_bytes"),
    )
    key = ["_digest", "_hash", "_bytes"]
    salted = (
        keyed.withColumn("_salt", F.spark_partition_id() % salts)
        .groupBy("_salt", *key, "_text")
        .agg(F.max("_id").alias("_top"), F.count("*").alias("_n"))
    )
    groups = salted.groupBy(*key, "_text").agg(F.max("_top").alias("keep_id"), F.sum("_n").alias("group_size"))
    return keyed.drop("_text").join(groups.drop("_text"), key).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )
