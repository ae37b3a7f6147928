"""Search in commit messages through a stored index of their character triples.

The index at ``root`` has two tables.  ``messages`` holds the messages in small groups, named by a slot and a group
number drawn from the id, and ``triples`` the distinct runs of three characters of each group's lower-cased texts.
Both are sorted, so a search reads only the parts of the files with the triples it asks for and the slots they lead to.
A triple that many messages of a group share is stored once.  Messages end with two marks, so even their last character
begins a triple.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.functions.columns import message_contains
from commitscope.operators.relations import materialize

SLOTS = 1024
GROUP_SIZE = 64
END = "\x00"


def character_triples(text: Column) -> Column:
    """The runs of three characters of ``text``, as an array."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def index_messages(messages: DataFrame, root: str) -> None:
    """Add ``id, msg`` rows to the index at ``root``; ids that it holds already are left as they are.

    NULL messages are skipped, since no search finds them.  The triples are written first, so a message counts as
    indexed only when all of its triples are there; a stopped run is repaired by running it again.
    """
    spark = messages.sparkSession
    new = messages.where("msg IS NOT NULL").select("id", "msg").dropDuplicates(["id"])
    held, count = _stored(spark, f"{root}/messages"), 0
    if held is not None:
        new, count = new.join(held.select("id"), "id", "left_anti"), held.count()
    new = materialize(new, "new-messages")
    groups = 1 + (count + new.count()) // (SLOTS * GROUP_SIZE)
    slot, group = F.pmod(F.hash("id"), F.lit(SLOTS)), F.pmod(F.xxhash64("id"), F.lit(groups))
    place = ["slot", "group", "id"]
    new = new.select(slot.alias("slot"), group.alias("group"), "id", "msg").repartitionByRange(*place).sortWithinPartitions(*place)
    new = materialize(new, "grouped-messages")
    triples = character_triples(F.concat(F.lower("msg"), F.lit(END * 2)))
    rows = new.select(F.explode(triples).alias("triple"), "slot", "group").distinct()
    order = ["triple", "slot", "group"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").parquet(f"{root}/triples")
    new.write.mode("append").parquet(f"{root}/messages")


def search_messages(spark: SparkSession, root: str, words: Sequence[str] = ("fix", "feature")) -> DataFrame:
    """``word, id, msg`` for each distinct word and each message that contains it, case folded.

    A group of messages is a candidate when it has all triples of the word, or one that begins with a word of
    fewer characters; its messages are then compared in full.  Only the slots that hold any are read.
    """
    asked = spark.createDataFrame([(word,) for word in dict.fromkeys(words)], "word string")
    folded = asked.select("word", F.lower("word").alias("folded"))
    triples, all_messages = spark.read.parquet(f"{root}/triples"), spark.read.parquet(f"{root}/messages")
    needed = folded.where(F.char_length("folded") >= 3).withColumn("needed", F.array_distinct(character_triples(F.col("folded"))))
    wanted = needed.select("word", F.size("needed").alias("count"), F.explode("needed").alias("triple"))
    exact = [row["triple"] for row in wanted.select("triple").distinct().collect()]
    found = (
        triples.where(F.col("triple").isin(exact))
        .join(F.broadcast(wanted), "triple")
        .groupBy("word", "count", "slot", "group")
        .agg(F.count_distinct("triple").alias("has"))
        .where("has = count")
        .select("word", "slot", "group")
    )
    for row in folded.where("char_length(folded) BETWEEN 1 AND 2").collect():
        begun = triples.where(F.col("triple").startswith(row["folded"])).select("slot", "group").distinct()
        found = found.unionByName(begun.select(F.lit(row["word"]).alias("word"), "slot", "group"))
    if "" in words:
        found = found.unionByName(all_messages.select(F.lit("").alias("word"), "slot", "group").distinct())
    found = materialize(found, "search-candidates")
    # At most SLOTS numbers.
    slots = [row["slot"] for row in found.select("slot").distinct().collect()]
    texts = all_messages.where(F.col("slot").isin(slots)).select("slot", "group", "id", "msg")
    matches = found.join(texts, ["slot", "group"]).where(message_contains("msg", F.col("word")))
    return matches.select("word", "id", "msg")


MESSAGE_SEARCH_SQL = """
SELECT word, id, msg FROM commit_log JOIN (VALUES ('fix'), ('feature')) AS words(word) ON contains(lower(msg), word)
"""
