"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor left and the folder of source
tables, and returns a DataFrame.  ``run`` writes the result of each stage as a table in the shared folder
and reads it again for the next, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitscope.llm.packing import packed_pieces
from commitscope.llm.queries import read_source, tokenizer_file
from commitscope.llm.selection import clean_documents, dissimilar_documents, distinct_documents, mixed_documents
from commitscope.llm.storage import keep
from commitscope.llm.toxicity import fit_severity, label_grades


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose expected severity is below a half, learned from the labelled ones among them."""
    return clean_documents(docs, fit_severity(docs, label_grades(read_source(spark, source_dir, "labels"))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document per text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document per group of near-duplicates."""
    return dissimilar_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in training sequences."""
    return packed_pieces(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
