"""The operators of this package applied to the tables of a source folder.

Every function takes the session and a folder with one Parquet table per name, and
works on all rows and whole texts.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.llm.clustering import centroid_clusters
from commitscope.llm.exact_dedup import duplicate_groups
from commitscope.llm.mixing import mix_plan
from commitscope.llm.near_dedup import near_duplicates
from commitscope.llm.packing import packed_pieces
from commitscope.llm.periodic_runs import periodic_runs
from commitscope.llm.sharding import balanced_shards
from commitscope.llm.storage import keep
from commitscope.llm.token_counts import token_counts
from commitscope.llm.token_files import read_token_files, write_token_files
from commitscope.llm.toxicity import fit_severity, label_grades, severity
from commitscope.llm.url_filter import fit_url_model, judge_urls, labelled_urls
from commitscope.llm.vectors import similar_vectors
from commitscope.llm.warc import archive_records, read_archives, write_archives

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    plan = mix_plan(read_source(spark, source_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "repeats", "quality")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token files and describe what reading them gives."""
    documents = read_source(spark, source_dir, "documents")
    found = read_token_files(write_token_files(documents, tokenizer_file("byte_bpe_50k.json"), end_id=2))
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return found.select(F.col("id").alias("doc_id"), "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which copy of each text stays, and how many copies it has."""
    return duplicate_groups(read_source(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed 4,096."""
    return token_counts(read_source(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives and describe the records that reading them gives."""
    records = archive_records(read_source(spark, source_dir, "pages"), "page_id", "url", "html")
    return (
        read_archives(*write_archives(records))
        .where("last")
        .select(
            F.col("record_id").alias("page_id"),
            "payload_bytes",
            F.lower(F.hex("digest")).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard and a place in it for each document, with near-equal bytes per shard."""
    return balanced_shards(read_source(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of each document, learned from the labelled ones."""
    documents = read_source(spark, source_dir, "documents")
    model = fit_severity(documents, label_grades(read_source(spark, source_dir, "labels")))
    return severity(documents, model)


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.95."""
    return similar_vectors(read_source(spark, source_dir, "embeddings"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packed_pieces(read_source(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_source(spark, source_dir, "documents"))


def repetition_digests(documents: DataFrame) -> DataFrame:
    """The strongest repetition of each document, and hashes of all its repetitions and of the text without them."""
    found = periodic_runs(documents)
    empty = "cast(null as struct<start: bigint, length: bigint, period: bigint>)"
    # The runs are in order, so the first of equally strong ones stays.
    strongest = F.expr(
        f"aggregate(runs, {empty}, (best, run) -> "
        "if(best is null or run.length * best.period > best.length * run.period, run, best))"
    )
    listed = F.array_join(F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period)), "")
    return found.withColumn("best", strongest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by a few rules and a classifier of unwanted sites."""
    model = fit_url_model(labelled_urls(spark))
    judged = judge_urls(read_source(spark, source_dir, "pages"), model, BLOCKED_URLS, ALLOWED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted")


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each embedding, and how far the embeddings of each cluster lie from its centroid."""
    members, centroids = centroid_clusters(read_source(spark, source_dir, "embeddings"))
    members = keep(members, "cluster-members")
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    about = [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    columns = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    found = members.join(F.broadcast(spark.createDataFrame(about, columns)), "cluster")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
