"""Small document tables with the odd rows that corpora contain."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from texts; ids count from 0 unless given, and extra columns clash with internal names."""

    def make(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = ["web"] * len(texts) if sources is None else sources
        rows = [(i, t, s, 7, "x") for i, t, s in zip(ids, texts, sources, strict=True)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, id int, size string").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated, very long, without spaces, other scripts, special strings."""
    long = " ".join(f"word{i % 4001} and" for i in range(30_000))
    return [
        None, "", "   ", "a", "One two three.", "ONE two three.", "One two three.", "tab\tand\n\nlines  and   runs ",
        "x" * 5000, "naïve café — 漢字かな 🙂", "ends <|endoftext|> here, <s>", "a.b,c!?.. 12,345.", long, long + " end",
        "\x1c!\x1d ? ▁ ▁▁x", " nbsp wide",
    ]
