"""Token counts, token files and packing against the tokenizer libraries."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from commitscope.llm.encoding import Encoder
from commitscope.llm.packing import packed_pieces
from commitscope.llm.range_coder import TABLE_BITS, Coder, frequency_table
from commitscope.llm.token_counts import token_counts
from commitscope.llm.token_files import decode_block, encode_block, read_token_files, write_token_files


def _ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library(make_documents, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts(make_documents(odd_texts), path).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row["doc_id"]] or ""
        n = len(library.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 4096)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_ids_of_whole_texts(odd_texts, tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    texts = [t or "" for t in odd_texts]
    encoder = Encoder(path, limit=20)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == _ids(path, text)


def test_punctuation_after_a_word_makes_no_new_word(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encoder = Encoder(path)
    text = "tree tree, tree. tree.tree,, tree"
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([text])] == [_ids(path, text)]
    assert sorted(encoder.words.to_pylist()) == [" tree", ",", ",,", ".", ".tree", "tree"]


def test_token_files_return_every_document_in_order(make_documents, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    ids = [3 * i - 9 for i in range(len(odd_texts))]
    rows = read_token_files(write_token_files(make_documents(odd_texts, ids), path, end_id=2)).orderBy("id").collect()
    start = 0
    for row, id_, text in zip(rows, ids, odd_texts, strict=True):
        expected = [*_ids(path, text), 2]
        assert (row["id"], row["start"]) == (id_, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        start += len(expected)
    assert read_token_files(write_token_files(make_documents(["a"]).where("false"), path, 2)).count() == 0


def test_blocks_round_trip_and_notice_damage():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.zipf(1.3, 50_000).clip(max=3000))
    table = frequency_table(counts)
    assert table.sum() == 1 << TABLE_BITS and ((table > 0) == (counts > 0)).all()
    coder = Coder(table)
    documents = [rng.choice(np.flatnonzero(counts), n).astype(np.uint32) for n in (1, 70, 9000)]
    block = encode_block(coder, [4, None, -6], documents)
    decoded = list(decode_block(coder, block))
    assert [i for i, _ in decoded] == [4, None, -6]
    assert all((a == b).all() for (_, a), b in zip(decoded, documents, strict=True))
    broken = bytearray(block)
    broken[len(block) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(decode_block(coder, bytes(broken)))


def test_packing_covers_every_token_once_and_fills_sequences(make_documents, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = odd_texts + [f"text {i} " * (i * 7 % 90) for i in range(300)]
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in packed_pieces(make_documents(texts), path).collect():
        documents[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in enumerate(texts):
        pieces = sorted(documents[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
        assert ids == [*_ids(path, text), 1]
        assert [p["start"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces)])[:-1].tolist()
        assert {p["doc_tokens"] for p in pieces} == {len(ids)}
    short = 0
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        lengths = [r["length"] for r in rows]
        assert [r["offset"] for r in rows] == np.cumsum([0, *lengths])[:-1].tolist()
        assert sum(lengths) <= rows[0]["context_size"]
        short += sum(lengths) < rows[0]["context_size"]
    assert short <= 3 and len({r["context_size"] for s in sequences.values() for r in s}) > 1
