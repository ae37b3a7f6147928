"""Token ids of whole texts by the ``tokenizers`` library, with a cache of words."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from commitscope.llm.worker_cache import held

_GROUP_CHARACTERS = 8_000_000
_LONGEST_CACHED = 64
_SHORT_WORD = 8
# Letters below this one are letters in every version of Unicode that a library may follow.
_NEWER_LETTERS = "\u0250"
# Where a text may be cut into words; an added token must not hold such a place.
_CUT_INSIDE = re.compile(r"\s|[A-Za-z][,.]")


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible ones for themselves, then from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: 256 + place for place, byte in enumerate(hidden)}


def worker_encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return held(("encoder", path), lambda: Encoder(path))


class Encoder:
    """Gives ids as little-endian unsigned 32-bit integers, without added special tokens.

    A byte-level tokenizer never joins a character to white space after it, so a text's
    ids are those of its words, each with the white space before it.  Words repeat: Arrow numbers those of
    many texts and finds the known ones in the cache, two Arrow arrays, so the library sees only new ones.  Any other
    tokenizer gets whole texts.  At ``limit`` words the cache keeps the short ones, which are the most frequent,
    unless they fill half of it.
    """

    def __init__(self, path: str, limit: int = 900_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())
        before = self.tokenizer.pre_tokenizer
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (
            self.tokenizer.normalizer is None
            and isinstance(before, pre_tokenizers.ByteLevel)
            and before.use_regex
            and not before.add_prefix_space
            and not any(map(_CUT_INSIDE.search, added))
        )
        self.model = self.tokenizer.model
        self.merges_words = self.by_word and isinstance(self.model, models.BPE) and not any(map(_only_letters, added))
        self.byte_letters = byte_letters()
        self.space = chr(self.byte_letters[ord(" ")])

    def _ids(self, texts: Sequence[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield struct.pack(f"<{len(ids := found.ids)}I", *ids)

    def _letter_ids(self, words: Iterable[str]) -> Iterator[bytes]:
        """As :meth:`_ids` for words of letters, which the tokenizer's model merges as they are."""
        for word in words:
            if word.isascii():
                written = self.space + word[1:] if word[0] == " " else word
            else:
                written = word.encode().decode("latin-1").translate(self.byte_letters)
            found = self.model.tokenize(written)
            yield struct.pack(f"<{len(found)}I", *[token.id for token in found])

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        if not self.by_word:
            for text in texts:
                yield from self._ids([text])
            return
        group, characters = [], 0
        for text in texts:
            group.append(text)
            characters += len(text)
            if characters >= _GROUP_CHARACTERS:
                yield from self._group(group)
                group, characters = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        parts = [text.encode() for text in texts]
        data = b"".join(parts)
        texts_at = np.cumsum([0, *map(len, parts)])
        words_at = _word_starts(np.frombuffer(data, np.uint8), texts_at)
        offsets = np.append(words_at, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(words_at), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        _, ends, body = ids.buffers()
        body = body.to_pybytes() if body else b""
        places = np.frombuffer(ends, np.int32)[np.searchsorted(words_at, texts_at)].tolist() if len(ids) else [0] * len(texts_at)
        for start, end in zip(places, places[1:]):
            yield body[start:end]

    def _ids_of(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of each of some different words."""
        if len(self.words) > self.limit:
            short = pc.less_equal(pc.binary_length(self.words), _SHORT_WORD)
            if 2 * pc.sum(short).as_py() >= self.limit:
                short = pa.array(np.zeros(len(short), bool))
            self.words, self.word_ids = self.words.filter(short), self.word_ids.filter(short)
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        if not len(new):
            return self.word_ids.take(places)
        new_ids = self._new_ids(new.to_pylist())
        at = places.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        at[at < 0] = np.arange(len(self.words), len(self.words) + len(new))
        found = pa.concat_arrays([self.word_ids, new_ids]).take(pa.array(at))
        cached = pc.less_equal(pc.binary_length(new), _LONGEST_CACHED)
        self.words = pa.concat_arrays([self.words, new.filter(cached)])
        self.word_ids = pa.concat_arrays([self.word_ids, new_ids.filter(cached)])
        return found

    def _new_ids(self, words: list[str]) -> pa.BinaryArray:
        letters = [self.merges_words and _only_letters(word) for word in words]
        merged = self._letter_ids(word for word, plain in zip(words, letters) if plain)
        others = self._ids([word for word, plain in zip(words, letters) if not plain])
        return pa.array([next(merged if plain else others) for plain in letters], pa.binary())


def _only_letters(word: str) -> bool:
    """Whether a word is letters only, perhaps after one space, and so never split before merging."""
    return word[word[:1] == " " :].isalpha() and (word.isascii() or max(word) < _NEWER_LETTERS)


def _word_starts(data: np.ndarray, texts_at: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 of several texts.

    One begins at each text, where white space follows another character, and at a comma or full stop after a
    letter, which are always separate.
    Only ASCII white space counts.  None begins right after what may be white space of another script, so
    a run of white space always stays together.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    last, before = data[starts - 1], data[np.maximum(starts - 2, 0)]
    # The last two bytes of U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
    wide = ((before == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((before == 0x9A) & (last == 0x80))
    wide |= (before == 0x80) & (((last >= 0x80) & (last <= 0x8A)) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF))
    wide |= (before == 0x81) & (last == 0x9F)
    begins = np.zeros(len(data), bool)
    begins[starts[~wide]] = True
    letter = ((data[:-1] | 32) - np.uint8(97)) < 26
    begins[1:] |= letter & ((data[1:] == 44) | (data[1:] == 46))
    begins[texts_at[:-1][np.diff(texts_at) > 0]] = True
    return np.flatnonzero(begins)
