"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import codecs
import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flightmart.llm.arrays import lengths_to_offsets, pack, unpack
from flightmart.llm.words import as_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ENCODING_PIECE_BYTES = 1 << 22
REMEMBERED_WORDS = 600_000
# UTF-8 lead bytes of whitespace characters.
_WHITE_SPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_WORDS_PER_BATCH = 4096
# A word the pre-tokenizer would not split further: Latin, Greek or Cyrillic letters with an optional leading space.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+\z"
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialised with the tasks, so only the driver needs access to the file."""

    definition: str = field(repr=False)
    size: int

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Read a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text(encoding="utf-8")
        return cls(
            definition, max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        )

    def id_type(self, end_id: int) -> np.dtype:
        """Return little-endian uint16 if it can hold every token id, otherwise uint32."""
        return np.dtype("<u2" if max(self.size, end_id + 1) <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return untruncated token ids and per-text offsets. Only ``end_id`` is added, after each text."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], end_id).astype(
            self.id_type(end_id)
        ), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the result.

    A standard byte-level pre-tokenizer always splits at certain boundaries. Texts are split there, and the token ids
    of the resulting words are kept in a bounded cache. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["rstrip"] or set(token["content"]) & set(" \n.,")
                for token in added_tokens
            )
            and not any(token["content"].isalpha() for token in added_tokens)
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            _WHITE_SPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in added_tokens]
        ] = False
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return unpack(self._encode_each(texts), np.uint32)
        data, text_offsets = unpack(texts)
        split_offsets = self._cuts(data, text_offsets)

        # Cached words come first so they keep their dictionary indices; new words are appended after them.
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, pack(data, split_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_each(dict_array.dictionary[n_cached:])]
        )
        self._remember(dict_array.dictionary, ids)
        values, word_offsets = unpack(
            ids.take(dict_array.indices[n_cached:]), np.uint32
        )
        return values, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Split before a space or after a single newline that precedes a word, and before a word's period or comma."""
        is_split = np.zeros(len(data) + 1, bool)
        prev_bytes = data[:-2]
        curr_bytes = data[1:-1]
        next_bytes = data[2:]
        spaces = np.flatnonzero(curr_bytes == ord(" "))
        newlines = np.flatnonzero(curr_bytes == ord("\n"))
        punctuation = np.flatnonzero(
            (curr_bytes == ord(".")) | (curr_bytes == ord(","))
        )
        is_single_newline = (
            (prev_bytes[newlines] > 0x20)
            & (prev_bytes[newlines] < 0x80)
            & self._opens_word[next_bytes[newlines]]
        )
        is_split[spaces[self._opens_word[next_bytes[spaces]]] + 1] = is_split[
            newlines[is_single_newline] + 2
        ] = True
        is_split[punctuation[_IS_ALPHANUMERIC[prev_bytes[punctuation]]] + 1] = is_split[
            text_offsets
        ] = True
        return np.flatnonzero(is_split)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache the words seen first, which tend to be the most frequent. Long words count as multiple entries."""
        cumulative_weight = np.cumsum(1 + np.diff(unpack(words)[1]) // 32)
        n_cached = int(np.searchsorted(cumulative_weight, REMEMBERED_WORDS, "right"))
        self._words, self._ids = words[:n_cached], ids[:n_cached]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded_batches = [pa.array([], pa.large_binary())]
        for start in range(0, len(texts), _WORDS_PER_BATCH):
            batch = texts[start : start + _WORDS_PER_BATCH].cast(pa.large_string())
            is_plain = pc.and_(
                pc.match_substring_regex(batch, _PLAIN_WORD), self._by_word
            )
            ids = list(map(self._encode_one, as_bytes(batch), is_plain.to_pylist()))
            encoded_batches.append(
                pack(
                    np.fromiter(chain.from_iterable(ids), np.uint32),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(encoded_batches)

    def _encode_one(self, text: bytes, is_plain_word: bool) -> list[int]:
        """Encode one text. Plain words go directly to the model, as the earlier pipeline steps dominate runtime."""
        if is_plain_word:
            return [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(text, None, _BYTE_TO_UNICODE)[0]
                )
            ]
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    # Spark allocates one core per task, so the library's thread pool would contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)
