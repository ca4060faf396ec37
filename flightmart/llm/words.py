"""Vectorized tokenization and hashing of text batches, with no per-token Python loop."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flightmart.llm.arrays import lengths_to_offsets, span_hashes, true_runs


class Tokens(NamedTuple):
    """Tokens for a batch of texts. Positions index into ``units``: the concatenated, newline-terminated texts."""

    units: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes. Calling ``split()`` on them yields the same tokens as :func:`words`."""
    return texts.cast(pa.large_binary()).to_pylist()


def words(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace, without normalization. Positions are byte offsets."""
    encoded_texts = as_bytes(texts)
    data = np.frombuffer(b"\n".join([*encoded_texts, b""]), np.uint8)
    starts, ends = true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    return _build_tokens(
        encoded_texts, data, starts, ends, span_hashes(data, starts, ends)
    )


def terms(texts: list[str]) -> Tokens:
    """Tokenize into runs of letters, marks and digits, lowercased before hashing. Positions are code point offsets.

    Characters outside the Basic Multilingual Plane, such as emoji, are treated as delimiters.
    """
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    lowercased = _lower_case_table().take(code_points, mode="clip")
    starts, ends = true_runs(lowercased != 0)
    return _build_tokens(
        texts,
        code_points,
        starts,
        ends,
        span_hashes(lowercased.view(np.uint8), 2 * starts, 2 * ends),
    )


def _build_tokens(
    texts: list,
    units: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
) -> Tokens:
    text_bounds = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    return Tokens(
        units, text_bounds, starts, ends, hashes, np.searchsorted(starts, text_bounds)
    )


@cache
def _lower_case_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to zero if it is a delimiter."""
    characters = map(chr, range(0x10000))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ],
        "<u2",
    )
