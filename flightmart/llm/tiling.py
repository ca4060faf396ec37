"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003
_FIRST_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start positions in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until no match of at least ``min_match`` tokens remains.

    Each token belongs to at most one tile, and tiles may appear in a different order in the two sequences. Ties
    are broken by the earliest start in the pattern, then by the earliest start in the text.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while (
        matches := _find_maximal_matches(pattern, text, search_length)
    ) or search_length > min_match:
        if not matches:
            search_length = max(search_length // 2, min_match)
        # The unmarked remainder of an occluded match may outrank later matches, so defer those to the next scan.
        longest_remainder = 0
        for tile in sorted(matches, key=lambda match: (-match.length, match)):
            if tile.length <= longest_remainder:
                break
            pattern_slice, text_slice = (
                slice(start, start + tile.length) for start in tile[:2]
            )
            n_unmarked = sum(
                a is not None and b is not None
                for a, b in zip(pattern[pattern_slice], text[text_slice])
            )
            if n_unmarked == tile.length:
                pattern[pattern_slice] = text[text_slice] = [None] * tile.length
                tiles.append(tile)
            else:
                longest_remainder = max(longest_remainder, n_unmarked)
    return tiles


def _find_maximal_matches(
    pattern: list[int | None], text: list[int | None], min_length: int
) -> list[Tile]:
    """Return the maximal matches of at least ``min_length`` tokens. Marked tokens are represented by None."""
    starts_by_hash = defaultdict(list)
    for start, fingerprint in _rolling_hashes(pattern, min_length):
        starts_by_hash[fingerprint].append(start)

    def tokens_match(p: int, t: int) -> bool:
        return (
            0 <= p < len(pattern)
            and 0 <= t < len(text)
            and pattern[p] is not None
            and pattern[p] == text[t]
        )

    matches = []
    for t, fingerprint in _rolling_hashes(text, min_length):
        for p in starts_by_hash.get(fingerprint, ()):
            if not tokens_match(p - 1, t - 1):
                match_length = 0
                while tokens_match(p + match_length, t + match_length):
                    match_length += 1
                if match_length >= min_length:
                    matches.append(Tile(p, t, match_length))
    return matches


def _rolling_hashes(
    tokens: list[int | None], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of ``window_size`` consecutive unmarked tokens."""
    base_power = pow(_BASE, window_size, _MODULUS)
    fingerprint = 0
    n_unmarked = 0
    for index, token in enumerate(tokens):
        if token is None:
            fingerprint = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing_term = (
            tokens[index - window_size] * base_power if n_unmarked > window_size else 0
        )
        fingerprint = (fingerprint * _BASE + token - outgoing_term) % _MODULUS
        if n_unmarked >= window_size:
            yield index - window_size + 1, fingerprint
