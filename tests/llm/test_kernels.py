"""The array routines that run inside tasks, against brute force."""

import io
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm.anchors import anchored_segments
from flightmart.llm.arrays import lengths_to_offsets
from flightmart.llm.burrows_wheeler import bounded_lcp_array, suffix_array
from flightmart.llm.deficit_rounds import DeficitRoundRobinSchedule
from flightmart.llm.framing import CorruptRecordError, encode_frame, read_frame
from flightmart.llm.ordinal import SparseRows, fit_cumulative_link
from flightmart.llm.skip_chain import propagate_beliefs
from flightmart.llm.tiling import Tile, greedy_tiles
from flightmart.llm.words import terms, words

hypothesis_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)
small_alphabet_lists = st.lists(st.integers(1, 3), max_size=60)


@hypothesis_settings
@given(
    st.lists(
        st.text("ab \n\t\x0b\x1c é\x00", max_size=40) | st.just("a" * 17),
        min_size=1,
        max_size=5,
    )
)
def test_words_have_equal_hashes_exactly_when_they_are_equal(texts):
    tokens = words(pa.array(texts))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert tokens.counts.tolist() == list(map(len, expected))
    pairs = set(zip(itertools.chain(*expected), tokens.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_terms_ignore_case_and_punctuation_and_are_placed_by_code_point():
    tokens = terms(["😀 Élan’s—2nd", "", "élan S 2ND"])
    assert tokens.counts.tolist() == [3, 0, 3]
    assert tokens.hashes[:3].tolist() == tokens.hashes[3:].tolist()
    assert tokens.starts[:3].tolist() == [2, 7, 9]


@hypothesis_settings
@given(
    st.lists(small_alphabet_lists, min_size=1, max_size=4),
    st.integers(1, 6),
    st.integers(0, 6),
)
def test_segments_hold_every_window_once_and_equal_windows_share_an_anchor(
    texts, gram, slack
):
    window = gram + slack
    symbols = np.array(list(itertools.chain(*texts)), np.uint8)
    found = anchored_segments(
        symbols, lengths_to_offsets(list(map(len, texts))), window, gram
    )
    places = [
        (text, start + step, anchor)
        for text, start, count, anchor in zip(*found)
        for step in range(count)
    ]
    assert [place[:2] for place in places] == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - window + 1)
    ]
    anchors = {
        (tuple(texts[text][start : start + window]), anchor)
        for text, start, anchor in places
    }
    assert len(anchors) == len(dict(anchors)) and all(found.windows <= slack + 1)


@hypothesis_settings
@given(small_alphabet_lists, st.integers(1, 3), st.integers(1, 30))
def test_interval_expansion_gives_the_common_prefixes_up_to_the_threshold(
    symbols, repeats, threshold
):
    text = [*symbols * repeats, 0]
    suffixes = sorted(text[start:] for start in range(len(text)))
    shared = [
        next(i for i, (x, y) in enumerate(zip(a, b)) if x != y)
        for a, b in itertools.pairwise(suffixes)
    ]
    order = suffix_array(np.array(text))
    assert [text[start:] for start in order] == suffixes
    common = bounded_lcp_array(np.array(text)[order - 1], threshold)
    assert common.tolist() == [0, *(min(length, threshold) for length in shared), 0]


@hypothesis_settings
@given(small_alphabet_lists, small_alphabet_lists, st.integers(1, 5))
def test_tiles_are_those_of_always_taking_the_longest_free_match(
    pattern, more, min_match
):
    text = pattern[30:] + more + pattern[:40]
    free_pattern = [*pattern, "end"]
    free_text = [*text, "other end"]
    expected = []
    while True:
        starts = itertools.product(range(len(free_pattern)), range(len(free_text)))
        matches = (
            Tile(
                p,
                t,
                next(k for k in range(99) if free_pattern[p + k] != free_text[t + k]),
            )
            for p, t in starts
        )
        p, t, length = best = max(matches, key=lambda match: match.length)
        if length < min_match:
            break
        free_pattern[p : p + length], free_text[t : t + length] = ["tiled"] * length, [
            "taken"
        ] * length
        expected.append(best)
    assert greedy_tiles(pattern, text, min_match) == expected


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(1, 50)), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_entering_the_rounds_anywhere_equals_playing_them_from_the_start(
    queues, window
):
    totals, weights = map(np.array, zip(*queues))
    plan = DeficitRoundRobinSchedule.plan(totals, weights / 1.0, window)
    one_token = 1 << 14
    left = totals.copy()
    deficit = np.zeros_like(totals)
    stream = []
    while left.any():
        deficit += (
            (weights / weights[left > 0].sum() * window * one_token).round().astype(int)
        )
        for queue in range(len(queues)):
            while left[queue] and deficit[queue] >= one_token:
                stream.append((queue, totals[queue] - left[queue]))
                left[queue], deficit[queue] = (
                    left[queue] - 1,
                    deficit[queue] - one_token,
                )

    placed = []
    for queue in np.flatnonzero(totals):
        starts = np.arange(0, totals[queue], 7)
        _, *runs = plan.turns(queue, starts, np.minimum(starts + 7, totals[queue]))
        placed += [
            (place + k, (queue, begin + k))
            for begin, length, place in zip(*runs)
            for k in range(length)
        ]
    assert sorted(placed) == list(enumerate(stream))


@pytest.mark.parametrize(
    ("skip_edges", "error"), [([[2], [3]], 1e-6), ([[0, 1], [3, 4]], 0.02)]
)
def test_message_passing_is_exact_on_a_tree_and_close_with_a_loop(skip_edges, error):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    potentials = rng.normal(size=(2, 3, 3))
    edges = (np.array([[0, 1, 3], [1, 2, 4]]), np.array(skip_edges))
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        pairs = sum(
            table[labels[one], labels[other]].sum()
            for table, (one, other) in zip(potentials, edges)
        )
        exact[labels, range(5)] += np.exp(scores[labels, range(5)].sum() + pairs)
    marginals, pair_counts = propagate_beliefs(
        scores, edges, potentials, tolerance=1e-9
    )
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=error)
    assert pair_counts.sum(axis=(1, 2)) == pytest.approx([3, len(skip_edges[0])])


def test_ordinal_regression_recovers_the_weights_and_thresholds_that_made_the_grades():
    rng = np.random.default_rng(0)
    weights = np.array([0, 1.0, 2.5, 0, 4.0])
    thresholds = np.array([1.0, 2.5, 5.0])
    present = rng.random((6000, 5)) < 0.3
    grades = np.searchsorted(
        thresholds, present @ weights + rng.logistic(size=len(present))
    )
    rows = SparseRows(*np.nonzero(present), np.ones(present.sum()), present.shape)
    assert np.concatenate(fit_cumulative_link(rows, grades, 0.3)) == pytest.approx(
        [*weights, *thresholds], abs=0.2
    )


def test_a_frame_has_the_documented_layout():
    assert encode_frame(b"123456789").hex(" ", -4).startswith("09000000 00000000 ")
    # 0xCBF43926 is the published CRC-32 of these nine digits, and 0x724D97E8 is that rotated right by 15 bits.
    assert encode_frame(b"123456789")[12:] == b"123456789" + (
        (0x724D97E8 + 0xA282EAD8) % 2**32
    ).to_bytes(4, "little")


def test_any_flipped_bit_or_cut_in_a_frame_is_noticed():
    # The damage is made up for the test.
    whole = encode_frame(b"some payload")
    assert read_frame(io.BytesIO(whole)) == b"some payload"
    for place in range(len(whole)):
        for damaged in (
            whole[:place],
            whole[:place] + bytes([whole[place] ^ 16]) + whole[place + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_frame(io.BytesIO(damaged))
