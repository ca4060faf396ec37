"""A skip-chain conditional random field (Sutton and McCallum, 2004) for named entity recognition.

Chain edges connect adjacent terms. Skip edges connect each mention of a term to its next mention in the same text,
regardless of distance or case, so that one informative context can label every mention. Together the two edge
types form cycles, so marginals are estimated with loopy belief propagation. All-lowercase terms are always outside
any entity; they are not variables in the graph, but provide context features for their neighbours.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightmart.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_bounds,
)
from flightmart.llm.words import Tokens, terms

Entity = tuple[str, int, int]

_Shape = IntEnum(
    "_Shape", "NONE LOWER INITIAL TITLE UPPER NUMBER MIXED LONG_MIXED", start=0
)
_Gap = IntEnum("_Gap", "LINE SPACE HYPHEN STOP COMMA ASSIGNMENT OTHER", start=0)
_GAP_MARKS = {
    "\n": _Gap.LINE,
    "-": _Gap.HYPHEN,
    ".": _Gap.STOP,
    ",": _Gap.COMMA,
    ":": _Gap.ASSIGNMENT,
}
_GAP_MARKS |= {"=": _Gap.ASSIGNMENT, " ": _Gap.SPACE}
_GAP_LOOKUP = np.array(
    [_GAP_MARKS.get(chr(code_point), _Gap.OTHER) for code_point in range(128)]
)
_IS_CAPITAL, _IS_DIGIT = 1, 2
_CHAR_CLASS_LOOKUP = np.array(
    [
        _IS_CAPITAL * c.isupper() + _IS_DIGIT * c.isdigit()
        for c in map(chr, range(0x10000))
    ],
    np.uint8,
)
_LONG_TERM_LENGTH = 16
_MAX_SWEEPS = 40
_TOLERANCE = 1e-2


class _Graph(NamedTuple):
    """Each variable's ``token`` index and ``features``, and the edge endpoints for each edge type (chain, skip)."""

    token: np.ndarray
    features: np.ndarray
    n_features: int
    edges: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class SkipChainModel:
    """A skip-chain CRF. Label 0 means outside any entity; the other labels are the entity types in ``kinds``.

    Attributes:
        cues: hashes of the terms used as lexical context features.
        weights: one row per label, one column per feature.
        potentials: the log-potential of each label pair, for chain edges and for skip edges.
    """

    kinds: tuple[str, ...]
    cues: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def entities(self, texts: list[str]) -> Iterator[tuple[int, Entity]]:
        """Yield ``(text index, (entity type, start, end))`` for each predicted entity, with offsets in code points."""
        tokens = terms(texts)
        graph = _build_graph(tokens, self.cues)
        labels = _compute_marginals(self, graph)[0].argmax(axis=0)
        is_chain_start = np.ones(len(labels), bool)
        is_chain_start[graph.edges[0][1]] = False
        runs = run_bounds(labels, np.cumsum(is_chain_start))
        for run in np.flatnonzero(labels[runs[:-1]]):
            first_token = graph.token[runs[run]]
            last_token = graph.token[runs[run + 1] - 1]
            text_index = np.searchsorted(tokens.bounds, first_token, "right") - 1
            start, end = (
                np.array([tokens.starts[first_token], tokens.ends[last_token]])
                - tokens.text_bounds[text_index]
            )
            yield int(text_index), (
                self.kinds[labels[runs[run]] - 1],
                int(start),
                int(end),
            )


def fit_skip_chain(
    texts: list[str],
    entities: Sequence[Sequence[Entity]],
    iterations: int = 70,
    l2_penalty: float = 0.2,
) -> SkipChainModel:
    """Maximise the L2-regularised likelihood of annotated texts, using RMSprop and loopy belief propagation.

    The annotated texts must fit in memory. A term is selected as a cue if it appears near an entity at least five
    times, and in at least 10% of its occurrences.
    """
    kinds = tuple(
        sorted({kind for text_entities in entities for kind, _, _ in text_entities})
    )
    tokens = terms(texts)
    gold_labels = np.zeros(len(tokens.hashes), np.int64)
    for text_offset, text_entities in zip(tokens.text_bounds, entities):
        for kind, start, end in text_entities:
            gold_labels[
                slice(
                    *np.searchsorted(
                        tokens.starts, [text_offset + start, text_offset + end]
                    )
                )
            ] = (kinds.index(kind) + 1)
    is_near_entity = (gold_labels == 0) & (
        sum(np.roll(gold_labels, shift) for shift in (-2, -1, 1)) > 0
    )
    vocabulary, term_ids, term_counts = np.unique(
        tokens.hashes, return_inverse=True, return_counts=True
    )
    near_entity_counts = np.bincount(
        term_ids[is_near_entity], minlength=len(vocabulary)
    )
    cues = vocabulary[
        (near_entity_counts >= 5) & (near_entity_counts * 10 >= term_counts)
    ]

    graph = _build_graph(tokens, cues)
    n_labels = len(kinds) + 1
    observed = np.eye(n_labels, dtype=np.float32)[:, gold_labels[graph.token]]
    parameters = np.zeros((n_labels, graph.n_features), np.float32), np.zeros(
        (2, n_labels, n_labels), np.float32
    )
    model = SkipChainModel(kinds, cues, *parameters)
    mean_squares = [np.ones_like(param) for param in parameters]
    for learning_rate in np.linspace(0.3, 0.02, iterations):
        beliefs, pair_counts = _compute_marginals(model, graph)
        errors = np.tile(observed - beliefs, len(graph.features))
        weight_grad = np.array(
            [
                np.bincount(graph.features.ravel(), error, graph.n_features)
                for error in errors
            ]
        )
        potential_grad = (
            np.array(
                [
                    observed[:, source] @ observed[:, target].T
                    for source, target in graph.edges
                ]
            )
            - pair_counts
        )
        potential_grad[1] = (potential_grad[1] + potential_grad[1].T) / 2
        for param, mean_square, gradient in zip(
            parameters, mean_squares, (weight_grad, potential_grad)
        ):
            gradient = gradient - l2_penalty * param
            mean_square += 0.3 * (gradient**2 - mean_square)
            param += learning_rate * gradient / np.sqrt(mean_square + 0.1)
    return model


def propagate_beliefs(
    scores: np.ndarray,
    edges: Sequence[np.ndarray],
    potentials: np.ndarray,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized sum-product message passing until no message changes by more than ``tolerance``.

    Smaller updates are skipped. Each text therefore converges independently, and its result does not depend on
    which other texts are in the batch.

    Args:
        scores: unary log-potentials with one row per label and one column per variable.
        edges: for each edge type, two rows of variable indices.
        potentials: for each edge type, the log-potential of each label pair.

    Returns:
        The marginals, shaped like ``scores``, and the expected count of each label pair for each edge type.
    """
    factors = np.exp(potentials)
    log_beliefs = scores.copy()
    # For each edge type, the incoming log-messages at each edge's first and second endpoint.
    incoming = [
        np.zeros((2, len(scores), endpoints.shape[1]), scores.dtype)
        for endpoints in edges
    ]
    changed = np.ones(scores.shape[1], bool)
    for _ in range(_MAX_SWEEPS):
        stale, changed = changed, np.zeros_like(changed)
        for endpoints, factor, messages in zip(edges, factors, incoming):
            for source, target, matrix in ((0, 1, factor.T), (1, 0, factor)):
                active_edges = np.flatnonzero(stale[endpoints[source]])
                cavity = _softmax(
                    log_beliefs[:, endpoints[source, active_edges]]
                    - messages[source][:, active_edges]
                )
                delta = np.log(matrix @ cavity) - messages[target][:, active_edges]
                exceeds_tolerance = np.abs(delta).max(axis=0) > tolerance
                active_edges = active_edges[exceeds_tolerance]
                delta = delta[:, exceeds_tolerance]
                messages[target][:, active_edges] += delta
                np.add.at(
                    log_beliefs, (slice(None), endpoints[target, active_edges]), delta
                )
                changed[endpoints[target, active_edges]] = True
        if not changed.any():
            break
    pair_counts = []
    for endpoints, factor, messages in zip(edges, factors, incoming):
        left_cavity, right_cavity = (
            _softmax(log_beliefs[:, endpoints[side]] - messages[side])
            for side in (0, 1)
        )
        pair_counts.append(
            factor
            * (
                (left_cavity / (left_cavity * (factor @ right_cavity)).sum(axis=0))
                @ right_cavity.T
            )
        )
    return _softmax(log_beliefs), np.array(pair_counts)


def _compute_marginals(
    model: SkipChainModel, graph: _Graph
) -> tuple[np.ndarray, np.ndarray]:
    return propagate_beliefs(
        model.weights.take(graph.features, axis=1).sum(axis=1),
        graph.edges,
        model.potentials,
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _build_graph(tokens: Tokens, cues: np.ndarray) -> _Graph:
    shapes = _token_shapes(tokens)
    token_index = np.flatnonzero(shapes != _Shape.LOWER)
    text_index = np.searchsorted(tokens.bounds, token_index, "right") - 1

    def get_context_features(offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shape, cue id and preceding gap of the term at a relative offset, or zeros outside the text."""
        in_bounds = (token_index + offset >= tokens.bounds[text_index]) & (
            token_index + offset < tokens.bounds[text_index + 1]
        )
        neighbour = np.where(in_bounds, token_index + offset, token_index)
        cue = (
            pc.index_in(tokens.hashes[neighbour], pa.array(cues))
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        gap = _classify_preceding_gaps(tokens, neighbour) * (
            neighbour > tokens.bounds[text_index]
        )
        return shapes[neighbour] * in_bounds, cue * in_bounds, gap * in_bounds

    (
        (_, prev2_cue, _),
        (prev_shape, prev_cue, _),
        (shape, cue, gap),
        (next_shape, next_cue, next_gap),
    ) = map(get_context_features, (-2, -1, 0, 1))
    n_shapes = len(_Shape)
    n_gaps = len(_Gap)
    n_cues = len(cues) + 1
    # Each feature template is crossed with the current term's shape.
    templates = [
        ((cue,), (n_cues,)),
        ((gap, prev_shape), (n_gaps, n_shapes)),
        ((next_gap, next_shape), (n_gaps, n_shapes)),
        ((gap, prev_cue), (n_gaps, n_cues)),
        ((next_gap, next_cue), (n_gaps, n_cues)),
        ((gap, prev_shape, prev2_cue), (n_gaps, n_shapes, n_cues)),
    ]
    template_offsets = lengths_to_offsets(
        [n_shapes * np.prod(sizes) for _, sizes in templates]
    )
    features = [
        np.ravel_multi_index((shape, *values), (n_shapes, *sizes))
        for values, sizes in templates
    ]

    # Consecutive repeats of a term already get a skip edge; a chain edge would double-count the same evidence.
    is_adjacent = (np.diff(token_index) == 1) & (
        np.diff(tokens.hashes[token_index]) != 0
    )
    chain_sources = np.flatnonzero(
        is_adjacent & np.isin(gap[1:], (_Gap.SPACE, _Gap.HYPHEN))
    )
    mentions = np.flatnonzero((shape != _Shape.NUMBER) & (shape != _Shape.INITIAL))
    mentions = mentions[np.argsort(tokens.hashes[token_index[mentions]], kind="stable")]
    repeats = np.flatnonzero(
        (np.diff(tokens.hashes[token_index[mentions]]) == 0)
        & (np.diff(text_index[mentions]) == 0)
    )
    edges = np.array([chain_sources, chain_sources + 1]), np.array(
        [mentions[repeats], mentions[repeats + 1]]
    )
    return _Graph(
        token_index,
        np.array(features) + template_offsets[:-1, None],
        int(template_offsets[-1]),
        edges,
    )


def _token_shapes(tokens: Tokens) -> np.ndarray:
    char_classes = _CHAR_CLASS_LOOKUP.take(tokens.units, mode="clip")
    candidates = (
        np.searchsorted(tokens.starts, np.flatnonzero(char_classes), "right") - 1
    )
    candidates = candidates[run_bounds(candidates)[:-1]]
    candidates = candidates[candidates >= 0]
    lengths = tokens.ends[candidates] - tokens.starts[candidates]
    candidate_classes = char_classes[concat_ranges(tokens.starts[candidates], lengths)]
    candidate_index = sequence_indices(lengths)
    n_capitals, n_digits = (
        np.bincount(
            candidate_index[candidate_classes == char_class], minlength=len(candidates)
        )
        for char_class in (_IS_CAPITAL, _IS_DIGIT)
    )
    rules = {
        _Shape.NUMBER: n_digits == lengths,
        _Shape.LONG_MIXED: (n_digits > 0) & (lengths >= _LONG_TERM_LENGTH),
        _Shape.MIXED: n_digits > 0,
        _Shape.LOWER: n_capitals == 0,
        _Shape.INITIAL: lengths == 1,
        _Shape.UPPER: n_capitals == lengths,
    }
    shapes = np.full(len(tokens.hashes), _Shape.LOWER, np.int8)
    shapes[candidates] = np.select(list(rules.values()), list(rules), _Shape.TITLE)
    return shapes


def _classify_preceding_gaps(tokens: Tokens, token_index: np.ndarray) -> np.ndarray:
    """Classify the gap before each token by a trailing newline, else by its first character after an optional space."""
    gap_start = tokens.ends[token_index - 1]
    gap_last = tokens.starts[token_index] - 1
    separator = tokens.units[
        gap_start + ((tokens.units[gap_start] == ord(" ")) & (gap_start < gap_last))
    ]
    return np.where(
        tokens.units[gap_last] == ord("\n"),
        _Gap.LINE,
        _GAP_LOOKUP.take(separator, mode="clip"),
    )
