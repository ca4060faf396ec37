"""Detect and redact PII: structured formats by pattern matching, names and credentials by a skip-chain model.

Each document is processed within its partition, with no shuffle. The model is a few hundred kilobytes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.corpus import text_or_empty
from flightmart.llm.personal_examples import (
    generate_filler_passage,
    generate_synthetic_examples,
)
from flightmart.llm.personal_patterns import PATTERN_KINDS, find_patterns
from flightmart.llm.skip_chain import Entity, SkipChainModel, fit_skip_chain
from flightmart.llm.workers import Columns, map_chunks

TRAINING_PASSAGES = 500
_CANDIDATES_PER_PASSAGE = 4
_PASSAGE_BYTES = (200, 4000)
_LABELLING_PIECE_BYTES = 1 << 20


def bootstrap_model(
    docs: DataFrame, passages: int = TRAINING_PASSAGES
) -> SkipChainModel:
    """Train a ``person`` and ``secret`` model without annotations by injecting synthetic mentions into corpus text.

    With annotated texts, use :func:`flightmart.llm.skip_chain.fit_skip_chain` instead.

    Args:
        passages: the number of documents to collect to the driver. They are sampled by text hash from short
            documents without digits or ``@``, which are the least likely to already contain PII.
    """
    # Downsample to a few times the sample size first; otherwise every task on a large corpus returns a full sample.
    stride = max(docs.count() // (_CANDIDATES_PER_PASSAGE * passages), 1)
    downsampled = docs.select(text_or_empty()).where(F.xxhash64("text") % stride == 0)
    candidates = downsampled.where(
        F.octet_length("text").between(*_PASSAGE_BYTES) & ~F.col("text").rlike("[0-9@]")
    )
    sample = sorted(
        row.text
        for row in candidates.distinct().orderBy(F.xxhash64("text")).take(passages)
    )
    return fit_skip_chain(
        *generate_synthetic_examples(
            sample
            + [generate_filler_passage(seed) for seed in range(len(sample), passages)]
        )
    )


def find_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Detect PII spans in the full text of each document.

    All matches of :func:`find_patterns` are reported, plus the model's entities that do not overlap any of them.
    Every row is processed independently, including duplicate rows and rows with a null id. A null text is treated
    as empty and has no spans, and other columns are ignored.

    Returns:
        ``doc_id`` and ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points, ordered by start and
        then by kind as in :data:`PATTERN_KINDS`.
    """

    def label_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "doc_id": batch["doc_id"],
            "spans": _detect_pii_spans(batch["text"].to_pylist(), model),
        }

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    return map_chunks(
        docs.select("doc_id", text_or_empty()),
        label_batch,
        schema,
        _LABELLING_PIECE_BYTES,
    )


def redact_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Return ``doc_id`` and ``text``, replacing each :func:`find_personal_data` span with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and labelled with the kind of the first.
    """

    def redact_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = batch["text"].to_pylist()
        yield {
            "doc_id": batch["doc_id"],
            "text": list(map(_redact, texts, _detect_pii_spans(texts, model))),
        }

    schema = "doc_id long, text string"
    return map_chunks(
        docs.select("doc_id", text_or_empty()),
        redact_batch,
        schema,
        _LABELLING_PIECE_BYTES,
    )


def _detect_pii_spans(texts: list[str], model: SkipChainModel) -> list[list[Entity]]:
    spans = [list(find_patterns(text)) for text in texts]
    matched_positions = [
        {pos for _, start, end in text_spans for pos in range(start, end)}
        for text_spans in spans
    ]
    for text_index, (kind, start, end) in model.entities(texts):
        if matched_positions[text_index].isdisjoint(range(start, end)):
            spans[text_index].append((kind, start, end))
    kinds = (*PATTERN_KINDS, *model.kinds)
    return [
        sorted(text_spans, key=lambda span: (span[1], kinds.index(span[0])))
        for text_spans in spans
    ]


def _redact(text: str, spans: list[Entity]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
