"""Pack documents into fixed-length windows that each mix the sources in configured proportions.

Each source is a queue of its documents' tokens in ``doc_id`` order, and deficit round-robin interleaves the queues
into one stream that is split every ``window`` tokens. A document's offset in its queue is a prefix sum, from which
its task computes the output position of each token. No source is ever collected into one task, only the last window
is padded, and the result does not depend on partitioning.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    pack,
    concat_ranges,
    unpack,
)
from flightmart.llm.corpus import select_document_texts, join_to_texts
from flightmart.llm.deficit_rounds import DeficitRoundRobinSchedule
from flightmart.llm.tokenising import ENCODING_PIECE_BYTES, Vocabulary
from flightmart.llm.workers import Columns, map_chunks, numbers
from flightmart.llm.workspace import (
    Workspace,
    persist_result,
    with_exclusive_prefix_sum,
)

WINDOW = 2048
END_ID = 1
MAX_QUEUES = 64
_PACKING_PIECE_BYTES = 1 << 21


def pack_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shares: Mapping[str, float] | None = None,
    *,
    window: int = WINDOW,
    end_id: int = END_ID,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and split the ids into segments that fill windows without gaps.

    Every token is packed exactly once. A null or empty text encodes to just the end id. Rows with a null id are
    dropped, duplicate ids count once, and columns other than ``doc_id``, ``text`` and ``source`` are ignored.

    Args:
        shares: the fraction of each window allocated to each listed source until it is exhausted. Unlisted sources
            split the remainder in proportion to their size. By default no source is listed, so all of them last
            to the end and every window has the same mix.
        max_queues: how many of the largest sources get a dedicated queue, in addition to those in ``shares``.
            Smaller sources and documents with a null source share one extra queue.

    Returns:
        One row per segment: ``doc_id``, ``source``, ``start`` and ``length`` within the document's ``doc_tokens``,
        ``sequence_id`` and ``offset`` within that window, the ``ids`` as little-endian 32-bit integers, and their
        checksum ``ids_crc32``.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "the window and the shares are positive, and the shares add up to 1 at most"
        )
    encoded = persist_result(
        _encode(select_document_texts(docs, "source"), vocabulary, end_id)
    )
    source_sizes = (
        encoded.where("source is not null")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    largest_sources = (
        source_sizes.orderBy(F.desc("tokens"), "source").limit(max_queues).collect()
    )
    source_names = sorted({row.source for row in largest_sources} | shares.keys())
    queue_col = F.coalesce(
        F.array_position(F.lit(source_names).cast("array<string>"), F.col("source")),
        F.lit(0),
    )
    queued_docs = encoded.select("doc_id", queue_col.alias("queue"), "doc_tokens")

    queue_totals = np.zeros(len(source_names) + 1, np.int64)
    for queue, num_tokens in queued_docs.groupBy("queue").sum("doc_tokens").collect():
        queue_totals[queue] = num_tokens
    explicit_shares = np.array([0.0, *(shares.get(name, 0.0) for name in source_names)])
    default_shares = (
        max(1 - explicit_shares.sum(), 1e-9)
        * queue_totals
        / max(queue_totals[explicit_shares == 0].sum(), 1)
    )
    schedule = DeficitRoundRobinSchedule.plan(
        queue_totals,
        np.where(explicit_shares > 0, explicit_shares, default_shares),
        window,
    )

    with Workspace(docs.sparkSession) as workspace:
        queue_offsets = persist_result(
            with_exclusive_prefix_sum(
                queued_docs, "doc_tokens", "ahead", ["queue"], "doc_id", workspace
            )
        )
    return _place(
        join_to_texts(encoded, queue_offsets.drop("doc_tokens")),
        schedule,
        window,
        vocabulary.id_type(end_id),
    )


def assemble_sequences(
    segments: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from :func:`pack_mixture` into training sequences.

    Returns:
        ``sequence_id``, the ``ids`` padded to ``window``, ``n_tokens`` before padding, and the segment start
        ``offsets``, which can be used to mask attention across segments.
    """
    sorted_segments = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            "n_tokens",
            F.col("parts.offset").alias("offsets"),
        )
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        passthrough = {name: batch[name] for name in ("doc_id", "source")}
        yield {**passthrough, "doc_tokens": np.diff(offsets), "ids": pack(ids, offsets)}

    schema = "doc_id long, source string, doc_tokens long, ids binary"
    return map_chunks(texts, encode_batch, schema, ENCODING_PIECE_BYTES)


def _place(
    queued_docs: DataFrame,
    schedule: DeficitRoundRobinSchedule,
    window: int,
    id_type: np.dtype,
) -> DataFrame:
    def split_into_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = unpack(batch["ids"], id_type)
        queues, queue_offsets, doc_tokens = numbers(
            batch, "queue", "ahead", "doc_tokens"
        )
        for queue in np.unique(queues):
            rows = np.flatnonzero(queues == queue)
            range_indices, run_starts, lengths, run_offsets = schedule.turns(
                queue, queue_offsets[rows], queue_offsets[rows] + doc_tokens[rows]
            )
            window_counts = (
                (run_offsets + lengths - 1) // window - run_offsets // window + 1
            )
            run_indices = sequence_indices(window_counts)
            sequence_ids = concat_ranges(run_offsets // window, window_counts)
            segment_offsets = np.maximum(
                run_offsets[run_indices], sequence_ids * window
            )
            lengths = (
                np.minimum(
                    (run_offsets + lengths)[run_indices], (sequence_ids + 1) * window
                )
                - segment_offsets
            )
            segment_rows = rows[range_indices[run_indices]]
            starts_in_doc = (
                run_starts[run_indices]
                + segment_offsets
                - run_offsets[run_indices]
                - queue_offsets[segment_rows]
            )
            yield {
                **{
                    name: batch[name].take(segment_rows)
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": starts_in_doc,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": segment_offsets % window,
                "ids": pack(
                    ids[
                        concat_ranges(offsets[segment_rows] + starts_in_doc, lengths)
                    ].astype("<u4"),
                    lengths_to_offsets(lengths),
                ),
            }

    schema = (
        "doc_id long, source string, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"
    )
    return map_chunks(
        queued_docs, split_into_segments, schema, _PACKING_PIECE_BYTES
    ).withColumn("ids_crc32", F.crc32("ids"))
