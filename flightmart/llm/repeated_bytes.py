"""Remove long duplicate byte substrings using interval expansion on Burrows-Wheeler transforms.

There is no corpus-wide index. Texts are split into overlapping segments whose windows share an anchor, so identical
windows are always co-located in one block, and each block is transformed and searched independently. Identical
segments are counted rather than shuffled, and segments whose anchor occurs only once skip the search. Segments of a
skewed anchor that exceeds one block are split again using longer anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.anchors import anchored_segments
from flightmart.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    true_runs,
    unpack,
)
from flightmart.llm.burrows_wheeler import find_repeat_starts
from flightmart.llm.corpus import select_document_texts, join_to_texts
from flightmart.llm.spans import merge_spans_per_row, slices_outside_spans
from flightmart.llm.words import as_bytes
from flightmart.llm.workers import Columns, map_groups, map_chunks, numbers
from flightmart.llm.workspace import Workspace, persist_result, get_shuffle_partitions

MIN_BYTES = 400
BLOCK_BYTES = 1 << 20
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SEGMENTATION_PIECE_BYTES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first and any repeats within a document, even overlapping ones.
    Matches never cross document boundaries. Null text is treated as empty. Rows with a null id are dropped, rows
    are deduplicated by id, and other columns are ignored.

    Args:
        block_bytes: maximum number of bytes per anchor that a task indexes at a time.

    Returns:
        One row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive ``end``)
        and the ``kept`` bytes. ``kept`` is binary because a span may end inside a multi-byte character.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    texts = select_document_texts(docs)
    strings = texts.select(
        F.col("doc_id").alias("id"),
        F.col("text").cast("binary"),
        F.lit(1).alias("copies"),
    )
    anchor_sizes = sorted(
        {max(min_bytes // 3, 1), min_bytes - min_bytes // 25, min_bytes}
    )
    with Workspace(docs.sparkSession) as workspace:
        repeats = _find_repeated_windows(
            strings, min_bytes, anchor_sizes, block_bytes, workspace
        )
        span = F.array("start", F.col("start") + F.col("windows") + min_bytes - 1)
        spans = persist_result(
            repeats.groupBy(F.col("id").alias("doc_id")).agg(
                F.collect_list(span).alias("spans")
            )
        )

    def remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        raw_texts = as_bytes(batch["text"])
        merged_spans = merge_spans_per_row(batch["spans"])
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": [len(text) for text in raw_texts],
            "spans": merged_spans,
            "kept": [
                b"".join(slices_outside_spans(text, doc_spans))
                for text, doc_spans in zip(raw_texts, merged_spans)
            ],
        }

    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return map_chunks(join_to_texts(texts, spans, "left"), remove_spans, schema)


def _find_repeated_windows(
    strings: DataFrame,
    window_size: int,
    anchor_sizes: list[int],
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return runs of duplicate windows (``id``, ``start``, ``windows``) in strings (``id``, ``text``, ``copies``)."""
    occurrences = workspace.keep(
        _split_into_segments(strings, window_size, anchor_sizes[0])
    )
    segments = workspace.keep(
        occurrences.groupBy("segment", "anchor", "windows", "periodic").agg(
            F.sum("copies").alias("copies"),
            F.min("id").alias("id"),
            F.min_by("start", "id").alias("start"),
        )
    )
    exact_duplicates = occurrences.join(
        segments.where("copies > 1"), "segment", "left_semi"
    ).select("id", "start", "windows")
    length = F.col("windows") + window_size - 1
    is_repeated = (F.count("*") > 1) | F.bool_or("periodic")
    anchors = segments.groupBy("anchor").agg(
        is_repeated.alias("recurs"), F.sum(length).alias("bytes")
    )
    # A window-length anchor maps to a single segment, barring hash collisions, which still fit in one block.
    is_skewed = (F.col("bytes") > block_bytes) & F.lit(len(anchor_sizes) > 1)
    repeated_anchors = workspace.keep(
        anchors.where("recurs").select("anchor", is_skewed.alias("crowded"))
    )
    skew_flags = {
        row.crowded for row in repeated_anchors.select("crowded").distinct().collect()
    }
    if not skew_flags:
        return exact_duplicates
    candidates = workspace.keep(
        _fetch_segments(
            strings,
            segments.join(repeated_anchors, "anchor").withColumn("length", length),
        )
    )
    matches = _search_blocks(candidates.where("not crowded"), window_size)
    if True in skew_flags:
        skewed_segments = candidates.where("crowded").repartition("id")
        matches = matches.unionByName(
            _find_repeated_windows(
                skewed_segments, window_size, anchor_sizes[1:], block_bytes, workspace
            )
        )
    # Duplicate segments are already fully covered; they are searched only to find matches in single-copy segments.
    single_copy_matches = workspace.keep(
        matches.toDF("segment", "offset", "repeated")
    ).join(segments.where("copies = 1"), "segment")
    return exact_duplicates.union(
        single_copy_matches.select("id", F.col("start") + F.col("offset"), "repeated")
    )


def _split_into_segments(
    strings: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    """Return one row per segment occurrence, with a 128-bit hash of its bytes as the ``segment`` key.

    Two windows in the same segment can only be equal if it is ``periodic``, meaning that the substring common to
    all of its windows occurs in it again.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = unpack(batch["text"])
        segments = anchored_segments(data, offsets, window_size, anchor_size)
        byte_starts = offsets[segments.text] + segments.start
        raw_bytes = data.tobytes()
        byte_ranges = list(
            zip(
                byte_starts.tolist(),
                (byte_starts + segments.windows + window_size - 1).tolist(),
            )
        )
        yield {
            "id": batch["id"].take(segments.text),
            "copies": batch["copies"].take(segments.text),
            "start": segments.start,
            "windows": segments.windows,
            "anchor": segments.anchor,
            "segment": [xxhash.xxh3_128_digest(raw_bytes[a:b]) for a, b in byte_ranges],
            "periodic": [
                raw_bytes.find(
                    raw_bytes[b - window_size : a + window_size], b - window_size + 1, b
                )
                >= 0
                for a, b in byte_ranges
            ],
        }

    id_type = strings.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, copies long, start int, windows int, anchor long, segment binary, periodic boolean"
    return map_chunks(
        strings.select("id", "text", "copies"),
        split_batch,
        schema,
        _SEGMENTATION_PIECE_BYTES,
    )


def _fetch_segments(strings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Extract each ``wanted`` segment's bytes from one occurrence, as a row keyed by the segment hash."""

    def extract_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = unpack(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        starts, lengths = numbers(segments, "start", "length")
        byte_starts = (
            offsets[batch["places"].value_parent_indices().to_numpy()] + starts
        )
        passthrough_cols = {
            name: segments[name] for name in ("copies", "anchor", "crowded")
        }
        yield {
            "id": segments["segment"],
            "text": pack(
                data[concat_ranges(byte_starts, lengths)], lengths_to_offsets(lengths)
            ),
            **passthrough_cols,
        }

    segment_struct = F.struct(
        "segment", "anchor", "crowded", "copies", "start", "length"
    )
    segments_by_id = wanted.groupBy("id").agg(
        F.collect_list(segment_struct).alias("places")
    )
    schema = "id binary, text binary, copies long, anchor long, crowded boolean"
    return map_chunks(
        join_to_texts(strings, segments_by_id, key="id").select("text", "places"),
        extract_segments,
        schema,
    )


def _search_blocks(segments: DataFrame, window_size: int) -> DataFrame:
    def search_block(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = unpack(batch["text"])
        block = np.append(
            np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR),
            np.uint16(_END),
        )
        segment_starts = offsets[:-1] + np.arange(len(batch))
        is_window_start = np.zeros(len(block), bool)
        is_window_start[
            concat_ranges(segment_starts, np.diff(offsets) - window_size + 1)
        ] = True
        starts, ends = true_runs(
            find_repeat_starts(block, window_size) & is_window_start
        )
        row_idx = np.searchsorted(segment_starts, starts, "right") - 1
        yield {
            "id": batch["id"].take(row_idx),
            "start": starts - segment_starts[row_idx],
            "windows": ends - starts,
        }

    schema = "id binary, start int, windows int"
    num_partitions = get_shuffle_partitions(segments.sparkSession)
    return map_groups(
        segments.select("anchor", "id", "text"),
        ["anchor"],
        search_block,
        schema,
        num_partitions,
    )
