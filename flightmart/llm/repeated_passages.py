"""Remove passages that occur in an earlier document, using prefix-partitioned word-level suffix trees.

1. Filter out suffixes that cannot repeat because their anchor occurs only once in the corpus.
2. Truncate the remaining suffixes to the tree depth and partition them by prefix into groups that fit in memory.
3. Build each group's subtree. An internal node at full depth is a repeat, and its leaves are the occurrences.
4. Merge full-depth nodes whose leaves are consecutive in both documents into maximal repeats.

Hashes are used only for partitioning. The trees compare the actual words, so the result is exact.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.anchors import anchored_segments
from flightmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    sequence_indices,
    run_bounds,
)
from flightmart.llm.corpus import select_document_texts, join_to_texts
from flightmart.llm.prefix_groups import (
    SUFFIX_PIECE_BYTES,
    PrefixGroups,
    plan_prefix_groups,
)
from flightmart.llm.spans import merge_spans_per_row, slices_outside_spans
from flightmart.llm.words import as_bytes, words
from flightmart.llm.workers import Columns, map_groups, map_chunks, numbers
from flightmart.llm.workspace import Workspace, persist_result
from flightmart.operators.rows import union_all

MIN_WORDS = 13
SUFFIXES_PER_GROUP = 150_000
# Subtrees are independent, so they are built in multiple passes to keep only one pass's suffixes on disk at a time.
NUM_PASSES = 2


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_group_size: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace and words are compared without normalisation. Repeats within a single document
    are kept. Null and empty texts have no words. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.

    Args:
        max_group_size: maximum number of suffixes a task builds into a subtree at a time.

    Returns:
        One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by spaces.
    """
    texts = select_document_texts(docs)
    spans = _collect_spans_per_document(
        _find_maximal_repeats(texts, min_words, max_group_size), F.col("length")
    )

    def remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        word_lists = [text.split() for text in as_bytes(batch["text"])]
        merged_spans = merge_spans_per_row(batch["spans"])
        yield {
            "doc_id": batch["doc_id"],
            "n_words": [len(doc_words) for doc_words in word_lists],
            "n_removed": [
                sum(end - start for start, end in doc_spans)
                for doc_spans in merged_spans
            ],
            "text": [
                b" ".join(chain(*slices_outside_spans(doc_words, doc_spans)))
                for doc_words, doc_spans in zip(word_lists, merged_spans)
            ],
        }

    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_chunks(join_to_texts(texts, spans, "left"), remove_spans, schema)


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_group_size: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the maximal repeats that :func:`remove_repeated_passages` removes, each with its first occurrence.

    Returns:
        ``doc_id``, ``start``, ``length``, ``first_doc_id`` and ``first_start``, with offsets and lengths in words.
        Repeats from different sources may overlap.
    """
    return _find_maximal_repeats(select_document_texts(docs), min_words, max_group_size)


def find_full_depth_nodes(
    paths: np.ndarray, min_leaves: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie over the rows of ``paths``, one word per level, pruning nodes with fewer than ``min_leaves`` leaves.

    Returns:
        The indices of the rows that reach full depth, grouped by node and sorted within each, and the node offsets.
    """
    leaves = np.arange(len(paths))
    sizes = np.array([len(paths)])
    for depth in range(paths.shape[1]):
        edges = sequence_indices(sizes) << 32 | paths[leaves, depth]
        order = np.argsort(edges)
        sizes = np.diff(run_bounds(edges[order]))
        leaves = leaves[order][np.repeat(sizes >= min_leaves, sizes)]
        sizes = sizes[sizes >= min_leaves]
    return np.sort(sequence_indices(sizes) << 32 | leaves).astype(
        np.int32
    ), lengths_to_offsets(sizes)


def _find_maximal_repeats(
    texts: DataFrame, depth: int, max_group_size: int
) -> DataFrame:
    if depth < 1:
        raise ValueError("a passage has at least one word")
    with Workspace(texts.sparkSession) as workspace:
        span_texts = workspace.keep(
            _extract_span_texts(
                texts, workspace.keep(_find_candidate_spans(texts, depth)), depth
            )
        )
        num_suffixes = span_texts.agg(F.sum("suffixes")).first()[0] or 0
        groups = plan_prefix_groups(span_texts, num_suffixes, depth, max_group_size)
        blocks_per_pass = (
            _partition_suffixes(span_texts, groups, pass_idx)
            for pass_idx in range(NUM_PASSES)
        )
        nodes = union_all(
            workspace.keep(_build_subtree_nodes(suffix_blocks, depth))
            for suffix_blocks in blocks_per_pass
        )
        if len(groups.levels[-1].crowded):
            nodes = _merge_split_nodes(nodes, workspace)
        leaves = nodes.select(
            "first_doc_id", "first_start", F.inline(F.arrays_zip("doc_id", "start"))
        )
        return persist_result(
            _merge_leaves_into_repeats(leaves.where("doc_id > first_doc_id"), depth)
        )


def _collect_spans_per_document(df: DataFrame, length: Column) -> DataFrame:
    span = F.array("start", F.col("start") + length)
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("spans"))
    )


def _find_candidate_spans(texts: DataFrame, depth: int) -> DataFrame:
    """Return each document's word spans around anchors that occur more than once."""

    def find_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens = words(batch["text"])
        segments = anchored_segments(
            tokens.hashes, tokens.bounds, depth, max(depth // 2, 1)
        )
        order = np.argsort(segments.anchor)
        sorted_anchors = segments.anchor[order]
        run_offsets = run_bounds(sorted_anchors)
        # Anchors that repeat within this batch are known duplicates ("settled"). One row keeps the anchor as its
        # shuffle key so rows from other batches can match it; the rest are salted to avoid skew on common passages.
        shuffle_keys = mix64(sorted_anchors + order.view(np.uint64) * GOLDEN_RATIO_64)
        shuffle_keys[run_offsets[:-1]] = sorted_anchors[run_offsets[:-1]]
        yield {
            "key": shuffle_keys,
            "settled": np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets)),
            "doc_id": batch["doc_id"].take(segments.text[order]),
            "start": segments.start[order],
            "windows": segments.windows[order],
        }

    schema = "key long, settled boolean, doc_id long, start int, windows int"
    # A row's shuffle key depends on its batch, so sort to keep batches deterministic across task retries.
    anchors = map_chunks(
        texts.sortWithinPartitions("doc_id"), find_anchors, schema, SUFFIX_PIECE_BYTES
    )
    repeated_anchors = anchors.withColumn(
        "rows", F.count("*").over(Window.partitionBy("key"))
    ).where("settled or rows > 1")
    return _collect_spans_per_document(repeated_anchors, F.col("windows") + depth - 1)


def _extract_span_texts(texts: DataFrame, spans: DataFrame, depth: int) -> DataFrame:
    """Return one row per merged span, with its words joined by single spaces."""

    def extract_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        word_lists = [text.split() for text in as_bytes(batch["text"])]
        flat_spans = [
            (row, *span)
            for row, doc_spans in enumerate(merge_spans_per_row(batch["spans"]))
            for span in doc_spans
        ]
        row_idx, starts, ends = np.array(flat_spans).T
        yield {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": starts,
            "suffixes": ends - starts - depth + 1,
            "text": [
                b" ".join(word_lists[row][start:end]) for row, start, end in flat_spans
            ],
        }

    return map_chunks(
        join_to_texts(texts, spans),
        extract_spans,
        "doc_id long, start int, suffixes int, text string",
    )


def _partition_suffixes(
    span_texts: DataFrame, groups: PrefixGroups, pass_idx: int
) -> DataFrame:
    """Pack one pass's suffixes into one block per input batch, group and part, compressing words for the shuffle."""

    def pack_suffixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens = words(batch["text"])
        token_idx, group_ids, num_parts = groups.assign(tokens)
        token_idx, group_ids, num_parts = (
            column[group_ids % NUM_PASSES == pass_idx]
            for column in (token_idx, group_ids, num_parts)
        )
        row_idx = sequence_indices(tokens.counts)[token_idx]
        doc_id, start = (
            column[row_idx] for column in numbers(batch, "doc_id", "start")
        )
        start = start + token_idx - tokens.bounds[row_idx]
        part_ids = np.where(
            num_parts > 1,
            1
            + mix64(mix64(doc_id.view(np.uint64)) + start.view(np.uint64)).view(int)
            % num_parts,
            0,
        )
        order = np.lexsort((part_ids, group_ids))
        block_offsets = run_bounds(group_ids[order], part_ids[order])
        data = tokens.units.tobytes()
        compressor = zstandard.ZstdCompressor(level=1)
        byte_starts = tokens.starts[token_idx[order]]
        byte_ends = tokens.ends[token_idx[order] + groups.depth - 1]
        yield {
            "group": group_ids[order[block_offsets[:-1]]],
            "part": part_ids[order[block_offsets[:-1]]],
            "doc_id": pa.ListArray.from_arrays(block_offsets, doc_id[order]),
            "start": pa.ListArray.from_arrays(block_offsets, start[order]),
            "words": [
                compressor.compress(
                    b" ".join(
                        [
                            data[a:b]
                            for a, b in zip(
                                byte_starts[i:j].tolist(), byte_ends[i:j].tolist()
                            )
                        ]
                    )
                )
                for i, j in pairwise(block_offsets)
            ],
        }

    schema = "group long, part int, doc_id array<long>, start array<int>, words binary"
    return map_chunks(span_texts, pack_suffixes, schema, SUFFIX_PIECE_BYTES)


def _build_subtree_nodes(suffix_blocks: DataFrame, depth: int) -> DataFrame:
    """Return the full-depth nodes, each with its first leaf and the list of all its leaves.

    Each part of a salted group sees only a subset of a node's leaves, so it also emits single-leaf nodes and sets
    ``label`` as the key for merging them later.
    """

    def build_subtrees(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, end in pairwise(
            run_bounds(*numbers(batch, "group", "part")).tolist()
        ):
            yield _build_subtree(batch.slice(start, end - start), depth)

    schema = "label binary, first_doc_id long, first_start int, doc_id array<long>, start array<int>"
    return map_groups(suffix_blocks, ["group", "part"], build_subtrees, schema)


def _build_subtree(suffix_blocks: pa.RecordBatch, depth: int) -> Columns:
    is_salted = suffix_blocks["part"][0].as_py() > 0
    decompressed = pa.array(
        [zstandard.decompress(block) for block in suffix_blocks["words"].to_pylist()],
        pa.large_binary(),
    )
    encoded_words = pc.split_pattern(decompressed, " ").flatten().dictionary_encode()
    doc_id, start = (
        suffix_blocks[name].flatten().to_numpy() for name in ("doc_id", "start")
    )
    order = np.lexsort((start, doc_id))
    paths = encoded_words.indices.to_numpy().reshape(-1, depth)[order]
    leaves, node_offsets = find_full_depth_nodes(
        paths, min_leaves=1 if is_salted else 2
    )
    doc_id = doc_id[order[leaves]]
    start = start[order[leaves]]
    label = pa.nulls(len(node_offsets) - 1)
    if is_salted:
        label_words = encoded_words.dictionary.cast(pa.binary()).take(
            paths[leaves[node_offsets[:-1]]].ravel()
        )
        label = pc.binary_join(
            pa.ListArray.from_arrays(np.arange(len(node_offsets)) * depth, label_words),
            b" ",
        )
    return {
        "label": label,
        "first_doc_id": doc_id[node_offsets[:-1]],
        "first_start": start[node_offsets[:-1]],
        "doc_id": pa.ListArray.from_arrays(node_offsets, doc_id),
        "start": pa.ListArray.from_arrays(node_offsets, start),
    }


def _merge_split_nodes(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Set the first leaf of each node split by salting to the earliest leaf across all of its parts."""
    split_nodes = nodes.where("label is not null")
    first_leaves = split_nodes.groupBy("label").agg(
        F.min(F.struct("first_doc_id", "first_start")).alias("first")
    )
    resolved_nodes = split_nodes.select("label", "doc_id", "start").join(
        workspace.keep(first_leaves.select("label", "first.*")), "label"
    )
    return nodes.where("label is null").unionByName(resolved_nodes)


def _merge_leaves_into_repeats(leaves: DataFrame, depth: int) -> DataFrame:
    def merge_consecutive_leaves(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch = batch.take(np.lexsort(numbers(batch, "start", "doc_id")))
        doc_id, start, first_doc_id, first_start = numbers(
            batch, "doc_id", "start", "first_doc_id", "first_start"
        )
        run_offsets = run_bounds(
            doc_id, start - np.arange(len(batch)), first_doc_id, first_start - start
        )
        first_rows = batch.take(run_offsets[:-1])
        yield dict(
            zip(first_rows.column_names, first_rows.columns),
            length=np.diff(run_offsets) + depth - 1,
        )

    schema = "doc_id long, start int, length int, first_doc_id long, first_start int"
    return map_groups(leaves, ["doc_id"], merge_consecutive_leaves, schema)
