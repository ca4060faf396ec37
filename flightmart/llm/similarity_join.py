"""Jaccard similarity self-join on word shingles: LSH forest candidate generation, then exact verification.

Documents with identical words are deduplicated before indexing. The documents in each node are split into blocks,
and each pair of blocks forms a tile, which is verified with one matrix product. A pair is assigned to the first
tree in which it collides, so it is counted once. Tiles emit a link count and one spanning edge per member instead
of materializing the pairs.

Large groups of near-duplicates are first reduced to cliques (see :mod:`flightmart.llm.cliques`), whose links are
counted by aggregation and need no tiles. Only texts too far from the clique centre are compared with all the others.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    pack,
    run_bounds,
    unpack,
)
from flightmart.llm.cliques import find_cliques
from flightmart.llm.components import connected_components
from flightmart.llm.corpus import (
    select_document_texts,
    join_to_texts,
    exclude_documents,
)
from flightmart.llm.lsh_forest import (
    LSHForestConfig,
    find_candidate_nodes,
    label_prefixes,
)
from flightmart.llm.words import words
from flightmart.llm.workers import Columns, map_groups, map_chunks, numbers
from flightmart.llm.workspace import Workspace, persist_result

BLOCK_DOCUMENTS = 768
BLOCK_SHINGLES = 500_000
_NODE_KEY = ["tree", "node"]
_TILE_KEY = [*_NODE_KEY, "low_block", "high_block"]
_TILE_SCHEMA = (
    "tree int, node long, low_block int, high_block int, block int, doc_id long"
)
_MATRIX_COLUMNS = 4096


def find_near_duplicates(
    docs: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``forest.threshold`` and cluster them transitively.

    Texts are split on ASCII whitespace without normalization. A text shorter than one shingle is linked only to
    texts with the same words; null and empty texts are linked to each other. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored.

    Returns:
        One row per document: ``doc_id``, ``class_id`` (the smallest id in its connected component) and ``n_links``
        (the number of other documents that meet the threshold, including exact duplicates).
    """
    texts = select_document_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.keep(_compute_signatures(texts, forest))
        unique_docs = workspace.keep(
            signatures.groupBy("wording").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *(F.any_value(name).alias(name) for name in ("n_shingles", "labels")),
            )
        )
        members, depths = find_candidate_nodes(
            unique_docs.select("doc_id", "n_shingles", "labels"), forest, workspace
        )
        members = workspace.keep(
            _filter_shared_nodes(members, block_documents, workspace)
        )
        shingle_sets = workspace.keep(
            _compute_shingle_sets(
                join_to_texts(texts, members.select("doc_id").distinct()), forest
            )
        )
        clique_candidates = _assign_batches(members, workspace).join(
            unique_docs.select("doc_id", "copies"), "doc_id"
        )
        cliques = find_cliques(
            join_to_texts(shingle_sets, clique_candidates), forest.threshold, workspace
        )

        doc_metadata = unique_docs.join(cliques, "doc_id", "left").select(
            "doc_id", "copies", "labels", F.coalesce("clique", "doc_id").alias("clique")
        )
        candidates = workspace.keep(
            _members_with_new_pairs(
                _assign_tiles(members, cliques, workspace).join(doc_metadata, "doc_id"),
                depths,
            )
        )
        verified = workspace.keep(
            _verify_candidates(
                candidates.join(doc_metadata.join(shingle_sets, "doc_id"), "doc_id"),
                depths,
                forest.threshold,
            )
        )
        verified = verified.unionByName(cliques.withColumnRenamed("clique", "parent"))

        edges = (
            verified.where("parent < doc_id")
            .select(F.col("doc_id").alias("node"), "parent")
            .distinct()
        )
        components = connected_components(edges, workspace).withColumnRenamed(
            "node", "doc_id"
        )
        link_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
        clusters_by_hash = (
            unique_docs.join(components, "doc_id", "left")
            .join(link_counts, "doc_id", "left")
            .select(
                "wording",
                F.coalesce("parent", "doc_id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            )
        )
        return persist_result(
            signatures.select("doc_id", "wording")
            .join(clusters_by_hash, "wording")
            .drop("wording")
        )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` cluster, with all its columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, forest).where("class_id < doc_id")
    )


def _compute_signatures(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    def hash_documents(chunk: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = forest.shingles(words(chunk["text"]))
        labels = forest.labels(shingles, offsets)
        yield {
            "doc_id": chunk["doc_id"],
            "wording": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "n_shingles": np.diff(offsets),
            "labels": pa.FixedSizeListArray.from_arrays(labels.ravel(), forest.trees),
        }

    schema = "doc_id long, wording binary, n_shingles int, labels array<long>"
    return map_chunks(texts, hash_documents, schema, piece_bytes=1 << 19)


def _compute_shingle_sets(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    def extract_unique_shingles(chunk: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = forest.shingles(words(chunk["text"]))
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in pairwise(offsets)
        )
        shingle_sets = [
            doc_shingles[run_bounds(doc_shingles)[:-1]]
            for doc_shingles in sorted_shingles
        ]
        yield {
            "doc_id": chunk["doc_id"],
            "shingles": pack(
                np.concatenate(shingle_sets),
                lengths_to_offsets(list(map(len, shingle_sets))),
            ),
        }

    return map_chunks(texts, extract_unique_shingles, "doc_id long, shingles binary")


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_SHINGLES).cast("int")


def _filter_shared_nodes(
    members: DataFrame, block_documents: int, workspace: Workspace
) -> DataFrame:
    """Drop singleton nodes, and add each member's block ``load`` and its node's number of ``blocks``."""
    load = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // block_documents))
    members = members.select(*_NODE_KEY, "doc_id", load.alias("load"))
    nodes = members.groupBy(*_NODE_KEY).agg(
        F.count("*").alias("members"), _block_count(F.sum("load")).alias("blocks")
    )
    return members.join(
        workspace.keep(nodes.where("members > 1").drop("members")), _NODE_KEY
    )


def _assign_batches(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each member of a multi-block node to one block-sized ``batch`` within its largest node."""
    largest_nodes = workspace.keep(
        members.where("blocks > 1")
        .groupBy("doc_id", "load")
        .agg(F.max(F.struct("blocks", *_NODE_KEY)).alias("home"))
    )
    batch_counts = workspace.keep(
        largest_nodes.groupBy("home").agg(_block_count(F.sum("load")).alias("batches"))
    )
    batch_id = F.xxhash64("home", F.pmod(F.hash("doc_id"), "batches"))
    return largest_nodes.join(batch_counts, "home").select(
        "doc_id", batch_id.alias("batch")
    )


def _assign_tiles(
    members: DataFrame, cliques: DataFrame, workspace: Workspace
) -> DataFrame:
    """Explode each member of a shared node into one row per tile that includes its block.

    In a multi-block node, the largest clique (``core``) gets dedicated blocks. These are numbered after the
    non-core (``loose``) blocks and are paired only with those.
    """
    members = members.join(cliques.select("doc_id", "clique"), "doc_id", "left")
    clique_loads = (
        members.where("blocks > 1")
        .groupBy(*_NODE_KEY, "clique")
        .agg(F.sum("load").alias("load"))
    )
    largest_clique = F.max(F.when(F.isnotnull("clique"), F.struct("load", "clique")))
    cores = clique_loads.groupBy(*_NODE_KEY).agg(
        largest_clique["clique"].alias("core"),
        _block_count(largest_clique["load"]).alias("core_blocks"),
        _block_count(F.sum("load") - largest_clique["load"]).alias("loose"),
    )
    in_core = F.col("clique") == F.col("core")
    non_core_blocks = F.coalesce("loose", "blocks")
    doc_hash = F.hash("doc_id")
    block = F.when(
        in_core, non_core_blocks + F.pmod(doc_hash, "core_blocks")
    ).otherwise(F.pmod(doc_hash, non_core_blocks))
    n_paired_blocks = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + F.coalesce("core_blocks", F.lit(0))
    )
    return (
        members.join(workspace.keep(cores), _NODE_KEY, "left")
        .where(non_core_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .select(*_TILE_KEY, "block", "doc_id")
    )


def _iter_new_pairs(
    chunk: pa.RecordBatch, depths: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's two blocks and a mask of pairs not covered by a clique or earlier tree."""
    tree, node, low_block, high_block, block, clique = numbers(
        chunk, *_TILE_KEY, "block", "clique"
    )
    nodes = label_prefixes(
        chunk["labels"].flatten().to_numpy().reshape(len(chunk), -1), depths
    ).T
    for start, end in pairwise(run_bounds(tree, node, low_block, high_block).tolist()):
        rows = np.arange(start, end)
        left = rows[block[rows] == low_block[start]]
        right = rows[block[rows] == high_block[start]]
        earlier_nodes = nodes[: tree[start]]
        is_new = (earlier_nodes[:, left, None] != earlier_nodes[:, None, right]).all(
            axis=0
        ) & (clique[left, None] != clique[right])
        if low_block[start] == high_block[start]:
            is_new &= left[:, None] < right
        if is_new.any():
            yield left, right, is_new


def _members_with_new_pairs(tiles: DataFrame, depths: list[int]) -> DataFrame:
    """Keep members with a new pair. Similar documents collide in most trees; only the first needs their shingles."""

    def filter_members(chunk: pa.RecordBatch) -> Iterator[Columns]:
        has_new_pair = np.zeros(len(chunk), bool)
        for left, right, is_new in _iter_new_pairs(chunk, depths):
            has_new_pair[left[is_new.any(axis=1)]] = has_new_pair[
                right[is_new.any(axis=0)]
            ] = True
        yield chunk.filter(has_new_pair)

    return map_groups(tiles, _TILE_KEY, filter_members, _TILE_SCHEMA)


def _verify_candidates(
    tiles: DataFrame, depths: list[int], threshold: float
) -> DataFrame:
    """Return each linked document's ``links`` count and ``parent`` (smallest connected id) within each chunk."""

    def verify_tiles(chunk: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids, doc_index = np.unique(chunk["doc_id"].to_numpy(), return_inverse=True)
        copies, (shingles, offsets) = chunk["copies"].to_numpy(), unpack(
            chunk["shingles"], np.uint64
        )
        sizes = np.diff(offsets)
        link_counts = np.zeros(len(doc_ids), np.int64)
        parent = np.arange(len(doc_ids))
        for left, right, is_new in _iter_new_pairs(chunk, depths):
            intersections = _intersection_sizes(shingles, offsets, left, right)
            is_similar = is_new & (
                intersections / (sizes[left, None] + sizes[right] - intersections)
                >= threshold
            )
            link_counts[doc_index[left]] += is_similar @ copies[right]
            link_counts[doc_index[right]] += copies[left] @ is_similar
            rows, columns = np.nonzero(is_similar)
            _union_sets(parent, doc_index[left[rows]], doc_index[right[columns]])
        is_linked = link_counts > 0
        yield {
            "doc_id": doc_ids[is_linked],
            "links": link_counts[is_linked],
            "parent": doc_ids[parent[is_linked]],
        }

    return map_groups(
        tiles, _TILE_KEY, verify_tiles, "doc_id long, links long, parent long"
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct left and right rows in a tile."""
    start = min(left[0], right[0])
    end = max(left[-1], right[-1]) + 1
    order = np.argsort(shingles[offsets[start] : offsets[end]])
    doc_freqs = np.diff(run_bounds(shingles[offsets[start] + order]))
    row_indices = sequence_indices(np.diff(offsets[start : end + 1]))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    col_offsets = lengths_to_offsets(doc_freqs)
    intersections = np.zeros((len(left), len(right)))
    for col_start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        col_end = min(col_start + _MATRIX_COLUMNS, len(doc_freqs))
        incidence = np.zeros((end - start, col_end - col_start), np.float32)
        incidence[
            row_indices[col_offsets[col_start] : col_offsets[col_end]],
            sequence_indices(doc_freqs[col_start:col_end]),
        ] = 1
        intersections += incidence[left - start] @ incidence[right - start].T
    return intersections


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, so that ``root`` maps every element to its set's smallest member."""
    while len(left):
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root[:] = root[root]
