"""Detect cliques of near-duplicate documents without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of a centroid are
similar to each other and form a clique. The centroid of a batch of related documents is the set of shingles present
in the majority of them, which for edited copies is the original document. Batches from the same duplicate cluster
therefore compute the same centroid independently, and their cliques are merged on its hash. A poor centroid only
leaves more pairs to compare.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import sequence_indices, run_bounds, unpack
from flightmart.llm.workers import Columns, map_groups
from flightmart.llm.workspace import Workspace


def find_cliques(
    batched_docs: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Find cliques among documents (``doc_id``, ``copies``, ``shingles``), each assigned to one bounded ``batch``.

    Returns:
        One row per clique member: ``doc_id``, ``clique`` (the minimum id in the clique) and ``links`` (the total
        ``copies`` of the other members).
    """

    def assign_centroids(record_batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = unpack(record_batch["shingles"], np.uint64)
        for start, end in pairwise(
            run_bounds(record_batch["batch"].to_numpy()).tolist()
        ):
            centroid, similarity = _compute_centroid(
                shingles[offsets[start] : offsets[end]],
                np.diff(offsets[start : end + 1]),
            )
            member_rows = start + np.flatnonzero(similarity > (1 + threshold) / 2)
            passthrough = {
                name: record_batch[name].take(member_rows)
                for name in ("doc_id", "copies")
            }
            yield {
                **passthrough,
                "centre": [xxhash.xxh3_128_digest(centroid)] * len(member_rows),
            }

    members = workspace.keep(
        map_groups(
            batched_docs,
            ["batch"],
            assign_centroids,
            "doc_id long, copies long, centre binary",
        )
    )
    cliques = members.groupBy("centre").agg(
        F.min("doc_id").alias("clique"), F.sum("copies").alias("all_copies")
    )
    links = (F.col("all_copies") - F.col("copies")).alias("links")
    return workspace.keep(
        members.join(workspace.keep(cliques), "centre")
        .select("doc_id", "clique", links)
        .where("links > 0")
    )


def _compute_centroid(
    shingles: np.ndarray, set_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted majority shingles of the given non-empty sets, and each set's Jaccard similarity to them."""
    unique_shingles, inverse, doc_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    in_centroid = 2 * doc_counts > len(set_sizes)
    intersection_sizes = np.bincount(sequence_indices(set_sizes), in_centroid[inverse])
    return unique_shingles[in_centroid], intersection_sizes / (
        set_sizes + in_centroid.sum() - intersection_sizes
    )
