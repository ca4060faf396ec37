"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over word shingles.

In each tree a document's label is a string of eight one-byte MinHash digits, packed into a long with the first
digit most significant. Sorted labels are therefore the leaves of a prefix trie, and a node is a right-shifted label.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    ngram_hashes,
    mix64,
    concat_ranges,
)
from flightmart.llm.words import Tokens
from flightmart.llm.workspace import Workspace

LABEL_DIGITS = 8


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters and recall target.

    Attributes:
        threshold: the minimum Jaccard similarity of a near-duplicate pair.
        recall: the minimum probability that a pair exactly at the threshold collides in at least one tree. Recall
            is higher for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    trees: int = 32

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold and recall lie between 0 and 1, and a shingle has at least one word"
            )
        if not self.reaches_recall([1] * self.trees):
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def reaches_recall(self, depths: list[int]) -> bool:
        """Return whether matching prefixes at the given per-tree depths meets the recall target."""
        return sum(map(self._evidence, depths)) >= -math.log1p(-self.recall)

    @property
    def least_depth(self) -> int:
        """The minimum depth any tree needs: the greatest uniform depth that meets the recall target."""
        return max(
            depth
            for depth in range(1, LABEL_DIGITS + 1)
            if self.reaches_recall([depth] * self.trees)
        )

    def shorten(self, pair_counts: Mapping[tuple[int, int], float]) -> list[int]:
        """Choose per-tree depths that meet the recall target, given candidate ``pair_counts`` by (tree, depth).

        The greedy search starts at the leaves. Each step removes one digit from the tree that adds the fewest
        candidates per unit of recall gained, so a tree with a node heavily skewed by boilerplate stays deep.
        """
        depths = [LABEL_DIGITS] * self.trees
        min_depth = self.least_depth

        def marginal_cost(tree: int) -> float:
            depth = depths[tree]
            added_pairs = pair_counts.get((tree, depth - 1), 0) - pair_counts.get(
                (tree, depth), 0
            )
            return (added_pairs + 1) / (
                self._evidence(depth - 1) - self._evidence(depth)
            )

        while not self.reaches_recall(depths):
            depths[
                min(
                    (tree for tree in range(self.trees) if depths[tree] > min_depth),
                    key=marginal_cost,
                )
            ] -= 1
        return depths

    def shingles(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes and per-text offsets. Short texts are zero-padded to one shingle."""
        counts = np.maximum(tokens.counts, self.shingle_words)
        offsets = lengths_to_offsets(counts)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], tokens.counts)] = tokens.hashes
        counts = counts - self.shingle_words + 1
        return ngram_hashes(padded, self.shingle_words)[
            concat_ranges(offsets[:-1], counts)
        ], lengths_to_offsets(counts)

    def labels(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash labels, with one row per text and one column per tree."""
        seeds = mix64(
            np.arange(1, self.trees * LABEL_DIGITS + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.empty((len(seeds), len(offsets) - 1), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[row] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[:-1]
            )
        return (
            np.ascontiguousarray(mix64(min_hashes).T, np.uint8)
            .view(">i8")
            .astype(np.int64)
        )

    def _evidence(self, depth: int) -> float:
        """Return the negative log probability that one tree at this depth misses a pair at the threshold."""
        return -math.log1p(-(self.threshold**depth)) if self.threshold < 1 else math.inf


def label_prefixes(labels: np.ndarray, depths: list[int]) -> np.ndarray:
    """Truncate each label to its tree's depth, giving its trie node."""
    return labels >> 8 * (LABEL_DIGITS - np.array(depths))


def find_candidate_nodes(
    labelled_docs: DataFrame, config: LSHForestConfig, workspace: Workspace
) -> tuple[DataFrame, list[int]]:
    """Build the tries from rows with ``labels``, and choose the prefix depth for each tree.

    Returns:
        The rows that may share a node, once per tree, with ``labels`` replaced by ``tree`` and ``node``; and the
        chosen depths.
    """
    leaves = labelled_docs.select(
        "*", F.posexplode("labels").alias("tree", "label")
    ).drop("labels")
    leaves = leaves.withColumn("branch", _node_at_depth(F.lit(config.least_depth)))
    shared_branches = workspace.keep(
        leaves.groupBy("tree", "branch").count().where("count > 1").drop("count")
    )
    tries = leaves.join(
        shared_branches.hint("shuffle_hash"), ["tree", "branch"], "left_semi"
    ).drop("branch")
    tries = workspace.keep(tries.sortWithinPartitions("tree", "label"))

    levels = tries.withColumn(
        "depth", F.explode(F.lit(list(range(config.least_depth, LABEL_DIGITS + 1))))
    )
    node_sizes = levels.groupBy("tree", "depth", _node_at_depth(F.col("depth"))).count()
    pair_counts = node_sizes.groupBy("tree", "depth").agg(
        F.sum(F.col("count") / 2 * (F.col("count") - 1))
    )
    depths = config.shorten(
        {(tree, depth): count for tree, depth, count in pair_counts.collect()}
    )
    return (
        tries.withColumn("node", _node_at_depth(F.lit(depths)[F.col("tree")])).drop(
            "label"
        ),
        depths,
    )


def _node_at_depth(depth: Column) -> Column:
    return F.call_function("shiftright", F.col("label"), 8 * (LABEL_DIGITS - depth))
