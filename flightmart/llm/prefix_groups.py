"""Partition word suffixes by variable-length prefix into groups that fit in memory.

Suffixes are hash-bucketed by their first word. Skewed buckets are re-bucketed with the prefix length doubled, up to
the suffix tree depth. A bucket that is still skewed at that depth holds one very frequent passage and is salted
into multiple parts. Bucket sizes are exact counts over all suffixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import ngram_hashes, concat_ranges
from flightmart.llm.words import Tokens, words
from flightmart.llm.workers import Columns, map_chunks
from flightmart.llm.workspace import get_shuffle_partitions

# Maximum number of skewed buckets per level to collect to the driver and send to the tasks.
MAX_CROWDED = 1 << 18
SUFFIX_PIECE_BYTES = 1 << 22
_MIN_GROUP_SIZE = 20_000
_GROUPS_PER_LEVEL = 1 << 48


class PrefixLevel(NamedTuple):
    """Bucketing scheme that hashes prefixes of ``length`` words into ``buckets`` buckets.

    ``crowded`` lists the skewed buckets and ``parts`` the number of parts each needs. Unlisted buckets need at most
    ``other_parts``.
    """

    length: int
    buckets: int
    crowded: np.ndarray = np.zeros(0, np.int64)
    parts: np.ndarray = np.zeros(0, np.int64)
    other_parts: int = 1


@dataclass(frozen=True)
class PrefixGroups:
    """Partitioning of all suffixes of at least ``depth`` words that maps equal suffixes to the same group."""

    depth: int
    levels: tuple[PrefixLevel, ...]

    def assign(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's start token index, its group id and the number of parts in that group."""
        suffix_starts = concat_ranges(
            tokens.bounds[:-1], np.maximum(tokens.counts - self.depth + 1, 0)
        )
        group_ids = np.zeros(len(suffix_starts), np.int64)
        num_parts = np.ones(len(suffix_starts), np.int64)
        pending = np.arange(len(suffix_starts))
        for level_idx, level in enumerate(self.levels):
            bucket_ids = (
                ngram_hashes(tokens.hashes, level.length)[suffix_starts[pending]]
                % level.buckets
            ).view(np.int64)
            group_ids[pending], num_parts[pending] = (
                level_idx * _GROUPS_PER_LEVEL + bucket_ids,
                level.other_parts,
            )
            pending = pending[np.isin(bucket_ids, level.crowded)]
        last_level = self.levels[-1]
        num_parts[pending] = last_level.parts[
            np.searchsorted(last_level.crowded, group_ids[pending] % _GROUPS_PER_LEVEL)
        ]
        return suffix_starts, group_ids, num_parts


def plan_prefix_groups(
    texts: DataFrame, suffixes: int, depth: int, group_size: int
) -> PrefixGroups:
    """Increase the prefix length until every group, or part of a group, has at most about ``group_size`` suffixes."""
    balanced_size = suffixes // (2 * get_shuffle_partitions(texts.sparkSession))
    max_size = min(group_size, max(balanced_size, _MIN_GROUP_SIZE))
    levels: list[PrefixLevel] = []
    while not levels or (suffixes and levels[-1].length < depth):
        level = PrefixLevel(min(2 ** len(levels), depth), 2 * suffixes // max_size + 1)
        skewed_buckets, sizes = _find_skewed_buckets(
            texts, PrefixGroups(depth, (*levels, level)), max_size
        )
        level = level._replace(crowded=skewed_buckets, parts=-(-sizes // max_size))
        if len(skewed_buckets) < MAX_CROWDED:
            suffixes = int(sizes.sum())
        elif level.length < depth:
            # Too many skewed buckets to collect: use a single skewed bucket so all suffixes move to the next level.
            level = PrefixLevel(level.length, 1, crowded=np.zeros(1, np.int64))
        else:
            level = level._replace(other_parts=int(level.parts.min()))
        levels.append(level)
    return PrefixGroups(depth, tuple(levels))


def _find_skewed_buckets(
    texts: DataFrame, groups: PrefixGroups, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and the sizes of the last level's largest buckets with over ``max_size`` suffixes."""
    level_offset = (len(groups.levels) - 1) * _GROUPS_PER_LEVEL

    def count_suffixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        _, group_ids, _ = groups.assign(words(batch["text"]))
        bucket_ids, sizes = np.unique(
            group_ids[group_ids >= level_offset] - level_offset, return_counts=True
        )
        yield {"bucket": bucket_ids, "size": sizes}

    counts = map_chunks(
        texts.select("text"),
        count_suffixes,
        "bucket long, size long",
        SUFFIX_PIECE_BYTES,
    )
    skewed_buckets = (
        counts.groupBy("bucket")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") > max_size)
    )
    top_buckets = (
        skewed_buckets.orderBy(F.desc("size"), "bucket")
        .limit(MAX_CROWDED)
        .toArrow()
        .sort_by("bucket")
    )
    return top_buckets["bucket"].to_numpy(), top_buckets["size"].to_numpy()
