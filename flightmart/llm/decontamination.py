"""Detect benchmark contamination with greedy string tiling, which also matches items with reordered sentences.

A seed is an n-gram of ``min_match`` terms, and every tile consists of seeds shared by the document and the item.
Document seeds are prefiltered with a Bloom filter of the benchmark seeds and then joined to the items. Each pair
that shares enough seeds is tiled. The filter has a fixed size and no false negatives, so the benchmark may be of
any size.

A candidate pair carries only its shared seeds. A document that contains an entire benchmark therefore costs no
more than one document per item, and the work is distributed over as many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import ngram_hashes, concat_ranges
from flightmart.llm.corpus import (
    select_document_texts,
    text_or_empty,
    exclude_documents,
)
from flightmart.llm.tiling import greedy_tiles
from flightmart.llm.words import Tokens, terms
from flightmart.llm.workers import Columns, map_chunks
from flightmart.llm.workspace import Workspace, persist_result

_COMMON_SEED_THRESHOLD = 8


@dataclass(frozen=True)
class TilingConfig:
    """Settings that determine when a benchmark item counts as leaked.

    Attributes:
        min_match: the minimum tile length in terms. Shorter items are indistinguishable from chance matches and
            are never reported.
        threshold: the minimum fraction of an item's terms that the tiles in one document must cover.
        filter_words: the size of the Bloom filter in 64-bit words. It is still effective at eight seeds per word.
    """

    min_match: int = 5
    threshold: float = 0.5
    filter_words: int = 1 << 18

    def __post_init__(self):
        if not (
            self.min_match >= 1 and 0 < self.threshold <= 1 and self.filter_words >= 1
        ):
            raise ValueError(
                "sizes are positive, and the threshold lies between 0 and 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Find the pairs of a document and a benchmark item (``item_id``, ``text``) that meet the coverage threshold.

    Terms are lowercased alphanumeric runs, so punctuation and whitespace do not affect matching. Null texts are
    treated as empty and match nothing. Items with identical terms are deduplicated to the smallest id, or null if
    none has one. Documents with a null id are dropped, duplicate ids count once, and other columns are ignored.

    Returns:
        ``doc_id``, ``item_id``, ``coverage``, ``n_tiles`` and ``longest_tile``.
    """
    return _find_leaked_pairs(select_document_texts(docs), benchmark, config)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Summarise :func:`find_leaks` for every document.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``n_tiles`` of the item
        with the highest coverage (the smallest id on a tie), which are null for an uncontaminated document.
    """
    texts = select_document_texts(docs)
    sort_key = F.struct(-F.col("coverage"), "item_id", "n_tiles")
    best_match_aggs = [
        F.min_by(name, sort_key).alias(name)
        for name in ("item_id", "coverage", "n_tiles")
    ]
    leaks = (
        _find_leaked_pairs(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), *best_match_aggs)
    )
    return texts.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "coverage",
        "n_tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the documents reported by :func:`find_leaks`, preserving all columns."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, config).select("doc_id").distinct()
    )


def _find_leaked_pairs(
    texts: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    with Workspace(texts.sparkSession) as workspace:
        items = (
            _prepare_benchmark_items(benchmark, config.min_match)
            .groupBy("pattern", "seeds")
            .agg(F.min("item_id").alias("item_id"))
        )
        items = workspace.keep(items.withColumn("item", F.xxhash64("pattern")))
        item_seeds = items.select(
            "item",
            F.size("pattern").alias("terms"),
            F.posexplode("seeds").alias("at", "seed"),
        )
        seed_hits = workspace.keep(
            _find_seed_hits(
                texts,
                _build_bloom_filter(item_seeds, config.filter_words),
                config.min_match,
            )
        )
        doc_seeds = seed_hits.select(
            "doc_id", F.explode(F.array_distinct("seed")).alias("seed")
        )
        seed_matches = doc_seeds.join(_filter_common_seeds(item_seeds, config), "seed")
        # Each shared seed covers at most min_match terms of the item, which gives an upper bound on coverage.
        max_coverage = (F.col("count") * config.min_match + F.col("granted")) / F.col(
            "terms"
        )
        candidates = (
            seed_matches.groupBy("doc_id", "item", "terms", "granted")
            .count()
            .where(max_coverage >= config.threshold)
        )
        pairs = _collect_shared_seeds(candidates, item_seeds, seed_hits).join(
            items.select("item", "pattern"), "item"
        )
        leaks = _score_candidate_pairs(pairs, config.min_match).where(
            F.col("coverage") >= config.threshold
        )
        return persist_result(
            leaks.join(items, "item").select(
                "doc_id", "item_id", "coverage", "n_tiles", "longest_tile"
            )
        )


def _compute_seeds(tokens: Tokens, seed_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and the hash of each seed."""
    seed_starts = concat_ranges(
        tokens.bounds[:-1], np.maximum(tokens.counts - seed_length + 1, 0)
    )
    return seed_starts, ngram_hashes(tokens.hashes, seed_length)[seed_starts].view(
        np.int64
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_length: int) -> DataFrame:
    def tokenise_items(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens = terms(batch["text"].to_pylist())
        seed_starts, seeds = _compute_seeds(tokens, seed_length)
        yield {
            "item_id": batch["item_id"],
            "pattern": pa.ListArray.from_arrays(
                tokens.bounds, tokens.hashes.view(np.int64)
            ),
            "seeds": pa.ListArray.from_arrays(
                np.searchsorted(seed_starts, tokens.bounds), seeds
            ),
        }

    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, pattern array<long>, seeds array<long>"
    return map_chunks(
        benchmark.select("item_id", text_or_empty()), tokenise_items, schema
    )


def _filter_common_seeds(item_seeds: DataFrame, config: TilingConfig) -> DataFrame:
    """Exclude high-frequency seeds from the join, where each would pair many documents with many items.

    The terms they cover are assumed to match and are counted in the item's ``granted`` column. This causes no false
    negatives as long as those terms alone stay below the threshold; otherwise the item keeps all its seeds.
    """
    common_seeds = (
        item_seeds.groupBy("seed")
        .agg(F.count("*").alias("uses"))
        .where(F.col("uses") > _COMMON_SEED_THRESHOLD)
    )
    term_positions = F.sequence("at", F.col("at") + config.min_match - 1)
    covered_terms = item_seeds.join(common_seeds, "seed").withColumn(
        "term", F.explode(term_positions)
    )
    covered_counts = covered_terms.groupBy("item", "terms").agg(
        F.count_distinct("term").alias("granted")
    )
    return (
        item_seeds.join(common_seeds, "seed", "left")
        .join(
            covered_counts.where(F.col("granted") / F.col("terms") < config.threshold),
            ["item", "terms"],
            "left",
        )
        .where("uses is null or granted is null")
        .fillna({"granted": 0})
    )


def _build_bloom_filter(item_seeds: DataFrame, num_words: int) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's upper bits select a word, and its lowest 12 select two bits in it."""
    word_index = F.pmod(F.shiftright("seed", 12), F.lit(num_words)).alias("word")
    bit_mask = F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    nonzero_words = (
        item_seeds.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _find_seed_hits(
    texts: DataFrame, bloom_filter: np.ndarray, seed_length: int
) -> DataFrame:
    """Return the documents with Bloom filter hits, as parallel arrays of each ``seed`` and its term ``position``."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_bloom_filter(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens = terms(batch["text"].to_pylist())
        seed_starts, seeds = _compute_seeds(tokens, seed_length)
        filter_words = broadcast_filter.value[
            (seeds >> 12) % len(broadcast_filter.value)
        ]
        hit_indices = np.flatnonzero(
            filter_words >> (seeds & 63) & filter_words >> (seeds >> 6 & 63) & 1
        )
        offsets = np.searchsorted(seed_starts[hit_indices], tokens.bounds)
        positions = seed_starts[hit_indices] - np.repeat(
            tokens.bounds[:-1], np.diff(offsets)
        )
        columns = {
            "doc_id": batch["doc_id"],
            "seed": pa.ListArray.from_arrays(offsets, seeds[hit_indices]),
            "position": pa.ListArray.from_arrays(offsets, positions),
        }
        yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    return map_chunks(
        texts, probe_bloom_filter, "doc_id long, seed array<long>, position array<int>"
    )


def _collect_shared_seeds(
    pairs: DataFrame, item_seeds: DataFrame, seed_hits: DataFrame
) -> DataFrame:
    """Collect the ``shared`` seeds of each pair as arrays of [document position, item position]."""
    distinct_item_seeds = item_seeds.groupBy("item", "seed").agg(
        F.min("at").alias("at")
    )
    return (
        pairs.select("doc_id", "item")
        .join(distinct_item_seeds, "item")
        .join(
            seed_hits.select("doc_id", F.inline(F.arrays_zip("seed", "position"))),
            ["doc_id", "seed"],
        )
        .groupBy("doc_id", "item")
        .agg(F.collect_list(F.array("position", "at")).alias("shared"))
    )


def _extract_covered_tokens(
    pattern: np.ndarray, shared_seeds: np.ndarray, seed_length: int
) -> np.ndarray:
    """Reconstruct the document spans covered by shared seeds, in document order. They contain every tile."""
    doc_positions, item_positions = (
        column[:, None] + np.arange(seed_length) for column in shared_seeds.T
    )
    # The position after each span is kept as a zero, which matches no term and so acts as a separator.
    excerpt_positions = np.union1d(doc_positions, doc_positions + 1)
    excerpt = np.zeros(len(excerpt_positions), np.int64)
    excerpt[np.searchsorted(excerpt_positions, doc_positions)] = pattern[item_positions]
    return excerpt


def _score_candidate_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    def compute_tile_lengths(
        pattern: np.ndarray, shared_seeds: pa.ListScalar
    ) -> list[int]:
        excerpt = _extract_covered_tokens(
            pattern, shared_seeds.values.flatten().to_numpy().reshape(-1, 2), min_match
        )
        return [
            tile.length
            for tile in greedy_tiles(pattern.tolist(), excerpt.tolist(), min_match)
        ]

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        patterns = [pattern.values.to_numpy() for pattern in batch["pattern"]]
        lengths_per_pair = list(map(compute_tile_lengths, patterns, batch["shared"]))
        yield {
            "doc_id": batch["doc_id"],
            "item": batch["item"],
            "coverage": [
                sum(lengths) / len(pattern)
                for lengths, pattern in zip(lengths_per_pair, patterns)
            ],
            "n_tiles": [len(lengths) for lengths in lengths_per_pair],
            "longest_tile": [max(lengths, default=0) for lengths in lengths_per_pair],
        }

    return map_chunks(
        pairs,
        score_batch,
        "doc_id long, item long, coverage double, n_tiles int, longest_tile int",
    )
