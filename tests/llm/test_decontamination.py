"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import re

import pytest

from flightmart.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from flightmart.llm.tiling import greedy_tiles
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    odd_texts,
    generate_text,
    add_dirty_data,
    with_conflicting_columns,
)

BENCHMARK_SENTENCES = [generate_text(f"sentence {i}", 10) for i in range(4)]


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, {"item_id": "bigint", "text": "string"}, items)
    )


def test_detects_full_reordered_reformatted_and_partial_leaks(spark):
    items = [
        (7, ". ".join(BENCHMARK_SENTENCES)),
        (9, " ".join(BENCHMARK_SENTENCES)),
        (7, ". ".join(BENCHMARK_SENTENCES)),
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    leaked_texts = {
        100: f"{generate_text(0, 50)} {' '.join(BENCHMARK_SENTENCES)} {generate_text(1, 50)}",
        101: f"{BENCHMARK_SENTENCES[2]} {BENCHMARK_SENTENCES[0]}\n{generate_text(2, 3000)} {BENCHMARK_SENTENCES[3]} {BENCHMARK_SENTENCES[1]}",
        102: " ".join(BENCHMARK_SENTENCES).upper().replace(" ", ", "),
        103: f"{BENCHMARK_SENTENCES[3]} {BENCHMARK_SENTENCES[0]}",
        104: f"{BENCHMARK_SENTENCES[0]} " * 9,
        105: generate_text("nameless", 20),
    }
    docs_df = add_dirty_data(documents(spark, odd_texts() | leaked_texts))
    items = benchmark(spark, [*items, (None, generate_text("nameless", 20))])
    expected_clean = dict.fromkeys([*odd_texts(), 104], (False, 0, None, None, None))
    assert collect_by_doc_id(
        drop_contaminated(docs_df, items), "kept"
    ) == dict.fromkeys(expected_clean, ("clash",))
    assert collect_by_doc_id(
        flag_contaminated(docs_df, items),
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        "n_tiles",
    ) == {
        **expected_clean,
        100: (True, 1, 7, 1.0, 1),
        101: (True, 1, 7, 1.0, 4),
        102: (True, 1, 7, 1.0, 1),
        103: (True, 1, 7, 0.5, 2),
        105: (True, 1, None, 1.0, 1),
    }


@pytest.mark.parametrize("filter_words", [1, 1024])
def test_prefilter_and_seed_joins_match_brute_force_tiling(spark, filter_words):
    texts = {seed: generate_text(seed, 20 * seed, vocabulary=4) for seed in range(25)}
    items = [
        (seed, generate_text(f"item {seed}", 8 + 3 * seed, vocabulary=4))
        for seed in range(10)
    ]

    def compute_coverage(item: str, text: str) -> float:
        item_hashes, doc_hashes = (
            [hash(term) for term in re.findall(r"\w+", content)]
            for content in (item, text)
        )
        return sum(
            tile.length for tile in greedy_tiles(item_hashes, doc_hashes, 5)
        ) / len(item_hashes)

    all_pairs = [
        (doc_id, item_id, compute_coverage(item, text))
        for doc_id, text in texts.items()
        for item_id, item in items
    ]
    expected = [pair for pair in all_pairs if pair[2] >= 0.5]
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, items),
        TilingConfig(filter_words=filter_words),
    )
    assert (
        20 < len(expected) < 230
        and collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage") == expected
    )


def test_phrase_shared_by_all_items_counts_towards_coverage(spark):
    boilerplate = generate_text("stock", 12)
    items = [
        (item_id, f"{boilerplate} {generate_text(item_id, 20)}")
        for item_id in range(12)
    ] + [(12, f"{boilerplate} {generate_text(12, 6)}")]
    leaks_df = find_leaks(
        documents(
            spark, {1: boilerplate, 2: f"{generate_text(3, 5)} and {boilerplate}"}
        ),
        benchmark(spark, items),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage") == [
        (1, 12, 12 / 18),
        (2, 3, 17 / 32),
        (2, 12, 12 / 18),
    ]


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(item_id, generate_text(f"item {item_id}", 40)) for item_id in range(3000)]
    doc_text = " Next question: ".join(text for _, text in reversed(items))
    leaks_df = find_leaks(
        documents(spark, {1: doc_text, 2: generate_text(0, 100)}),
        benchmark(spark, items),
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage", "n_tiles"
    ) == [(1, item_id, 1.0, 1) for item_id, _ in items]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        documents(spark, {1: generate_text(0, 30)}), benchmark(spark, [])
    )
    assert collect_by_doc_id(flagged_df, "contaminated") == {1: (False,)}
