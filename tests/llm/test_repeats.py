"""Tests for repeated passage and byte sequence removal against brute-force reference implementations."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from flightmart.llm import prefix_groups
from flightmart.llm.prefix_groups import plan_prefix_groups
from flightmart.llm.repeated_bytes import remove_repeated_bytes
from flightmart.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from flightmart.llm.words import words
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    odd_texts,
    generate_text,
    read_document_texts,
    add_dirty_data,
)


def remove_repeated_passages_reference(texts: dict, window_size: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens = (texts[doc_id] or "").encode().split()
        windows = [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]
        removed_indices = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        result[doc_id] = (
            len(tokens),
            len(removed_indices),
            b" ".join(
                token for i, token in enumerate(tokens) if i not in removed_indices
            ).decode(),
        )
        seen.update(windows)
    return result


def remove_repeated_bytes_reference(texts: dict, window_size: int) -> dict:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    result = {}
    window_counts = Counter(
        text[start : start + window_size]
        for text in encoded_texts.values()
        for start in range(len(text) - window_size + 1)
    )
    for doc_id, text in encoded_texts.items():
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(text),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return result


def crowded_texts() -> dict:
    """Build a skewed corpus with a shared passage, exact and near duplicates, and texts from a two-word vocabulary."""
    texts = [
        f"{generate_text(seed, 15)} {generate_text('common', 30)} {generate_text(-seed - 0.5, 15)}"
        for seed in range(60)
    ]
    texts += [generate_text("copied", 40)] * 60 + [
        replace_random_words(generate_text("near", 80), 2, seed) for seed in range(20)
    ]
    return dict(
        enumerate(texts + [generate_text(seed, 150, vocabulary=2) for seed in range(6)])
    )


@pytest.mark.parametrize(
    ("texts", "size", "group"),
    [(odd_texts, 13, 150_000), (crowded_texts, 13, 40), (crowded_texts, 1, 500)],
)
def test_remove_repeated_passages_matches_reference(spark, texts, size, group):
    result_df = remove_repeated_passages(
        add_dirty_data(documents(spark, texts())), size, group
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_removed", "text"
    ) == remove_repeated_passages_reference(texts(), size)


def test_maximal_repeats_reference_first_occurrence(spark):
    passage_a = generate_text("one", 20)
    passage_b = generate_text("other", 13)
    texts = {
        1: f"a b {passage_a} c",
        2: f"{passage_b} d",
        3: f"{passage_a} e f {passage_b}",
        4: f"{generate_text('one', 12)} g",
    }
    assert collect_sorted_rows(find_repeated_passages(documents(spark, texts))) == [
        (3, 0, 20, 1, 2),
        (3, 22, 13, 2, 0),
    ]


@pytest.mark.parametrize("listed", [3, 10_000])
def test_prefixes_extend_until_groups_fit_size_limit_or_are_split(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(prefix_groups, "MAX_CROWDED", listed)
    texts = crowded_texts()
    tokens = words(pa.array(texts.values()))
    plan = plan_prefix_groups(
        documents(spark, texts),
        int((tokens.counts - 12).sum()),
        depth=13,
        group_size=40,
    )
    assert [level.length for level in plan.levels] == [1, 2, 4, 8, 13]
    assert max(len(level.crowded) for level in plan.levels) <= listed
    _, group_keys, n_parts = plan.assign(tokens)
    assert n_parts.max() > 1 and all(
        size <= 40 * n_parts
        for (_, n_parts), size in Counter(zip(group_keys, n_parts)).items()
    )


@pytest.mark.parametrize(
    ("texts", "size", "block"),
    [(odd_texts, 400, 1 << 20), (crowded_texts, 50, 600), (crowded_texts, 2, 1 << 20)],
)
def test_remove_repeated_bytes_matches_reference(spark, texts, size, block):
    result_df = remove_repeated_bytes(
        add_dirty_data(documents(spark, texts())), size, block
    )
    assert collect_by_doc_id(
        result_df, "n_bytes", "spans", "kept"
    ) == remove_repeated_bytes_reference(texts(), size)


def test_remove_repeated_bytes_matches_reference_on_sample_corpus(spark, sample_data):
    texts = read_document_texts(sample_data)
    result_df = remove_repeated_bytes(documents(spark, texts))
    assert collect_by_doc_id(
        result_df, "n_bytes", "spans", "kept"
    ) == remove_repeated_bytes_reference(texts, 400)


def test_remove_repeated_bytes_respects_min_length_and_document_boundaries(spark):
    at_threshold, below_threshold, split_text = (
        generate_text(seed, 200).replace("é", "e")[:size]
        for seed, size in enumerate((400, 399, 600))
    )
    texts = {
        1: f"<{at_threshold}>",
        2: f"[{at_threshold}]",
        3: f"<{below_threshold}>",
        4: f"[{below_threshold}]",
        5: split_text[:300],
        6: split_text[300:],
        7: split_text,
    }
    spans = collect_by_doc_id(
        remove_repeated_bytes(
            documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
        ),
        "spans",
    )
    assert spans == {doc_id: ([(1, 401)] if doc_id < 3 else [],) for doc_id in texts}
