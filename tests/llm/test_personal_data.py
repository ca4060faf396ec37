"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm.corpus import read_corpus
from flightmart.llm.personal_data import (
    bootstrap_model,
    find_personal_data,
    redact_personal_data,
)
from flightmart.llm.personal_examples import generate_synthetic_examples
from flightmart.llm.personal_patterns import find_patterns
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    odd_texts,
    generate_text,
    read_document_texts,
    add_dirty_data,
)

FRAGMENTS = [
    *"@@.. -+()a09é\n",
    "x.org",
    "4111111111111111",
    "4242 4242 4242",
    "1.2.",
    "255",
    "256",
    "+1 555",
    "0100",
]


def find_pii_with_reference_regexes(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (pii_type, *m.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return bootstrap_model(read_corpus(spark, sample_data))


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=25).map("".join))
def test_find_patterns_matches_reference_regexes(text):
    assert sorted(find_patterns(text)) == sorted(find_pii_with_reference_regexes(text))


def test_very_long_words_and_numbers_take_linear_time():
    text = f"{'a' * 300_000} {'7' * 300_000} x {'0' * 9000}1.2.3.4 b@c.de"
    assert [pii_type for pii_type, _, _ in find_patterns(text)] == ["email", "ip"]


def test_skip_edges_propagate_labels_to_distant_mentions_without_context(model):
    text = f"we asked Dr. Quenby about it. {generate_text(0, 2000)} and later Quenby left, unlike Ostrava did. ask QUENBY why"

    def extract_mentions(tagger) -> list[str]:
        return [
            text[start:end]
            for text_index, (_, start, end) in tagger.entities(
                [text, "and later Quenby left"]
            )
        ]

    assert extract_mentions(model) == ["Quenby", "Quenby", "QUENBY"]
    assert extract_mentions(
        replace(model, potentials=model.potentials * [[[1]], [[0]]])
    ) == ["Quenby"]


def test_detects_synthetic_entities_in_unseen_passages(model, larger_data):
    passages = [
        text
        for text in read_document_texts(larger_data).values()
        if not re.search("[0-9@]", text)
    ][-300:]
    texts, annotations = generate_synthetic_examples(passages, seed=1)
    expected = {
        (text_index, entity)
        for text_index, entities in enumerate(annotations)
        for entity in entities
    }
    predicted = set(model.entities(texts))
    assert (
        len(predicted & expected) / len(predicted) > 0.9
        and len(predicted & expected) / len(expected) > 0.85
    )
    assert len({text_index for text_index, _ in model.entities(passages)}) <= 3


def test_batch_and_single_text_inference_return_same_spans(model):
    texts, _ = generate_synthetic_examples(
        [generate_text(seed, 80) for seed in range(20)], seed=2
    )
    unbatched = [
        (text_index, entity)
        for text_index, text in enumerate(texts)
        for _, entity in model.entities([text])
    ]
    assert list(model.entities(texts)) == unbatched != []


def test_spans_are_sorted_use_code_point_offsets_and_are_redacted(spark, model):
    text = '😀 1.2.3.4@x.org, +4242 4242 4242, my name is Mira Talvane and token = "9f8a7b6c5d4e3f2a1b0c9d8e"'
    docs_df = documents(spark, {1: text})
    ((spans,),) = collect_by_doc_id(
        find_personal_data(docs_df, model), "spans"
    ).values()
    assert [(pii_type, text[start:end]) for pii_type, start, end in spans] == [
        ("email", "1.2.3.4@x.org"),
        ("ip", "1.2.3.4"),
        ("phone", "+4242 4242 4242"),
        ("card", "4242 4242 4242"),
        ("person", "Mira Talvane"),
        ("secret", "9f8a7b6c5d4e3f2a1b0c9d8e"),
    ]
    redacted = '😀 [EMAIL], [PHONE], my name is [PERSON] and token = "[SECRET]"'
    assert collect_sorted_rows(redact_personal_data(docs_df, model)) == [(1, redacted)]


def test_returns_empty_spans_for_every_edge_case_row(spark):
    docs_df = add_dirty_data(documents(spark, odd_texts()))
    result_df = find_personal_data(docs_df, bootstrap_model(docs_df, passages=150))
    assert collect_sorted_rows(
        result_df.where("size(spans) = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")
