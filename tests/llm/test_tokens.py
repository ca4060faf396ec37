"""Tests for tokenization, token record files and sequence packing, using full-text encoding as the reference."""

import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from flightmart.llm import tokenising
from flightmart.llm.packing import assemble_sequences, pack_mixture
from flightmart.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from flightmart.llm.tokenising import Vocabulary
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
    *"   \n\t\x0b\x1c\x85   　aéíß×Ωж日9.,<😀",
    "the",
    "'s",
    "'",
    "ll",
    "<|endoftext|>",
    "\r\n",
]
load_tokenizer = cache(Tokenizer.from_str)


def encode_reference(vocabulary: Vocabulary, text: str | None, end_id: int) -> bytes:
    token_ids = (
        load_tokenizer(vocabulary.definition)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
    return np.array([*token_ids, end_id], "<u4").tobytes()


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    token_ids, offsets = vocabulary.encode(pa.array(texts), end_id=0)
    actual = [
        doc_tokens.astype("<u4").tobytes()
        for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]
    assert actual == [encode_reference(vocabulary, text, 0) for text in texts]


def test_encoding_matches_reference_for_low_code_points_and_sample_corpus(
    vocabulary, sample_data
):
    for text in (
        " ".join(f"a{chr(code_point)}b" for code_point in range(0x600)),
        "\n".join(read_document_texts(sample_data).values()),
    ):
        assert vocabulary.encode(pa.array([text]), 0)[0].astype(
            "<u4"
        ).tobytes() == encode_reference(vocabulary, text, 0)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_handles_full_cache_and_large_end_id_across_tokenizers(
    monkeypatch, file
):
    monkeypatch.setattr(tokenising, "REMEMBERED_WORDS", 20)
    vocabulary = Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    for text in (generate_text(seed, 100, vocabulary=60).title() for seed in range(3)):
        assert vocabulary.encode(pa.array([text]), 70_000)[
            0
        ].tobytes() == encode_reference(vocabulary, text, 70_000)


def test_token_records_round_trip_with_ordered_and_shuffled_reads(
    spark, vocabulary, tmp_path
):
    texts = dict(sorted(odd_texts().items()))
    path = str(tmp_path / "100% [new] set")
    write_token_records(
        add_dirty_data(documents(spark, texts)), path, vocabulary, file_bytes=2000
    )
    # Simulate an orphaned file left by a task whose executor was lost.
    (tmp_path / path / "records" / "000000-0000-stray.records").write_bytes(
        b"half a rec"
    )
    encoded_docs = [encode_reference(vocabulary, text, 0) for text in texts.values()]
    start_offsets = accumulate(
        (len(encoded) // 4 for encoded in encoded_docs), initial=0
    )
    assert collect_by_doc_id(read_token_records(spark, path), "start", "ids") == dict(
        zip(texts, zip(start_offsets, encoded_docs))
    )
    assert len(os.listdir(f"{path}/records")) > 3

    shuffled_rows, other_seed_rows = (
        read_shuffled(spark, path, seed).collect() for seed in (1, 2)
    )
    same_seed_rows = read_shuffled(spark, path, 1, fetch_bytes=100).collect()
    assert (
        shuffled_rows == same_seed_rows != other_seed_rows
        and sorted(shuffled_rows)
        == sorted(other_seed_rows)
        == list(zip(texts, encoded_docs))
        != shuffled_rows
    )


def test_shuffled_read_rejects_valid_file_from_another_dataset(
    spark, vocabulary, tmp_path
):
    for doc_id in (1, 2):
        write_token_records(
            documents(spark, {doc_id: "some text"}),
            str(tmp_path / f"set{doc_id}"),
            vocabulary,
        )
    target_file, other_dataset_file = sorted(tmp_path.glob("set*/records/*.records"))
    target_file.write_bytes(other_dataset_file.read_bytes())
    with pytest.raises(PythonException, match="lacks document 1"):
        read_shuffled(spark, str(tmp_path / "set1"), seed=0).collect()


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-1], lambda data: data + b"!", lambda data: data[::-1]],
)
def test_read_rejects_corrupt_file_and_write_rejects_existing_dataset(
    spark, vocabulary, tmp_path, damage
):
    # The corruption is synthetic.
    docs_df = documents(spark, {1: "some text"})
    path = tmp_path / "set"
    write_token_records(docs_df, str(path), vocabulary)
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, str(path), vocabulary)
    (record_file,) = (path / "records").iterdir()
    record_file.write_bytes(damage(record_file.read_bytes()))
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, str(path)).collect()


def test_packs_each_token_exactly_once_without_gaps(spark, vocabulary):
    packed_df = pack_mixture(
        add_dirty_data(documents(spark, odd_texts())), vocabulary, max_queues=1
    )
    segments = packed_df.collect()
    bytes_by_doc_id = defaultdict(bytes)
    token_stream = bytearray()
    for segment in sorted(
        segments, key=lambda segment: (segment.doc_id, segment.start)
    ):
        assert (
            4 * segment.start == len(bytes_by_doc_id[segment.doc_id])
            and 4 * segment.length == len(segment.ids) > 0
        )
        bytes_by_doc_id[segment.doc_id] += segment.ids
    assert bytes_by_doc_id == {
        doc_id: encode_reference(vocabulary, text, 1)
        for doc_id, text in odd_texts().items()
    }
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert divmod(len(token_stream) // 4, 2048) == (
            segment.sequence_id,
            segment.offset,
        )
        assert (
            segment.offset + segment.length <= 2048
            and 4 * segment.doc_tokens == len(bytes_by_doc_id[segment.doc_id])
        )
        token_stream += segment.ids
    sequences = assemble_sequences(packed_df, pad_id=7).orderBy("sequence_id").collect()
    assert b"".join(
        sequence.ids for sequence in sequences
    ) == token_stream + b"\7\0\0\0" * (-len(token_stream) // 4 % 2048)


@pytest.mark.parametrize(
    "shares",
    [None, {"web": 0.2, "code": 0.5, "books": 0.3}, {"code": 0.999, "absent": 0.0001}],
)
def test_windows_match_target_mixture_until_a_source_is_exhausted(
    spark, settings, vocabulary, shares
):
    docs_df = documents(
        spark,
        {n: generate_text(n, 20 + n % 90) for n in range(200)},
        ["web", "web", "web", "books", "code"],
    )
    segments = pack_mixture(docs_df, vocabulary, shares, window=100).collect()
    counts_by_window = defaultdict(Counter)
    source_totals = Counter()
    last_window_by_source = {}
    for segment in sorted(segments, key=lambda segment: segment.sequence_id):
        counts_by_window[segment.sequence_id][segment.source] += segment.length
        source_totals[segment.source] += segment.length
        last_window_by_source[segment.source] = segment.sequence_id
    target_shares = shares or {
        source: token_count / source_totals.total()
        for source, token_count in source_totals.items()
    }
    mixed_windows = [
        counts_by_window[sequence_id]
        for sequence_id in range(min(last_window_by_source.values()))
    ]
    assert len(mixed_windows) > (30 if shares else len(counts_by_window) - 4)
    for source, share in target_shares.items():
        assert all(abs(window[source] - 100 * share) < 3 for window in mixed_windows)
        assert (
            abs(
                sum(window[source] for window in mixed_windows)
                - 100 * share * len(mixed_windows)
            )
            < 4
        )

    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_sorted_rows(
        pack_mixture(docs_df.repartition(5), vocabulary, shares, window=100)
    ) == sorted(map(tuple, segments))


@pytest.mark.parametrize("shares", [{"web": 0}, {"web": 0.7, "books": 0.7}])
def test_rejects_invalid_mixture_shares(spark, vocabulary, shares):
    with pytest.raises(ValueError):
        pack_mixture(documents(spark, {}), vocabulary, shares)
