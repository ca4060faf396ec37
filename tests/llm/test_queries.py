"""End-to-end tests for the predefined text queries and the corpus pipeline."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from flightmart.llm import queries
from flightmart.llm.__main__ import main
from flightmart.llm.corpus import read_corpus
from flightmart.sources.dataset import table_path
from flightmart.sql_definitions import get_query_sql
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    odd_texts,
    generate_text,
    add_dirty_data,
)
from tests.sql_check import assert_tables_equal

QUERIES = list(queries.QUERIES.values())
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [query for query in QUERIES if get_query_sql(query)])
def test_query_matches_reference_sql(spark, larger_data, query):
    with duckdb.connect() as connection:
        connection.from_arrow(
            pq.read_table(table_path(larger_data, "documents"))
        ).create("documents")
        assert_tables_equal(
            query(spark, larger_data).toArrow(),
            connection.sql(get_query_sql(query)).to_arrow_table(),
        )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.threaded_conversations]
)
def test_query_runs_without_python_udfs(spark, sample_data, monkeypatch, query):
    monkeypatch.delattr(UserDefinedFunction, "__call__")
    assert query(spark, sample_data).collect()


def test_cli_runs_query_and_writes_output(spark, sample_data, tmp_path):
    main(["exact_duplicate_groups", sample_data, str(tmp_path / "groups")])
    assert (
        pq.read_table(tmp_path / "groups").num_rows
        == read_corpus(spark, sample_data).count()
    )


def test_queries_return_expected_digests_for_known_document(spark, tmp_path):
    # The IP and email addresses are synthetic.
    text = f"{'-' * 401} 10.0.0.1 or a@b.org"
    data_dir = write_corpus(tmp_path, documents=[(5, text, "web"), (3, None, None)])
    assert collect_sorted_rows(queries.repeated_byte_removal(spark, data_dir)) == [
        (3, 0, 0, 0, sha256_hex("")),
        (5, len(text), 401, 1, sha256_hex(text[401:])),
    ]
    spans = "ip:402:410,email:414:421"
    assert collect_sorted_rows(queries.personal_data_report(spark, data_dir)) == [
        (3, 0, 0, 0, 0, sha256_hex(""), ""),
        (5, 1, 1, 0, 0, sha256_hex(spans), spans),
    ]
    empty_row, non_empty_row = collect_sorted_rows(
        queries.token_record_round_trip(spark, data_dir)
    )
    assert empty_row == (3, 0, 1, zlib.crc32(b"\0\0\0\0")) and non_empty_row[:2] == (
        5,
        1,
    )
    assert collect_sorted_rows(queries.mixture_packing(spark, data_dir))[0] == (
        3,
        0,
        1,
        zlib.crc32(b"\1\0\0\0"),
        1,
        0,
        0,
        None,
    )


def test_each_pipeline_stage_drops_only_its_target_documents(spark, tmp_path):
    # "blarg" and "snorf" are placeholders for offensive words.
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    toxic = {
        doc_id: f"blarg {generate_text(doc_id, 150)} snorf" for doc_id in range(60, 80)
    }
    dropped_by_stage = [
        toxic,
        {80: clean[1].replace(" ", "\n")},
        {81: replace_random_words(clean[2], 1, 0)},
        {82: generate_text("item", 40)},
    ]
    texts = clean | {
        doc_id: text
        for stage_texts in dropped_by_stage
        for doc_id, text in stage_texts.items()
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, f"source {doc_id % 3}") for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in range(20, 75)],
        benchmark=[(1, generate_text("item", 30))],
    )
    docs_df, expected = read_corpus(spark, data_dir), dict(texts)
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs_df = spark.createDataFrame(stage(spark, docs_df, data_dir).toArrow())
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        }
        assert (
            docs_df.columns == list(SCHEMAS["documents"])
            and dict(collect_sorted_rows(docs_df, "doc_id", "text")) == expected
        )
    assert (
        collect_by_doc_id(
            corpus_pipeline.run(spark, data_dir).where("start = 0")
        ).keys()
        == clean.keys()
    )


def test_pipeline_stages_handle_edge_case_rows(spark, sample_data):
    docs_df = add_dirty_data(documents(spark, odd_texts()))
    for _, stage in corpus_pipeline.STAGES:
        docs_df = spark.createDataFrame(stage(spark, docs_df, sample_data).toArrow())
    assert 10 < len(collect_by_doc_id(docs_df.where("start = 0"))) < len(odd_texts())
