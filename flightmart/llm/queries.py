"""Predefined queries that run each text operator with default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.corpus import select_document_texts, read_corpus
from flightmart.llm.decontamination import flag_contaminated
from flightmart.llm.exact_duplicates import find_exact_duplicates, normalised_text
from flightmart.llm.packing import pack_mixture
from flightmart.llm.personal_data import bootstrap_model, find_personal_data
from flightmart.llm.personal_patterns import PATTERN_KINDS
from flightmart.llm.repeated_bytes import remove_repeated_bytes
from flightmart.llm.repeated_passages import remove_repeated_passages
from flightmart.llm.reply_threads import format_conversations, link_replies
from flightmart.llm.similarity_join import find_near_duplicates
from flightmart.llm.token_records import read_token_records, write_token_records
from flightmart.llm.tokenising import Vocabulary
from flightmart.llm.toxicity import (
    fit_severity_model,
    grades_from_flags,
    score_toxicity,
)
from flightmart.sources.scratch import new_temp_path


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and report word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of the regex-matched PII spans, plus all spans as ``kind:start:end``."""
    docs = read_corpus(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(docs, bootstrap_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation in reply order with quotations stripped, as both a message array and ChatML text."""
    return format_conversations(
        link_replies(read_corpus(spark, data_dir, "conversations"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag, using a model fitted to the ``labels`` table."""
    docs = read_corpus(spark, data_dir)
    return score_toxicity(
        docs,
        fit_severity_model(
            docs, grades_from_flags(read_corpus(spark, data_dir, "labels"))
        ),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document, duplicate group size and normalised text hash."""
    docs = read_corpus(spark, data_dir)
    text_hashes = select_document_texts(docs).select(
        "doc_id", F.sha2(normalised_text(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(text_hashes, "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that cover at least half of a ``benchmark`` item and report each document's best match."""
    return flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and return each record's offset, length and checksum."""
    path = new_temp_path(spark, "tokens")
    write_token_records(read_corpus(spark, data_dir), path, Vocabulary.from_file())
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return read_token_records(spark, path).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each document chunk's position and token id checksum."""
    chunks = pack_mixture(read_corpus(spark, data_dir), Vocabulary.from_file())
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 on 5-word shingles."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and report byte and span counts and a hash of each remaining text."""
    return remove_repeated_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        toxicity_scores,
        personal_data_report,
        exact_duplicate_groups,
        near_duplicate_classes,
        repeated_passage_removal,
        repeated_byte_removal,
        benchmark_contamination,
        threaded_conversations,
        token_record_round_trip,
        mixture_packing,
    )
}
