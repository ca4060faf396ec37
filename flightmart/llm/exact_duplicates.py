"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Documents are grouped by length, then by prefix hash, then by full-text hash. A document that is alone in its
group is unique, so only the candidates left after the first two stages are re-read and hashed in full. Group
sizes are aggregated and joined back, so no task ever holds an entire group in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.corpus import (
    select_document_texts,
    join_to_texts,
    text_or_empty,
    exclude_documents,
)
from flightmart.llm.workspace import Workspace, persist_result

PREFIX_CHARACTERS = 256
# Matches every run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def normalised_text() -> Column:
    """Return the ``text`` column with each run of ASCII whitespace collapsed to one space and nulls as empty."""
    return F.regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ")


def find_exact_duplicates(
    docs: DataFrame, prefix_length: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Group documents with identical :func:`normalised_text`, marking the smallest ``doc_id`` of each group as kept.

    Null and empty texts form one group. Rows with a null id are dropped, duplicate ids count once, and other
    columns are ignored.

    Returns:
        One row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.
    """
    texts = select_document_texts(docs)
    text_col = normalised_text()
    with Workspace(docs.sparkSession) as workspace:
        prefix_hash = F.xxhash64(F.substring(text_col, 1, prefix_length))
        keys = workspace.keep(
            texts.select(
                "doc_id",
                F.octet_length(text_col).alias("length"),
                prefix_hash.alias("prefix"),
            )
        )
        same_length = keys.join(
            workspace.keep(_find_duplicate_keys(keys, "length")), "length", "left_semi"
        )
        same_prefix = keys.join(
            workspace.keep(_find_duplicate_keys(same_length, "length", "prefix")),
            ["length", "prefix"],
            "left_semi",
        )
        candidates = join_to_texts(texts, same_prefix.select("doc_id"), "left_semi")
        digests = workspace.keep(
            candidates.select("doc_id", F.unhex(F.sha2(text_col, 256)).alias("digest"))
        )
        duplicates = digests.join(
            workspace.keep(_find_duplicate_keys(digests, "digest")), "digest"
        )
        keep_id = F.coalesce("keep_id", "doc_id")
        return persist_result(
            keys.join(duplicates, "doc_id", "left").select(
                "doc_id",
                keep_id.alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (keep_id == F.col("doc_id")).alias("kept"),
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).where("not kept"))


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys shared by multiple documents, with each group's ``keep_id`` and ``group_size``."""
    return (
        df.groupBy(*keys)
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
