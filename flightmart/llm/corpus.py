"""Corpus table readers and document preprocessing shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.dataset import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` a unique key, as required by every operator that compares or orders documents.

    Rows with a null ``doc_id`` are dropped. Among rows with the same id, the one whose text sorts last is kept.
    Duplicate ids are rare, so the id column is checked on its own first and texts are shuffled only if a duplicate
    is found.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    max_text_row = F.max_by(
        F.struct("*"), F.struct(text_or_empty(), F.to_json(F.struct("*")))
    )
    return docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select a unique ``doc_id``, a non-null ``text`` and any ``extra_columns``. All other columns are dropped."""
    return deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_columns)
    )


def join_to_texts(
    texts: DataFrame, annotations: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Join ``texts`` to a narrow DataFrame with at most one row per text.

    The annotations grow with the corpus, so they are never broadcast. A shuffle hash join is used instead, which
    avoids sorting the texts.
    """
    return texts.join(annotations.hint("shuffle_hash"), key, how)


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return one row per document whose ``doc_id`` is not in ``excluded_ids``, preserving columns and their order."""
    remaining_docs = join_to_texts(
        deduplicate_by_doc_id(docs), excluded_ids.select("doc_id"), "left_anti"
    )
    return remaining_docs.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )
