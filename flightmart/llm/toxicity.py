"""Document toxicity scoring using ordinal regression on term features.

Spark counts the terms in the labeled documents and selects those associated with toxicity. The resulting small
matrix is fitted on the driver, and the model then scores documents without a shuffle. Each term's feature is
scaled by its individual predictive strength, following Wang and Manning, "Baselines and bigrams" (2012), so that
regularization mostly penalizes terms that occur in toxic texts only by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import ngram_hashes, sequence_indices, run_bounds
from flightmart.llm.corpus import select_document_texts, text_or_empty
from flightmart.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_cumulative_link,
)
from flightmart.llm.words import Tokens, terms
from flightmart.llm.workers import (
    PIECE_BYTES,
    Columns,
    map_chunks,
    split_batches,
    distribute_library,
)
from flightmart.llm.workspace import Workspace

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 4096
# Assumes a false negative (keeping a toxic document) costs three times as much as a false positive.
REJECT_PROBABILITY = 0.25
# The toxic rate of a term's documents must exceed the base rate by this many standard errors. The estimate is then
# smoothed with a prior of a few pseudo-documents at the base rate.
_MIN_Z_SCORE = 3.5
_PRIOR_DOCUMENTS = 3


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """Ordinal regression model with one weight per term hash.

    The weights are shared across the ``thresholds`` that separate the ascending ``grades``. Grade 0 is non-toxic.
    Term counts in texts longer than ``usual_length`` terms are normalized to that length, because any term can
    occur by chance in a long enough text.
    """

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray
    usual_length: float

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected grade and the probability of a grade above 0 for each text."""
        tokens = terms(texts)
        in_vocabulary = pc.is_in(
            tokens.hashes.view(np.int64), pa.array(self.terms, pa.int64())
        )
        text_indices, term_hashes, term_counts = _count_terms(
            tokens, np.flatnonzero(in_vocabulary.to_numpy(zero_copy_only=False))
        )
        scaled_tf = _scale_term_frequency(
            term_counts, tokens.counts[text_indices], self.usual_length
        )
        scores = np.bincount(
            text_indices,
            scaled_tf * self.weights[np.searchsorted(self.terms, term_hashes)],
            len(texts),
        )
        probabilities = -np.diff(
            exceedance_probabilities(scores, self.thresholds), prepend=1, append=0
        )
        return probabilities @ self.grades, probabilities @ (self.grades > 0)


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Map the binary ``toxic`` and ``quality`` flags to grades: 0 (non-toxic), 1 (toxic), 2 (toxic and low quality).

    A null ``toxic`` yields a null grade, and a null ``quality`` does not increase the grade.
    """
    grade = F.when(F.col("toxic") == 0, 0).when(
        F.col("toxic") > 0, F.when(F.col("quality") == 0, 2).otherwise(1)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_TERMS,
    penalty: float = 0.01,
) -> SeverityModel:
    """Train a severity model on the labels in ``grades`` (``doc_id``, ``grade``).

    Grades are integers from 0 (non-toxic) upward and need not be consecutive. Null grades and grades for unknown
    documents are ignored; if a document has several grades, the highest is used. With only one distinct grade the
    model always predicts it, and with no grades it predicts that every document is non-toxic.

    Args:
        max_documents: maximum number of labeled documents to train on, sampled by a hash of their IDs.
        max_terms: maximum vocabulary size. Together, the two limits bound the data collected to the driver.
        penalty: regularization strength.
    """
    texts_df = select_document_texts(docs)
    max_grades_df = (
        grades.where("grade is not null")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("long").alias("grade"))
    )
    sample_df = (
        max_grades_df.join(texts_df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    with Workspace(docs.sparkSession) as workspace:
        tokenized_df = workspace.keep(
            _with_term_counts(texts_df.join(F.broadcast(sample_df), "doc_id"))
        )
        # Approximately deduplicate by MinHash so that terms from a heavily duplicated text don't look significant.
        deduplicated_ids_df = tokenized_df.groupBy("min_hash", "grade").agg(
            F.min("doc_id").alias("doc_id")
        )
        training_df = tokenized_df.join(
            F.broadcast(workspace.keep(deduplicated_ids_df)), "doc_id", "left_semi"
        )
        labels = (
            training_df.select("doc_id", "grade", "length").toArrow().sort_by("doc_id")
        )
        term_counts_df = training_df.select(
            "doc_id", "grade", F.inline(F.arrays_zip("term", "count"))
        )
        top_terms_df = _select_top_terms_by_lift(
            term_counts_df,
            pc.mean(pc.greater(labels["grade"], 0)).as_py() or 0.0,
            max_terms,
        )
        features = (
            term_counts_df.join(F.broadcast(top_terms_df), "term")
            .select("doc_id", "term", "count", "lift")
            .toArrow()
        )
    return _fit(labels, features.sort_by("term").sort_by("doc_id"), penalty)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = REJECT_PROBABILITY
) -> DataFrame:
    """Score each row independently, including duplicates and rows with a null ID. Null text is treated as empty.

    Returns:
        ``doc_id``, ``expected_severity``, ``toxic_probability`` (of any grade above 0), and ``toxic``: whether
        that probability is at least ``threshold``.
    """
    distribute_library(docs.sparkSession)
    scored_df = docs.select(
        "doc_id", _predict_severity(model).alias("severity")
    ).select("doc_id", "severity.*")
    return scored_df.withColumn("toxic", F.col("toxic_probability") >= threshold)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = REJECT_PROBABILITY
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` classifies as toxic, preserving all columns."""
    distribute_library(docs.sparkSession)
    return docs.where(_predict_severity(model)["toxic_probability"] < threshold)


def _predict_severity(model: SeverityModel) -> Column:
    @F.arrow_udf("expected_severity double, toxic_probability double")
    def severity(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        predictions = [
            model.predict(chunk["text"].to_pylist())
            for chunk in split_batches([batch], PIECE_BYTES)
        ]
        columns = [np.concatenate(arrays) for arrays in zip(*predictions)]
        return pa.StructArray.from_arrays(
            columns, ["expected_severity", "toxic_probability"]
        )

    return severity(text_or_empty())


def _fit(labels: pa.Table, features: pa.Table, penalty: float) -> SeverityModel:
    if not len(labels):
        return SeverityModel(
            np.zeros(0, np.int64), np.zeros(0), np.zeros(0), np.zeros(1, np.int64), 1.0
        )
    label_doc_ids, grades, doc_lengths = (
        column.to_numpy() for column in labels.columns
    )
    feature_doc_ids, term_hashes, term_counts, lifts = (
        column.to_numpy() for column in features.columns
    )
    vocabulary, first_indices, column_indices = np.unique(
        term_hashes, return_index=True, return_inverse=True
    )
    levels, grade_ranks = np.unique(grades, return_inverse=True)
    row_indices = np.searchsorted(label_doc_ids, feature_doc_ids)
    reference_length = max(np.quantile(doc_lengths, 0.25), 1)
    matrix = SparseRows(
        row_indices,
        column_indices,
        lifts
        * _scale_term_frequency(
            term_counts, doc_lengths[row_indices], reference_length
        ),
        (len(grade_ranks), len(vocabulary)),
    )
    weights, thresholds = fit_cumulative_link(matrix, grade_ranks, penalty)
    is_positive = weights > 0
    return SeverityModel(
        vocabulary[is_positive],
        (weights * lifts[first_indices])[is_positive],
        thresholds,
        levels,
        reference_length,
    )


def _scale_term_frequency(
    term_counts: np.ndarray, doc_lengths: np.ndarray, reference_length: float
) -> np.ndarray:
    """Normalize term counts by document length, then apply square-root scaling to values above 1."""
    normalized_counts = term_counts / np.maximum(doc_lengths / reference_length, 1)
    return np.minimum(normalized_counts, np.sqrt(normalized_counts))


def _count_terms(
    tokens: Tokens, token_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the selected tokens by text and term, and return the text indices, term hashes and counts."""
    text_indices = sequence_indices(tokens.counts)[token_indices]
    term_hashes = tokens.hashes[token_indices].view(np.int64)
    sort_order = np.lexsort((term_hashes, text_indices))
    run_offsets = run_bounds(text_indices[sort_order], term_hashes[sort_order])
    return (
        text_indices[sort_order[run_offsets[:-1]]],
        term_hashes[sort_order[run_offsets[:-1]]],
        np.diff(run_offsets),
    )


def _with_term_counts(labeled_df: DataFrame) -> DataFrame:
    def count_terms(chunk: pa.RecordBatch) -> Iterator[Columns]:
        tokens = terms(chunk["text"].to_pylist())
        text_indices, term_hashes, term_counts = _count_terms(
            tokens, np.arange(len(tokens.hashes))
        )
        offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
        hashes_by_doc = np.split(tokens.hashes, tokens.bounds[1:-1])
        yield {
            "doc_id": chunk["doc_id"],
            "grade": chunk["grade"],
            "length": tokens.counts,
            "min_hash": np.array(
                [
                    ngram_hashes(hashes, min(len(hashes), 5) or 1).min(
                        initial=2**64 - 1
                    )
                    for hashes in hashes_by_doc
                ]
            ),
            "term": pa.ListArray.from_arrays(offsets, term_hashes),
            "count": pa.ListArray.from_arrays(offsets, term_counts),
        }

    schema = "doc_id long, grade long, length long, min_hash long, term array<long>, count array<int>"
    return map_chunks(labeled_df, count_terms, schema)


def _select_top_terms_by_lift(
    term_counts_df: DataFrame, base_rate: float, limit: int
) -> DataFrame:
    """Return the significant terms with the highest ``lift``: their smoothed toxic rate minus the base rate."""
    doc_count = F.count("*")
    excess_toxic_count = F.count_if(F.col("grade") > 0) - doc_count * base_rate
    is_significant = (doc_count > 1) & (
        excess_toxic_count
        > _MIN_Z_SCORE * F.sqrt(doc_count * base_rate * (1 - base_rate))
    )
    lift = excess_toxic_count / (doc_count + _PRIOR_DOCUMENTS)
    significant_terms_df = (
        term_counts_df.groupBy("term")
        .agg(lift.alias("lift"), is_significant.alias("stands_out"))
        .where("stands_out")
    )
    return significant_terms_df.orderBy(F.desc("lift"), "term").limit(limit)
