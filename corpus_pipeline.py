"""Build packed training windows: filter toxic documents, deduplicate, decontaminate, then pack.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read by the next stage, so
no stage is recomputed. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from flightmart.llm.corpus import read_corpus
from flightmart.llm.decontamination import drop_contaminated
from flightmart.llm.exact_duplicates import drop_exact_duplicates
from flightmart.llm.packing import pack_mixture
from flightmart.llm.similarity_join import drop_near_duplicates
from flightmart.llm.tokenising import Vocabulary
from flightmart.llm.toxicity import drop_toxic, fit_severity_model, grades_from_flags
from flightmart.llm.workspace import Workspace, persist_result


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in ``sf_dir``."""
    grades = grades_from_flags(read_corpus(spark, sf_dir, "labels"))
    return drop_toxic(docs, fit_severity_model(read_corpus(spark, sf_dir), grades))


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the first document. Also drops duplicate rows and rows without an id."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks and pack them into windows with an even mix of sources."""
    return pack_mixture(docs, Vocabulary.from_file())


STAGES = [
    ("toxicity", toxicity),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the :data:`STAGES` on the documents in ``sf_dir`` and return the packed chunks."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
