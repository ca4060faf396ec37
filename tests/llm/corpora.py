"""Helpers for building small test corpora. All text defined here is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.dataset import table_path

# Column names that collide with columns created by the operators.
CONFLICTING_COLUMN_NAMES = (
    *(
        "anchor",
        "class_id",
        "copies",
        "count",
        "depth",
        "digest",
        "grade",
        "id",
        "ids",
        "item_id",
        "keep_id",
        "kept",
    ),
    *(
        "key",
        "length",
        "message",
        "parent",
        "prefix",
        "queue",
        "row",
        "severity",
        "spans",
        "start",
        "toxic",
    ),
)


def generate_text(seed: int | str, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. With the default vocabulary, different seeds share at most a few consecutive words."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeioékmnst")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digit_to_letter)
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def odd_texts() -> dict[int, str | None]:
    """Return null, empty, blank, short, repetitive, non-ASCII, very long and duplicate texts, some with extreme IDs."""
    passage = generate_text("passage", 120)
    long_text = generate_text("long", 60_000)
    texts = [
        *(
            None,
            "",
            None,
            " ",
            " \t\r\n\x0b\x0c",
            "one",
            "one",
            "ONE",
            "one two\tthree",
            "one  two three",
            " one",
        ),
        *(
            "no break   em　wide \x1c \x85 x",
            "nul\x00byte <|endoftext|>  <|endoftext|> it's  ok \n\n a",
        ),
        *(
            "日本語😀 " * 90,
            "x" * 3000,
            "ha " * 400,
            "ho " * 140,
            "ha " * 13,
            "ha " * 12,
        ),
        *(
            passage,
            passage.replace(" ", "\n"),
            f"{generate_text(1, 40)} {passage} {generate_text(2, 9)}",
            replace_random_words(passage, 1, 0),
        ),
        *(
            long_text,
            f"{long_text[200_000:203_000]} {generate_text(3, 30)}",
            f"{generate_text(4, 80)} and again {generate_text(4, 80)}",
        ),
    ]
    doc_ids = [-(2**63), -7, *range(len(texts) - 4), 2**53 + 1, 2**63 - 1]
    random.Random(0).shuffle(doc_ids)
    return dict(zip(doc_ids, texts, strict=True))


def documents(
    spark: SparkSession, texts: dict[int, str | None], sources: list | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions, assigning sources round-robin."""
    sources = sources or ["web", "books", "web", None]
    columns = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        "source": pa.array(
            [sources[i % len(sources)] for i in range(len(texts))], pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def add_dirty_data(docs_df: DataFrame) -> DataFrame:
    """Add duplicate rows, truncated texts under existing IDs, rows with null IDs, and conflicting columns."""
    duplicates_df = docs_df.where("doc_id % 2 = 0")
    truncated_df = docs_df.where("doc_id % 3 = 0").withColumn(
        "text", F.substring("text", 1, 2)
    )
    null_id_df = docs_df.where("doc_id % 5 = 0").withColumn("doc_id", F.lit(None))
    return with_conflicting_columns(
        docs_df.union(duplicates_df).union(truncated_df).union(null_id_df)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(table_path(data_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
