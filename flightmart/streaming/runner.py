"""Helpers for creating streaming sources and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from flightmart.schemas import Columns, to_ddl
from flightmart.sources.dataset import TABLES, table_path
from flightmart.sources.flight_files import scanned_file_name

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_URL_ENCODED_GLOB_CHARACTER = r"%7B|%7D|%5B|%5D|\*|%3F|%5C"


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream.

    A path containing any of ``{}[]*?\\`` makes Spark read the other files in its micro-batch twice.
    The stream fails on such a file to avoid ingesting duplicates.
    """
    path = F.col("_metadata.file_path")
    has_glob_chars = (F.col("_metadata.row_index") == 0) & path.rlike(
        _URL_ENCODED_GLOB_CHARACTER
    )
    glob_error = F.raise_error(
        F.concat(
            F.lit("a streamed file must not have glob characters in its path: "), path
        )
    )
    df = (
        _file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(source_dir)
    )
    return df.where(F.when(has_glob_chars, glob_error).otherwise(True))


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream. The path is passed as a glob so that it can also match a single file."""
    return read_parquet_stream(
        spark, table_path(data_dir, f"{{{table_name}}}"), TABLES[table_name]
    )


def read_file_name_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ``file_name`` of each file arriving in a directory, without opening the files."""
    reader = (
        _file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return (
        reader.option("pathGlobFilter", pattern)
        .load(source_dir)
        .select(scanned_file_name().alias("file_name"))
    )


def create_polling_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a trigger interval such as ``"10 minutes"``.

    Without an interval, the query processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files whose timestamp is a week older than the newest one seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
