"""Read and write delimited text with a header: the airline and airport directories, weather data and CSV exports."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.text import normalize_code
from flightmart.operators.numbering import number_rows
from flightmart.operators.rows import without_nan
from flightmart.schemas import (
    AIRLINE_DIRECTORY,
    AIRPORT_DIRECTORY,
    MATCHED_AIRPORTS,
    WEATHER_HOURLY,
    Columns,
)
from flightmart.sources.filesystem import Folder, escape_glob

# Tokens that represent a missing value in the source files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
AIRLINE_SEPARATOR = "^"
# Maps schema column names to the shorter aliases used in source headers. Either name is accepted.
SOURCE_COLUMN_NAMES = {
    "airline_name": "name",
    "airport_name": "name",
    "airport_type": "type",
    "obs_date": "date",
    "obs_hour": "hour",
}

# Quotes inside a quoted field are escaped by doubling. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_NAME_PATTERN = re.compile(r"export-(\d{6})")


def missing_to_null(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match a missing-value token with null."""
    return F.when(~text.isin(*tokens), text)


def export_csv(df: DataFrame, path: str, separator: str = ",") -> str:
    """Write a new version of the export at ``path`` as CSV files with headers, and return its directory.

    Each export goes to the next numbered directory, and this module's readers use the latest complete one. The
    previous export therefore stays current until the new one finishes, and a mistyped path overwrites nothing.
    """
    existing_exports = _list_exports(Folder(df.sparkSession, path))
    version = (
        int(_EXPORT_NAME_PATTERN.fullmatch(existing_exports[-1])[1]) + 1
        if existing_exports
        else 1
    )
    export_path = f"{path}/export-{version:06d}"
    (
        without_nan(df)
        .write.options(
            **_CSV_OPTIONS,
            sep=separator,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .csv(export_path)
    )
    return export_path


def find_latest_export(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete :func:`export_csv` output under ``path``, or None."""
    folder = Folder(spark, path)
    complete_exports = (
        name
        for name in reversed(_list_exports(folder))
        if folder.contains(f"{name}/_SUCCESS")
    )
    return next((f"{path}/{name}" for name in complete_exports), None)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: Columns,
    *,
    separator: str = ",",
    missing: Sequence[str] = MISSING_TOKENS,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a file, a directory of files with the same layout or an export, selecting columns by header name.

    The ``missing`` tokens and values that cannot be cast become null. If ``schema`` declares ``line_no`` but
    the header lacks it, it is generated from the record order.

    Args:
        line_breaks: whether quoted fields may span lines, which prevents Spark from splitting a large file.
            Always enabled for exports, whose files are already sized for a single task.
    """
    export_path = find_latest_export(spark, path)
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        sep=separator,
        multiLine=line_breaks or export_path is not None,
        enforceSchema=False,
    ).csv(escape_glob(export_path or path))
    if "line_no" in schema and "line_no" not in raw_df.columns:
        raw_df = _number_records(raw_df)
    raw_df = raw_df.withColumnsRenamed(
        {
            SOURCE_COLUMN_NAMES[name]: name
            for name in schema
            if name in SOURCE_COLUMN_NAMES and name not in raw_df.columns
        }
    )
    if missing_columns := [name for name in schema if name not in raw_df.columns]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_columns)}")
    return raw_df.select(
        *(
            _cast_column(name, sql_type, missing).alias(name)
            for name, sql_type in schema.items()
        )
    )


def read_airline_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the caret-separated list of airline codes and names."""
    return read_delimited(spark, path, AIRLINE_DIRECTORY, separator=AIRLINE_SEPARATOR)


def read_airport_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the worldwide airport directory, with typed coordinates."""
    return read_delimited(spark, path, AIRPORT_DIRECTORY)


def read_matched_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported list of airports in use, with their states and time zones."""
    return read_delimited(spark, path, MATCHED_AIRPORTS)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read hourly weather and normalize its airport codes. Times are local and are never converted."""
    weather_df = read_delimited(spark, path, WEATHER_HOURLY, line_breaks=False)
    return weather_df.withColumn("airport_iata", normalize_code("airport_iata"))


def _list_exports(folder: Folder) -> list[str]:
    return [name for name in folder.names() if _EXPORT_NAME_PATTERN.fullmatch(name)]


def _cast_column(name: str, sql_type: str, missing: Sequence[str]) -> Column:
    value = missing_to_null(F.col(name).cast("string"), missing)
    if sql_type == "int":
        # Cast via double, because tools that store every number as a float write 13 as 13.0.
        value = value.try_cast("double")
    return value.try_cast(sql_type)


def _number_records(df: DataFrame) -> DataFrame:
    """Add ``line_no``, ordering records by file, input split and position within the split."""
    with_position_df = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_order"),
    )
    return number_rows(with_position_df, "line_no", ["_file", "_split"], "_order")
