"""Parse flight CSV files whose headers may differ.

Spark's CSV reader applies one schema by position to all input files, and silently misreads a file whose
columns are in a different order. This module joins every line to the header of its own file instead, so any
number of layouts can be read in one scan and large files remain splittable. Multiline records are not
supported.
"""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatchcase
from math import inf, nan
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.numbers import nan_to_null
from flightmart.operators.rows import keep_first, create_literal_df
from flightmart.schemas import FLIGHT_FIELDS
from flightmart.sources.delimited import MISSING_TOKENS, missing_to_null
from flightmart.sources.filesystem import Folder, escape_glob
from flightmart.sources.scratch import ScratchDir

log = logging.getLogger(__name__)

MAX_HEADER_BYTES = 1 << 16
_HEADER_READER_THREADS = 16
# Spark's readers skip file names that start with an underscore or a dot, and fail on names containing a colon.
_UNSCANNABLE_NAME_PATTERN = re.compile(r"\A[_.]|:")
_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[^\]]*\] Encountered error while reading file \S*/(\S+)\.\s"
)

_TEXT_FIELDS = [
    name for name, sql_type in FLIGHT_FIELDS.items() if sql_type == "string"
]
_NUMBER_FIELDS = [name for name in FLIGHT_FIELDS if name not in _TEXT_FIELDS]

# Matches a field and its trailing comma, capturing the content without the enclosing quotes. Possessive
# quantifiers prevent a JVM stack overflow on long fields.
_FIELD_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class FlightFiles:
    """Parsed flight files.

    Attributes:
        headers: one row per file, with its missing and extra columns.
        records: one typed row per non-empty line after the header, with validation flags.
    """

    headers: DataFrame
    records: DataFrame

    def flights(self) -> DataFrame:
        """Return records from files with all required columns. Non-numeric values in numeric columns are null."""
        return self.records.where("has_all_columns").select(
            "file_name", "line_no", *FLIGHT_FIELDS
        )

    def incomplete_files(self) -> DataFrame:
        """Return the files excluded from :meth:`flights` because their header lacks a required column."""
        return self.headers.where("size(missing_columns) > 0").select(
            "file_name", "missing_columns"
        )

    def checks(self) -> DataFrame:
        """Report schema drift and malformed record counts per file. Ragged records don't affect ``readable``."""
        counts_df = self.records.groupBy("file_name").agg(
            F.count("*").alias("records"),
            F.count_if("is_ragged").alias("ragged_records"),
            F.count_if("has_bad_number").alias("bad_number_records"),
        )
        return (
            self.headers.select("file_name", "missing_columns", "extra_columns")
            .join(counts_df, "file_name", "left")
            .fillna(0)
            .withColumn(
                "readable",
                (F.size("missing_columns") == 0) & (F.col("bad_number_records") == 0),
            )
        )


def parse_flight_lines(lines_df: DataFrame, scratch: ScratchDir) -> FlightFiles:
    """Parse rows of ``file_name``, ``line_no`` and ``line_text``. Each file's lowest-numbered line is its header."""
    headers_df = scratch.keep(
        _parse_headers(keep_first(lines_df, ["file_name"], "line_no"))
    )
    body_df = lines_df.join(headers_df, "file_name").where(
        "line_no > header_line_no and line_text != ''"
    )
    return FlightFiles(headers_df, _parse_records(body_df, carry=["line_no"]))


def list_flight_files(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> list[str]:
    """List the matching file names in a landing directory. In-progress uploads must not match ``pattern``."""
    landing_dir = Folder(spark, folder)
    if not landing_dir.exists():
        raise FileNotFoundError(f"there is no landing folder {folder}")
    return [name for name in landing_dir.names() if fnmatchcase(name, pattern)]


def create_file_names_df(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with the given names in a single ``file_name`` column."""
    return create_literal_df(
        spark, [(name,) for name in file_names], {"file_name": "string"}
    )


def read_flight_files(
    folder: str, file_names: Sequence[str], scratch: ScratchDir
) -> FlightFiles:
    """Parse the given files in one scan and materialize them in ``scratch``. Line numbers start at 1 in each file.

    Headers are read from the first bytes of each file. A file that cannot be opened, or that fails partway through
    the read, is logged and treated as having no header: it yields no records and is not ``readable``.
    """
    paths = {name: _ensure_scannable_path(folder, name, scratch) for name in file_names}
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        header_lines = dict(
            zip(
                paths,
                pool.map(
                    lambda path: _read_header_line(scratch.spark, path), paths.values()
                ),
            )
        )
    while True:
        names_by_path = {
            path: name for name, path in paths.items() if header_lines[name] is not None
        }
        try:
            return _parse_files(names_by_path, header_lines, scratch)
        except (Py4JJavaError, PySparkException) as error:
            match = _FAILED_FILE_PATTERN.search(str(error))
            failed = [
                name
                for path, name in names_by_path.items()
                if match and _base_name(path) == unquote(match[1])
            ]
            if not failed:
                raise
            log.error("%s cannot be read to its end", failed[0])
            header_lines[failed[0]] = None


def scanned_file_name() -> Column:
    """Return the name of each row's input file, with Spark's URL encoding removed."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _ensure_scannable_path(folder: str, name: str, scratch: ScratchDir) -> str:
    """Return a path that Spark can scan, copying the file to ``scratch`` if its name is unsupported."""
    if not _UNSCANNABLE_NAME_PATTERN.search(name):
        return f"{folder}/{name}"
    copy_name = f"{uuid4().hex}.{name.rpartition('.')[2].replace(':', '')}"
    try:
        Folder(scratch.spark, folder).copy(
            name, Folder(scratch.spark, scratch.path), copy_name
        )
    except Py4JJavaError as error:
        log.error("%s cannot be copied: %s", name, error.java_exception)
        return f"{scratch.path}/absent-{copy_name}"
    return f"{scratch.path}/{copy_name}"


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]


def _read_header_line(spark: SparkSession, path: str) -> str | None:
    """Return a file's header line, or None if the file cannot be opened."""
    try:
        first_bytes = Folder(spark, path.rpartition("/")[0]).read_start(
            _base_name(path), MAX_HEADER_BYTES
        )
    except Py4JJavaError as error:
        log.error("%s cannot be opened: %s", path, error.java_exception)
        return None
    return re.match(rb"[^\r\n]*", first_bytes)[0].decode(errors="replace")


def _parse_files(
    names_by_path: Mapping[str, str],
    header_lines: Mapping[str, str | None],
    scratch: ScratchDir,
) -> FlightFiles:
    """Parse the files in ``names_by_path``. ``header_lines`` also includes the files that are not scanned."""
    spark = scratch.spark
    scanned_as = {name: _base_name(path) for path, name in names_by_path.items()}
    schema = {
        "file_name": "string",
        "scanned_as": "string",
        "line_no": "bigint",
        "line_text": "string",
    }
    rows = [
        (name, scanned_as.get(name, ""), 1, line or "")
        for name, line in header_lines.items()
    ]
    headers_df = scratch.keep(
        _parse_headers(create_literal_df(spark, rows, schema), carry=["scanned_as"])
    )
    lines_df = spark.read.text(list(map(escape_glob, names_by_path))).select(
        scanned_file_name().alias("scanned_as"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    joined_df = lines_df.join(headers_df, "scanned_as").withColumn(
        "is_empty", F.col("line_text") == ""
    )
    parsed_df = scratch.keep(
        _parse_records(joined_df, carry=["split", "place", "is_empty"])
    )
    with_offsets_df = parsed_df.join(
        scratch.keep(_compute_line_offsets(parsed_df)), ["file_name", "split"]
    )
    records_df = with_offsets_df.withColumn("line_no", F.col("place") + F.col("shift"))
    return FlightFiles(headers_df, records_df.where("line_no > 1 and not is_empty"))


def _compute_line_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset from ``place`` to line number. ``place`` is consecutive within a split."""
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    return splits_df.select(
        "file_name", "split", (last_line_no - F.col("last")).alias("shift")
    )


def _parse_headers(header_lines_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    def find_indexes(fields: Sequence[str]) -> Column:
        return F.transform(
            _header_names(fields),
            lambda name: F.array_position("names", name).cast("int") - 1,
        )

    required_names = _header_names(FLIGHT_FIELDS)
    header_text = F.regexp_replace("line_text", rf"\A{_BYTE_ORDER_MARK}", "")
    return header_lines_df.withColumn(
        "names", F.transform(_split_fields(header_text), _unescape_quotes)
    ).select(
        "file_name",
        *carry,
        F.col("line_no").alias("header_line_no"),
        F.size("names").alias("width"),
        find_indexes(_TEXT_FIELDS).alias("text_indexes"),
        find_indexes(_NUMBER_FIELDS).alias("number_indexes"),
        F.sort_array(F.array_except(required_names, "names")).alias("missing_columns"),
        F.sort_array(F.array_except("names", required_names)).alias("extra_columns"),
    )


def _parse_records(lines_df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Parse lines that have been joined to their headers into typed columns.

    Numbers are converted in a single array ``transform``. With one expression per column, the generated method
    would be too large for the JVM to JIT-compile and would run three times slower.
    """
    field_exprs = {
        name: missing_to_null(
            _unescape_quotes(F.get("fields", F.get("text_indexes", position)))
        )
        for position, name in enumerate(_TEXT_FIELDS)
    } | {
        name: nan_to_null(F.get("numbers", position))
        for position, name in enumerate(_NUMBER_FIELDS)
    }
    return (
        lines_df.withColumn("fields", _split_fields(F.col("line_text")))
        .withColumn(
            "numbers",
            F.transform(
                "number_indexes", lambda index: _to_number(F.get("fields", index))
            ),
        )
        .select(
            "file_name",
            *carry,
            *(
                field_exprs[name].try_cast(sql_type).alias(name)
                for name, sql_type in FLIGHT_FIELDS.items()
            ),
            (F.size("missing_columns") == 0).alias("has_all_columns"),
            (F.size("fields") != F.col("width")).alias("is_ragged"),
            F.isnan(F.array_max("numbers")).alias("has_bad_number"),
        )
    )


def _to_number(field: Column) -> Column:
    """Parse a double: null if missing or on overflow, and NaN, which sorts above every number, if non-numeric."""
    is_missing = field.isNull() | field.isin(*MISSING_TOKENS)
    number = field.cast("double")
    return (
        F.when(is_missing, None)
        .when(~field.rlike(_NUMBER_PATTERN), nan)
        .when(F.abs(number) < inf, number)
    )


def _header_names(fields: Iterable[str]) -> Column:
    return F.lit([name.upper() for name in fields])


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))
