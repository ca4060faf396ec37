"""Parse saved weather archive API responses: JSON objects whose ``hourly`` object holds parallel arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.schemas import READING_COLUMNS

_HOURLY_ARRAYS_DDL = ", ".join(
    ["time: array<string>", *(f"{name}: array<double>" for name in READING_COLUMNS)]
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
_REQUEST_COLUMNS = ("response_id", "airport_iata", "start_date", "end_date")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response, populating ``hours`` if it is valid and ``failed_body`` otherwise.

    Validation is all-or-nothing. Every timestamp must be valid, and each reading must be either absent or an
    array of nullable numbers with one element per timestamp. Materialize the result to get both the
    observations and the failures without parsing twice.
    """
    hourly = _extract_body("parsed")["hourly"]
    times = F.col("times")
    is_valid = _is_complete("parsed") & F.forall(times, F.isnotnull)
    for name in READING_COLUMNS:
        is_valid &= hourly[name].isNull() | (F.size(hourly[name]) == F.size(times))
    empty_array = F.array().cast("array<double>")
    observations = F.arrays_zip(
        times.alias("time"),
        *(
            F.coalesce(hourly[name], empty_array).alias(name)
            for name in READING_COLUMNS
        ),
    )
    return (
        responses.withColumn(
            "parsed", _parse_body(f"hourly: struct<{_HOURLY_ARRAYS_DDL}>")
        )
        .withColumn("times", F.transform(hourly["time"], _parse_time))
        .withColumn("usable", is_valid.eqNullSafe(True))
        .select(
            *_REQUEST_COLUMNS,
            F.when(F.col("usable"), observations).alias("hours"),
            F.when(~F.col("usable"), F.coalesce("body", F.lit(""))).alias(
                "failed_body"
            ),
        )
    )


def flatten_weather(parsed: DataFrame) -> DataFrame:
    """Explode :func:`parse_responses` output to one row per response and 1-based ``position``. Times stay local."""
    # Exploding a bare column would make Spark infer a size filter and push it below the parse, repeating the parse.
    exploded = F.posexplode(F.coalesce("hours", F.array())).alias("index", "hour")
    return parsed.select("response_id", "airport_iata", exploded).select(
        "response_id",
        (F.col("index") + 1).alias("position"),
        "airport_iata",
        F.col("hour.time").alias("observation_datetime"),
        F.col("hour.time").cast("date").alias("obs_date"),
        F.hour("hour.time").alias("obs_hour"),
        *(f"hour.{name}" for name in READING_COLUMNS),
    )


def get_failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses rejected by :func:`parse_responses`, with their request parameters and ``failure`` type.

    The type is ``bad_json`` for anything but a complete JSON object, ``no_hourly`` for an object without data
    (with the API's ``reason``, or ``?``), and ``bad_hourly`` for malformed data.
    """
    body = _extract_body("outline")
    failure_type = (
        F.when(~_is_complete("outline").eqNullSafe(True), "bad_json")
        .when(body["hourly"].isNull(), "no_hourly")
        .otherwise("bad_hourly")
    )
    raw_reason = body["reason"]
    reason = F.when(
        F.schema_of_variant(raw_reason) == "STRING", raw_reason.cast("string")
    ).otherwise("?")
    # Drop rows with a generator: a filter would be pushed below the parse and repeat it for each predicate.
    failures = (
        parsed.withColumn("body", F.explode(F.array_compact(F.array("failed_body"))))
        .withColumn("outline", _parse_body("hourly: string, reason: variant"))
        .select(
            *_REQUEST_COLUMNS,
            failure_type.alias("failure"),
            F.when(failure_type == "no_hourly", reason).alias("reason"),
        )
    )
    return deduplicate_responses(failures)


def latest_response_order() -> Column:
    """Return a sort key that ranks revisions of an observation by latest response, then earliest position."""
    return F.struct(F.bitwise_not("response_id"), "position")


def _parse_body(fields_ddl: str) -> Column:
    """Parse the body inside an envelope: a JSON array containing the body followed by its checksum.

    Spark's parser normally ignores text after the first complete value. In the envelope, trailing text corrupts the
    array or adds elements. A body can't close the array early undetected, as it can't contain its own checksum.
    """
    envelope = F.concat(
        F.lit('{"items":['), "body", F.lit(',{"seal":'), _body_checksum(), F.lit("}]}")
    )
    return F.from_json(
        envelope,
        f"items array<struct<{fields_ddl}, seal: string>>, unfit string",
        _STRICT_JSON_OPTIONS,
    )


def _body_checksum() -> Column:
    return F.xxhash64("body").cast("string")


def _extract_body(envelope_col: str) -> Column:
    return F.get(f"{envelope_col}.items", 0)


def _is_complete(envelope_col: str) -> Column:
    items = F.col(f"{envelope_col}.items")
    has_valid_checksum = (F.size(items) == 2) & (
        F.get(items, 1)["seal"] == _body_checksum()
    )
    return (
        has_valid_checksum
        & _extract_body(envelope_col).isNotNull()
        & F.isnull(f"{envelope_col}.unfit")
    )


def _parse_time(text: Column) -> Column:
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
