"""Punctuality by airline, route and day. Window functions run on aggregates, never on individual facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import is_weekend
from flightmart.functions.flights import count_flagged, delayed_pct
from flightmart.functions.holidays import is_federal_holiday
from flightmart.functions.numbers import all_not_null, percent
from flightmart.functions.sketches import quantile_estimates
from flightmart.operators.quantiles import exact_quantiles
from flightmart.operators.rows import alias_columns
from flightmart.quality.targets import DEFAULT_THRESHOLDS
from flightmart.schemas import DELAY_CAUSES
from flightmart.sources.scratch import ScratchDir


def rank_airlines(
    facts: DataFrame, airlines: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Rank known airlines by delay rate per year, with cancellation and diversion rates and exact delay quantiles."""
    keys = ["year", "airline_code"]
    dated_df = facts.where("flight_date is not null").withColumn(
        "year", F.year("flight_date")
    )
    rates = dated_df.groupBy(*keys).agg(
        F.count("*").alias("flights"),
        percent(count_flagged("cancelled"), F.count("*")).alias("cancelled_pct"),
        percent(count_flagged("diverted"), F.count("*")).alias("diverted_pct"),
        delayed_pct().alias("delayed_pct"),
        F.avg("arr_delay").alias("mean_arr_delay"),
    )
    quantiles = exact_quantiles(
        dated_df,
        keys,
        "arr_delay",
        {"median_arr_delay": 0.5, "p90_arr_delay": 0.9},
        scratch,
    )
    rank = F.rank().over(
        Window.partitionBy("year").orderBy(F.asc_nulls_last("delayed_pct"))
    )
    return (
        airlines.join(rates, "airline_code")
        .join(quantiles, keys, "left")
        .withColumn("punctuality_rank", F.when(F.isnotnull("delayed_pct"), rank))
    )


def most_delayed_routes(
    facts: DataFrame, per_origin: int = 3, min_flights: int = 10
) -> DataFrame:
    """Return each origin's top routes by mean arrival delay, among those with at least ``min_flights`` arrivals."""
    rank_window = Window.partitionBy("origin_airport_code").orderBy(
        F.desc("mean_arr_delay"), F.desc("flights"), "dest_airport_code"
    )
    return (
        facts.where(
            all_not_null("origin_airport_code", "dest_airport_code", "arr_delay")
        )
        .groupBy("origin_airport_code", "dest_airport_code")
        .agg(F.count("*").alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"))
        .where(F.col("flights") >= min_flights)
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= per_origin)
        .select(
            "origin_airport_code",
            "position",
            "dest_airport_code",
            "flights",
            "mean_arr_delay",
        )
    )


def summarize_delay_causes(facts: DataFrame) -> DataFrame:
    """Return delay minutes, flights affected and share of total delay minutes per airline, month and reported cause."""
    cause_structs = [
        F.struct(
            F.lit(column.removesuffix("_delay")).alias("cause"),
            F.coalesce(F.sum(column), F.lit(0.0)).alias("minutes"),
            F.count_if(F.col(column) > 0).alias("flights_affected"),
        )
        for column in DELAY_CAUSES
    ]
    return (
        facts.groupBy("airline_code", *_year_month_columns())
        .agg(
            F.array(*cause_structs).alias("causes"),
            sum(cause["minutes"] for cause in cause_structs).alias("all_minutes"),
        )
        .select("airline_code", "year", "month", F.inline("causes"), "all_minutes")
        .withColumn("share_pct", percent(F.col("minutes"), F.col("all_minutes")))
        .drop("all_minutes")
    )


def compare_with_prior_year(facts: DataFrame) -> DataFrame:
    """Compare each origin's monthly flight count and delay rate with the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy("origin_airport_code", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        facts.where(all_not_null("origin_airport_code", "flight_date"))
        .groupBy("origin_airport_code", *_year_month_columns())
        .agg(F.count("*").alias("flights"), delayed_pct().alias("delayed_pct"))
        .withColumns(
            {
                f"prior_{name}": F.first(name).over(prior_year_window)
                for name in ("flights", "delayed_pct")
            }
        )
        .withColumn(
            "growth_pct",
            percent(F.col("flights") - F.col("prior_flights"), F.col("prior_flights")),
        )
    )


def compare_day_types(facts: DataFrame) -> DataFrame:
    """Compare flights per day and delays across holidays, weekends and workdays, by time block."""
    day = F.col("flight_date")
    day_type = (
        F.when(is_federal_holiday(day), "holiday")
        .when(is_weekend(day), "weekend")
        .otherwise("workday")
    )
    is_first_block = (
        F.row_number().over(Window.partitionBy(day).orderBy("time_block")) == 1
    )
    day_count = F.sum("days_opened").over(Window.partitionBy("day_type"))
    return (
        facts.where(day.isNotNull())
        .groupBy(day, "time_block")
        .agg(
            *_delay_count_aggs(),
            F.sum("dep_delay").alias("dep_delay"),
            F.count("dep_delay").alias("departures"),
        )
        .withColumn("opens_day", is_first_block)
        .groupBy(day_type.alias("day_type"), "time_block")
        .agg(
            F.count_if("opens_day").alias("days_opened"),
            F.sum("flights").alias("flights"),
            percent(F.sum("delayed"), F.sum("rated")).alias("delayed_pct"),
            F.try_divide(F.sum("dep_delay"), F.sum("departures")).alias(
                "mean_dep_delay"
            ),
        )
        .select(
            "day_type",
            "time_block",
            day_count.alias("days"),
            "flights",
            (F.col("flights") / day_count).alias("flights_per_day"),
            "delayed_pct",
            "mean_dep_delay",
        )
    )


def compute_rolling_delay_rate(
    facts: DataFrame, bounds: tuple[float, float] = DEFAULT_THRESHOLDS.delayed_pct
) -> DataFrame:
    """Compute each origin's delay rate over the trailing seven calendar days and flag rates outside ``bounds``."""
    window_7d = (
        Window.partitionBy("origin_airport_code")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    return (
        facts.where(all_not_null("origin_airport_code", "flight_date"))
        .groupBy("origin_airport_code", "flight_date")
        .agg(*_delay_count_aggs())
        .withColumns(
            {
                "rated_7d": F.sum("rated").over(window_7d),
                "delayed_7d": F.sum("delayed").over(window_7d),
            }
        )
        .withColumn("delayed_pct_7d", percent(F.col("delayed_7d"), F.col("rated_7d")))
        .withColumn(
            "outside_band", F.col("delayed_pct_7d").between(*bounds).eqNullSafe(False)
        )
        .drop("rated", "delayed")
    )


def estimate_delay_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate each origin's p50, p90 and p99 arrival delay."""
    estimates = quantile_estimates("arr_delay", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    arrivals = facts.where("arr_delay is not null")
    return arrivals.groupBy("origin_airport_code").agg(
        F.count("*").alias("flights"), *alias_columns(estimates)
    )


def _year_month_columns() -> list[Column]:
    return [F.year("flight_date").alias("year"), F.month("flight_date").alias("month")]


def _delay_count_aggs() -> list[Column]:
    return alias_columns(
        {
            "flights": F.count("*"),
            "rated": F.count("is_delayed"),
            "delayed": count_flagged("is_delayed"),
        }
    )
