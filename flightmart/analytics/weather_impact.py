"""Impact of departure weather on flight delays, cancellations and diversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import local_hour_index
from flightmart.functions.flights import CANCELLATION_REASONS, count_flagged
from flightmart.functions.numbers import all_not_null, percent, total
from flightmart.functions.weather import is_adverse, is_fair, is_storm
from flightmart.operators.numbering import summarize_runs
from flightmart.operators.ridge import fit_ridge
from flightmart.operators.rows import alias_columns
from flightmart.schemas import HOUR_KEY
from flightmart.warehouse.facts import clean_flights
from flightmart.warehouse.star import StarSchema
from flightmart.weather.hourly import classify_hours
from flightmart.weather.matching import DEPARTURE_KEY

_REASON_COLUMNS = {
    "by_carrier": "A",
    "by_weather": "B",
    "by_nas": "C",
    "by_security": "D",
}
_COEFFICIENT_FEATURES = {
    "per_mm": "precipitation_mm",
    "per_kmh": "windspeed_kmh",
    "per_degree": "temperature_c",
}


def count_cancellations(facts: DataFrame) -> DataFrame:
    """Count cancellations and diversions per weather category, with cancellations broken down by reported reason."""
    cancellations = count_flagged("cancelled")
    reason = F.when(F.col("cancelled") == 1, F.col("cancellation_reason"))
    reason_counts = {
        name: F.count_if(reason == CANCELLATION_REASONS[code])
        for name, code in _REASON_COLUMNS.items()
    }
    return (
        StarSchema(facts)
        .view(
            ["weather_category"], carry=["cancelled", "diverted", "cancellation_reason"]
        )
        .groupBy("weather_category")
        .agg(
            F.count("*").alias("flights"),
            cancellations.alias("cancellations"),
            count_flagged("diverted").alias("diversions"),
            *alias_columns(reason_counts),
            (cancellations - sum(reason_counts.values())).alias("by_unstated"),
            percent(cancellations, F.count("*")).alias("cancelled_pct"),
        )
    )


def compare_with_fair_weather(facts: DataFrame) -> DataFrame:
    """Compare each origin's mean departure delay in adverse weather with its fair-weather baseline.

    Delays accumulate over the day, so each adverse-weather flight is compared with fair-weather flights in the
    same time block, and is excluded if there are none.
    """
    category = F.col("weather_category_id")
    delay = F.col("dep_delay")
    adverse_delay = F.when(is_adverse(category), delay)
    fair_delay = F.when(is_fair(category), delay)
    adverse_flights = F.sum("adverse_flights")
    return (
        facts.where(all_not_null("origin_airport_code", "time_block", "dep_delay"))
        .groupBy("origin_airport_code", "time_block")
        .agg(
            F.count(adverse_delay).alias("adverse_flights"),
            F.count(fair_delay).alias("fair_flights"),
            F.sum(adverse_delay).alias("adverse_minutes"),
            (F.avg(fair_delay) * F.count(adverse_delay)).alias("expected_minutes"),
        )
        .where("fair_flights > 0")
        .groupBy("origin_airport_code")
        .agg(
            adverse_flights.alias("adverse_flights"),
            F.sum("fair_flights").alias("fair_flights"),
            F.try_divide(F.sum("adverse_minutes"), adverse_flights).alias(
                "adverse_delay"
            ),
            F.try_divide(F.sum("expected_minutes"), adverse_flights).alias(
                "expected_delay"
            ),
        )
        .where("adverse_flights > 0")
    )


def find_adverse_weather_spells(weather: DataFrame, flights: DataFrame) -> DataFrame:
    """Find runs of consecutive adverse-weather hours per airport and count the raw flights scheduled to depart in each."""
    counts = {
        "flights": F.count("*"),
        "cancellations": count_flagged("cancelled"),
        "delayed": count_flagged("is_delayed"),
    }
    hourly_traffic = (
        clean_flights(flights)
        .withColumnsRenamed(DEPARTURE_KEY)
        .groupBy(*HOUR_KEY)
        .agg(*alias_columns(counts))
    )
    category = F.col("weather_category_id")
    hour_start = F.col("obs_date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.col("obs_hour")
    )
    return summarize_runs(
        classify_hours(weather)
        .where(is_adverse(category))
        .join(hourly_traffic, list(HOUR_KEY), "left"),
        ["airport_iata"],
        local_hour_index("obs_date", F.col("obs_hour")),
        F.min(hour_start).alias("spell_start"),
        F.count("*").alias("hours"),
        F.count_if(is_storm(category)).alias("storm_hours"),
        *(total(name).alias(name) for name in counts),
    )


def regress_delay_on_weather(facts: DataFrame) -> DataFrame:
    """Fit a ridge regression per airline, giving departure delay minutes per mm of rain, km/h of wind and degree Celsius."""
    models_df = fit_ridge(
        facts, ["airline_code"], "dep_delay", list(_COEFFICIENT_FEATURES.values())
    )
    slopes = [
        F.col("slopes")[index].alias(name)
        for index, name in enumerate(_COEFFICIENT_FEATURES)
    ]
    return models_df.select(
        "airline_code", F.col("rows").alias("flights"), "intercept", *slopes, "rmse"
    )
