"""Flight analytics queries. Each takes a session and a directory of tables; most read only the stored facts."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.analytics import models, network, punctuality, weather_impact
from flightmart.sources.dataset import read_table, read_tables
from flightmart.sources.scratch import ScratchDir, new_temp_path


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by punctuality in each year, with cancellation rates and exact delay quantiles."""
    facts, airlines = read_tables(spark, data_dir, "stored_flights", "stored_airlines")
    return punctuality.rank_airlines(facts, airlines, ScratchDir(spark))


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most delayed routes from each origin airport."""
    return punctuality.most_delayed_routes(_read_facts(spark, data_dir))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's monthly delay minutes by the five reported causes."""
    return punctuality.summarize_delay_causes(_read_facts(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's monthly flight count and delay rate with the prior year."""
    return punctuality.compare_with_prior_year(_read_facts(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic and delays across holidays, weekends and workdays."""
    return punctuality.compare_day_types(_read_facts(spark, data_dir))


def rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's rolling seven-day delay rate and flag rates outside the expected range."""
    return punctuality.compute_rolling_delay_rate(_read_facts(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each origin's p50, p90 and p99 arrival delay."""
    return punctuality.estimate_delay_quantiles(_read_facts(spark, data_dir))


def cancellations_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations and diversions per weather category, with cancellations broken down by reason."""
    return weather_impact.count_cancellations(_read_facts(spark, data_dir))


def adverse_weather_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's departure delay in adverse weather with fair weather at the same time of day."""
    return weather_impact.compare_with_fair_weather(_read_facts(spark, data_dir))


def weather_spell_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of adverse weather at each airport and count the affected departures."""
    return weather_impact.find_adverse_weather_spells(
        *read_tables(spark, data_dir, "weather_hourly", "flight_records")
    )


def weather_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each airline's departure delay on precipitation, wind speed and temperature."""
    return weather_impact.regress_delay_on_weather(_read_facts(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality in the network of flown routes."""
    return network.rank_hubs(_read_facts(spark, data_dir), ScratchDir(spark))


def hub_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths, in legs and in miles, from the busiest airport to every other."""
    return network.shortest_paths_from_hub(
        _read_facts(spark, data_dir), ScratchDir(spark)
    )


def approx_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's distinct routes and served airport-days, by month and overall."""
    return network.estimate_network_size(_read_facts(spark, data_dir))


def delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay probability of flights from 2023 onwards, training on earlier flights."""
    return models.score_delay_risk(
        _read_facts(spark, data_dir), new_temp_path(spark, "delay-model")
    )


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their delay, cancellation and adverse-weather rates."""
    return models.cluster_airports(_read_facts(spark, data_dir), ScratchDir(spark))


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_flights")
