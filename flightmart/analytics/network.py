"""Route network analytics. Facts are scanned once and aggregated to routes before any iterative algorithm runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import all_not_null
from flightmart.functions.sketches import distinct_sketch
from flightmart.operators.graph import page_rank, shortest_paths
from flightmart.operators.rows import stack_rows
from flightmart.sources.scratch import ScratchDir


def build_route_edges(facts: DataFrame) -> DataFrame:
    """Return one edge per flown route with its ``flights`` count and minimum ``length``, excluding self-loops."""
    return (
        facts.where("origin_airport_code != dest_airport_code and not cancelled <=> 1")
        .groupBy(
            F.col("origin_airport_code").alias("src"),
            F.col("dest_airport_code").alias("dst"),
        )
        .agg(F.count("*").alias("flights"), F.min("distance").alias("length"))
    )


def rank_hubs(facts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each airport's departures, arrivals and PageRank ``score``, with routes weighted by flight count."""
    routes = scratch.keep(
        build_route_edges(facts).select("src", "dst", F.col("flights").alias("weight"))
    )
    endpoints = stack_rows(
        [
            {"node": F.col("src"), "departures": F.col("weight"), "arrivals": F.lit(0)},
            {"node": F.col("dst"), "departures": F.lit(0), "arrivals": F.col("weight")},
        ]
    )
    return (
        routes.select(endpoints)
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
        .join(page_rank(routes, scratch), "node")
        .withColumnRenamed("node", "airport_code")
    )


def shortest_paths_from_hub(facts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the minimum ``legs`` and minimum ``miles`` from the airport with the most departures to every other."""
    routes = scratch.keep(build_route_edges(facts.where("distance > 0")))
    departures = routes.groupBy("src").agg(F.sum("flights").alias("flights"))
    busiest_origin = departures.orderBy(F.desc("flights"), "src").first()
    hub_code = busiest_origin["src"] if busiest_origin else None
    return shortest_paths(routes, hub_code, scratch).select(
        F.col("node").alias("airport_code"),
        F.lit(hub_code).cast("string").alias("hub_code"),
        F.col("hops").alias("legs"),
        F.col("distance").alias("miles"),
    )


def estimate_network_size(facts: DataFrame) -> DataFrame:
    """Estimate each airline's distinct routes and served airport-days, per month and for ``all`` dates.

    The overall estimates merge the monthly HyperLogLog sketches, so the facts are scanned only once.
    """
    monthly_sketches = (
        facts.where(
            all_not_null(
                "airline_code",
                "origin_airport_code",
                "dest_airport_code",
                "flight_date",
            )
        )
        .groupBy("airline_code", F.trunc("flight_date", "month").alias("month"))
        .agg(
            F.count("*").alias("flights"),
            distinct_sketch("origin_airport_code", "dest_airport_code").alias("routes"),
            distinct_sketch("origin_airport_code", "flight_date").alias("airport_days"),
        )
    )
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("airline_code", "period")
        .agg(
            F.sum("flights").alias("flights"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("routes", "airport_days")
            ),
        )
    )
