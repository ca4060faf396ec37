"""Tests for queries with no reference SQL, validated by brute force or held-out accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightmart.analytics import queries
from flightmart.analytics.models import score_delay_risk
from flightmart.quality.queries import approx_flight_profile
from flightmart.schemas import FACT_FLIGHTS
from flightmart.sources.dataset import read_table, table_path
from tests import brute_force
from tests.builders import fact, make_df, collect_sorted_rows

ROUTE_COLUMNS = ["origin_airport_code", "dest_airport_code"]


@pytest.fixture(params=["larger_data", "odd_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def facts(data_dir) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "stored_flights"))


def filter_operated_flights(facts: pd.DataFrame) -> pd.DataFrame:
    return facts.dropna(subset=ROUTE_COLUMNS).query(
        "origin_airport_code != dest_airport_code and cancelled != 1"
    )


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_hub_rank(spark, data_dir, facts):
    flights = filter_operated_flights(facts)
    scores = brute_force.compute_page_rank(
        [
            (*route, count)
            for route, count in flights.groupby(ROUTE_COLUMNS).size().items()
        ]
    )
    assert {
        code: metrics
        for code, *metrics in queries.airport_hub_rank(spark, data_dir).collect()
    } == {
        code: [
            *((flights[column] == code).sum() for column in ROUTE_COLUMNS),
            pytest.approx(score, abs=1e-8),
        ]
        for code, score in scores.items()
    }


def test_reachability(spark, data_dir, facts):
    flights = filter_operated_flights(facts).query("distance > 0")
    hub = min(flights.origin_airport_code.mode(), default=None)
    edges = [
        (*route, miles)
        for route, miles in flights.groupby(ROUTE_COLUMNS).distance.min().items()
    ]
    min_hops = brute_force.distances([(src, dst, 1) for src, dst, _ in edges], hub)
    min_miles = brute_force.distances(edges, hub)
    assert collect_sorted_rows(queries.hub_reachability(spark, data_dir)) == [
        (code, hub, min_hops.get(code), min_miles.get(code))
        for code in sorted(set(flights[ROUTE_COLUMNS].values.ravel()))
    ]


def test_route_count_estimates(spark, data_dir, facts):
    valid_facts = facts.dropna(subset=["airline_code", *ROUTE_COLUMNS, "flight_date"])
    months = valid_facts.flight_date.map("{:%Y-%m}".format)
    facts_with_period = pd.concat(
        [valid_facts.assign(period="all"), valid_facts.assign(period=months)]
    )
    assert collect_sorted_rows(queries.approx_route_counts(spark, data_dir)) == [
        (
            *key,
            len(group),
            approx_count(group.groupby(ROUTE_COLUMNS).ngroups),
            approx_count(group.groupby(["origin_airport_code", "flight_date"]).ngroups),
        )
        for key, group in facts_with_period.groupby(["airline_code", "period"])
    ]


def test_delay_quantile_estimates(spark, data_dir, facts):
    arrivals = facts.dropna(subset="arr_delay").fillna({"origin_airport_code": "none"})
    estimates = queries.approx_delay_quantiles(spark, data_dir).fillna("none").collect()
    assert len(estimates) == arrivals.origin_airport_code.nunique()
    for origin, flight_count, *quantiles in estimates:
        delays = arrivals.arr_delay[arrivals.origin_airport_code == origin].to_numpy()
        assert flight_count == len(delays)
        for estimate, probability in zip(quantiles, [0.5, 0.9, 0.99], strict=True):
            assert brute_force.is_near_quantile(
                estimate, delays, probability, slack=0.005
            )


def test_flight_profile_estimates(spark, data_dir):
    flight_records = pd.read_parquet(table_path(data_dir, "flight_records"))
    profile = approx_flight_profile(spark, data_dir).collect()
    assert len(profile) == 14
    for column, count, distinct_count, min_value, *quartiles, max_value in profile:
        values = flight_records[column].dropna().to_numpy()
        assert (count, distinct_count) == (len(values), approx_count(len(set(values))))
        if not count:
            assert (distinct_count, min_value, *quartiles, max_value) == (
                0,
                *[None] * 5,
            )
            continue
        assert (min_value, max_value) == (values.min(), values.max())
        for estimate, probability in zip(quartiles, [0.25, 0.5, 0.75], strict=True):
            assert brute_force.is_near_quantile(
                estimate, values, probability, slack=0.01
            )


def test_weather_regression(spark, data_dir, facts):
    weather_columns = ["precipitation_mm", "windspeed_kmh", "temperature_c"]
    facts_by_airline = facts.dropna(subset=["dep_delay", *weather_columns]).groupby(
        "airline_code"
    )
    assert {
        code: metrics
        for code, *metrics in queries.weather_delay_regression(
            spark, data_dir
        ).collect()
    } == {
        code: pytest.approx(
            [
                len(group),
                *brute_force.fit_ridge_regression(
                    group[weather_columns].to_numpy(float), group.dep_delay
                ),
            ],
            abs=1e-7,
        )
        for code, group in facts_by_airline
    }


def test_assigns_each_airport_to_nearest_centroid(spark, data_dir, facts):
    clusters = (
        queries.airport_delay_clusters(spark, data_dir)
        .toPandas()
        .sort_values("origin_airport_code")
    )
    flags = [
        facts.is_delayed == 1,
        facts.cancelled == 1,
        facts.weather_category_id.between(3, 12),
    ]
    points = clusters.filter(like="_share")
    np.testing.assert_allclose(
        points, pd.concat(flags, axis=1).groupby(facts.origin_airport_code).mean()
    )
    assert set(clusters.cluster) == set(range(min(4, len(points.drop_duplicates()))))
    centroids = points.groupby(clusters.cluster).mean().to_numpy()
    for point, cluster in zip(points.to_numpy(), clusters.cluster, strict=True):
        distances = np.linalg.norm(centroids - point, axis=1)
        assert distances[cluster] <= distances.min() + 0.001


def test_classifier_auc_and_calibration_on_held_out_year(spark, larger_data):
    predictions = queries.delay_classifier(spark, larger_data).toPandas()
    is_delayed = predictions.is_delayed == 1
    positive_ranks = predictions.delay_probability.rank()[is_delayed]
    roc_auc = (positive_ranks.mean() - (is_delayed.sum() + 1) / 2) / (~is_delayed).sum()
    assert roc_auc >= 0.63
    assert predictions.delay_probability.mean() == pytest.approx(
        is_delayed.mean(), abs=0.06
    )


def test_classifier_scores_edge_case_rows_without_label_leakage(
    spark, odd_data, tmp_path
):
    facts_df = read_table(spark, odd_data, "stored_flights")
    is_held_out = F.year("flight_date") >= 2023
    perturbed_df = facts_df.withColumns(
        {
            name: F.when(is_held_out, 1 - F.col(name)).otherwise(F.col(name))
            for name in ("is_delayed", "dep_delay")
        }
    )
    baseline_scores, perturbed_scores = (
        dict(
            collect_sorted_rows(
                score_delay_risk(df, str(tmp_path / name)),
                "flight_id",
                "delay_probability",
            )
        )
        for name, df in [("honest", facts_df), ("tampered", perturbed_df)]
    )
    assert (
        len(baseline_scores)
        == facts_df.where(is_held_out & F.isnotnull("is_delayed")).count()
    )
    assert all(0 < probability < 1 for probability in baseline_scores.values())
    assert perturbed_scores == pytest.approx(baseline_scores, abs=1e-9)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([None], 0.5), ([0, 0], 0.0), ([1], 1.0)]
)
def test_classifier_predicts_constant_with_fewer_than_two_classes(
    spark, tmp_path, labels, expected
):
    rows = [
        *(fact(n, is_delayed=label) for n, label in enumerate(labels)),
        fact(9, flight_date=date(2023, 1, 1)),
    ]
    scored_df = score_delay_risk(
        make_df(spark, FACT_FLIGHTS.columns, rows), str(tmp_path / "model")
    )
    assert collect_sorted_rows(scored_df) == [(9, 0, expected)]
