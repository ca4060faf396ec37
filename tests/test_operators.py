"""Tests for the generic operators against brute-force reference implementations."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.operators.geo import assign_timezone
from flightmart.operators.graph import page_rank, shortest_paths
from flightmart.operators.kmeans import k_means
from flightmart.operators.numbering import number_rows, summarize_runs
from flightmart.operators.quantiles import exact_quantiles
from flightmart.operators.ridge import fit_ridge
from flightmart.operators.rows import flag_unmatched, keep_first, upsert
from flightmart.schemas import ZONE_POLYGONS
from flightmart.sources.scratch import ScratchDir
from tests import brute_force
from tests.builders import (
    make_bbox_ring,
    make_df,
    make_ring,
    collect_sorted_rows,
    make_timezone,
)

EDGE_SCHEMA = {"src": "string", "dst": "string", "weight": "double"}
POINT_SCHEMA = {"longitude_deg": "double", "latitude_deg": "double"}


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


def test_keep_first_returns_entire_first_row_per_key(spark):
    schema = {"key": "string", "place": "int", "value": "double"}
    df = make_df(
        spark, schema, [("a", 2, 1.0), ("a", 1, None), (None, 4, 2.0), (None, 3, 3.0)]
    ).repartition(3)
    assert collect_sorted_rows(keep_first(df, ["key"], "place")) == [
        ("a", 1, None),
        (None, 3, 3.0),
    ]


def test_flag_unmatched_does_not_match_nulls_or_duplicate_rows(spark):
    lookup_df = make_df(spark, {"code": "string"}, [("a",), ("a",), (None,)])
    df = make_df(spark, {"code": "string"}, [("a",), ("b",), (None,)])
    assert collect_sorted_rows(
        flag_unmatched(df, "code", lookup_df, "code", "lost")
    ) == [("a", False), ("b", True), (None, True)]


def test_upsert_matches_null_keys(spark):
    schema = {"key": "string", "value": "int"}
    target_df = make_df(spark, schema, [("a", 1), (None, 1)])
    updates_df = make_df(spark, schema, [("b", 2), (None, 2)])
    assert collect_sorted_rows(upsert(target_df, updates_df, ["key"])) == [
        ("a", 1),
        ("b", 2),
        (None, 2),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_matches_global_sort(spark, partitions):
    rng = random.Random(1)
    keys = sorted(
        {(rng.choice("aaaaBé😀"), rng.randrange(-50, 900)) for _ in range(600)}
    )
    df = make_df(spark, {"file": "string", "line": "int"}, keys).repartition(partitions)
    numbered = number_rows(
        df.withColumn("block", F.floor(df.line / 16)),
        "n",
        ["file", "block"],
        "line",
        start=42,
    )
    assert collect_sorted_rows(numbered, "n", "file", "line") == [
        (n, *key) for n, key in enumerate(keys, start=42)
    ]


def test_summarize_runs_splits_on_gaps_and_key_changes(spark):
    df = make_df(
        spark,
        {"key": "string", "at": "int"},
        [("a", -1), ("a", 0), ("a", 1), ("a", 3), ("b", 2), ("b", 4)],
    )
    runs = summarize_runs(df, ["key"], F.col("at"), F.min("at"), F.max("at"))
    assert collect_sorted_rows(runs) == [
        ("a", -1, 1),
        ("a", 3, 3),
        ("b", 2, 2),
        ("b", 4, 4),
    ]


def test_exact_quantiles_match_numpy(spark, scratch):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(0, 50, 2001),
        "one bucket": 1000 + rng.random(500) * 1e-6,
        "ties": rng.integers(-2, 3, 400),
        "extremes": [-1e300, -1e-300, -0.0, 0.0, 1e-300, 1e300],
        None: [7.0],
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("no values", None)]
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "high": 1.0}
    result = exact_quantiles(
        make_df(spark, {"name": "string", "x": "double"}, rows),
        ["name"],
        "x",
        probabilities,
        scratch,
    )
    assert {name: quantiles for name, *quantiles in result.collect()} == {
        name: pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-14
        )
        for name, values in groups.items()
    }


def test_assign_timezone_matches_brute_force_for_irregular_polygons(spark):
    rng = random.Random(3)

    def make_star_ring(lon: float, lat: float, radius: float) -> list[dict]:
        polar_coords = [
            (step * math.tau / 40, radius * rng.uniform(0.4, 1)) for step in range(40)
        ]
        return make_ring(
            *(
                (lon + length * math.cos(angle), lat + length * math.sin(angle))
                for angle, length in polar_coords
            )
        )

    zones = [
        make_timezone("B", make_star_ring(0, 0, 20), make_star_ring(0, 0, 6)),
        make_timezone("A", make_star_ring(12, 5, 10)[::-1]),
        make_timezone("B", make_star_ring(-20, -15, 5)),
    ]
    points = [(rng.uniform(-25, 25), rng.uniform(-25, 25)) for _ in range(1500)]
    points += [
        (vertex["lon"] - 0.5, vertex["lat"]) for vertex in zones[0]["rings"][0][1:]
    ]
    result = assign_timezone(
        make_df(spark, POINT_SCHEMA, points), make_df(spark, ZONE_POLYGONS, zones * 2)
    )
    assert collect_sorted_rows(result) == sorted(
        (*point, brute_force.find_timezone(*point, zones)) for point in points
    )


def test_assign_timezone_includes_only_west_and_south_boundaries(spark):
    points = [(0, 5), (5, 0), (5, 10), (10, 5), (5, math.nan), (None, 5)]
    zones = make_df(
        spark,
        ZONE_POLYGONS,
        [
            make_timezone("Z", make_bbox_ring(0, 0, 10, 10)),
            {"timezone": "Empty", "rings": [[]]},
        ],
    )
    result = assign_timezone(make_df(spark, POINT_SCHEMA, points), zones)
    assert result.count() == len(points)
    assert collect_sorted_rows(result.where("timezone = 'Z'"), *POINT_SCHEMA) == [
        (0, 5),
        (5, 0),
    ]


def test_page_rank_handles_dangling_nodes_and_disconnected_cycles(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr("flightmart.operators.graph.LINKS_PER_TASK", 5)
    edges = [
        ("a", "b", 5),
        ("b", "a", 1),
        ("b", "end", 2),
        ("start", "a", 1),
        ("x", "y", 1),
        ("y", "x", 9),
    ]
    scores = page_rank(make_df(spark, EDGE_SCHEMA, edges), scratch, damping=0.6)
    assert dict(scores.collect()) == pytest.approx(
        brute_force.compute_page_rank(edges, damping=0.6), abs=1e-8
    )


def test_shortest_paths_minimizes_distance_and_hops_independently_on_long_chain(
    spark, scratch
):
    chain = [f"n{i:02d}" for i in range(15)]
    edges = [
        *((*pair, 1.0) for pair in pairwise(chain)),
        (chain[0], chain[-1], 100.0),
        ("island", chain[0], 1.0),
    ]
    paths = shortest_paths(
        make_df(spark, EDGE_SCHEMA, edges).withColumnRenamed("weight", "length"),
        chain[0],
        scratch,
    )
    expected_chain_paths = [
        (node, hops, float(hops)) for hops, node in enumerate(chain[:-1])
    ]
    assert collect_sorted_rows(paths) == [
        ("island", None, None),
        *expected_chain_paths,
        (chain[-1], 1, 14.0),
    ]


def test_k_means_finds_well_separated_clusters(spark):
    rng = random.Random(4)
    centers = [(0, 0), (0, 50), (50, 0)]
    rows = [
        (label, x + rng.random(), y + rng.random())
        for label, (x, y) in enumerate(centers)
        for _ in range(30)
    ]
    clustered = k_means(
        make_df(spark, {"blob": "int", "x": "double", "y": "double"}, rows),
        ["x", "y"],
        k=3,
    )
    assert sorted(
        cluster for _, cluster in set(collect_sorted_rows(clustered, "blob", "cluster"))
    ) == [0, 1, 2]


@pytest.mark.parametrize("values", [[], [0.1] * 3, [0.1, 0.1, 0.1, 0.7, 0.7]])
def test_k_means_caps_clusters_at_distinct_point_count(spark, values):
    clustered = k_means(
        make_df(spark, {"x": "double"}, [(value,) for value in values]), ["x"], k=4
    )
    assert sorted(
        cluster for _, cluster in set(collect_sorted_rows(clustered))
    ) == list(range(len(set(values))))


def test_ridge_has_unique_solution_for_single_rows_and_constant_or_collinear_features(
    spark,
):
    rng = np.random.default_rng(5)
    noise = rng.normal(size=(60, 3))
    groups = {
        "noisy": noise * [1, 10, 5] + [1e4, 0, 3],
        "single": np.array([[1.0, 2.0, 9.0]]),
        "constant": noise * [0, 0, 1] + 4,
        "collinear": noise[:, [0, 0, 1]],
    }
    rows = [
        (name, *row) for name, values in groups.items() for row in values.tolist()
    ] + [("noisy", None, 1, 1e9)]
    schema = {"name": "string", "a": "double", "b": "double", "y": "double"}
    fits = fit_ridge(make_df(spark, schema, rows), ["name"], "y", ["a", "b"]).collect()
    assert {fit.name: [fit.intercept, *fit.slopes, fit.rmse] for fit in fits} == {
        name: pytest.approx(
            brute_force.fit_ridge_regression(values[:, :2], values[:, 2]), abs=1e-6
        )
        for name, values in groups.items()
    }
