"""Test operators that handle key skew and dense regions against brute-force Python results."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby
from unittest.mock import patch

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from hazeline.analytics.background import spike_free_baseline
from hazeline.operators import enrich, medians
from hazeline.operators.asof import asof_join
from hazeline.operators.cleaning import dedupe_keep_last
from hazeline.operators.components import connected_components
from hazeline.operators.linkage import with_single_linkage_cluster
from hazeline.operators.neighbours import NearestNeighbourSearch
from hazeline.operators.numbering import with_row_number
from hazeline.operators.runs import find_constant_runs
from tests.support import (
    assert_same_rows,
    noon_plus,
    create_df,
    settings,
    table,
    values,
)

POINTS_SCHEMA = "id bigint, latitude double, longitude double"


@pytest.fixture
def draw():
    return random.Random(11)


def distance(a, b):
    return round(math.dist(a[1:], b[1:]), 9)


def compute_expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_dedupe_keep_last_handles_null_keys_and_duplicate_or_null_ids(spark):
    latest = [
        ("a", 1, 2, 2.0),
        ("a", 2, 2, 3.0),
        ("a", None, 4, None),
        (None, None, 6, 6.0),
    ]
    earlier = [
        ("a", 1, 1, 9.0),
        ("a", 1, None, 9.0),
        ("a", None, 3, 9.0),
        (None, None, 5, 9.0),
    ]
    rows = [*latest, *latest, *earlier, ("b", 1, None, 9.0)]
    deduped_df = dedupe_keep_last(
        create_df(spark, "k string, t int, n int, x double", rows), ["k", "t"], "n"
    )
    assert_same_rows(deduped_df.collect(), [*latest, ("b", 1, None, None)])


@pytest.mark.parametrize("max_sorted", [medians.MAX_SORTED_VALUES, 2])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.floats(-1e300, 1e300)
            | st.floats(50, 50.001)
            | st.sampled_from([0.0, 1.0, math.inf]),
            st.integers(1, 4),
        )
    )
)
@example(rows=[("a", 50 + step * 1e-13, 1 + step % 3) for step in range(200)])
def test_weighted_median(spark, max_sorted, rows):
    series = defaultdict(list)
    for key, value, weight in rows:
        series[key] += [value] * weight
    missing_value_rows = [("a", None, 1), ("c", math.nan, 1)]
    weighted_df = create_df(
        spark, "k string, x double, n bigint", rows + missing_value_rows
    )
    with patch.object(medians, "MAX_SORTED_VALUES", max_sorted):
        result_df = medians.exact_median(weighted_df, ["k"], "x", "n")
    expected = {(key, len(xs), statistics.median(xs)) for key, xs in series.items()}
    assert set(values(result_df)) == expected


@pytest.mark.parametrize("max_sorted", [medians.MAX_SORTED_VALUES, 2])
def test_trailing_median_uses_only_preceding_days(spark, draw, monkeypatch, max_sorted):
    monkeypatch.setattr(medians, "MAX_SORTED_VALUES", max_sorted)
    days = [date(2025, 3, 1) + timedelta(offset) for offset in range(20)]
    active_days = days[:4] + days[9:14]
    rows = [
        ("a", draw.choice(active_days), draw.lognormvariate(3, 1)) for _ in range(500)
    ]
    expected = set()
    for day in days:
        if window_values := [
            x for _, row_date, x in rows if 1 <= (day - row_date).days <= 3
        ]:
            expected.add(
                ("a", day, len(window_values), statistics.median(window_values))
            )
    readings_df = create_df(spark, "k string, report_date date, x double", rows)
    assert set(values(medians.trailing_median(readings_df, ["k"], "x", 3))) == expected


def test_spike_free_baseline_matches_iterative_spike_removal(spark, draw):
    series = {
        "skewed": [min(500.0, draw.lognormvariate(3, 1)) for _ in range(400)],
        "coarse": [float(draw.choice([5, 6, 7, 11, 12, 40])) for _ in range(99)],
        "halving": [500 / 2**step for step in range(30)],
        "zeros": [0.0, 0.0, 50.0],
        "single": [7.0],
    }
    expected = []
    for sensor, readings in series.items():
        inliers, iterations = readings, 0
        while 0 < 2 * (median := statistics.median(inliers)) <= max(inliers):
            inliers, iterations = [x for x in inliers if x < 2 * median], iterations + 1
        spike_count = len(readings) - len(inliers)
        expected.append(
            (
                sensor,
                median,
                statistics.fmean(inliers),
                len(inliers),
                spike_count,
                iterations,
            )
        )
    rows = [
        {"sensor_id": sensor, "pm25": pm25}
        for sensor in series
        for pm25 in series[sensor]
    ]
    baselines_df = spike_free_baseline(table(spark, "silver_history", rows))
    assert_same_rows(baselines_df.collect(), expected)


def test_finds_constant_runs_within_and_across_time_buckets(spark, draw):
    rows, seconds, value = [], 0, 0
    for _ in range(3000):
        seconds += draw.choice([1] * 20 + [60, 600, 90_000])
        value = value if draw.random() < 0.7 else draw.randrange(3)
        rows.append(("a", noon_plus(seconds=seconds), value))
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
    expected = [
        ("a", run[0][1], run[-1][1], run[0][2], len(run))
        for run in runs
        if len(run) >= 4
    ]
    readings_df = create_df(
        spark, "k string, recorded_at timestamp_ntz, x bigint", rows
    ).repartition(5)
    assert values(find_constant_runs(readings_df, "k", "x", 4)) == expected


def test_asof_join_matches_latest_point_within_tolerance(spark, draw):
    def random_key_and_time():
        return draw.choice(["a", "b", None]), noon_plus(minutes=draw.randrange(1500))

    tolerance = timedelta(minutes=25)
    points = {random_key_and_time(): draw.random() for _ in range(200)}
    rows = [random_key_and_time() for _ in range(1000)] + [("a", None)]
    expected = []
    for key, time in rows:
        matches = [
            t
            for k, t in points
            if k == key and key and time and t <= time <= t + tolerance
        ]
        latest = max(matches, default=None)
        expected.append((key, time, latest, points.get((key, latest))))
    schema = "k string, recorded_at timestamp_ntz"
    right_df = create_df(
        spark, f"{schema}, x double", [(*point, x) for point, x in points.items()]
    )
    joined_df = asof_join(
        create_df(spark, schema, rows), right_df, ["k"], "x", tolerance
    )
    assert_same_rows(joined_df.collect(), expected)


def test_nearest_neighbour_search_handles_skewed_density(spark, draw):
    positions = [
        (draw.gauss(30, stddev), draw.gauss(70, stddev))
        for stddev in (1e-6, 1e-3, 0.05, 2)
        for _ in range(150)
    ]
    grid = [
        (10 + lat_idx / 4, lon_idx / 4) for lat_idx in range(4) for lon_idx in range(4)
    ]
    points = [
        (n, *position)
        for n, position in enumerate(positions + grid + [(0.0, 0.0)] * 80)
    ]
    expected = []
    for point in points:
        neighbours = sorted((distance(point, site), site[0]) for site in points)
        expected.append(
            (point[0], [site_id for dist, site_id in neighbours[:3] if dist <= 0.25])
        )
    stations_df = create_df(spark, POINTS_SCHEMA, points)
    result_df = NearestNeighbourSearch(k=3, tie_break=["id"], radius=0.25).run(
        stations_df, stations_df
    )
    assert values(result_df, "id", "nearest.id") == expected


def test_nearest_city_with_large_city_list(spark, draw):
    cities = [
        {
            "city": f"c{n}",
            "list_order": n % 7,
            "latitude": n // 20 / 2,
            "longitude": n % 20 / 2,
        }
        for n in range(256)
    ]
    nearby = [
        (draw.randrange(-8, 40) / 4, draw.randrange(-8, 48) / 4) for _ in range(200)
    ]
    points = [
        (n, *position)
        for n, position in enumerate([*nearby, (-80.0, 170.0), (1e6, 0.0)])
    ]

    def find_nearest_city(lat, lon):
        def sort_key(city):
            squared_distance = (city["latitude"] - lat) ** 2 + (
                city["longitude"] - lon
            ) ** 2
            return squared_distance, city["list_order"], city["city"]

        return min(cities, key=sort_key)["city"]

    stations_df = create_df(spark, POINTS_SCHEMA, [(-1, None, 3.0), *points])
    matched_df = enrich.with_nearest_city(
        stations_df, table(spark, "city_centroids", cities)
    )
    expected = [
        (-1, None),
        *((n, find_nearest_city(*position)) for n, *position in points),
    ]
    assert values(matched_df, "id", "nearest_city") == expected


def test_connected_components_on_chain_star_and_random_graphs(spark, draw):
    chain = draw.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(400, 600)),
        *((draw.randrange(700, 900), draw.randrange(700, 900)) for _ in range(120)),
    ]
    roots = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert dict(result_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_single_linkage_with_dense_clusters_near_distance_threshold(spark, draw):
    def make_cluster(lat, lon):
        angles = (draw.uniform(0, math.tau) for _ in range(60))
        return [(lat + 4e-4 * math.sin(a), lon + 4e-4 * math.cos(a)) for a in angles]

    positions = [
        *make_cluster(30, 70),
        *make_cluster(30.00197, 70.00197),
        *make_cluster(30.00396, 70.00396),
        *((draw.uniform(-0.02, 0.02), draw.uniform(-0.02, 0.02)) for _ in range(350)),
        *((10 + step * 0.002, 10.0) for step in range(20)),
        *[(0.0, 0.0)] * 30,
    ]
    points = [
        (n, *position)
        for n, position in enumerate(draw.sample(positions, len(positions)))
    ]
    edges = [
        (a[0], b[0]) for a, b in combinations(points, 2) if distance(a, b) <= 0.002
    ]
    roots = compute_expected_components(range(len(points)), edges)
    get_cluster_size = list(roots.values()).count
    clusters_df = with_single_linkage_cluster(
        create_df(spark, POINTS_SCHEMA, points), "id", 0.002
    )
    expected = [(node, root, get_cluster_size(root)) for node, root in roots.items()]
    assert values(clusters_df, "id", "cluster_id", "cluster_size") == expected


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, adaptive_coalescePartitions_enabled="false"):
        numbered_df = with_row_number(spark.range(1000), "number", [desc("id")])
    assert values(numbered_df) == [(n, 1000 - n) for n in range(1000)]
