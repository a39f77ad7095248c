"""Tests for graph and spatial operators, and for jobs using them that SQL cannot express."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.operators import polygons
from blotter.operators.components import connected_components
from blotter.operators.proximity import find_neighbours
from blotter.plans.spatial.areas import area_from_coordinates
from blotter.plans.spatial.centres import patrol_centres, fit_centroids
from blotter.plans.spatial.emerging import (
    emerging_cluster_scan,
    detect_emerging_clusters,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_incidents_df,
    records,
    make_df_from_tuples,
    fetch_sql_records,
    read_table_records,
)


def _reference_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {component for component in component_by_node.values() if len(component) > 1}


@pytest.mark.parametrize("edges_per_task", [10_000, 60])
def test_connected_components_handles_long_chains_and_hubs(spark, edges_per_task):
    rng = random.Random(0)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1001 + leaf) for leaf in range(300)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges_df = make_df_from_tuples(
        spark, "x long, y long", *edges, *edges[:50], (None, 1)
    )

    components = defaultdict(list)
    for node, component in connected_components(edges_df, edges_per_task).collect():
        components[component].append(node)
    assert {frozenset(nodes) for nodes in components.values()} == _reference_components(
        edges
    )
    assert all(nodes.count(component) == 1 for component, nodes in components.items())


def _haversine_metres(point_a: tuple, point_b: tuple) -> float:
    (y1, x1), (y2, x2) = (map(math.radians, point) for point in (point_a, point_b))
    hav_lat = math.sin((y2 - y1) / 2) ** 2
    hav_lon = math.sin((x2 - x1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(hav_lat + math.cos(y1) * math.cos(y2) * hav_lon))
    )


def test_neighbour_search_is_exact_in_dense_areas_at_pole_and_across_antimeridian(
    spark, stored
):
    rng = random.Random(0)
    points = [
        (38.7 + rng.gauss(0, 0.001), -101.3 + rng.gauss(0, 0.001)) for _ in range(300)
    ]
    points += [(90 - rng.uniform(0, 0.002), rng.uniform(-180, 180)) for _ in range(40)]
    points += [(10.0, sign * (180 - rng.uniform(0, 0.002))) for sign in (1, -1) * 20]
    sites = [
        (
            *point,
            rng.choice([-1, 0, 6, 7]),
            rng.choice("aaab"),
            rng.randint(1, 3),
            label,
        )
        for label, point in enumerate(points)
    ]
    schema = "latitude double, longitude double, day int, kind string, weight long, label int"
    result = find_neighbours(
        stored(make_df_from_tuples(spark, schema, *sites)),
        200,
        range(1, 8),
        max_uncrowded=4,
    )

    expected, n_pairs = defaultdict(int), 0
    for *point, day, kind, _, label in sites:
        for *other_point, other_day, other_kind, weight, _ in sites:
            is_candidate = kind == other_kind and 1 <= day - other_day <= 7
            if is_candidate and _haversine_metres(point, other_point) <= 200:
                expected[label, other_day] += weight
                n_pairs += 1
    groups = (
        result.groupBy("label", "near_day")
        .agg(F.sum("near_weight"), count("*"))
        .collect()
    )
    assert {(label, day): weight for label, day, weight, _ in groups} == expected
    assert sum(n_groups for *_, n_groups in groups) < n_pairs


def test_area_lookup_matches_sql_when_boundaries_exceed_broadcast_limit(
    spark, awkward_data, as_if_large, monkeypatch
):
    monkeypatch.setattr(polygons, "_MAX_BROADCAST_EDGES", 0)
    located = area_from_coordinates(spark, awkward_data)
    assert_matches_sql(located, awkward_data, "area_from_coordinates")


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_patrol_centres_match_reference_k_means(spark, request, data):
    data_dir = request.getfixturevalue(data)
    located = fetch_sql_records(data_dir, "located_incidents")
    points = np.array([(row["latitude"], row["longitude"]) for row in located])
    known_districts = {
        beat["district"] for beat in read_table_records(data_dir, "police_beats")
    }
    districts = sorted(known_districts.intersection(row["district"] for row in located))
    centroids = [
        points[[row["district"] == d for row in located]].mean(axis=0)
        for d in districts
    ]

    clusters = []
    for _ in range(10 if centroids else 0):
        nearest = np.argmin(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
        )
        clusters = [points[nearest == index] for index in range(len(centroids))]
        centroids = [
            cluster.mean(axis=0) if len(cluster) else prev
            for cluster, prev in zip(clusters, centroids)
        ]
    expected = [
        (d, *mean.tolist(), len(cluster))
        for d, mean, cluster in zip(districts, centroids, clusters)
    ]
    assert_same_rows(patrol_centres(spark, data_dir), expected)


@pytest.mark.parametrize("block_size", [1, 10])
def test_ties_resolve_to_first_district_and_empty_cluster_keeps_centroid(
    spark, block_size
):
    points = [
        ("10", 1.0),
        ("10", 3.0),
        ("9", 2.0),
        ("x", 8.0),
        ("unlisted", 9.0),
        (None, 10.0),
    ]
    rows = [
        {"id": "1", "district": name, "latitude": 1.0, "longitude": x}
        for name, x in points
    ]
    beats = make_df_from_tuples(
        spark, "district string", *zip(["9", "9", "10", "x", "idle", None])
    )
    centroids = fit_centroids(make_incidents_df(spark, rows), beats, 2, block_size)
    assert_same_rows(
        centroids, [("10", 1.0, 2.0, 3), ("9", 1.0, 2.0, 0), ("x", 1.0, 9.0, 3)]
    )


def test_fits_all_centroids_when_district_count_exceeds_block_size(spark):
    points = [(str(n), 1.0 + n // 128, 1.0 + n % 128) for n in range(10_001)]
    rows = [
        {"id": name, "district": name, "latitude": y, "longitude": x}
        for name, y, x in points
    ]
    beats = make_df_from_tuples(
        spark, "district string", *(point[:1] for point in points)
    )
    centroids = fit_centroids(make_incidents_df(spark, rows), beats, iterations=1)
    assert_same_rows(centroids, [(*point, 1) for point in points])


LAST_DAY = at("2025-06-30")


def _generate_hotspot_incidents(rng: random.Random) -> list[dict]:
    """Generate five years of incidents with a persistent hotspot and a global last-month spike."""

    def make_incident(i: int) -> dict:
        lat_offset, lon_offset = (
            (0.011, 0.011) if i % 3 == 0 else (rng.random() / 20 for _ in "yx")
        )
        days_ago = rng.randrange(rng.choice([28, 1820, 1820]))
        coords = {"latitude": 38 + lat_offset, "longitude": -101 + lon_offset}
        return {"id": str(i), "date": LAST_DAY - timedelta(days_ago), **coords}

    return [make_incident(i) for i in range(6000)]


def test_persistent_hotspots_global_spikes_and_duplicates_are_not_significant(spark):
    duplicates = [
        {"id": "copy", "date": LAST_DAY, "latitude": 38.041, "longitude": -100.959}
    ] * 50
    clusters = detect_emerging_clusters(
        make_incidents_df(
            spark, _generate_hotspot_incidents(random.Random(0)) + duplicates
        )
    )
    assert clusters.filter("is_significant").isEmpty()


def test_injected_outbreak_is_detected_once_with_correct_location_and_period(spark):
    coords = {"latitude": 38.041, "longitude": -100.959}
    outbreak = [
        {"id": f"x{n}", "date": LAST_DAY - timedelta(n % 14), **coords}
        for n in range(42)
    ]
    rows = _generate_hotspot_incidents(random.Random(0)) + outbreak
    misdated = {"id": "stray", "date": at("2052-06-30"), **coords}
    clusters = detect_emerging_clusters(make_incidents_df(spark, [*rows, misdated]))
    (cluster,) = records(clusters.filter("is_significant"))
    assert {axis: cluster[axis] for axis in coords} == pytest.approx(coords)
    assert (cluster["period_start"], cluster["cells_across"]) == (date(2025, 6, 17), 1)

    is_recent = np.array(
        [row["date"].date() >= cluster["period_start"] for row in rows]
    )
    is_in_cell = np.array(
        [all(abs(row[a] - coords[a]) < 0.001 for a in coords) for row in rows]
    )
    assert cluster["observed_crimes"] == (is_recent & is_in_cell).sum()
    assert cluster["expected_crimes"] == pytest.approx(
        is_in_cell.sum() * is_recent.mean()
    )


def test_outbreak_on_first_of_month_uses_full_history_as_baseline(spark):
    coords = {"latitude": 38.041, "longitude": -100.959}
    day = at("2025-07-01")
    rows = _generate_hotspot_incidents(random.Random(0)) + [
        {"id": f"x{n}", "date": day, **coords} for n in range(40)
    ]
    history = [
        {"id": "y", "date": at("2005-01-01") + timedelta(n), **coords}
        for n in range(99)
    ]

    def get_significant_clusters(
        incidents: list[dict], as_of: date | None = None
    ) -> list[dict]:
        clusters = detect_emerging_clusters(make_incidents_df(spark, incidents), as_of)
        return records(clusters.filter("is_significant"))

    (cluster,), (with_history,) = get_significant_clusters(
        rows
    ), get_significant_clusters(rows + history)
    assert cluster["period_end"] == day.date() and cluster["observed_crimes"] >= 40
    assert with_history["expected_crimes"] > cluster["expected_crimes"]
    assert get_significant_clusters(rows, as_of=date(2025, 6, 30)) == []


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_scan_finds_no_significant_clusters_in_noise(spark, request, data):
    clusters = records(emerging_cluster_scan(spark, request.getfixturevalue(data)))
    assert not any(cluster["is_significant"] for cluster in clusters)
