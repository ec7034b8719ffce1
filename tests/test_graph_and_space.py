import math
import random

import pytest
from pyspark.sql.functions import col

from tests.support import LARGE_SCALE_CONF, create_df, rows, settings
from tidystar.functions.geo import position
from tidystar.models.spec import Table
from tidystar.operators import components, nearest

EDGES = Table.of("edges", [("a", "bigint"), ("b", "bigint")])
PLACES = Table.of("places", [("id", "bigint"), ("lat", "double"), ("lon", "double")])


def reference_components(edges) -> set[frozenset]:
    groups: list[set] = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group.isdisjoint(edge)] + [
            set(edge).union(*overlapping)
        ]
    return set(map(frozenset, groups))


def compute_components(spark, edges) -> set[frozenset]:
    labels = rows(
        components.connected_components(
            create_df(spark, EDGES, *({"a": a, "b": b} for a, b in edges))
        )
    )
    assert len(labels) == len(dict(labels))
    return {
        frozenset(node for node, label in labels if label == component_id)
        for _, component_id in labels
    }


def test_components_match_reference_for_long_path_star_and_random_edges(
    spark, monkeypatch
):
    rng = random.Random(3)
    path_nodes = rng.sample(range(-(10**12), 10**12), 800)
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(0, leaf) for leaf in range(1, 400)]
    edges += [
        (rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(200)
    ] + [(999, 999)]
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert compute_components(spark, edges) == reference_components(edges)


def test_empty_graph_has_no_components(spark):
    assert compute_components(spark, []) == set()


def haversine(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def assert_nearest_sites(spark, points, sites):
    def to_df(coords, role):
        df = create_df(
            spark,
            PLACES,
            *({"id": n, "lat": lat, "lon": lon} for n, (lat, lon) in enumerate(coords)),
        )
        return df.select(
            col("id").alias(f"{role}_id"), position("lat", "lon").alias(role)
        )

    expected = []
    for point_id, point in enumerate(points):
        candidates = [
            (distance, n)
            for n, site in enumerate(sites)
            if (distance := haversine(point, site)) <= 100
        ]
        if candidates:
            min_dist = min(candidates)[0]
            expected.append(
                (
                    point_id,
                    min(n for d, n in candidates if d <= min_dist + 0.001),
                    pytest.approx(min_dist, abs=1e-6),
                )
            )
    assert (
        rows(
            nearest.find_nearest_sites(
                to_df(points, "point"), to_df(sites, "site"), 100.0, 0.001
            )
        )
        == expected
    )


def test_nearest_sites_handle_antimeridian_pole_and_ties(spark):
    points = [(10.0, 179.9999), (89.9999, 0.0), (45.0, 7.0), (-20.0, 3.0)]
    sites = [
        (10.0, -179.9999),
        (10.0, 179.999),
        (89.9999, 180.0),
        (45.000100005, 7.0),
        (44.9999, 7.0),
        (-20.001, 3.0),
    ]
    assert_nearest_sites(spark, points, sites)


def test_nearest_sites_are_exact_when_dense_cells_are_subdivided(spark, monkeypatch):
    rng = random.Random(5)

    def generate_points(count):
        stddevs = rng.choices([0, 1e-5, 1e-4, 3e-3], k=count)
        return [
            (30.1 + rng.gauss(0, stddev), -149.8 + rng.gauss(0, stddev))
            for stddev in stddevs
        ]

    monkeypatch.setattr(nearest, "MAX_SITES_PER_CELL", 20)
    with settings(spark, LARGE_SCALE_CONF):
        assert_nearest_sites(spark, generate_points(300), generate_points(600))
