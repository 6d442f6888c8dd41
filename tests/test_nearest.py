"""The nearest other place, compared with all distances in plain Python."""

import math
import random

import pytest

from starfold.operators import nearest
from starfold.operators.nearest import nearest_other
from tests.frames import broadcast_keys


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def places():
    rng = random.Random(3)
    found = {
        "one spot": [(10.0, 20.0)] * 40,
        "dateline": [(rng.uniform(-17, -16), rng.choice([-1, 1]) * rng.uniform(179.9, 180)) for _ in range(60)] + [(-16.5, 180.0), (-16.5, -180.0)],
        "pole": [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(40)] + [(90.0, 0.0), (90.0, 77.0)],
        "far apart": [(0.0, 0.0), (0.0, 179.0), (-89.0, 5.0), (60.0, -120.0)],
        "town and farms": [(rng.gauss(40, 0.001), rng.gauss(5, 0.001)) for _ in range(80)] + [(rng.uniform(30, 50), rng.uniform(0, 10)) for _ in range(15)],
        "alone": [(1.0, 1.0)],
    }
    return [(group, f"{group}-{i:03d}", lat, lon) for group, spots in found.items() for i, (lat, lon) in enumerate(spots)]


def test_matches_all_distances(spark):
    rows = places()
    got = {(r.group, r.id): r for r in nearest_other(spark.createDataFrame(rows, "group string, id string, latitude double, longitude double")).collect()}
    assert len(got) == len(rows) - 1
    for group, name, *spot in rows:
        others = {n: km(spot, p) for g, n, *p in rows if g == group and n != name}
        if others:
            r, least = got[group, name], min(others.values())
            assert r.distance_km == pytest.approx(least, abs=1e-6)
            assert r.other == min(n for n, d in others.items() if d <= least + 1e-7), (name, r)


def test_no_places(spark):
    assert nearest_other(spark.createDataFrame([], "group string, id string, latitude double, longitude double")).collect() == []


def test_no_task_holds_all_places(spark, monkeypatch):
    joined, keep = [], nearest.kept
    monkeypatch.setattr(nearest, "kept", lambda rows, path: joined.extend(broadcast_keys(rows)) or keep(rows, path))
    rows = [("cafes", f"cafe-{i}", float(i), 0.0) for i in range(3)]
    assert nearest_other(spark.createDataFrame(rows, "group string, id string, latitude double, longitude double")).count() == 3
    assert not [keys for keys in joined if "cx" in keys]
