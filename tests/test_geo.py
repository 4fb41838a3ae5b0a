"""Zones of events against a comparison of every event with every zone."""

import datetime as dt
import math
import random

import pytest

from tremorcast.operators import geo
from tremorcast.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 1, 1)


def _event(i, lat, lon, zone=None, status="reviewed", day=0):
    when = T0 + dt.timedelta(days=day)
    return (i, "s", "CA", zone, T0, when, when, 1.0, "ml", 1.0, lat, lon, "p", status)


def _km(lat_a, lon_a, lat_b, lon_b):
    """The angle between two unit vectors, times the radius."""
    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    a, b = vector(lat_a, lon_a), vector(lat_b, lon_b)
    cross = math.hypot(a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])
    return 6371 * math.atan2(cross, sum(x * y for x, y in zip(a, b, strict=True)))


@pytest.mark.parametrize("degrees", [0.7, 5.0])
def test_zones_equal_brute_force_all_over_the_globe(spark, degrees):
    rng = random.Random(4)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(250)]
    places += [(rng.choice([-1, 1]) * rng.uniform(85, 90), rng.uniform(-180, 180)) for _ in range(80)]
    places += [(rng.uniform(-60, 60), rng.choice([-180.0, 180.0, 179.9, -179.9])) for _ in range(80)]
    zones = [(i, "CA", "z", *rng.choice(places), rng.choice([0.0, 30.0, 400.0, 1500.0])) for i in range(60)]
    zones += [(90, "CA", "z", 89.0, 10.0, 300.0), (91, "CA", "z", 0.0, 0.0, 10_500.0), (92, "CA", "z", 10.0, 179.99, 200.0)]
    events = [_event(i, *place) for i, place in enumerate(places)]
    found = geo.assign_zones(
        spark.createDataFrame(events, SCHEMAS["quake_events"]), spark.createDataFrame(zones, SCHEMAS["seismic_zones"]), degrees
    )
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "Join Inner\n" not in plan
    got = {r["event_id"]: r for r in found.collect()}
    assert len(got) == len(places)
    for i, place in enumerate(places):
        near = [(km, z[0]) for z in zones if (km := _km(*place, z[3], z[4])) <= z[5] + 1e-6]
        if not near:
            assert tuple(got[i])[1:] == (None, "none", None)
            continue
        km, _ = min(near)
        assert got[i]["method"] == "located"
        assert got[i]["distance_km"] == pytest.approx(km, abs=1e-4)
        assert got[i]["zone_id"] in {z for other, z in near if other <= km + 1e-4}


def test_reported_zones_ties_and_unusable_positions(spark):
    events = [
        _event(1, 10.0, 10.0, zone=777), _event(2, 10.0, 10.0), _event(3, None, None), _event(4, float("nan"), 10.0),
        _event(5, 91.0, 10.0), _event(6, 10.0, 181.0), _event(7, 10.0, 10.0, status="deleted"),
        _event(8, 50.0, 50.0), _event(8, 10.0, 10.0, day=1), _event(9, 10.0, float("inf")),
    ]
    zones = [(5, "CA", "a", 10.0, 10.5, 100.0), (3, "CA", "b", 10.0, 9.5, 100.0), (1, "CA", "c", 10.0, 10.1, 1.0)]
    found = geo.assign_zones(spark.createDataFrame(events, SCHEMAS["quake_events"]), spark.createDataFrame(zones, SCHEMAS["seismic_zones"]))
    rows = {r["event_id"]: (r["zone_id"], r["method"]) for r in found.collect()}
    assert rows == {
        1: (777, "reported"), 2: (3, "located"), 3: (None, "none"), 4: (None, "none"),
        5: (None, "none"), 6: (None, "none"), 8: (3, "located"), 9: (None, "none"),
    }
