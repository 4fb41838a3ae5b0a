"""Aftershocks in catalogs with unusable rows. All events are made up for the tests."""

from datetime import datetime, timedelta

from tremorcast.operators.aftershocks import mark_aftershocks


def test_magnitudes_that_are_no_number_cost_no_search(spark):
    start = datetime(2020, 5, 1)
    # So weak that their aftershocks last microseconds: searching from 1970 on would take forever.
    rows = [(1, start, -14.0, 40.0), (2, start + timedelta(microseconds=20), -15.0, 40.0), (3, start + timedelta(days=1), -15.0, 40.0)]
    rows += [(10 + i, start, float("nan"), 40.0) for i in range(3)]
    events = spark.createDataFrame(
        [(i, time, mag, lat, -120.0, "reviewed", start) for i, time, mag, lat in rows],
        "event_id long, event_time timestamp_ntz, mag double, latitude double, longitude double, status string, updated_at timestamp_ntz",
    )
    found = {r["event_id"]: (r["is_aftershock"], r["mainshock_id"]) for r in mark_aftershocks(events).collect()}
    assert found == {1: (False, None), 2: (True, 1), 3: (False, None)} | {10 + i: (None, None) for i in range(3)}
