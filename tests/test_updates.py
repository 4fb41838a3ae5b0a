"""Keeping history and the store up to date from events."""

import datetime as dt

import pytest

from tests.reference import spark_rows
from tremorcast.operators import cells as C
from tremorcast.plans import updates
from tremorcast.sources.storage import list_versions
from tremorcast.sources.tables import SCHEMAS, read_table

PANEL = "state string, year int, month int, quake_count bigint, max_mag double, label_quake_ge_4 int"


def _event(i, state, month, mag, status="reviewed"):
    when = dt.datetime(2020, month, 3)
    return (i, "s", state, 1, when, when, when, mag, "ml", 1.0, 1.0, 1.0, "p", status)


def test_new_months_are_added_and_revised_ones_replaced(spark, scratch_dir):
    history = spark.createDataFrame(
        [("CA", 2020, 1, 9, 5.0, 1), ("CA", 2020, 2, 1, 2.0, 0), ("CA", 2020, 2, 3, 1.0, 0), ("CA", 2020, 2, 3, 1.5, 0),
         ("CA", 2020, 3, 4, 2.5, 0), ("ca", 2020, 1, 1, 1.0, 0)], PANEL,
    )
    events = spark.createDataFrame(
        [_event(1, " ca", 1, 3.0), _event(2, "CA", 1, None), _event(3, "CA", 3, float("nan")), _event(4, "NV", 4, 4.0),
         _event(5, "NV", 5, 4.0, "deleted"), _event(6, "CA", 2, float("inf"))], SCHEMAS["quake_events"],
    )
    table = f"{scratch_dir}/history"
    assert updates.current_history(spark, table) is None
    first = updates.update_history(history, events, table)
    want = [
        ("CA", 2020, 1, 2, 3.0, 0, True), ("CA", 2020, 2, 3, 1.5, 0, False), ("CA", 2020, 3, 4, 2.5, 0, False),
        ("NV", 2020, 4, 1, 4.0, 1, True), ("ca", 2020, 1, 1, 1.0, 0, False),
    ]
    assert sorted(map(tuple, first.collect())) == want
    # The table is input and output of the next run, which changes nothing.
    second = updates.update_history(updates.current_history(spark, table), events, table)
    assert sorted(map(tuple, second.collect())) == want
    assert list_versions(spark, table) == [1, 2]


def test_a_stopped_write_leaves_the_last_version_in_place(spark, scratch_dir):
    table = f"{scratch_dir}/history"
    history = spark.createDataFrame([("CA", 2020, 1, 9, 5.0, 1)], PANEL)
    events = spark.createDataFrame([_event(4, "NV", 4, 4.0)], SCHEMAS["quake_events"])
    updates.update_history(history, events, table)
    # What a write that stopped before it was complete leaves behind.
    spark.createDataFrame([("XX", 1, 1, 1, 1.0, 1, True)], updates._UPDATED_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/v=2")
    assert updates.current_history(spark, table).count() == 2
    again = updates.update_history(updates.current_history(spark, table), events, table)
    assert sorted(r["state"] for r in again.collect()) == ["CA", "NV"]


def test_the_regular_run_publishes_the_updated_history(spark, data_root):
    folder = f"{data_root}/sf0.001"
    published = updates.refresh_store_from_events(spark, folder).collect()
    rows = {r["rowkey"]: r for r in published}
    assert len(rows) == len(published)
    _, history = spark_rows(updates.merge_events_into_history(spark, folder))
    for state, year, month, count, mag, label, _ in history:
        row = rows.get(f"{state}-{year}-{month:02d}".replace("-", "#"))
        # Only states without training rows may be missing.
        if row is not None:
            assert (row["quake_count"], row["max_mag"], row["label_quake_ge_4"]) == (count, pytest.approx(mag), label)
    assert sum(r[0] in {key[:2] for key in rows} for r in history) > 0.99 * len(history)
    assert max(key[3:7] for key in rows) == "2040"
    assert all(0 <= r["pred_prob_ge_4"] <= 1 for r in published)
    earlier = {r["rowkey"]: r["pred_prob_ge_4"] for r in C.decode_fixed(C.pivot_cells(read_table(spark, folder, "serving_cells"))).collect()}
    assert all(r["previous_prob"] == earlier.get(r["rowkey"]) for r in published)
    assert any(r["previous_prob"] is not None for r in published)
