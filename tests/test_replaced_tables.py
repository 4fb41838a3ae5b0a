"""Jobs that resume: new files are added to their state, replaced ones start it anew."""

import datetime as dt

from tremorcast.plans import events
from tremorcast.sources.storage import resumable_dir
from tremorcast.sources.tables import SCHEMAS
from tremorcast.streaming import panel_stream


def _event(i, ingested=dt.datetime(2020, 1, 6), when=dt.datetime(2020, 1, 5)):
    return (i, "s", "CA", 1, when, when or dt.datetime(2020, 1, 5), ingested, 1.0, "ml", 1.0, 1.0, 1.0, "p", "reviewed")


def _write(spark, folder, ids, mode="overwrite"):
    rows = spark.createDataFrame([i if isinstance(i, tuple) else _event(i) for i in ids], SCHEMAS["quake_events"])
    rows.coalesce(1).write.mode(mode).parquet(f"{folder}/quake_events.parquet")


def test_a_replaced_event_table_leaves_nothing_behind(spark, scratch_dir):
    merged = lambda: sorted(r["event_id"] for r in events.merge_event_batches(spark, scratch_dir).collect())
    counted = lambda: [r["quake_count"] for r in panel_stream.stream_monthly_panel(spark, scratch_dir).collect()]
    _write(spark, scratch_dir, [1, 2])
    assert (merged(), counted()) == ([1, 2], [2])
    _write(spark, scratch_dir, [4], "append")
    assert (merged(), counted()) == ([1, 2, 4], [3])
    _write(spark, scratch_dir, [3])
    assert (merged(), counted()) == ([3], [1])
    assert (merged(), counted()) == ([3], [1])


def test_events_without_times_do_not_stop_the_merge(spark, scratch_dir):
    _write(spark, scratch_dir, [_event(1), _event(2, None), _event(3, when=None)])
    for _ in range(2):
        assert sorted(r["event_id"] for r in events.merge_event_batches(spark, scratch_dir).collect()) == [1, 2, 3]


def test_state_folders(spark, scratch_dir):
    base, data = f"{scratch_dir}/base", f"{scratch_dir}/quake_events.parquet"
    _write(spark, scratch_dir, [1])
    first = resumable_dir(spark, base, data, f"{scratch_dir}/absent")
    _write(spark, scratch_dir, [2], "append")
    assert resumable_dir(spark, base, data) == first
    _write(spark, scratch_dir, [2])
    second = resumable_dir(spark, base, data)
    assert second != first
    assert resumable_dir(spark, base, data) == second
