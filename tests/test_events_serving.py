"""Event feed jobs and publishing to the serving table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tremorcast.operators import events as ev
from tremorcast.operators import serving as S
from tremorcast.plans.events import ingest_events, merge_daily_batches
from tremorcast.sources.tables import SCHEMAS


def t(day, hour=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day, hours=hour)


def event(eid, state, day, upd, ing, mag, status="reviewed", zone=1):
    return (eid, "xx1", state, zone, t(day), t(upd), t(ing), mag, " ML ", 5.0, 1.0, 2.0, "here", status)


def nan_safe(row):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in row)


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["quake_events"])


def sample_feed(spark):
    rows = [
        event(1, " ca ", 0, 0, 1, 4.2),
        event(1, "CA", 0, 5, 6, 3.1),            # later revision lowers the magnitude
        event(1, "CA", 0, 5, 6, 3.1),            # re-delivered copy
        event(2, "ca", 3, 3, 40, float("nan")),  # arrives after its month closed
        event(3, "Nv", 35, 35, 36, 4.0),
        event(4, "NV", 36, 36, 37, 5.0, status="deleted"),
        event(5, None, 2, 2, 3, 2.0),
        event(6, "XX", 2, 2, 3, 2.0, zone=2),
        event(7, "CA", 2, 2, 3, None),
    ]
    return feed(spark, rows)


def test_latest_revisions_and_panel(spark):
    events = sample_feed(spark)
    latest = {r.event_id: r for r in ev.latest_event_revisions(events).collect()}
    assert len(latest) == 7 and latest[1].mag == 3.1
    panel = {(r.state, r.year, r.month): r for r in ev.monthly_panel(events).collect()}
    assert set(panel) == {("CA", 2020, 1), ("NV", 2020, 2), ("XX", 2020, 1)}
    ca = panel[("CA", 2020, 1)]
    assert (ca.quake_count, ca.max_mag, ca.label_quake_ge_4) == (3, 3.1, 0)
    nv = panel[("NV", 2020, 2)]
    assert (nv.quake_count, nv.max_mag, nv.label_quake_ge_4) == (1, 4.0, 1)
    dense = ev.dense_monthly_panel(ev.monthly_panel(events)).collect()
    assert len(dense) == 3 * 2
    assert sum(r.quake_count for r in dense) == 5


def test_panel_ignores_case_and_padding(spark):
    a = feed(spark, [event(1, " ca", 0, 0, 1, 4.5), event(2, "Ca ", 1, 1, 2, 1.0)])
    b = feed(spark, [event(1, "CA", 0, 0, 1, 4.5), event(2, "CA", 1, 1, 2, 1.0)])
    assert sorted(ev.monthly_panel(a).collect()) == sorted(ev.monthly_panel(b).collect())


def test_late_arrivals(spark):
    got = {(r.year, r.month): r for r in ev.late_event_arrivals(sample_feed(spark)).collect()}
    jan = got[(2020, 1)]
    assert (jan.rows, jan.late_rows) == (7, 1)
    assert jan.max_delay_seconds == 37 * 86400


def test_ingest_partitions_and_quarantine(spark, scratch_dir):
    codes = spark.createDataFrame([("CA", "state", True), ("NV", "state", True)], "code string, kind string, lower48 boolean")
    events = sample_feed(spark)
    clean = ingest_events(events, codes, f"{scratch_dir}/clean", f"{scratch_dir}/q")
    rows = clean.collect()
    assert {r.state for r in rows} == {"CA", "NV"}
    assert all(r.mag_type == "ml" for r in rows)
    quarantine = spark.read.parquet(f"{scratch_dir}/q")
    reasons = {r.event_id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "bad_mag", 5: "bad_state", 6: "bad_state", 7: "bad_mag"}
    assert len(rows) + len(reasons) == events.distinct().count()
    again = ingest_events(events, codes, f"{scratch_dir}/clean", f"{scratch_dir}/q")
    assert again.count() == len(rows)


def test_merge_resumes_and_equals_latest(spark, scratch_dir):
    events = sample_feed(spark)
    table = f"{scratch_dir}/merged"
    first_days = events.where(F.col("ingested_at") < F.lit("2020-01-05").cast("timestamp_ntz"))
    merge_daily_batches(first_days, table, days_per_merge=1)
    resumed = merge_daily_batches(events, table, days_per_merge=2)
    expect = ev.latest_event_revisions(events)
    assert sorted(map(nan_safe, resumed.collect())) == sorted(map(nan_safe, expect.collect()))


def test_zone_mismatch(spark):
    zones = spark.createDataFrame([(1, "CA", "z", 0.0, 0.0, 1.0)], SCHEMAS["seismic_zones"])
    got = {r.event_id: (r.event_state, r.zone_state) for r in ev.event_zone_state_mismatch(sample_feed(spark), zones).collect()}
    assert got == {3: ("NV", "CA"), 5: (None, "CA")}
    blank = feed(spark, [event(8, "  ", 0, 0, 1, 1.0)])
    assert [r.event_state for r in ev.event_zone_state_mismatch(blank, zones).collect()] == [""]


ROWS = "rowkey string, quake_count bigint, max_mag double, label_quake_ge_4 int, pred_prob_ge_4 double"


def test_publish_keeps_one_row_per_key(spark, scratch_dir):
    dup = spark.createDataFrame([("A", 1, 1.0, 0, 0.1), ("A", 2, 1.0, 0, 0.1)], ROWS)
    copies = spark.createDataFrame([("B", 5, None, 0, 0.1)] * 3 + [("A", 1, 9.0, 1, 0.9)], ROWS)
    published = S.publish(dup.unionByName(copies), f"{scratch_dir}/s1")
    assert sorted(map(tuple, published.collect())) == [("A", 2, 1.0, 0, 0.1), ("B", 5, None, 0, 0.1)]
    rejected = spark.read.parquet(f"{scratch_dir}/s1-rejected/v=1").collect()
    assert sorted(map(tuple, rejected)) == [("A", 1, 1.0, 0, 0.1), ("A", 1, 9.0, 1, 0.9)]
    null = spark.createDataFrame([(None, 1, 1.0, 0, 0.1)], ROWS)
    with pytest.raises(S.PublishError):
        S.publish(null, f"{scratch_dir}/s2")
    viol = {r.rowkey: (r.kind, r.rows) for r in S.key_violations(dup.unionByName(null)).collect()}
    assert viol == {"A": ("duplicate", 2), None: ("null_key", 1)}


def test_replace_and_upsert(spark, scratch_dir):
    ab = spark.createDataFrame([("A", 1, 1.0, 0, 0.1), ("B", 2, 2.0, 0, 0.2)], ROWS)
    bc = spark.createDataFrame([("B", 3, 3.0, 1, 0.3), ("C", 4, 4.0, 0, 0.4), ("C", 5, 4.0, 0, 0.4)], ROWS)
    S.publish(ab, f"{scratch_dir}/serving")
    replaced = S.publish(bc.where("quake_count < 5"), f"{scratch_dir}/serving")
    assert sorted(r.rowkey for r in replaced.collect()) == ["B", "C"]
    merged = S.upsert_new_version(ab, bc, f"{scratch_dir}/versions")
    got = {r.rowkey: (r.quake_count, r.from_new) for r in merged.collect()}
    assert got == {"A": (1, False), "B": (3, True)}
    again = S.upsert_new_version(ab, bc, f"{scratch_dir}/versions")
    assert sorted(again.collect()) == sorted(merged.collect())


def test_compare_with_history(spark):
    hist = spark.createDataFrame(
        [("A", 1, 0), ("A", 2, 0), ("B", 5, 1), ("D", 1, 0)], "rowkey string, quake_count bigint, label_quake_ge_4 int"
    )
    serving = spark.createDataFrame(
        [("A", 2, 1.0, 0, 0.1, False), ("B", 6, 1.0, 1, 0.1, False), ("C", 1, 1.0, 0, 0.1, False)],
        ROWS + ", decode_error boolean",
    )
    got = {r.rowkey: r.kind for r in S.compare_with_history(hist, serving).collect()}
    assert got == {"B": "differs", "C": "only_serving", "D": "only_history"}
