"""Wall-clock times carry no zone: results do not depend on the session's
time zone."""

import os

import pytest

from tests.reference import spark_rows
from tremorcast.plans import events, requests
from tremorcast.streaming import lookup_stream


@pytest.mark.parametrize("job", [events.late_event_arrivals, events.monthly_panel, requests.unanswered_requests])
def test_same_rows_in_any_session_zone(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(job(spark, data_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = spark_rows(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_hourly_windows_in_another_zone(spark, data_root, scratch_dir):
    from tests.reference import duckdb_rows
    from tremorcast.sources.tables import read_table
    from tremorcast.streaming.sources import table_stream

    data_dir = os.path.join(data_root, "sf0.001")
    root = f"{scratch_dir}/hourly"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        lookup_stream.run_hourly_counts(
            table_stream(spark, data_dir, "lookup_requests"),
            read_table(spark, data_dir, "serving_cells"),
            read_table(spark, data_dir, "state_codes"),
            root,
        ).awaitTermination()
        got = spark_rows(lookup_stream.current_counts(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == duckdb_rows(data_dir, lookup_stream.REQUEST_COUNTS_HOURLY_SQL)
