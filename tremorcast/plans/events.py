"""Jobs over the raw event feed: revisions, validation, panels, arrival
lateness and zone checks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorcast.operators import events as ev
from tremorcast.operators import geo
from tremorcast.operators.aftershocks import mark_aftershocks as marked_aftershocks
from tremorcast.plans import sql
from tremorcast.operators.keyed_events import merge_rows, read_events
from tremorcast.operators.revisions import panel_revisions
from tremorcast.sources.storage import job_dir, path_exists, resumable_dir
from tremorcast.sources.tables import SCHEMAS, read_table, table_path


def latest_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every catalog event, deleted ones included."""
    return ev.latest_event_revisions(read_table(spark, data_dir, "quake_events"))


LATEST_EVENT_REVISIONS_SQL = sql.LATEST_REVISIONS


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-month panel of live events."""
    return ev.monthly_panel(read_table(spark, data_dir, "quake_events"))


MONTHLY_PANEL_SQL = sql.STATE_PANEL


def dense_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state-month panel zero-filled over its whole span."""
    return ev.dense_monthly_panel(monthly_panel(spark, data_dir))


DENSE_MONTHLY_PANEL_SQL = f"""
WITH p AS ({sql.STATE_PANEL}),
span AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM p),
g AS (SELECT s.state, m.m FROM (SELECT DISTINCT state FROM p) s,
      (SELECT unnest(range(lo, hi + 1)) AS m FROM span) m)
SELECT g.state, CAST(g.m // 12 AS INTEGER) AS year, CAST(g.m % 12 + 1 AS INTEGER) AS month,
       coalesce(p.quake_count, 0) AS quake_count, p.max_mag,
       CAST(coalesce(p.label_quake_ge_4, 0) AS INTEGER) AS label_quake_ge_4
FROM g LEFT JOIN p ON p.state = g.state AND p.year * 12 + p.month - 1 = g.m
"""


def zone_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-month panel of live events with each zone's state."""
    return ev.zone_monthly_panel(
        read_table(spark, data_dir, "quake_events"), read_table(spark, data_dir, "seismic_zones")
    )


ZONE_MONTHLY_PANEL_SQL = sql.ZONE_PANEL


def busiest_zone_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 zone-months with the most events (ties by zone, year, month)."""
    order = [F.col("quake_count").desc(), F.col("zone_id").asc(), F.col("year").asc(), F.col("month").asc()]
    top = zone_monthly_panel(spark, data_dir).orderBy(*order).limit(20)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "zone_id", "state", "year", "month", "quake_count", "max_mag",
    )


BUSIEST_ZONE_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY quake_count DESC, zone_id, year, month) AS INTEGER) AS rank,
       zone_id, state, year, month, quake_count, max_mag
FROM ({sql.ZONE_PANEL}) ORDER BY quake_count DESC, zone_id, year, month LIMIT 20
"""


def late_event_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month: rows, rows ingested after the month closed, and
    the longest ingestion delay in whole seconds."""
    return ev.late_event_arrivals(read_table(spark, data_dir, "quake_events"))


LATE_EVENT_ARRIVALS_SQL = """
SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       count(*) AS rows,
       count(*) FILTER (WHERE ingested_at >= date_trunc('month', event_time) + INTERVAL 1 MONTH) AS late_rows,
       max((d - ((d % 1000000) + 1000000) % 1000000) // 1000000) AS max_delay_seconds
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(event_time) AS d FROM quake_events)
GROUP BY 1, 2
"""


def event_zone_state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events whose reported state is missing or differs from the
    state of their zone."""
    return ev.event_zone_state_mismatch(
        read_table(spark, data_dir, "quake_events"), read_table(spark, data_dir, "seismic_zones")
    )


EVENT_ZONE_STATE_MISMATCH_SQL = f"""
SELECT e.event_id, e.zone_id, e.st AS event_state, z.state AS zone_state
FROM (SELECT *, {sql.ascii_upper(sql.trim_ws('state'))} AS st FROM ({sql.LIVE_EVENTS})) e
JOIN seismic_zones z ON e.zone_id = z.zone_id
WHERE e.st IS NULL OR e.st = '' OR e.st <> z.state
"""


def assign_event_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone of every live event; events without one get the nearest zone
    that covers their epicentre."""
    return geo.assign_zones(read_table(spark, data_dir, "quake_events"), read_table(spark, data_dir, "seismic_zones"))


ASSIGN_EVENT_ZONES_SQL = f"""
WITH e AS ({sql.LIVE_EVENTS}),
near AS (
  SELECT event_id, z.zone_id, {sql.distance_km('latitude', 'longitude', 'center_lat', 'center_lon')} AS km
  FROM e CROSS JOIN seismic_zones z
  WHERE e.zone_id IS NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND {sql.distance_km('latitude', 'longitude', 'center_lat', 'center_lon')} <= radius_km
),
best AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY km, zone_id) = 1)
SELECT e.event_id, coalesce(e.zone_id, best.zone_id) AS zone_id,
       CASE WHEN e.zone_id IS NOT NULL THEN 'reported' WHEN best.zone_id IS NOT NULL THEN 'located' ELSE 'none' END AS method,
       best.km AS distance_km
FROM e LEFT JOIN best ON best.event_id = e.event_id
"""


def mark_aftershocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which live events follow a stronger quake nearby, and which quake that is."""
    return marked_aftershocks(read_table(spark, data_dir, "quake_events"))


MARK_AFTERSHOCKS_SQL = f"""
WITH e AS (
  SELECT event_id, mag, event_time, latitude, longitude,
         coalesce(isfinite(mag) AND abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS usable
  FROM ({sql.LIVE_EVENTS})
),
b AS (
  SELECT event_id, mag, event_time, latitude, longitude, pow(10, 0.1238 * mag + 0.983) AS km,
         pow(10, CASE WHEN mag < 6.5 THEN 0.5409 * mag - 0.547 ELSE 0.032 * mag + 2.7389 END) * 86400000000 AS us
  FROM e WHERE usable
),
m AS (
  SELECT a.event_id, arg_min(b.event_id, (-b.mag, b.event_time, b.event_id)) AS mainshock_id
  FROM e a JOIN b ON b.mag > a.mag AND b.event_time < a.event_time
  WHERE a.usable AND epoch_us(a.event_time) - epoch_us(b.event_time) <= b.us
    AND {sql.distance_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= b.km
  GROUP BY a.event_id
)
SELECT e.event_id, CASE WHEN e.usable THEN m.event_id IS NOT NULL END AS is_aftershock, m.mainshock_id
FROM e LEFT JOIN m ON m.event_id = e.event_id
"""


def panel_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month of the state panel looked day by day."""
    return panel_revisions(read_table(spark, data_dir, "quake_events"))


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: live events and approximate median and 90th-percentile
    magnitude."""
    return ev.approx_magnitude_quantiles(read_table(spark, data_dir, "quake_events"))


def ingest_quake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, quarantine bad rows and write the clean event
    table partitioned by event year and month; returns the clean table as
    read back. A rerun replaces both tables, so it never repeats rows."""
    out = job_dir(spark, data_dir, "events")
    return ingest_events(
        read_table(spark, data_dir, "quake_events"),
        read_table(spark, data_dir, "state_codes"),
        f"{out}/clean",
        f"{out}/quarantine",
    )


def ingest_events(events: DataFrame, codes: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to ``clean_path`` (partitioned by event year and
    month) and invalid rows with their reason to ``quarantine_path``.

    The validated rows are persisted so both writes reuse one
    de-duplication; recomputing a lost block gives the same rows, because
    rows sharing an event id and revision time are identical copies. The
    clean write is range-partitioned on (year, month, event_id): a busy
    month is split across several tasks instead of landing in one, and each
    task writes a few month folders.
    """
    spark = events.sparkSession
    validated = ev.validate_events(events, codes).persist()
    try:
        ev.quarantined_events(validated).write.mode("overwrite").parquet(quarantine_path)
        clean = ev.clean_events(validated)
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (
            clean.repartitionByRange(n, "event_year", "event_month", "event_id")
            .write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy("event_year", "event_month").parquet(clean_path)
        )
    finally:
        validated.unpersist()
    schema = T.StructType(
        SCHEMAS["quake_events"].fields
        + [T.StructField("event_year", T.IntegerType()), T.StructField("event_month", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(clean_path)


INGEST_QUAKE_EVENTS_SQL = f"""
SELECT DISTINCT event_id, source_code, st AS state, zone_id, event_time, updated_at, ingested_at, mag,
       lower({sql.trim_ws('mag_type')}) AS mag_type, depth_km, latitude, longitude, place, status,
       CAST(year(event_time) AS INTEGER) AS event_year, CAST(month(event_time) AS INTEGER) AS event_month
FROM (SELECT *, {sql.ascii_upper(sql.trim_ws('state'))} AS st FROM quake_events)
WHERE st IN (SELECT code FROM state_codes) AND mag IS NOT NULL AND NOT isnan(mag) AND NOT isinf(mag)
"""


def _day_number(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def merge_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, one ingestion day after another, into an event
    table keyed by event id; returns the final table."""
    table_dir = resumable_dir(spark, job_dir(spark, data_dir, "events", "merged"), table_path(data_dir, "quake_events"))
    return merge_daily_batches(read_table(spark, data_dir, "quake_events"), table_dir)


def merge_daily_batches(events: DataFrame, table_dir: str, days_per_merge: int | None = None) -> DataFrame:
    """Apply the feed's ingestion days in order to the keyed event table
    in ``table_dir`` (see :mod:`tremorcast.operators.keyed_events`); a
    stored row is replaced only by a newer revision.

    After each merge a marker ``progress/day=YYYYMMDD`` records the last
    merged day, so a rerun after a stop resumes there. The last merged day is
    taken up again, as rows may have arrived since. Keeping the newest revision is associative, so consecutive days
    can be merged together (``days_per_merge``, default all pending days)
    with the same result as merging them one by one. Each batch is selected
    with a range filter on ``ingested_at`` that reaches the scan. Rows without
    an arrival time belong to no day and are merged first, in every run.
    """
    spark = events.sparkSession
    arrivals = events.select(F.to_date("ingested_at").alias("d")).distinct().orderBy("d").collect()
    days = [r["d"] for r in arrivals if r["d"] is not None]
    if len(days) < len(arrivals):
        merge_rows(events.where(F.col("ingested_at").isNull()), f"{table_dir}/table")
    progress = f"{table_dir}/progress"
    done = (
        spark.read.schema("n int").parquet(progress).agg(F.max("n")).first()[0]
        if path_exists(spark, progress) else None
    )
    pending = [d for d in days if done is None or _day_number(d) >= done]
    step = days_per_merge or max(len(pending), 1)
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        lo = F.lit(chunk[0].isoformat()).cast("timestamp_ntz")
        hi = F.lit((chunk[-1] + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        batch = events.where((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))
        merge_rows(batch, f"{table_dir}/table")
        spark.createDataFrame([(_day_number(chunk[-1]),)], "n int").write.mode("overwrite").parquet(
            f"{progress}/day={_day_number(chunk[-1])}"
        )
    return read_events(spark, f"{table_dir}/table")


MERGE_EVENT_BATCHES_SQL = sql.LATEST_REVISIONS


def zone_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rate per seismic zone: months with events, months reaching
    magnitude 4.0, and their ratio -- the yardstick for the zone forecast."""
    panel = zone_monthly_panel(spark, data_dir)
    return panel.groupBy("zone_id", "state").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("label_quake_ge_4") == 1, 1)).alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("months"))


ZONE_LABEL_RATE_SQL = f"""
SELECT zone_id, state, count(*) AS months, count(*) FILTER (WHERE label_quake_ge_4 = 1) AS positives,
       count(*) FILTER (WHERE label_quake_ge_4 = 1) / count(*) AS rate
FROM ({sql.ZONE_PANEL}) GROUP BY zone_id, state
"""
