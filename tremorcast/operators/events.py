"""Operators over the raw event feed: revisions, validation, panels.

The feed repeats rows (re-deliveries) and revises events (a later
``updated_at`` wins). Every event aggregate starts from the latest revision
of each event, then drops deleted events.

Skew: one seismic zone can hold a large share of all rows, concentrated in a
few months. Every grouping here is an aggregate with a map-side partial
step, so a hot zone or month collapses to one partial row per task before
the shuffle; joins to the zone dimension happen after aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.config import LABEL_MAGNITUDE
from tremorcast.functions.text import ascii_upper, normalize_region_code, trim_space

EVENT_COLUMNS = (
    "event_id", "source_code", "state", "zone_id", "event_time", "updated_at", "ingested_at",
    "mag", "mag_type", "depth_km", "latitude", "longitude", "place", "status",
)


def latest_event_revisions(events: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """One row per event: the revision with the greatest ``updated_at``,
    carrying ``columns``.

    Rows equal in ``event_id`` and ``updated_at`` are copies, so the
    maximum of a struct led by ``updated_at`` picks a well-defined row.
    Callers pass only the columns they use: the struct would otherwise
    keep every column in the scan and the shuffle.
    """
    rest = [c for c in columns if c not in ("event_id", "updated_at")]
    latest = events.groupBy("event_id").agg(F.max(F.struct("updated_at", *rest)).alias("_r"))
    return latest.select(
        *[F.col("event_id") if c == "event_id" else F.col(f"_r.{c}").alias(c) for c in columns]
    )


def live_events(events: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Latest revisions of events that are not deleted, with ``columns``."""
    cols = tuple(dict.fromkeys(("event_id", "updated_at", "status", *columns)))
    return latest_event_revisions(events, cols).where(F.col("status") != "deleted")


def _finite_mag(c: Column) -> Column:
    """Magnitude when it is a number; NaN would sort above every value."""
    return F.when(~F.isnan(c), c)


def _panel_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("quake_count"),
        F.max(_finite_mag(F.col("mag"))).alias("max_mag"),
    ]


def _with_label(panel: DataFrame, threshold: float) -> DataFrame:
    return panel.withColumn(
        "label_quake_ge_4", F.when(F.col("max_mag") >= threshold, 1).otherwise(0)
    )


def monthly_panel(events: DataFrame, threshold: float = LABEL_MAGNITUDE) -> DataFrame:
    """State-month panel of live events: count, largest magnitude, label.

    The reported state is trimmed and ASCII-upper-cased; events without a
    state are left out. Months without events have no row.
    """
    live = live_events(events, ("state", "event_time", "mag")).select(
        normalize_region_code(F.col("state")).alias("state"),
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
        "mag",
    ).where(F.col("state").isNotNull())
    panel = live.groupBy("state", "year", "month").agg(*_panel_measures())
    return _with_label(panel, threshold).select(
        "state", "year", "month", "quake_count", "max_mag", "label_quake_ge_4"
    )


def zone_monthly_panel(
    events: DataFrame, zones: DataFrame, threshold: float = LABEL_MAGNITUDE
) -> DataFrame:
    """Zone-month panel of live events, with the zone's state attached.

    Aggregating before the join keeps the hot zone out of the join: the
    zone dimension meets one row per zone and month, not one per event.
    """
    live = live_events(events, ("zone_id", "event_time", "mag")).where(F.col("zone_id").isNotNull()).select(
        "zone_id", F.year("event_time").alias("year"), F.month("event_time").alias("month"), "mag"
    )
    panel = live.groupBy("zone_id", "year", "month").agg(*_panel_measures())
    panel = _with_label(panel, threshold)
    joined = panel.join(zones.select("zone_id", "state"), "zone_id", "left")
    return joined.select(
        "zone_id", "state", "year", "month", "quake_count", "max_mag", "label_quake_ge_4"
    )


def month_span(panel: DataFrame) -> tuple[int, int] | None:
    """First and last month of a panel as month numbers (year * 12 + month - 1)."""
    row = panel.agg(
        F.min(F.col("year") * 12 + F.col("month") - 1).alias("lo"),
        F.max(F.col("year") * 12 + F.col("month") - 1).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def dense_monthly_panel(panel: DataFrame) -> DataFrame:
    """Zero-fill a state-month panel over its whole span.

    Each state row is expanded into the months of the span with
    ``explode(sequence(...))`` -- the expansion runs in parallel over the
    states' partitions, and no cartesian product is planned. Missing months
    get count 0, magnitude null and label 0.
    """
    # The panel is small (entities x months): fix it once, so the span and
    # the fill read the same rows without recomputing the revisions.
    panel = panel.checkpoint(eager=True)
    span = month_span(panel)
    schema = "state string, year int, month int, quake_count bigint, max_mag double, label_quake_ge_4 int"
    if span is None:
        return panel.sparkSession.createDataFrame([], schema)
    lo, hi = span
    grid = (
        panel.select("state").distinct()
        .withColumn("_m", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
        .select(
            "state",
            F.floor(F.col("_m") / 12).cast("int").alias("year"),
            (F.col("_m") % 12 + 1).cast("int").alias("month"),
        )
    )
    filled = grid.join(panel, ["state", "year", "month"], "left")
    return filled.select(
        "state", "year", "month",
        F.coalesce("quake_count", F.lit(0).cast("long")).alias("quake_count"),
        "max_mag",
        F.coalesce("label_quake_ge_4", F.lit(0)).alias("label_quake_ge_4"),
    )


def validate_events(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct feed rows with a normalised state and a ``reason`` column:
    null for valid rows, 'bad_state' or 'bad_mag' for rows to quarantine.

    Rows equal in ``event_id`` and ``updated_at`` are copies, so the
    de-duplication shuffles on those two columns only. The code list is a
    fixed, small dimension and is broadcast.
    """
    distinct = events.dropDuplicates(["event_id", "updated_at"])
    norm = ascii_upper(trim_space(F.col("state")))
    known = F.broadcast(codes.select(F.col("code").alias("_code")).distinct())
    tagged = distinct.withColumn("_norm_state", norm).join(
        known, F.col("_norm_state") == F.col("_code"), "left"
    )
    mag_ok = F.col("mag").isNotNull() & ~F.isnan("mag") & (F.abs(F.col("mag")) != float("inf"))
    reason = F.when(F.col("_code").isNull(), "bad_state").when(~mag_ok, "bad_mag")
    return tagged.withColumn("reason", reason).drop("_code")


def clean_events(validated: DataFrame) -> DataFrame:
    """Valid rows of :func:`validate_events`, normalised, with event year
    and month for partitioning."""
    cols = []
    for c in EVENT_COLUMNS:
        if c == "state":
            cols.append(F.col("_norm_state").alias("state"))
        elif c == "mag_type":
            cols.append(F.lower(trim_space(F.col("mag_type"))).alias("mag_type"))
        else:
            cols.append(F.col(c))
    return validated.where(F.col("reason").isNull()).select(
        *cols,
        F.year("event_time").alias("event_year"),
        F.month("event_time").alias("event_month"),
    )


def quarantined_events(validated: DataFrame) -> DataFrame:
    """Invalid rows of :func:`validate_events`, as read, with their reason."""
    return validated.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")


def late_event_arrivals(events: DataFrame) -> DataFrame:
    """Per event month: rows, rows ingested after the month closed, and
    the longest delay from event to ingestion in whole seconds."""
    next_month = F.add_months(F.trunc(F.to_date("event_time"), "MM"), 1)
    delay_us = F.expr("timestampdiff(MICROSECOND, event_time, ingested_at)")
    delay_s = ((delay_us - F.pmod(delay_us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    rows = events.select(
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
        (F.col("ingested_at") >= next_month.cast("timestamp_ntz")).alias("_late"),
        delay_s.alias("_delay"),
    )
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def event_zone_state_mismatch(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Live events whose normalised reported state is missing or differs
    from the state of their (known) zone."""
    live = live_events(events, ("zone_id", "state")).select(
        "event_id", "zone_id", ascii_upper(trim_space(F.col("state"))).alias("event_state")
    )
    z = zones.select(F.col("zone_id").alias("_zone"), F.col("state").alias("zone_state"))
    joined = live.join(z, live["zone_id"] == z["_zone"])
    bad = (
        F.col("event_state").isNull() | (F.col("event_state") == "")
        | (F.col("event_state") != F.col("zone_state"))
    )
    return joined.where(bad).select("event_id", "zone_id", "event_state", "zone_state")


def approx_magnitude_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state: exact event count and approximate median and 90th
    percentile of magnitude (rank error about 1/accuracy of the count).

    ``percentile_approx`` is a mergeable sketch, so each task summarises
    its own rows and only the sketches are shuffled.
    """
    live = live_events(events, ("state", "mag")).select(
        normalize_region_code(F.col("state")).alias("state"), "mag"
    ).where(F.col("state").isNotNull() & F.col("mag").isNotNull() & ~F.isnan("mag"))
    q = F.percentile_approx("mag", [0.5, 0.9], accuracy)
    agg = live.groupBy("state").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select(
        "state", "events", F.col("_q")[0].alias("mag_p50"), F.col("_q")[1].alias("mag_p90")
    )
