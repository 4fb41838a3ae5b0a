"""Telling aftershocks from independent quakes.

A quake is followed by weaker ones nearby: the stronger it is, the farther
and the longer. Comparing every pair of events would take forever in a swarm,
so quakes are tried as mainshocks from the strongest down, each group several
times as large as all before it. An event is done as soon as a group holds a
mainshock for it. So by the time the many weak quakes are tried, only events
that few of them can reach are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.operators import events as ev
from tremorcast.operators.geo import cell_of, cells_within, distance_km, is_position
from tremorcast.sources.storage import shared_root

_DAY_US = 86_400_000_000
_GROUP_GROWTH = 8
_FIRST_GROUP = 200


def reach_km(magnitude: Column) -> Column:
    """How far away a quake's aftershocks lie at most."""
    return F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983)


def duration_days(magnitude: Column) -> Column:
    """How long a quake's aftershocks last."""
    small, large = 0.5409 * magnitude - 0.547, 0.032 * magnitude + 2.7389
    return F.pow(F.lit(10.0), F.when(magnitude < 6.5, small).otherwise(large))


def _strongest_before(waiting: DataFrame, group: DataFrame) -> DataFrame:
    """For each event that follows a stronger quake of ``group`` nearby: ``event_id`` and that ``mainshock_id``."""
    mag = F.col("mag")
    reach, days = group.agg(F.max(reach_km(mag)), F.max(duration_days(mag))).first()
    # Cells and periods about as large as the group's greatest reach, so that a quake falls into few of them.
    degrees, period = min(max(reach / 100, 0.05), 45.0), max(int(days * _DAY_US), 1)
    last = F.floor((F.col("time") + duration_days(mag) * _DAY_US) / period)
    main = group.select(
        *(F.col(c).alias(f"main_{c}") for c in group.columns),
        F.explode(F.sequence(F.floor(F.col("time") / period), last)).alias("period"),
        cells_within(F.col("latitude"), F.col("longitude"), reach_km(mag), degrees).alias("cells"),
    # Every quake has cells; a plain explode would list them a second time to see whether there are any.
    ).withColumn("cell", F.explode_outer("cells")).drop("cells")
    events = waiting.withColumns({
        "period": F.floor(F.col("time") / period), "cell": cell_of(F.col("latitude"), F.col("longitude"), degrees)
    })
    main_mag, delay = F.col("main_mag"), F.col("time") - F.col("main_time")
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("main_latitude"), F.col("main_longitude"))
    follows = (main_mag > mag) & (delay > 0) & (delay <= duration_days(main_mag) * _DAY_US) & (km <= reach_km(main_mag))
    # The strongest; of equals the earliest, then the one with the smallest id.
    order = F.struct(-main_mag, "main_time", "main_event_id")
    found = events.join(main, ["period", "cell"]).where(follows).groupBy("event_id").agg(F.min(order).alias("first"))
    return found.select("event_id", F.col("first.main_event_id").alias("mainshock_id"))


def mark_aftershocks(events: DataFrame) -> DataFrame:
    """Which live events follow a stronger quake nearby.

    One row per event: ``is_aftershock`` and ``mainshock_id``, the strongest
    such quake, which may be an aftershock itself. Both are null for events
    without a finite magnitude or a usable position.
    """
    shared_root(events.sparkSession)
    live = ev.live_events(events, ("event_time", "mag", "latitude", "longitude"))
    finite = F.coalesce(~F.isnan("mag") & (F.abs("mag") != float("inf")), F.lit(False))
    time = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_time"))
    live = live.select(
        "event_id", "mag", "latitude", "longitude", time.alias("time"),
        (finite & is_position(F.col("latitude"), F.col("longitude"))).alias("usable"),
    ).checkpoint()
    # Stored, as Spark may otherwise list the cells of unusable events too: the whole globe for a magnitude that is no number.
    quakes = live.where("usable and time is not null").drop("usable").checkpoint()
    count, bounds = quakes.count(), []
    while _FIRST_GROUP * _GROUP_GROWTH ** len(bounds) < count:
        bounds.append(1 - _FIRST_GROUP * _GROUP_GROWTH ** len(bounds) / count)
    lowest = quakes.agg(F.percentile_approx("mag", bounds, 100_000)).first()[0] if bounds else []
    waiting, found, above = quakes, live.select("event_id", F.lit(None).cast("long").alias("mainshock_id")).limit(0), None
    for bound in [*dict.fromkeys(lowest), None]:
        group = quakes if bound is None else quakes.where(F.col("mag") >= bound)
        group = (group if above is None else group.where(F.col("mag") < above)).checkpoint()
        above = bound
        if group.isEmpty():
            continue
        marked = _strongest_before(waiting, group).checkpoint()
        found = found.unionByName(marked)
        waiting = waiting.join(marked, "event_id", "left_anti").checkpoint()
    return live.join(found, "event_id", "left").select(
        "event_id", F.when(F.col("usable"), F.col("mainshock_id").isNotNull()).alias("is_aftershock"), "mainshock_id"
    )
