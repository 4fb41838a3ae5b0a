"""Finding what lies near an event on the globe.

Distances are great-circle distances on a sphere. To avoid comparing every
event with every place, the globe is cut into cells of equal degrees: a place
is listed in all cells that its radius can reach, an event is looked up in
its own cell, and only then is the distance computed. Cells wrap around at
the 180th meridian, and a place that reaches a pole is listed all around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.operators import events as ev

EARTH_RADIUS_KM = 6371.0
CELL_DEGREES = 1.0
# Widens a place's box against rounding; far below a metre.
_SLACK_DEGREES = 1e-7


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    north, east = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    chord = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def is_position(lat: Column, lon: Column) -> Column:
    """Whether both are numbers within 90 and 180 degrees; false for nulls and NaN."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def _columns(degrees: float) -> int:
    """Cells around the globe; a whole number, so that they meet at the 180th meridian."""
    return max(1, round(360 / degrees))


def _column(lon: Column, degrees: float) -> Column:
    return F.floor((lon + 180) * (_columns(degrees) / 360))


def cell_of(lat: Column, lon: Column, degrees: float = CELL_DEGREES) -> Column:
    """Number of the cell that holds a position."""
    return F.floor((lat + 90) / degrees) * _columns(degrees) + F.pmod(_column(lon, degrees), F.lit(_columns(degrees)))


def cells_within(lat: Column, lon: Column, radius_km: Column, degrees: float = CELL_DEGREES) -> Column:
    """Numbers of all cells that may hold a position within ``radius_km``."""
    reach = F.degrees(radius_km / EARTH_RADIUS_KM) + _SLACK_DEGREES
    south, north = F.greatest(lat - reach, F.lit(-90.0)), F.least(lat + reach, F.lit(90.0))
    # Meridians converge, so the box is widest towards the nearer pole and all around if it holds one.
    ratio = F.sin(F.radians(F.least(reach, F.lit(90.0)))) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))
    holds_pole = F.abs(lat) + reach >= 90
    width = F.when(holds_pole, 180.0).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + _SLACK_DEGREES)
    rows = F.sequence(F.floor((south + 90) / degrees), F.floor((north + 90) / degrees))
    columns = F.sequence(_column(lon - width, degrees), _column(lon + width, degrees))
    n = F.lit(_columns(degrees))
    return F.array_distinct(F.flatten(F.transform(rows, lambda r: F.transform(columns, lambda c: r * n + F.pmod(c, n)))))


def assign_zones(events: DataFrame, zones: DataFrame, degrees: float = CELL_DEGREES) -> DataFrame:
    """The seismic zone of every live event.

    One row per event: ``zone_id``, ``method`` and ``distance_km``. A zone
    that the catalog reports stands (``reported``). Other events get the zone
    with the nearest centre among those whose radius covers the epicentre, at
    equal distance the one with the smallest id (``located``, with the
    distance). Events without a usable position, or that no zone covers, have
    no zone (``none``).
    """
    live = ev.live_events(events, ("zone_id", "latitude", "longitude"))
    lat, lon = F.col("latitude"), F.col("longitude")
    unassigned = live.where(F.col("zone_id").isNull() & is_position(lat, lon))
    unassigned = unassigned.select("event_id", "latitude", "longitude", cell_of(lat, lon, degrees).alias("cell"))
    reach = cells_within(F.col("center_lat"), F.col("center_lon"), F.col("radius_km"), degrees)
    index = zones.where("radius_km >= 0").select(
        F.col("zone_id").alias("near_zone"), "center_lat", "center_lon", "radius_km", F.explode(reach).alias("cell")
    )
    away = distance_km(lat, lon, F.col("center_lat"), F.col("center_lon"))
    covering = unassigned.join(index, "cell").withColumn("km", away).where("km <= radius_km")
    nearest = covering.groupBy("event_id").agg(F.min(F.struct("km", "near_zone")).alias("nearest"))
    method = F.when(F.col("zone_id").isNotNull(), "reported").when(F.col("nearest").isNotNull(), "located").otherwise("none")
    return live.join(nearest, "event_id", "left").select(
        "event_id",
        F.coalesce("zone_id", "nearest.near_zone").alias("zone_id"),
        method.alias("method"),
        F.col("nearest.km").alias("distance_km"),
    )
