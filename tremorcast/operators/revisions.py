"""What the event panel looked like on any day, as rows arrived and were revised."""

from __future__ import annotations

import heapq
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.config import LABEL_MAGNITUDE
from tremorcast.functions.text import normalize_region_code

_KEY = ["state", "year", "month"]
_SCHEMA = (
    "state string, year int, month int, valid_from date, valid_to date, "
    "quake_count bigint, max_mag double, label_quake_ge_4 int"
)


def _known_spans(events: DataFrame) -> DataFrame:
    """For each event, the days from ``since`` until before ``until`` on which one revision was the latest known."""
    revision = F.struct(
        "updated_at",
        normalize_region_code(F.col("state")).alias("state"),
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
        F.when(~F.isnan("mag"), F.col("mag")).alias("mag"),
        "status",
    )
    arrived = events.groupBy("event_id", F.to_date("ingested_at").alias("since")).agg(F.max(revision).alias("revision"))
    days = Window.partitionBy("event_id").orderBy("since")
    known = arrived.select(
        "since", F.lead("since").over(days).alias("until"), F.max("revision").over(days).alias("known")
    )
    return known.select("since", "until", "known.*").where("status != 'deleted' and state is not null")


def _history_of_month(spans: pd.DataFrame) -> pd.DataFrame:
    """Runs of days with equal measures, from the counts and largest magnitudes per span of days."""
    spans = spans.sort_values("since")
    arriving = list(zip(spans["since"], spans["until"], spans["events"].tolist(), spans["mag"].tolist(), strict=True))
    changes = sorted({*spans["since"], *spans["until"].dropna()})
    # Strongest first; those that are over are dropped when they come up.
    active, leaving, runs = [], {}, []
    count = at = 0
    for day in changes:
        count -= leaving.pop(day, 0)
        while at < len(arriving) and arriving[at][0] == day:
            _, until, events, mag = arriving[at]
            until = None if pd.isna(until) else until
            count += events
            if until is not None:
                leaving[until] = leaving.get(until, 0) + events
            if mag == mag:
                heapq.heappush(active, (-mag, at, until))
            at += 1
        while active and active[0][2] is not None and active[0][2] <= day:
            heapq.heappop(active)
        found = (count, -active[0][0] if active else None) if count else None
        if runs and runs[-1][2] == found:
            continue
        if runs:
            runs[-1][1] = day - timedelta(days=1)
        runs.append([day, None, found])
    rows = [
        (*(spans[c].iloc[0] for c in _KEY), since, until, found[0], found[1], int(found[1] is not None and found[1] >= LABEL_MAGNITUDE))
        for since, until, found in runs
        if found
    ]
    return pd.DataFrame(rows, columns=[field.split()[0] for field in _SCHEMA.split(", ")])


def panel_revisions(events: DataFrame) -> DataFrame:
    """The state-month panel as it was known day by day.

    One row per month of a state and unbroken run of days on which the rows
    that had arrived gave the same count, largest magnitude and label:
    ``valid_from``, ``valid_to`` (null if it still holds) and the measures.
    While all events known of a month are deleted, it has no row.

    Events are first added up per span of days on which they counted. So the
    history of a month, however many events it has, is drawn up from at most
    one row per pair of days.
    """
    spans = _known_spans(events).groupBy(*_KEY, "since", "until").agg(F.count(F.lit(1)).alias("events"), F.max("mag").alias("mag"))
    return spans.groupBy(*_KEY).applyInPandas(_history_of_month, _SCHEMA)
