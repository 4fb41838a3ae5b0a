"""Operators over the state-month history panel.

The stored panel keeps the magnitude as text and may hold nulls, NaN and
repeated rows. The forecast reads it with a fixed schema, turns the
magnitude into a number and drops every row with a missing or non-finite
value before anything else is derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.config import PANEL_COLUMNS
from tremorcast.functions.numbers import parse_decimal_or_special


class EmptyHistoryError(ValueError):
    """Raised when cleaned history has no rows to forecast from."""


def load_history_panel(raw: DataFrame) -> DataFrame:
    """The stored panel with ``max_mag`` read as a number.

    The text is trimmed and read as a decimal (or a NaN or infinity
    spelling); any other text becomes null. Other columns are unchanged.
    """
    return raw.select(
        "state", "year", "month", "quake_count",
        parse_decimal_or_special(F.col("max_mag")).alias("max_mag"),
        "label_quake_ge_4",
    )


def clean_history(panel: DataFrame) -> DataFrame:
    """Rows with no null in any column and a finite magnitude.

    Repeated rows and repeated keys are kept as they are.
    """
    cond = F.lit(True)
    for c in PANEL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    cond = cond & ~F.isnan("max_mag") & (F.abs(F.col("max_mag")) != float("inf"))
    return panel.where(cond)


def merge_event_panel(clean: DataFrame, event_panel: DataFrame) -> DataFrame:
    """Cleaned history brought up to date with a panel built from events.

    One row per (state, year, month) of either side, with ``from_events``.
    The event panel's measures replace older ones, except where it knows no
    finite magnitude: the forecast would drop such a row. Where history
    repeats a key, the row with the greatest count stays, then magnitude,
    then label. Merging the same events again changes nothing.
    """
    finite = F.col("max_mag").isNotNull() & ~F.isnan("max_mag") & (F.abs("max_mag") != float("inf"))
    old = clean.select(*PANEL_COLUMNS, F.lit(False).alias("from_events"))
    new = event_panel.where(finite).select(*PANEL_COLUMNS, F.lit(True).alias("from_events"))
    newest = F.max(F.struct("from_events", "quake_count", "max_mag", "label_quake_ge_4")).alias("row")
    merged = old.unionByName(new).groupBy("state", "year", "month").agg(newest)
    return merged.select("state", "year", "month", "row.quake_count", "row.max_mag", "row.label_quake_ge_4", "row.from_events")


def history_year_range(raw: DataFrame) -> DataFrame:
    """Smallest and largest non-null year, before cleaning."""
    return raw.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def last_history_year(clean: DataFrame) -> int:
    """Largest year of cleaned history; the horizon starts after it."""
    value = clean.agg(F.max("year").alias("y")).first()["y"]
    if value is None:
        raise EmptyHistoryError("cleaned history is empty: no row has all values present")
    return int(value)


def history_entities(clean: DataFrame, entity: str = "state") -> DataFrame:
    """Distinct entities of cleaned history with their row counts."""
    return clean.groupBy(entity).agg(F.count(F.lit(1)).alias("rows"))


def state_label_rate(clean: DataFrame) -> DataFrame:
    """Per state: recorded months, months with a positive label, and their ratio."""
    agg = clean.groupBy("state").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("label_quake_ge_4") == 1, 1)).alias("positives"),
    )
    return agg.withColumn("rate", F.col("positives") / F.col("months"))


def reconcile_with_events(clean: DataFrame, event_panel: DataFrame) -> DataFrame:
    """Compare cleaned history with a panel built from events, per key.

    The span runs from January 2000 to the last month of ``event_panel``.
    A key is reported when it is on one side only, or when no history row
    with the key carries the event panel's count and label.
    """
    keys = ["state", "year", "month"]
    # The event panel is small (states x months): fix it once, so its last
    # month and the comparison read the same rows without recomputing it.
    event_panel = event_panel.checkpoint(eager=True)
    last = event_panel.agg(F.max(F.col("year") * 12 + F.col("month") - 1).alias("m")).first()["m"]
    if last is None:
        last = 2000 * 12 - 1
    month_no = F.col("year") * 12 + F.col("month") - 1
    hist = clean.where((month_no >= 2000 * 12) & (month_no <= last))
    hist_keys = hist.groupBy(*keys).agg(F.count(F.lit(1)).alias("history_rows"))
    ev = event_panel.select(
        *keys, F.col("quake_count").alias("events_count"), F.col("label_quake_ge_4").alias("_ev_label")
    )
    matched = (
        hist.join(
            ev,
            [hist[k] == ev[k] for k in keys]
            + [hist["quake_count"] == ev["events_count"], hist["label_quake_ge_4"] == ev["_ev_label"]],
            "left_semi",
        )
        .select(*keys).distinct().withColumn("_matched", F.lit(True))
    )
    both = hist_keys.join(ev, keys, "full_outer").join(matched, keys, "left")
    kind = (
        F.when(F.col("events_count").isNull(), "only_history")
        .when(F.col("history_rows").isNull(), "only_events")
        .when(F.col("_matched").isNull(), "differs")
    )
    return both.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        *keys, "kind",
        F.coalesce("history_rows", F.lit(0).cast("long")).alias("history_rows"),
        "events_count",
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Counts of the data problems the forecast's cleaning deals with, one
    row per issue: missing values per column, magnitude text that does not
    read as a number, non-finite magnitudes, rows cleaning drops, exact
    repeated rows and rows of keys repeated with different values.

    One aggregate pass over the rows plus one per grouping (full rows,
    keys); all map-side combined.
    """
    loaded = raw.withColumn("_mag", parse_decimal_or_special(F.col("max_mag")))
    finite = ~F.isnan("_mag") & (F.abs(F.col("_mag")) != float("inf"))
    complete = F.col("_mag").isNotNull()
    for c in PANEL_COLUMNS:
        if c != "max_mag":
            complete = complete & F.col(c).isNotNull()
    counts = loaded.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in PANEL_COLUMNS if c != "max_mag"],
        F.count(F.when(F.col("max_mag").isNull(), 1)).alias("null_max_mag"),
        F.count(F.when(F.col("max_mag").isNotNull() & F.col("_mag").isNull(), 1)).alias("unreadable_max_mag"),
        F.count(F.when(F.col("_mag").isNotNull() & ~finite, 1)).alias("non_finite_max_mag"),
        F.count(F.when(~(complete & finite), 1)).alias("dropped_by_cleaning"),
    )
    full = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = full.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("exact_repeat_rows"))
    keys = full.groupBy("state", "year", "month").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    conflicts = keys.agg(
        F.coalesce(F.sum(F.when(F.col("_variants") > 1, F.col("_rows"))), F.lit(0)).alias("conflicting_key_rows")
    )
    def as_rows(one_row: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(n).alias("issue"), F.col(n).cast("long").alias("rows")) for n in one_row.columns]
        return one_row.select(F.explode(F.array(*cells)).alias("r")).select("r.issue", "r.rows")

    return as_rows(counts).unionByName(as_rows(repeats)).unionByName(as_rows(conflicts))
