"""The regular run: history follows the event catalog, and a new forecast
reaches the serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import serving
from tremorcast.operators.cells import decode_fixed, pivot_cells
from tremorcast.operators.events import monthly_panel
from tremorcast.operators.history import merge_event_panel
from tremorcast.plans import sql
from tremorcast.plans.forecast import run_forecast
from tremorcast.plans.history import cleaned_history
from tremorcast.sources.storage import job_dir, latest_version_path, write_new_version
from tremorcast.sources.tables import read_table

_UPDATED_SCHEMA = (
    "state string, year int, month int, quake_count bigint, max_mag double, label_quake_ge_4 int, from_events boolean"
)


def current_history(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a history table that ``update_history`` keeps, or None before the first."""
    path = latest_version_path(spark, table_dir)
    return spark.read.schema(_UPDATED_SCHEMA).parquet(path) if path else None


def update_history(history: DataFrame, events: DataFrame, table_dir: str) -> DataFrame:
    """Merge the event catalog into cleaned ``history`` and write the result
    as the next version of ``table_dir``; returns that version.

    ``history`` may be the table's own current version: it is only read, and
    stays the current one until the new version is complete.
    """
    merged = merge_event_panel(history, monthly_panel(events))
    write_new_version(merged, table_dir, ("state", "year", "month"))
    return current_history(history.sparkSession, table_dir)


def merge_events_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table with new months added and revised months replaced from the event catalog."""
    events = read_table(spark, data_dir, "quake_events")
    return update_history(cleaned_history(spark, data_dir), events, job_dir(spark, data_dir, "history"))


MERGE_EVENTS_INTO_HISTORY_SQL = f"""
WITH n AS (SELECT * FROM ({sql.STATE_PANEL}) WHERE isfinite(max_mag)),
o AS (
  SELECT * FROM ({sql.CLEAN_HISTORY})
  QUALIFY row_number() OVER (PARTITION BY state, year, month
                             ORDER BY quake_count DESC, max_mag DESC, label_quake_ge_4 DESC) = 1
)
SELECT state, year, month, quake_count, max_mag, label_quake_ge_4, true AS from_events FROM n
UNION ALL
SELECT state, year, month, quake_count, max_mag, label_quake_ge_4, false AS from_events
FROM o ANTI JOIN n USING (state, year, month)
"""


def refresh_store_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update history, forecast anew, publish the store, and show each key's
    measures beside the probability that the earlier store gives for it."""
    out = job_dir(spark, data_dir, "regular")
    events = read_table(spark, data_dir, "quake_events")
    updated = update_history(cleaned_history(spark, data_dir), events, f"{out}/history")
    run = run_forecast(updated.drop("from_events"), f"{out}/forecast", "state", split_method="hash")
    table = serving.publish(serving.serving_rows(run.scored), f"{out}/serving")
    write_new_version(serving.encode_cells(table, serving.run_seq()), f"{out}/cells", ("rowkey", "column"))
    earlier = decode_fixed(pivot_cells(read_table(spark, data_dir, "serving_cells")))
    earlier = earlier.select("rowkey", F.col("pred_prob_ge_4").alias("previous_prob"))
    return table.join(earlier, "rowkey", "left")
