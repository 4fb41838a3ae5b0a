"""The state-month panel maintained from the event feed as a stream.

A row is accepted while its month is still open for revisions: until 30
days after the first instant of the month following its event month. Later
rows are counted as too late and dropped.

Each micro-batch is merged with ``foreachBatch`` into two tables under the
job folder:

* ``events`` -- the latest accepted revision of every event, partitioned by
  event month (``em`` = year * 100 + month);
* ``panel``  -- the state-month panel, small (states x months), kept as
  numbered versions.

A batch touches the months of its own rows plus the months where earlier
revisions of its events were stored (a revision may move an event to
another month). Only those month partitions of the event table are read,
merged and overwritten (dynamic partition overwrite), and only their panel
rows are recomputed, so a batch costs in proportion to the months it
touches, not to the whole history. Keeping the newest revision is
idempotent, so replaying a batch after a stop -- even one stopped half-way
through a write -- converges to the same tables; panel version ``b + 1`` is
always built from the newest version at or below ``b``; the stream
checkpoint records which batches are done, and late-row counts are written
per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import events as ev
from tremorcast.operators.keyed_events import merge_rows
from tremorcast.plans import sql
from tremorcast.sources.storage import job_dir, list_versions, resumable_dir, write_version
from tremorcast.sources.tables import table_path
from tremorcast.streaming.sources import table_stream

PANEL_SCHEMA = (
    "state string, year int, month int, quake_count bigint, max_mag double, label_quake_ge_4 int"
)
REVISION_DAYS = 30


def accepted(events: DataFrame, days: int = REVISION_DAYS) -> F.Column:
    """Whether a feed row arrives while its event month is open."""
    deadline = F.date_add(F.add_months(F.trunc(F.to_date("event_time"), "MM"), 1), days)
    return F.col("ingested_at") < deadline.cast("timestamp_ntz")


class PanelStreamWriter:
    """``foreachBatch`` handler that keeps the event and panel tables."""

    def __init__(self, root: str):
        self.events_dir = f"{root}/events"
        self.panel_dir = f"{root}/panel"
        self.late_dir = f"{root}/late"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("_ok", accepted(batch)).checkpoint(eager=True)
        late = batch.where(~F.col("_ok")).agg(F.count(F.lit(1)).alias("late_rows"))
        late.select(F.lit(batch_id).cast("long").alias("batch_id"), "late_rows").write.mode(
            "overwrite"
        ).parquet(f"{self.late_dir}/batch={batch_id}")

        merged, touched = merge_rows(batch.where(F.col("_ok")).drop("_ok"), self.events_dir)
        if not touched:
            return
        recomputed = ev.monthly_panel(merged.drop("em"))
        earlier_panel = [v for v in list_versions(spark, self.panel_dir) if v <= batch_id]
        if earlier_panel:
            previous = spark.read.schema(PANEL_SCHEMA).parquet(f"{self.panel_dir}/v={earlier_panel[-1]}")
            kept = previous.where(~(F.col("year") * 100 + F.col("month")).isin(touched))
            recomputed = kept.unionByName(recomputed)
        write_version(recomputed, self.panel_dir, batch_id + 1)


def run_panel_stream(source: DataFrame, root: str, available_now: bool = True):
    """Start the panel stream from ``source`` with its checkpoint and
    tables under ``root``; returns the streaming query."""
    writer = (
        source.writeStream.foreachBatch(PanelStreamWriter(root))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_panel(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed panel version under ``root``."""
    versions = list_versions(spark, f"{root}/panel")
    if not versions:
        return spark.createDataFrame([], PANEL_SCHEMA)
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{root}/panel/v={versions[-1]}")


def late_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped as too late, per micro-batch."""
    return spark.read.schema("batch_id bigint, late_rows bigint").parquet(f"{root}/late/*")


def stream_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available feed files as a stream and return the panel."""
    root = resumable_dir(spark, job_dir(spark, data_dir, "streams", "monthly_panel"), table_path(data_dir, "quake_events"))
    query = run_panel_stream(table_stream(spark, data_dir, "quake_events"), root)
    query.awaitTermination()
    return current_panel(spark, root)


_ACCEPTED_EVENTS = f"""
SELECT * FROM quake_events
WHERE ingested_at < date_trunc('month', event_time) + INTERVAL 1 MONTH + INTERVAL {REVISION_DAYS} DAY
"""

STREAM_MONTHLY_PANEL_SQL = sql.STATE_PANEL.replace("FROM quake_events", f"FROM ({_ACCEPTED_EVENTS})")
