"""Lookup requests answered and counted as they arrive.

Requests are a stream; the serving store and the state codes are static
tables joined to it (stream-static joins keep no state). Answers go to a
file sink whose commit log, kept with the checkpoint, makes every request
row appear exactly once even across restarts.

Hourly counts close each window an hour after its end: a row counts only
when it arrives (``received_at``) before then.
Updated window counts are merged per micro-batch into a versioned table,
idempotently per batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import cells as C
from tremorcast.operators import lookup as L
from tremorcast.operators import requests as R
from tremorcast.plans import sql
from tremorcast.plans.requests import LOOKUP_REPORT_TEXT_SQL
from tremorcast.sources.storage import job_dir, list_versions, path_exists, resumable_dir, write_version
from tremorcast.sources.tables import read_table, table_path
from tremorcast.streaming.sources import table_stream

COUNT_SCHEMA = "window_start timestamp_ntz, status string, requests bigint"
STATE_SCHEMA = COUNT_SCHEMA + ", last_arrival timestamp_ntz"
CLOSED_SCHEMA = COUNT_SCHEMA + ", batch_id bigint"
ANSWER_SCHEMA = (
    "request_id bigint, status string, state string, year string, month string, rowkey string, "
    "quake_count bigint, max_mag string, quake_occurred string, pred_prob_percent string"
)


def _state_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a stream over the requests keeps its state; new if a table it used was replaced."""
    tables = [table_path(data_dir, table) for table in ("lookup_requests", "serving_cells", "state_codes")]
    return resumable_dir(spark, job_dir(spark, data_dir, "streams", name), *tables)


def _static(df: DataFrame, streaming: bool) -> DataFrame:
    """The static side of a stream-static join, computed once.

    A stream re-runs the static side's plan on every micro-batch; pivoting
    and decoding the whole cell dump each time would dominate. It is
    checkpointed once when the stream starts (into the shared checkpoint
    folder) and every micro-batch reads the materialised rows.
    """
    return df.checkpoint(eager=True) if streaming else df


def answer_stream(requests: DataFrame, cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Text-profile answers for a stream (or table) of requests."""
    streaming = requests.isStreaming
    fields = R.with_request_fields(requests, codes)
    store = _static(C.decode_fixed(C.pivot_cells(cells)), streaming)
    return L.report_text(fields, store)


def run_lookup_stream(requests: DataFrame, cells: DataFrame, codes: DataFrame, root: str,
                      available_now: bool = True):
    """Append answers to the Parquet table ``root/answers``."""
    answers = answer_stream(requests, cells, codes)
    writer = (
        answers.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/answers")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_lookup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every available request as a stream; returns the answers."""
    root = _state_dir(spark, data_dir, "lookup_reports")
    query = run_lookup_stream(
        table_stream(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "serving_cells"),
        read_table(spark, data_dir, "state_codes"),
        root,
    )
    query.awaitTermination()
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{root}/answers")


def hourly_counts(requests: DataFrame, cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Per hour of ``requested_at`` and text-profile status: request rows
    that arrived within an hour after the window closed.

    Only a row's own times decide whether it counts, so a sender with a
    wrong clock affects no other request.
    """
    fields = R.with_request_fields(requests, codes)
    classified = R.classify_profile(fields, cells.select("rowkey"), "text")
    sent = _micros(F.col("requested_at"))
    window_end = sent - F.pmod(sent, F.lit(HOUR_US)) + F.lit(HOUR_US)
    on_time = classified.where(_micros(F.col("received_at")) < window_end + F.lit(HOUR_US))
    start = F.timestamp_add("MICROSECOND", sent - F.pmod(sent, F.lit(HOUR_US)), F.lit(_EPOCH).cast("timestamp_ntz"))
    return on_time.groupBy(start.alias("window_start"), F.col("status_text").alias("status")).agg(
        F.count(F.lit(1)).alias("requests"), F.max("received_at").alias("last_arrival")
    )


_EPOCH = "1970-01-01 00:00:00"
HOUR_US = 3_600_000_000


def _micros(c: Column) -> Column:
    """Microseconds of a wall-clock time since 1970-01-01 00:00."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


class CountTableWriter:
    """``foreachBatch`` handler for the hourly counts.

    Each micro-batch is counted on its own and added to a versioned table (version
    ``b + 1`` built from the newest version at or below ``b``, so a replayed
    batch rewrites the same version). Windows whose close time -- end plus
    the allowed lateness -- has been passed by the latest arrival seen are
    appended once to an emitted-windows log, written per batch id.
    """

    def __init__(self, root: str, cells: DataFrame, codes: DataFrame):
        self.cells, self.codes = cells, codes
        self.table_dir = f"{root}/counts"
        self.closed_dir = f"{root}/closed"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in list_versions(spark, self.table_dir) if v <= batch_id]
        prev = (
            spark.read.schema(STATE_SCHEMA).parquet(f"{self.table_dir}/v={earlier[-1]}")
            if earlier else spark.createDataFrame([], STATE_SCHEMA)
        )
        keys = ["window_start", "status"]
        added = hourly_counts(batch, self.cells, self.codes)
        merged = prev.unionByName(added).groupBy(*keys).agg(
            F.sum("requests").alias("requests"), F.max("last_arrival").alias("last_arrival")
        )
        write_version(merged, self.table_dir, batch_id + 1)
        merged = spark.read.schema(STATE_SCHEMA).parquet(f"{self.table_dir}/v={batch_id + 1}")
        high_water = merged.agg(F.max("last_arrival")).first()[0]
        if high_water is None:
            return
        closes = F.col("window_start") + F.expr("INTERVAL 2 HOURS")
        closed = merged.where(closes <= F.lit(high_water.isoformat()).cast("timestamp_ntz"))
        if path_exists(spark, self.closed_dir):
            emitted = spark.read.schema(CLOSED_SCHEMA).parquet(self.closed_dir).where(F.col("batch_id") < batch_id)
            closed = closed.join(emitted.select(*keys), keys, "left_anti")
        closed.select(*keys, "requests", F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
            "overwrite"
        ).parquet(f"{self.closed_dir}/batch={batch_id}")


def run_hourly_counts(requests: DataFrame, cells: DataFrame, codes: DataFrame, root: str,
                      available_now: bool = True):
    writer = (
        requests.writeStream.foreachBatch(CountTableWriter(root, cells, codes))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    versions = list_versions(spark, f"{root}/counts")
    if not versions:
        return spark.createDataFrame([], COUNT_SCHEMA)
    stored = spark.read.schema(STATE_SCHEMA).parquet(f"{root}/counts/v={versions[-1]}")
    return stored.select("window_start", "status", "requests")


def emitted_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows in the order they closed: each appears once, with the
    micro-batch that emitted it."""
    if not path_exists(spark, f"{root}/closed"):
        return spark.createDataFrame([], CLOSED_SCHEMA)
    return spark.read.schema(CLOSED_SCHEMA).parquet(f"{root}/closed")


def request_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all available requests per hour and status as a stream."""
    root = _state_dir(spark, data_dir, "hourly_counts")
    query = run_hourly_counts(
        table_stream(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "serving_cells"),
        read_table(spark, data_dir, "state_codes"),
        root,
    )
    query.awaitTermination()
    return current_counts(spark, root)




REQUEST_COUNTS_HOURLY_SQL = f"""
SELECT date_trunc('hour', requested_at) AS window_start, status_text AS status, count(*) AS requests
FROM ({sql.CLASSIFIED_REQUESTS})
WHERE received_at < date_trunc('hour', requested_at) + INTERVAL 2 HOUR
GROUP BY 1, 2
"""


# Answers of the stream equal the batch text-profile report.
STREAM_LOOKUP_REPORTS_SQL = LOOKUP_REPORT_TEXT_SQL
