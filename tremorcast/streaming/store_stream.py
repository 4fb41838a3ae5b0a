"""The serving store kept current from a stream of cells.

Cells may arrive in any order. The stream's state holds the newest cell of
every key and measure, so a cell that arrives after a newer one changes
nothing, and none is dropped for being late. Each micro-batch appends the keys it
changed to the store as a new set of files; now and then all sets are merged
into one. Taking the newest cell twice changes nothing, so readers may merge
whatever complete sets they find: a lookup that is already running answers
from cells written after it started.

For more keys than fit in the executors' memory, keep the state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import cells as C
from tremorcast.operators import lookup as L
from tremorcast.operators import requests as R
from tremorcast.operators.keyed_store import rows_of_keys, sorted_by_key, write_options
from tremorcast.plans import sql
from tremorcast.sources.storage import job_dir, list_versions, resumable_dir, write_version
from tremorcast.sources.tables import table_path
from tremorcast.streaming.sources import table_stream

_CELL = "struct<seq: bigint, value: binary>"
STORE_SCHEMA = ", ".join(["rowkey string", *(f"{name} {_CELL}" for name in C.RAW_COLUMNS), "last_seq bigint"])
# Sets of changed keys that a reader merges at most.
CHANGES_PER_MERGE = 50


def newest_cells(cells: DataFrame) -> DataFrame:
    """Per row key the newest cell of each measure and the latest write of any column."""
    newest = [F.max(F.when(F.col("column") == name, F.struct("seq", "value"))).alias(c) for c, name in C.RAW_COLUMNS.items()]
    return cells.groupBy("rowkey").agg(*newest, F.max("seq").alias("last_seq"))


def _merged(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """The newest cells over all complete sets of changes, of all keys or of those in ``keys``."""
    merged = list_versions(spark, f"{root}/merged")
    paths = [f"{root}/merged/v={merged[-1]}"] if merged else []
    paths += [f"{root}/changes/v={v}" for v in list_versions(spark, f"{root}/changes") if not merged or v > merged[-1]]
    if not paths:
        return spark.createDataFrame([], STORE_SCHEMA)
    rows = spark.read.schema(STORE_SCHEMA).parquet(*paths)
    if keys is not None:
        rows = rows_of_keys(rows, keys)
    return rows.groupBy("rowkey").agg(*(F.max(c).alias(c) for c in rows.columns[1:]))


def current_store(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """The store as it stands: decoded measures per row key, and ``last_seq``.

    With ``keys``, only the rows of these keys, without reading the rest."""
    cells = _merged(spark, root, keys)
    raw = cells.select("rowkey", *(F.col(c)["value"].alias(c) for c in C.RAW_COLUMNS), "last_seq")
    return C.decode_fixed(raw, "last_seq")


class StoreWriter:
    """``foreachBatch`` handler that adds the changed keys of a micro-batch to the store."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark, version = changed.sparkSession, batch_id + 1
        # A batch that is repeated after a stop changes the same keys in the same way.
        if version not in list_versions(spark, f"{self.root}/changes"):
            write_version(changed, f"{self.root}/changes", version)
        if version % CHANGES_PER_MERGE == 0 and version not in list_versions(spark, f"{self.root}/merged"):
            write_version(sorted_by_key(_merged(spark, self.root)), f"{self.root}/merged", version, **write_options())


def run_store_stream(cells: DataFrame, root: str, available_now: bool = True):
    """Keep the store below ``root`` current from a stream of ``cells``; returns the streaming query."""
    writer = newest_cells(cells).writeStream.outputMode("update").foreachBatch(StoreWriter(root))
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class LiveAnswers:
    """``foreachBatch`` handler that answers requests from the store as it stands at that moment."""

    def __init__(self, store_root: str, codes: DataFrame, answers_dir: str):
        self.store_root, self.codes, self.answers_dir = store_root, codes, answers_dir

    def __call__(self, requests: DataFrame, batch_id: int) -> None:
        fields = R.with_request_fields(requests, self.codes)
        store = current_store(requests.sparkSession, self.store_root, fields.select("key_text"))
        answers = L.report_text(fields, store)
        write_version(answers, self.answers_dir, batch_id + 1)


def run_live_lookups(requests: DataFrame, store_root: str, codes: DataFrame, root: str, available_now: bool = False):
    """Answer a stream of requests from a store that another stream keeps
    current; every micro-batch's answers are a version of ``root/answers``."""
    writer = requests.writeStream.foreachBatch(LiveAnswers(store_root, codes, f"{root}/answers"))
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_serving_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available cells as a stream and return the store."""
    root = resumable_dir(spark, job_dir(spark, data_dir, "streams", "serving_store"), table_path(data_dir, "serving_cells"))
    run_store_stream(table_stream(spark, data_dir, "serving_cells"), root).awaitTermination()
    return current_store(spark, root)


STREAM_SERVING_STORE_SQL = f"""
SELECT f.*, s.last_seq FROM ({sql.FIXED_DECODED}) f
JOIN (SELECT rowkey, max(seq) AS last_seq FROM serving_cells GROUP BY rowkey) s ON s.rowkey = f.rowkey
"""
