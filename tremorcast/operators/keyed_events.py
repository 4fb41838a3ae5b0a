"""A keyed event table that keeps the latest revision of every event,
partitioned by event month.

Merging a set of feed rows touches the months of those rows plus the months
where earlier revisions of the same events are stored (a revision may move
an event to another month). Only those month partitions are read, merged
and overwritten (dynamic partition overwrite), so a merge costs in
proportion to the months it touches rather than to the whole table.
Keeping the newest revision is idempotent, so re-applying the same rows --
for example after a stop half-way through a write -- converges to the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorcast.operators import events as ev
from tremorcast.sources.storage import path_exists
from tremorcast.sources.tables import SCHEMAS

STATE_SCHEMA = T.StructType(SCHEMAS["quake_events"].fields + [T.StructField("em", T.IntegerType())])


def event_month(c: str = "event_time") -> F.Column:
    """Partition value of an event: year * 100 + month of ``c``, 0 without a time."""
    return F.coalesce(F.year(c) * 100 + F.month(c), F.lit(0)).alias("em")


def read_state(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored table with its ``em`` column, or None before the first merge."""
    if not path_exists(spark, table_dir):
        return None
    # A month that lost its last event holds one row without an id.
    return spark.read.schema(STATE_SCHEMA).parquet(table_dir).where(F.col("event_id").isNotNull())


def read_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table with the feed's columns."""
    state = read_state(spark, table_dir)
    if state is None:
        return spark.createDataFrame([], SCHEMAS["quake_events"])
    return state.drop("em")


def merge_rows(rows: DataFrame, table_dir: str) -> tuple[DataFrame, list[int]]:
    """Merge feed ``rows`` into the table at ``table_dir``.

    Returns the merged rows of the touched months (checkpointed) and the
    touched months. A stored row is replaced only by a newer revision.
    """
    spark = rows.sparkSession
    fresh = ev.latest_event_revisions(rows)
    stored = read_state(spark, table_dir)
    months = fresh.select(event_month())
    if stored is not None:
        earlier = stored.select("event_id", "em").join(fresh.select("event_id"), "event_id", "left_semi")
        months = months.union(earlier.select("em"))
    # At most one value per calendar month: a small, bounded list.
    touched = sorted(r["em"] for r in months.distinct().collect())
    if not touched:
        return fresh.withColumn("em", event_month()), []
    merged = fresh
    if stored is not None:
        merged = ev.latest_event_revisions(
            stored.where(F.col("em").isin(touched)).drop("em").unionByName(fresh)
        )
    # Materialise before overwriting the partitions that were just read.
    merged = merged.withColumn("em", event_month()).checkpoint(eager=True)
    # Overwriting replaces only months that have rows, so emptied ones get a row without an id.
    months = spark.createDataFrame([(m,) for m in touched], "em int")
    emptied = months.join(merged, "em", "left_anti")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        merged.unionByName(emptied, allowMissingColumns=True)
        .repartitionByRange(n, "em", "event_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("em").parquet(table_dir)
    )
    return merged, touched
