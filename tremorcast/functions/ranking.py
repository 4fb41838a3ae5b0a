"""Distributed global ordering: positions and running totals.

``Window.orderBy`` without a partition moves every row into one task. These
helpers keep the work spread out: the frame is range-partitioned on the
order columns (so partition ``i`` holds smaller keys than partition
``i + 1``), each partition is sorted locally, and a per-partition row count
-- one small row per partition, a size bounded by the partition count and
therefore safe to broadcast -- gives every partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_part_id"
_LOCAL = "_local_pos"


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id()
    )
    # Positions must not change if a stage is recomputed: fix them once.
    return ranged.checkpoint(eager=True)


def with_global_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (include a tie-breaker) for the result
    to be deterministic.
    """
    ranged = _ranged(df, order, partitions)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(_PID, "_offset", "_first")
    out = ranged.join(F.broadcast(offsets), _PID)
    return out.withColumn(name, F.col("_offset") + F.col(_LOCAL) - F.col("_first")).drop(
        _PID, _LOCAL, "_offset", "_first"
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: Sequence[str],
    prefix: str = "before_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each column ``v``: the sum of ``v`` over all
    rows strictly before this one in ``order`` (a total order)."""
    ranged = _ranged(df, order, partitions)
    totals = ranged.groupBy(_PID).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before_parts = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        *[F.coalesce(F.sum(f"_t_{v}").over(before_parts), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    within = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), _PID)
    for v in values:
        out = out.withColumn(
            prefix + v, F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))
        )
    return out.drop(_PID, _LOCAL, *[f"_o_{v}" for v in values])
