"""Future months: calendar, placeholder grid and the extended panel.

The grid starts in the January after the last history year and runs to the
horizon, for every entity of cleaned history. Each entity row is expanded
with ``explode(sequence(...))`` so the expansion is spread over the
entities' partitions and no cartesian join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorcast.config import HORIZON_YEAR


def future_calendar(spark: SparkSession, max_year: int, horizon: int = HORIZON_YEAR) -> DataFrame:
    """Every (year, month) from January of ``max_year + 1`` to December of
    ``horizon``; empty, with the same columns, once the horizon is reached."""
    years = spark.range(max_year + 1, max(max_year + 1, horizon + 1))
    return years.select(
        F.col("id").cast("int").alias("year"),
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
    )


def grid_schema(entity: str, entity_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField(entity, entity_type, True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("quake_count", T.LongType(), False),
        T.StructField("max_mag", T.DoubleType(), False),
        T.StructField("label_quake_ge_4", T.IntegerType(), False),
    ])


def future_grid(
    clean: DataFrame, max_year: int, horizon: int = HORIZON_YEAR, entity: str = "state"
) -> DataFrame:
    """One placeholder row per entity of ``clean`` and future month, with
    zero count, magnitude 0.0 and label 0."""
    entities = clean.select(entity).distinct()
    if max_year >= horizon:
        schema = grid_schema(entity, clean.schema[entity].dataType)
        return clean.sparkSession.createDataFrame([], schema)
    first = (max_year + 1) * 12
    last = horizon * 12 + 11
    expanded = entities.withColumn("_m", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return expanded.select(
        entity,
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        F.lit(0).cast("long").alias("quake_count"),
        F.lit(0.0).alias("max_mag"),
        F.lit(0).alias("label_quake_ge_4"),
    )


def extend_panel(clean: DataFrame, grid: DataFrame) -> DataFrame:
    """Cleaned history followed by the future grid, duplicates kept, with
    ``is_future`` telling them apart."""
    hist = clean.withColumn("is_future", F.lit(False))
    fut = grid.withColumn("is_future", F.lit(True))
    return hist.unionByName(fut)
