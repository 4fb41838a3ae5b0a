"""Operators over scored panels: projection, previews and risk ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

SCORED_COLUMNS = (
    "state", "year", "month", "quake_count", "max_mag", "label_quake_ge_4", "pred_prob_ge_4",
)

SCORED_SCHEMA = T.StructType([
    T.StructField("state", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("quake_count", T.LongType(), True),
    T.StructField("max_mag", T.DoubleType(), True),
    T.StructField("label_quake_ge_4", T.IntegerType(), True),
    T.StructField("pred_prob_ge_4", T.DoubleType(), True),
])


def project_scored(df: DataFrame) -> DataFrame:
    """The six panel columns and the positive-class probability, in order."""
    return df.select(*SCORED_COLUMNS)


def future_only(scored: DataFrame, max_year: int) -> DataFrame:
    """Scored rows after the last history year."""
    return scored.where(F.col("year") > F.lit(max_year))


def preview_forecast(scored: DataFrame, max_year: int, n: int = 20) -> DataFrame:
    """First ``n`` future rows by year, state, month: a display sample."""
    return future_only(scored, max_year).orderBy("year", "state", "month").limit(n)


def preview_grid(grid: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` future-grid rows by state, year, month."""
    return grid.orderBy("state", "year", "month").limit(n)


def top_risk_months(future: DataFrame, n: int = 5, entity: str = "state") -> DataFrame:
    """Per entity, the ``n`` future months with the highest score, ties by
    earlier year then month.

    Each entity has at most one row per future month, so a window group is
    bounded by the horizon (12 rows a year), whatever the data size.
    """
    w = Window.partitionBy(entity).orderBy(
        F.col("pred_prob_ge_4").desc(), F.col("year").asc(), F.col("month").asc()
    )
    ranked = future.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(entity, "rank", "year", "month", "pred_prob_ge_4")


def write_scored(scored: DataFrame, target: str) -> DataFrame:
    """Replace the scored table at ``target`` (a path or a catalog table
    name) and return it as read back.

    The input must not be read from ``target`` itself; a rerun with the
    same input leaves an identical table.
    """
    from tremorcast.sources.tables import _is_path, write_table

    write_table(project_scored(scored), target)
    spark = scored.sparkSession
    if _is_path(target):
        return spark.read.schema(SCORED_SCHEMA).parquet(target)
    return spark.table(target)


def preview_holdout(predictions: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` scored test rows by state, year, month, label and count,
    with the class-probability vector as an array and the predicted class.

    ``predictions`` carries MLlib's ``probability`` vector and
    ``prediction``; the vector is turned into an array in the JVM.
    """
    from pyspark.ml.functions import vector_to_array

    ordered = predictions.orderBy("state", "year", "month", "label_quake_ge_4", "quake_count").limit(n)
    return ordered.select(
        "state", "year", "month", "label_quake_ge_4",
        vector_to_array("probability").alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )
