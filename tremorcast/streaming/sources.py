"""Stream sources over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tremorcast.sources.tables import SCHEMAS


def _file_stream(spark: SparkSession, name: str, files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its files.

    The table is the file (or folder of files) ``<name>.parquet``; the
    path is given as a glob that matches exactly that name, which the file
    source accepts for a single file. Each micro-batch takes all new files,
    or at most ``files_per_trigger``, oldest first.
    """
    return _file_stream(spark, name, files_per_trigger).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file of a landing folder as a stream, with the
    fixed schema of table ``name``."""
    return _file_stream(spark, name, files_per_trigger).parquet(folder)
