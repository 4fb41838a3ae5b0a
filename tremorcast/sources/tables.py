"""Fixed schemas of the input tables and a reader that enforces them.

Every table is read with an explicit ``StructType``: no schema inference, so
a stray file with a different layout fails at read time instead of silently
changing column types downstream. Only the columns a job selects reach the
Parquet scan (Catalyst prunes the rest), and filters on them are pushed into
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw event catalog feed; one row per delivered revision of an event.
    "quake_events": _schema(
        ("event_id", _L), ("source_code", _S), ("state", _S), ("zone_id", _L),
        ("event_time", _TS), ("updated_at", _TS), ("ingested_at", _TS),
        ("mag", _D), ("mag_type", _S), ("depth_km", _D),
        ("latitude", _D), ("longitude", _D), ("place", _S), ("status", _S),
    ),
    # Seismic zone dimension.
    "seismic_zones": _schema(
        ("zone_id", _L), ("state", _S), ("zone_name", _S),
        ("center_lat", _D), ("center_lon", _D), ("radius_km", _D),
    ),
    # State-month history panel as stored; the magnitude is text.
    "state_month_history": _schema(
        ("state", _S), ("year", _I), ("month", _I),
        ("quake_count", _L), ("max_mag", _S), ("label_quake_ge_4", _I),
    ),
    # Raw lookup requests; the key fields are unparsed text.
    "lookup_requests": _schema(
        ("request_id", _L), ("state", _S), ("year", _S), ("month", _S),
        ("requested_at", _TS), ("received_at", _TS),
    ),
    # Cell dump of the key-value serving store.
    "serving_cells": _schema(
        ("rowkey", _S), ("column", _S), ("value", T.BinaryType()), ("seq", _L),
    ),
    # Code list of states, districts and territories.
    "state_codes": _schema(("code", _S), ("kind", _S), ("lower48", T.BooleanType())),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_path(source: str) -> bool:
    return "/" in source or "\\" in source or ":" in source


def scan_panel(spark: SparkSession, source: str, name: str = "state_month_history") -> DataFrame:
    """Read a whole panel-shaped table by catalog name or by path.

    A path is read as Parquet with the fixed schema of ``name``; a catalog
    table is read as stored and cast to that schema, so downstream jobs
    always see the same column types.
    """
    schema = SCHEMAS[name]
    if _is_path(source):
        return spark.read.schema(schema).parquet(source)
    table = spark.table(source)
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write ``df`` to a path (Parquet) or to a catalog table by name."""
    writer = df.write.mode(mode)
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.format("parquet").saveAsTable(target)
