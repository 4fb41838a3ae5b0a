"""Operators over the key-value store's cell dump.

A cell is ``(rowkey, column, value, seq)``; one put writes one row key's
cells under one ``seq`` and a higher ``seq`` is later. Values are raw bytes
whose encoding varies: counts are mostly eight-byte big-endian integers,
the other measures mostly decimal text, with stray binary doubles, four-byte
integers, empty values and junk.

All operators group by row key with a map-side partial aggregate, so a
heavily re-written key (one key can take a large share of all puts) is
reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.config import CELL_COUNT, CELL_LABEL, CELL_MAG, CELL_PROB
from tremorcast.functions.binary import be_float64, be_int32, be_int64, latin1_text
from tremorcast.functions.numbers import (
    DECIMAL_TEXT, JAVA_DOUBLE_TEXT, double_to_int_java, double_to_long_java,
    parse_decimal, parse_int_text, parse_long_text,
)
from tremorcast.functions.text import trim_space

RAW_COLUMNS = {
    "quake_count_raw": CELL_COUNT,
    "max_mag_raw": CELL_MAG,
    "label_raw": CELL_LABEL,
    "prob_raw": CELL_PROB,
}

# Keys a valid request can reach: two capital letters, a four-digit year
# and a month from 01 to 12.
WELL_FORMED_KEY = r"^[A-Z]{2}#[0-9]{4}#(0[1-9]|1[0-2])\z"


def pivot_cells(cells: DataFrame) -> DataFrame:
    """One row per row key with the latest raw value of each measure.

    Keys whose only cells are other columns still get a row (all nulls).
    """
    aggs = [
        F.max(F.when(F.col("column") == name, F.struct("seq", "value"))).getField("value").alias(out)
        for out, name in RAW_COLUMNS.items()
    ]
    return cells.groupBy("rowkey").agg(*aggs)


def _fixed_text_number(raw: Column) -> Column:
    text = latin1_text(raw)
    return (
        F.when(raw.isNull(), F.lit(0.0))
        .when(trim_space(text) == "", F.lit(0.0))
        .otherwise(parse_decimal(text))
    )


def fixed_measures() -> dict[str, Column]:
    """Fixed-encoding decoders of the four raw measure columns."""
    raw_count = F.col("quake_count_raw")
    count = (
        F.when(raw_count.isNull(), F.lit(0).cast("long"))
        .when(F.length(raw_count) >= 8, be_int64(raw_count))
    )
    label_d = _fixed_text_number(F.col("label_raw"))
    label = F.when(
        (label_d == F.floor(label_d)) & (label_d >= -2147483648.0) & (label_d <= 2147483647.0),
        label_d.cast("int"),
    )
    return {
        "quake_count": count,
        "max_mag": _fixed_text_number(F.col("max_mag_raw")),
        "label_quake_ge_4": label,
        "pred_prob_ge_4": _fixed_text_number(F.col("prob_raw")),
    }


def decode_fixed(pivoted: DataFrame, *kept: str) -> DataFrame:
    """Type each row with one fixed encoding per measure.

    Count: the signed big-endian integer of the first eight bytes (fewer
    bytes give null). Magnitude, label, probability: decimal text (empty
    gives 0; anything else gives null); a label must be a whole number in
    int range. ``decode_error`` flags a null measure. Absent cells are 0.
    Columns named in ``kept`` follow unchanged.
    """
    out = pivoted.select("rowkey", *[c.alias(n) for n, c in fixed_measures().items()], *kept)
    error = F.lit(False)
    for n in ("quake_count", "max_mag", "label_quake_ge_4", "pred_prob_ge_4"):
        error = error | F.col(n).isNull()
    return out.select("rowkey", *fixed_measures(), error.alias("decode_error"), *kept)


def _java_trim(text: Column) -> Column:
    """Java's ``String.trim``: strip characters up to U+0020."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def _java_double(text: Column) -> Column:
    return F.when(text.rlike(JAVA_DOUBLE_TEXT), text.try_cast("double"))


def _sniff_long(raw: Column) -> Column:
    t = _java_trim(latin1_text(raw))
    as_double = _java_double(t)
    return (
        F.when(raw.isNull(), F.lit(0).cast("long"))
        .when(F.length(raw) == 8, be_int64(raw))
        .when(t == "", F.lit(0).cast("long"))
        .otherwise(
            F.coalesce(
                parse_long_text(t),
                F.when(as_double.isNotNull(), double_to_long_java(as_double)),
                F.lit(0).cast("long"),
            )
        )
    )


def _sniff_double(raw: Column) -> Column:
    t = _java_trim(latin1_text(raw))
    return (
        F.when(raw.isNull(), F.lit(0.0))
        .when(F.length(raw) == 8, be_float64(raw))
        .otherwise(F.coalesce(_java_double(t), F.lit(0.0)))
    )


def _sniff_int(raw: Column) -> Column:
    t = _java_trim(latin1_text(raw))
    as_double = _java_double(t)
    return (
        F.when(raw.isNull(), F.lit(0))
        .when(F.length(raw) == 4, be_int32(raw))
        .when(t == "", F.lit(0))
        .otherwise(
            F.coalesce(
                parse_int_text(t),
                F.when(as_double.isNotNull(), double_to_int_java(as_double)),
                F.lit(0),
            )
        )
    )


def sniffed_measures() -> dict[str, Column]:
    """Length-sniffing decoders of the four raw measure columns."""
    return {
        "quake_count": _sniff_long(F.col("quake_count_raw")),
        "max_mag": _sniff_double(F.col("max_mag_raw")),
        "label_quake_ge_4": _sniff_int(F.col("label_raw")),
        "pred_prob_ge_4": _sniff_double(F.col("prob_raw")),
    }


def decode_sniffed(pivoted: DataFrame) -> DataFrame:
    """Type each row by guessing each value's encoding from its length.

    Count: exactly 8 bytes is binary, else text as long, else as a double
    truncated and clamped, else 0. Magnitude and probability: exactly 8
    bytes is an IEEE double, else text, else 0.0. Label: exactly 4 bytes is
    binary, else as the count with int bounds. Never null. Text that happens
    to be 8 (or 4) bytes long is misread as binary, as the guessing does.
    """
    return pivoted.select("rowkey", *[c.alias(n) for n, c in sniffed_measures().items()])


def cell_encoding(value: Column) -> Column:
    """'empty', 'numeric_text', 'binary4', 'binary8' or 'other_text'."""
    text = latin1_text(value)
    trimmed = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    numeric = text.rlike(r"^[\x00-\x7F]*\z") & trimmed.rlike(DECIMAL_TEXT)
    n = F.length(value)
    return (
        F.when(n == 0, "empty")
        .when(numeric, "numeric_text")
        .when(n == 4, "binary4")
        .when(n == 8, "binary8")
        .otherwise("other_text")
    )


def cell_encoding_profile(cells: DataFrame) -> DataFrame:
    """Per column name and encoding: cells and distinct row keys."""
    tagged = cells.select("column", "rowkey", cell_encoding(F.col("value")).alias("encoding"))
    return tagged.groupBy("column", "encoding").agg(
        F.count(F.lit(1)).alias("cells"), F.countDistinct("rowkey").alias("rowkeys")
    )


def malformed_keys(cells: DataFrame) -> DataFrame:
    """Row keys no valid request can reach, with their cell counts."""
    bad = cells.where(~F.col("rowkey").rlike(WELL_FORMED_KEY))
    return bad.groupBy("rowkey").agg(F.count(F.lit(1)).alias("cells"))


def cells_for_key(cells: DataFrame, key: str) -> DataFrame:
    """Cells of one exact row key; the filter reaches the Parquet scan."""
    return cells.where(F.col("rowkey") == F.lit(key))

