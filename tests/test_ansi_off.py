"""The parsing and decoding rules give the same answers with ANSI mode off
(the Spark 3 default), where invalid casts return null instead of failing."""

import struct

import pytest
from pyspark.sql import functions as F

from tremorcast.functions import numbers as N
from tremorcast.operators import cells as C
from tremorcast.operators import history


@pytest.fixture()
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_history_parsing_without_ansi(ansi_off):
    spark = ansi_off
    raw = spark.createDataFrame(
        [("CA", 2020, 1, 3, " 4.5 ", 1), ("CA", 2020, 2, 3, "4,1", 0), ("CA", 2020, 3, 3, "NaN", 0)],
        "state string, year int, month int, quake_count bigint, max_mag string, label_quake_ge_4 int",
    )
    clean = history.clean_history(history.load_history_panel(raw))
    assert [r.max_mag for r in clean.collect()] == [4.5]


def test_cell_decoding_without_ansi(ansi_off):
    spark = ansi_off
    rows = [("K", "s:quake_count", b"1e30", 1), ("K", "s:max_mag", b"n/a", 1),
            ("K", "s:label_quake_ge_4", b"99999999999", 1), ("K", "s:pred_prob_ge_4", struct.pack(">d", 0.25), 1)]
    piv = C.pivot_cells(spark.createDataFrame(rows, "rowkey string, column string, value binary, seq bigint"))
    f = C.decode_fixed(piv).first()
    s = C.decode_sniffed(piv).first()
    assert (f.quake_count, f.max_mag, f.label_quake_ge_4, f.pred_prob_ge_4) == (None, None, None, None)
    assert (s.quake_count, s.max_mag, s.label_quake_ge_4, s.pred_prob_ge_4) == (
        9223372036854775807, 0.0, 2147483647, 0.25)


def test_formatting_without_ansi(ansi_off):
    df = ansi_off.createDataFrame([(0.125,), (1e-4,)], "x double")
    r = N.with_double_text(df, "x", "j", "java").select(
        "j", N.format_two_decimals_half_away(F.col("x")).alias("a")).collect()
    assert [(x.j, x.a) for x in r] == [("0.125", "0.13"), ("1.0E-4", "0.00")]
