"""Store cells: pivoting, both decoders, encoding profile, round trips."""

import struct

from pyspark.sql import functions as F

from tremorcast.operators import cells as C
from tremorcast.operators import serving as S
from tremorcast.operators.lookup import risk_report

CELLS = "rowkey string, column string, value binary, seq bigint"


def cells_of(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def decode_one(spark, column, value):
    """Decode a row holding a single cell plus a valid count."""
    rows = [("K", column, value, 1)]
    if column != "s:quake_count":
        rows.append(("K", "s:quake_count", struct.pack(">q", 1), 1))
    piv = C.pivot_cells(cells_of(spark, rows))
    return C.decode_fixed(piv).first(), C.decode_sniffed(piv).first()


def test_pivot_latest_wins_and_ignored_columns(spark):
    rows = [
        ("A", "s:max_mag", b"1.0", 1), ("A", "s:max_mag", b"2.0", 3), ("A", "s:max_mag", b"2.0", 3),
        ("A", "s:max_mag", b"1.5", 2), ("B", "s:note", b"x", 5), ("a", "s:max_mag", b"9", 1),
    ]
    got = {r.rowkey: r for r in C.pivot_cells(cells_of(spark, rows)).collect()}
    assert set(got) == {"A", "B", "a"}
    assert bytes(got["A"].max_mag_raw) == b"2.0"
    assert got["B"].max_mag_raw is None and got["B"].quake_count_raw is None


def test_absent_cells_in_existing_row_are_zero(spark):
    piv = C.pivot_cells(cells_of(spark, [("K", "s:note", b"x", 1)]))
    f = C.decode_fixed(piv).first()
    s = C.decode_sniffed(piv).first()
    assert (f.quake_count, f.max_mag, f.label_quake_ge_4, f.pred_prob_ge_4, f.decode_error) == (0, 0.0, 0, 0.0, False)
    assert (s.quake_count, s.max_mag, s.label_quake_ge_4, s.pred_prob_ge_4) == (0, 0.0, 0, 0.0)


def test_count_decoding_cases(spark):
    cases = [
        (bytes.fromhex("000000000000002A"), 42, 42),
        (bytes.fromhex("FFFFFFFFFFFFFFFE"), -2, -2),
        (b" 42 ", None, 42),
        (b"3.7", None, 3),
        (b"1e30", None, 9223372036854775807),
        (b"12345678", 3544952156018063160, 3544952156018063160),
    ]
    for value, fixed, sniffed in cases:
        f, s = decode_one(spark, "s:quake_count", value)
        assert f.quake_count == fixed, value
        assert (f.decode_error is True) == (fixed is None)
        assert s.quake_count == sniffed, value


def test_magnitude_probability_and_label_cases(spark):
    f, s = decode_one(spark, "s:max_mag", b"4.5")
    assert (f.max_mag, s.max_mag) == (4.5, 4.5)
    f, s = decode_one(spark, "s:max_mag", bytes.fromhex("4012000000000000"))
    assert f.max_mag is None and f.decode_error and s.max_mag == 4.5
    f, s = decode_one(spark, "s:max_mag", b"")
    assert (f.max_mag, s.max_mag) == (0.0, 0.0)
    f, s = decode_one(spark, "s:max_mag", b"n/a")
    assert f.max_mag is None and s.max_mag == 0.0
    f, s = decode_one(spark, "s:pred_prob_ge_4", b"0.123456")
    assert f.pred_prob_ge_4 == 0.123456
    assert abs(s.pred_prob_ge_4 - 1.3037e-76) < 1e-79
    f, s = decode_one(spark, "s:label_quake_ge_4", bytes.fromhex("00000001"))
    assert f.label_quake_ge_4 is None and s.label_quake_ge_4 == 1
    f, s = decode_one(spark, "s:label_quake_ge_4", b"1.0")
    assert (f.label_quake_ge_4, s.label_quake_ge_4) == (1, 1)
    f, s = decode_one(spark, "s:label_quake_ge_4", b"1.00")
    assert (f.label_quake_ge_4, s.label_quake_ge_4) == (1, 825110576)


def test_encoding_profile(spark):
    rows = [
        ("A", "s:max_mag", b"", 1), ("A", "s:max_mag", b" 4.50\n", 2), ("B", "s:max_mag", b"n/a", 1),
        ("A", "s:quake_count", struct.pack(">q", 7), 1), ("B", "s:label_quake_ge_4", struct.pack(">i", 1), 1),
        ("C", "s:quake_count", struct.pack(">q", 7), 1),
    ]
    got = {(r.column, r.encoding): (r.cells, r.rowkeys) for r in C.cell_encoding_profile(cells_of(spark, rows)).collect()}
    assert got == {
        ("s:max_mag", "empty"): (1, 1), ("s:max_mag", "numeric_text"): (1, 1), ("s:max_mag", "other_text"): (1, 1),
        ("s:quake_count", "binary8"): (2, 2), ("s:label_quake_ge_4", "binary4"): (1, 1),
    }


def test_malformed_keys(spark):
    rows = [("CA#2015#03", "c", b"", 1), ("ca#2015#03", "c", b"", 1), ("CA#2015#3", "c", b"", 1),
            ("CA#2015#03 ", "c", b"", 1), ("CA#2015#13", "c", b"", 1), ("CA#2015#13", "c", b"", 2)]
    got = {r.rowkey: r.cells for r in C.malformed_keys(cells_of(spark, rows)).collect()}
    assert got == {"ca#2015#03": 1, "CA#2015#3": 1, "CA#2015#03 ": 1, "CA#2015#13": 2}


def test_encode_then_decode_returns_measures(spark):
    rows = spark.createDataFrame(
        [("CA#2015#03", 42, 4.5, 1, 0.0001), ("NV#2040#12", 0, 0.0, 0, 0.123456789012345),
         ("WA#1999#01", -2, 1e-7, 2, 1e22), ("OR#2000#05", 9223372036854775807, 0.30000000000000004, 0, 1.0)],
        "rowkey string, quake_count bigint, max_mag double, label_quake_ge_4 int, pred_prob_ge_4 double",
    )
    cells = S.encode_cells(rows, seq=7)
    assert cells.count() == 16
    text = {r.rowkey: bytes(r.value) for r in cells.where(F.col("column") == "s:pred_prob_ge_4").collect()}
    assert text["CA#2015#03"] == b"0.0001"
    back = C.decode_fixed(C.pivot_cells(cells)).drop("decode_error")
    assert sorted(back.collect()) == sorted(rows.collect())


def test_risk_report_formats(spark):
    rows = [("K", "s:quake_count", struct.pack(">q", 3), 1), ("K", "s:max_mag", b"1.005", 1),
            ("K", "s:label_quake_ge_4", b"2", 1), ("K", "s:pred_prob_ge_4", b"0.00125", 1)]
    r = risk_report(C.pivot_cells(cells_of(spark, rows))).first()
    assert (r.max_mag_text, r.quake_occurred_text, r.pred_prob_percent_text) == ("1.00", "No", "0.13 %")
    assert (r.max_mag_typed, r.quake_occurred_typed, r.pred_prob_percent_typed) == ("1.005", "No", "0.12 %")
