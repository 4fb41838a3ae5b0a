"""Column expressions: trimming, parsing, printing, byte codecs, keys."""

from pyspark.sql import functions as F

from tremorcast.functions import binary as B
from tremorcast.functions import keys as K
from tremorcast.functions import numbers as N
from tremorcast.functions.text import normalize_region_code, strip_all_space, trim_space


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_two_decimal_rounding_rules(spark):
    df = one_col(spark, [0.1234, 0.00125 * 100, 4.5, 1.005, 0.125, -0.125, 0.0, -0.0, None], "double")
    rows = df.select(
        N.format_two_decimals_half_away(F.col("x")).alias("away"),
        N.format_two_decimals_half_even(F.col("x")).alias("even"),
    ).collect()
    away = [r.away for r in rows]
    even = [r.even for r in rows]
    assert away == ["0.12", "0.13", "4.50", "1.00", "0.13", "-0.13", "0.00", "0.00", None]
    assert even[:6] == ["0.12", "0.12", "4.50", "1.00", "0.12", "-0.12"]


def test_shortest_round_trip_text(spark):
    values = [4.5, 1.005, 0.0, 1e-4, 0.0001, 1e7, 9999999.0, 0.001, 1e23, 2.82879384806159e17,
              0.1 + 0.2, -2.5, 1.3037e-76]
    df = N.with_double_text(N.with_double_text(one_col(spark, values, "double"), "x", "j", "java"), "x", "p", "plain")
    rows = df.collect()
    java = [r.j for r in rows]
    plain = [r.p for r in rows]
    assert java == ["4.5", "1.005", "0.0", "1.0E-4", "1.0E-4", "1.0E7", "9999999.0", "0.001", "1.0E23",
                    "2.82879384806159E17", "0.30000000000000004", "-2.5", "1.3037E-76"]
    assert plain[:5] == ["4.5", "1.005", "0.0", "0.0001", "0.0001"]
    assert plain[8] == "100000000000000000000000.0"
    for r in rows:
        assert float(r.p) == r.x and float(r.j) == r.x


def test_decimal_parsing_rejects_lenient_forms(spark):
    df = one_col(spark, [" 4.5 ", "+4.5", "4,1", "n/a", "", "NaN", "inf", "1e3", ".5", "4.", None], "string")
    rows = df.select(
        N.parse_decimal(F.col("x")).alias("d"), N.parse_decimal_or_special(F.col("x")).alias("s")
    ).collect()
    assert [r.d for r in rows] == [4.5, 4.5, None, None, None, None, None, 1000.0, 0.5, 4.0, None]
    special = [r.s for r in rows]
    assert special[6] == float("inf") and special[5] != special[5]


def test_java_double_to_integer_casts(spark):
    df = one_col(spark, [3.7, -3.7, 1e30, -1e30, float("nan")], "double")
    rows = df.select(N.double_to_long_java(F.col("x")).alias("l"), N.double_to_int_java(F.col("x")).alias("i")).collect()
    assert [r.l for r in rows] == [3, -3, 9223372036854775807, -9223372036854775808, 0]
    assert [r.i for r in rows] == [3, -3, 2147483647, -2147483648, 0]


def test_big_endian_codecs(spark):
    hexes = ["000000000000002A", "FFFFFFFFFFFFFFFE", "4012000000000000", "3132333435363738"]
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in hexes], "b binary")
    rows = df.select(B.be_int64(F.col("b")).alias("l"), B.be_float64(F.col("b")).alias("d")).collect()
    assert [r.l for r in rows] == [42, -2, 4616752568008179712, 3544952156018063160]
    assert rows[2].d == 4.5
    four = spark.createDataFrame([(bytes.fromhex("00000001"),), (bytes.fromhex("FFFFFFFF"),)], "b binary")
    assert [r.i for r in four.select(B.be_int32(F.col("b")).alias("i")).collect()] == [1, -1]
    back = df.select(F.hex(B.int64_to_be_bytes(B.be_int64(F.col("b")))).alias("h")).collect()
    assert [r.h for r in back] == hexes


def test_float64_bits_round_trip(spark):
    import struct

    values = [0.0, -0.0, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308, 0.123456, -4.5, 1e-300]
    df = spark.createDataFrame([(struct.pack(">d", v),) for v in values], "b binary")
    got = [r.d for r in df.select(B.be_float64(F.col("b")).alias("d")).collect()]
    assert got == values


def test_trimming_and_normalising(spark):
    # Padded and tab-led text, a no-break space and an ideographic space.
    df = one_col(spark, [" ca ", "\tnv\n", " wa　", "C A", None, "   "], "string")
    rows = df.select(
        trim_space(F.col("x")).alias("t"), strip_all_space(F.col("x")).alias("s"),
        normalize_region_code(F.col("x")).alias("n"),
    ).collect()
    assert [r.t for r in rows] == ["ca", "nv", "wa", "C A", None, ""]
    assert [r.s for r in rows][3] == "CA"
    assert [r.n for r in rows] == ["CA", "NV", "WA", "C A", None, None]


def test_three_key_builders(spark):
    df = spark.createDataFrame(
        [("CA", "2015", "3", 2015, 3), ("CA", "2015", "100", 2015, 100), ("CA", "2015", "007", 2015, 7),
         ("CA", "2015", "", 2015, -3)],
        "s string, ys string, ms string, y int, m int",
    )
    rows = df.select(
        K.export_key(F.col("s"), F.col("y"), F.col("m")).alias("e"),
        K.text_key(F.col("s"), F.col("ys"), F.col("ms")).alias("t"),
        K.typed_key(F.col("s"), F.col("y"), F.col("m")).alias("k"),
    ).collect()
    assert [r.e for r in rows] == ["CA#2015#03", "CA#2015#10", "CA#2015#07", "CA#2015#-3"]
    assert [r.t for r in rows] == ["CA#2015#03", "CA#2015#100", "CA#2015#007", None]
    assert [r.k for r in rows] == ["CA#2015#03", "CA#2015#100", "CA#2015#07", "CA#2015#-3"]
