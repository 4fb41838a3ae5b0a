"""Number parsing and printing expressions.

Parsing is guarded by regular expressions so that Spark's lenient casts
(which accept ``inf``, trailing ``d`` and similar) cannot let through text
the stores and front ends would reject. Printing reproduces two rounding
rules and Java's shortest round-trip rendering of a double, all with
built-in functions so whole-stage code generation covers them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorcast.functions.text import trim_space

# Optional sign, digits with an optional point (or a point and digits),
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# NaN and infinity spellings accepted when reading history magnitudes.
NAN_INF_TEXT = r"(?i)^[+-]?(nan|inf|infinity)\z"
# Optional sign and decimal digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# What Java's Double.parseDouble accepts, hexadecimal forms aside.
JAVA_DOUBLE_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808
INT_MAX = 2147483647
INT_MIN = -2147483648
TWO_POW_63 = 9.223372036854775808e18
TWO_POW_31 = 2147483648.0


def parse_decimal(text: Column) -> Column:
    """Trimmed decimal text as the nearest double; null for anything else."""
    t = trim_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_decimal_or_special(text: Column) -> Column:
    """Like :func:`parse_decimal`, also reading NaN and infinity spellings."""
    t = trim_space(text)
    return F.when(t.rlike(DECIMAL_TEXT) | t.rlike(NAN_INF_TEXT), t.try_cast("double"))


def parse_int_text(text: Column) -> Column:
    """Sign and ASCII digits that fit a 32-bit int; null otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_long_text(text: Column) -> Column:
    """Sign and ASCII digits that fit a 64-bit long; null otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def double_to_long_java(d: Column) -> Column:
    """Java's double-to-long cast: truncate toward zero, saturate, NaN is 0."""
    return (
        F.when(F.isnan(d), F.lit(0).cast("long"))
        .when(d >= F.lit(TWO_POW_63), F.lit(LONG_MAX).cast("long"))
        .when(d <= F.lit(-TWO_POW_63), F.lit(LONG_MIN).cast("long"))
        .otherwise(d.cast("long"))
    )


def double_to_int_java(d: Column) -> Column:
    """Java's double-to-int cast: truncate toward zero, saturate, NaN is 0."""
    return (
        F.when(F.isnan(d), F.lit(0))
        .when(d >= F.lit(TWO_POW_31), F.lit(INT_MAX))
        .when(d <= F.lit(-TWO_POW_31), F.lit(INT_MIN))
        .otherwise(d.cast("int"))
    )


def format_two_decimals_half_even(x: Column) -> Column:
    """Two decimals of the exact binary value, exact ties to even, no grouping."""
    return F.call_function("format_number", x, F.lit("0.00"))


def format_two_decimals_half_away(x: Column) -> Column:
    """Two decimals of the exact binary value, exact ties away from zero.

    A double lies exactly halfway between two cents only when it is an odd
    number of eighths; those values print correctly with ``%.2f`` (which
    rounds half up on the shortest digits), all others with the
    exact-value formatter. Zero prints without a sign.
    """
    tie = (F.abs(x) * 8) % 2 == 1
    return (
        F.when(x.isNull(), None)
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(x == 0, F.lit("0.00"))
        .when(tie, F.format_string("%.2f", x))
        .otherwise(format_two_decimals_half_even(x))
    )


def shortest_scientific(x: Column) -> Column:
    """The shortest ``%.Ne`` rendering of ``x`` that reads back as ``x``.

    Tries 1 to 17 significant digits in turn; 17 always round-trips. Use
    it as its own column and derive the printed forms from it with
    :func:`java_text` or :func:`plain_text`, so the search runs once per
    value.
    """
    candidates = [F.format_string(f"%.{p}e", x) for p in range(17)]
    chosen = F.when(candidates[0].cast("double") == x, candidates[0])
    for cand in candidates[1:-1]:
        chosen = chosen.when(cand.cast("double") == x, cand)
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(
        chosen.otherwise(candidates[-1])
    )


_SCI = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"


def _parts(sci: Column) -> tuple[Column, Column, Column]:
    sign = F.regexp_extract(sci, _SCI, 1)
    digits = F.concat(F.regexp_extract(sci, _SCI, 2), F.regexp_extract(sci, _SCI, 3))
    digits = F.regexp_replace(digits, "(?<=.)0+$", "")
    exponent = F.regexp_extract(sci, _SCI, 4).cast("int")
    return sign, digits, exponent


def _plain_from_parts(sign: Column, digits: Column, exponent: Column) -> Column:
    int_len = exponent + 1
    positive = F.concat(
        F.rpad(F.substring(digits, F.lit(1), int_len), int_len, F.lit("0")),
        F.lit("."),
        F.coalesce(F.nullif(F.substring(digits, int_len + 1, F.lit(1_000_000)), F.lit("")), F.lit("0")),
    )
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.concat(sign, F.when(exponent >= 0, positive).otherwise(negative))


def _special(x: Column) -> Column:
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
    )


def plain_text(x: Column, sci: Column) -> Column:
    """Shortest round-trip decimal of ``x`` in plain notation with at least
    one fractional digit (0.0001 gives '0.0001', 4.5 gives '4.5');
    ``sci`` is :func:`shortest_scientific` of ``x``."""
    return F.when(x.isNull(), None).otherwise(F.coalesce(_special(x), _plain_from_parts(*_parts(sci))))


def java_text(x: Column, sci: Column) -> Column:
    """Java's rendering of a double with shortest round-trip digits: plain
    when 0.001 <= |x| < 10^7 (and for zero), otherwise mantissa, 'E' and
    exponent ('1.0E-4'); ``sci`` is :func:`shortest_scientific` of ``x``."""
    sign, digits, exponent = _parts(sci)
    scientific = F.concat(
        sign,
        F.substring(digits, 1, 1),
        F.lit("."),
        F.coalesce(F.nullif(F.substring(digits, 2, 1_000_000), F.lit("")), F.lit("0")),
        F.lit("E"),
        exponent.cast("string"),
    )
    ax = F.abs(x)
    plain_range = (ax == 0) | ((ax >= 1e-3) & (ax < 1e7))
    return F.when(x.isNull(), None).otherwise(
        F.coalesce(
            _special(x),
            F.when(plain_range, _plain_from_parts(sign, digits, exponent)).otherwise(scientific),
        )
    )


def with_double_text(df, source: str, target: str, style: str = "java"):
    """Add column ``target``: ``source`` printed in ``style`` ('java' or
    'plain') with shortest round-trip digits."""
    tmp = f"_{target}_sci"
    render = java_text if style == "java" else plain_text
    return (
        df.withColumn(tmp, shortest_scientific(F.col(source)))
        .withColumn(target, render(F.col(source), F.col(tmp)))
        .drop(tmp)
    )
