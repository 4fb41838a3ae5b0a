"""Big-endian byte codecs for store cells, as column expressions.

The serving store keeps counts as eight-byte signed big-endian integers and
sometimes holds eight-byte IEEE doubles or four-byte integers. These are
decoded without a UDF: the bytes become a hexadecimal string, ``conv`` turns
it into a signed 64-bit value, and doubles are rebuilt from their sign,
exponent and mantissa bits with exact powers of two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_MASK = (1 << 52) - 1


def _uint32(b: Column, start: int) -> Column:
    return F.conv(F.hex(F.substring(b, start, 4)), 16, 10).cast("long")


def be_int64(b: Column) -> Column:
    """Signed big-endian integer of the first eight bytes of ``b``.

    Built from two unsigned 32-bit halves so every step stays within the
    range of a long.
    """
    hi = _uint32(b, 1)
    hi_signed = F.when(hi >= F.lit(1 << 31), hi - F.lit(1 << 32)).otherwise(hi)
    return hi_signed * F.lit(1 << 32) + _uint32(b, 5)


def be_int32(b: Column) -> Column:
    """Signed big-endian integer of the first four bytes of ``b``."""
    u = _uint32(b, 1)
    return F.when(u >= F.lit(1 << 31), u - F.lit(1 << 32)).otherwise(u).cast("int")


def be_float64(b: Column) -> Column:
    """IEEE 754 double of an eight-byte big-endian value."""
    bits = be_int64(b)
    exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    mantissa = bits.bitwiseAND(F.lit(_MANTISSA_MASK))
    magnitude = (
        F.when(exponent == 0, mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-1074)))
        .when(
            exponent == 2047,
            F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))),
        )
        .otherwise(
            (mantissa + F.lit(1 << 52)).cast("double") * F.pow(F.lit(2.0), exponent - 1075)
        )
    )
    return F.when(bits < 0, -magnitude).otherwise(magnitude)


def int64_to_be_bytes(x: Column) -> Column:
    """Eight-byte signed big-endian encoding of a long."""
    return F.unhex(F.lpad(F.hex(x.cast("long")), 16, "0"))


def latin1_text(b: Column) -> Column:
    """Bytes read one byte per character (ISO-8859-1); never fails."""
    return F.decode(b, "ISO-8859-1")


def ascii_bytes(s: Column) -> Column:
    """Text as bytes (ASCII input gives one byte per character)."""
    return F.encode(s, "UTF-8")
