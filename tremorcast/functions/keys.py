"""Row keys of the serving store: ``STATE#YEAR#MM``.

Three builders exist and agree only on clean input:

* export -- used when publishing scored rows: state unchanged, month
  left-padded to two characters and cut to two (month 100 gives '10').
* text   -- the text front end: month left-padded to at least two
  characters, never cut ('100' stays '100', '007' stays '007').
* typed  -- the typed front end: integers, month printed with at least two
  digits (7 gives '07', -3 gives '-3').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def export_key(state: Column, year: Column, month: Column) -> Column:
    """Key of a published row; null when any part is null."""
    return F.concat(
        state, F.lit("#"), year.cast("string"), F.lit("#"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def text_key(state: Column, year: Column, month: Column) -> Column:
    """Key the text front end builds from normalised text fields; null
    when any field is empty."""
    padded = F.when(F.length(month) >= 2, month).otherwise(F.lpad(month, 2, "0"))
    key = F.concat(state, F.lit("#"), year, F.lit("#"), padded)
    return F.when((state != "") & (year != "") & (month != ""), key)


def typed_key(state: Column, year: Column, month: Column) -> Column:
    """Key the typed front end builds from its bound parameters; null when
    any of them is null."""
    key = F.concat(state, F.lit("#"), year.cast("string"), F.lit("#"), F.format_string("%02d", month))
    return F.when(state.isNotNull() & year.isNotNull() & month.isNotNull(), key)
