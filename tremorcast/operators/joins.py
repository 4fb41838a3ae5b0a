"""Left joins of large tables to a table with one row per key.

One plain join reads either side once. Keys that dominate the large side,
such as a popular state and month, are left to adaptive execution, which
splits their partition over several tasks when the shuffle shows its size.
Rows without a key would all meet in one partition, so they can be spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, spread_by: str | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``.

    With ``spread_by``, rows whose (text) key is null join on a value made
    of that column instead, which spreads them over all partitions; they
    still match nothing.
    """
    if spread_by is None:
        return left.join(right, left[left_key] == right[right_key], "left")
    value = F.coalesce(left[left_key], F.concat(F.lit("no key "), left[spread_by].cast("string")))
    return left.join(right, (value == right[right_key]) & left[left_key].isNotNull(), "left")
