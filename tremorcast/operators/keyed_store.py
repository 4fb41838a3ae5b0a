"""Looking up keys in a large table without reading all of it.

The table is sorted by key and written in small row groups, each with a
Bloom filter of its keys. A filter on a list of keys then reads only the row
groups that hold some of them. Spark hands such a list to the files only if
it is no longer than ``spark.sql.parquet.pushdown.inFilterThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KEYS = 10_000
ROW_GROUP_BYTES = 8 * 1024 * 1024


def sorted_by_key(rows: DataFrame, key: str = "rowkey") -> DataFrame:
    """The rows in ranges of keys, which keeps neighbouring keys in one row group."""
    return rows.repartitionByRange(key).sortWithinPartitions(key)


def write_options(key: str = "rowkey", row_group_bytes: int = ROW_GROUP_BYTES) -> dict[str, str]:
    """Options for the Parquet writer."""
    return {f"parquet.bloom.filter.enabled#{key}": "true", "parquet.block.size": str(row_group_bytes)}


def rows_of_keys(table: DataFrame, keys: DataFrame, key: str = "rowkey", max_keys: int = MAX_KEYS) -> DataFrame:
    """The rows of ``table`` whose key occurs in the only column of ``keys``; null keys match nothing.

    Up to ``max_keys`` different keys become a filter that the files apply.
    More are joined, which reads the whole table once.
    """
    wanted = keys.toDF(key).where(F.col(key).isNotNull()).distinct()
    first = [r[key] for r in wanted.limit(max_keys + 1).collect()]
    if len(first) > max_keys:
        return table.join(wanted, key, "left_semi").select(*table.columns)
    return table.where(F.col(key).isin(first))
