"""Running a function over texts while the other columns pass through untouched."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# So many texts of a batch are Python objects at once.
_TEXTS_AT_ONCE = 256


def few_at_once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which share the memory of the large ones."""
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(at, _TEXTS_AT_ONCE)


def release_memory() -> None:
    """Give the system back what this process has freed.

    Python workers stay for later tasks. What each keeps for itself is missing
    in the executor's other worker and in Spark.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Only some C libraries keep freed memory until asked.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``doc_id`` and ``text``, with null texts as empty ones."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_texts(
    rows: DataFrame, fields: dict[str, pa.DataType], start: Callable[[], Callable[[str], Iterable[tuple]]]
) -> DataFrame:
    """Replace the column ``text`` by the rows a function makes of it.

    ``start`` runs once per task and returns that function, which gives any
    number of tuples in the order of ``fields`` for each text.
    """
    made = pa.schema(list(fields.items()))
    kept = [name for name in rows.columns if name != "text"]
    schema = StructType([*(rows.schema[name] for name in kept), *from_arrow_schema(made).fields])

    def made_of(batch: pa.RecordBatch, function: Callable[[str], Iterable[tuple]]) -> pa.RecordBatch:
        owners, out = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for row in function(text):
                owners.append(i)
                out.append(row)
        columns = zip(*out, strict=True) if out else [()] * len(made)
        arrays = [pa.array(column, field.type) for column, field in zip(columns, made, strict=True)]
        own = batch.select(kept).take(pa.array(owners, pa.int64()))
        return pa.RecordBatch.from_arrays([*own.columns, *arrays], names=[*kept, *made.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in few_at_once(batches):
            yield made_of(batch, function)
        function = batch = None
        release_memory()

    return rows.mapInArrow(run, schema)


# A key is common if it holds over a thousandth of all rows, so there are fewer than a thousand such keys.
_COMMON_SHARE = 1000


def join_unevenly_used(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` LEFT JOIN ``values`` (one row per key) when a few keys may hold most rows.

    Values of the most common keys are looked up in memory, where their rows
    are; the others are joined by a shuffle. ``rows`` is read several times,
    so it should be checkpointed or stored. Its key is never null.
    """
    total = rows.count()
    common = rows.groupBy(key).count().where(F.col("count") * _COMMON_SHARE > total).select(key).checkpoint()
    looked_up = rows.join(F.broadcast(common.join(values, key, "left")), key)
    shuffled = rows.join(F.broadcast(common), key, "left_anti").join(values, key, "left")
    return looked_up.unionByName(shuffled)
