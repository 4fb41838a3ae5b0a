"""Removal of passages of lines that repeat across a corpus.

A passage is a run of lines with over ``PASSAGE_WORDS`` words. Texts are cut
into overlapping chunks whose bounds follow from the lines alone: one chunk
starts at each line and ends where it has become a passage, and one ends at
each line. So a repeated passage is cut alike whatever stands around it, and
its chunks cover it from its first line to its last. A rolling hash over the
line hashes finds chunks that occur again. Those are compared with their
first place character by character, and all but the first are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.llm.rows import map_texts
from tremorcast.sources.storage import shared_root

# Shorter runs of lines stay: lists, code and headings repeat by nature.
PASSAGE_WORDS = 50
# Rows to look up in memory (about 50 MB); beyond that texts are shuffled to them.
BROADCAST_ROWS = 500_000

# The rolling hash weighs each line by a power of an odd number, which has an inverse among 64-bit numbers.
_WEIGHT = 0x9E3779B97F4A7C15
_INVERSE = pow(_WEIGHT, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


def line_chunks(text: str) -> list[tuple[int, int, int]]:
    """Rolling hash, start and end of every chunk of lines, in order."""
    lines = text.split("\n")
    sizes = np.array([len(line.split()) for line in lines])
    words = np.cumsum([0, *sizes])
    if words[-1] <= PASSAGE_WORDS:
        return []
    filled = np.flatnonzero(sizes)
    ends = np.searchsorted(words, words[filled] + PASSAGE_WORDS, side="right")
    starts = np.searchsorted(words, words[filled + 1] - PASSAGE_WORDS, side="left") - 1
    onward, back = ends <= len(lines), starts >= 0
    bounds = np.concatenate([np.stack([filled[onward], ends[onward]]), np.stack([starts[back], filled[back] + 1])], axis=1)
    first, end = np.unique(bounds, axis=1)
    hashes = np.array([xxhash.xxh64_intdigest(line) for line in lines], np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(_WEIGHT, len(lines)))])
    rolled = (sums[end] - sums[first]) * _powers(_INVERSE, len(lines))[first]
    places = np.cumsum([0, *(len(line) + 1 for line in lines)])
    places[-1] -= 1
    return list(zip(rolled.view(np.int64).tolist(), places[first].tolist(), places[end].tolist(), strict=True))


def _united(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap as one."""

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when(last["end"] >= span["start"], joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages of lines that an earlier row has too.

    One row per input row: ``doc_id``, ``text``, ``removed_passages`` (places
    where something was removed) and ``removed_chars``. A passage is a run of
    lines with over ``PASSAGE_WORDS`` words. It stays where it occurs first,
    by id and then by place, so every line is left somewhere. Rows repeated
    with their id are treated alike, and null ids come last. A null text
    stays null. An empty table gives an empty result; other columns are
    ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Repeated ids are told apart by their text; 128 bits keep the rows of any corpus apart.
    identity = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    rows = rows.withColumn("row_key", F.unhex(F.md5(identity)))
    fields = {"hash": pa.int64(), "start": pa.int64(), "end": pa.int64()}
    filled = rows.where("text is not null")
    places = map_texts(filled, fields, lambda: line_chunks)
    with_text = lambda text: [(*c, text[c[1] : c[2]].removesuffix("\n")) for c in line_chunks(text)]
    texts = map_texts(filled, {**fields, "chunk": pa.string()}, lambda: with_text)

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start", "row_key", "end")
    repeated = places.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = repeated.select("hash", "first").checkpoint()
    few = repeated.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    candidates = texts.join(F.broadcast(repeated) if few else repeated, "hash").checkpoint()
    is_first = place == F.col("first")
    # Lines that repeat at once overlap their own first place, which stays whole.
    in_first = (F.col("row_key") == F.col("first.row_key")) & (F.col("start") < F.col("first.end"))
    originals = candidates.where(is_first).groupBy("hash").agg(F.first("chunk").alias("original"))
    spans = (
        candidates.where(~in_first)
        .join(originals, "hash")
        .where(F.col("chunk") == F.col("original"))
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
        .withColumn("spans", _united(F.col("spans")))
        .checkpoint()
    )
    few = spans.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    found = rows.join(F.broadcast(spans) if few else spans, "row_key", "left")
    done = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.col("spans")[i - 1]["end"])
    kept = F.transform("spans", lambda s, i: F.substring("text", (done(i) + 1).cast("int"), (s["start"] - done(i)).cast("int")))
    rest = F.substring("text", (F.element_at("spans", -1)["end"] + 1).cast("int"), F.length("text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), rest)).alias("text"),
        F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).alias("removed_passages"),
        F.coalesce(removed, F.lit(0)).alias("removed_chars"),
    )
