"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most the sequence length, and only the
histogram of piece lengths -- at most one count per length -- reaches the
driver. There, lengths are placed longest first, each into the shortest
packing pattern that still has room, updating how often each pattern is
used. Pieces then find their place by joining the patterns on their length
and their rank among the pieces of that length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tremorcast.llm.bpe import BytePairEncoder
from tremorcast.llm.rows import map_texts, texts_by_id
from tremorcast.sources.storage import shared_root

# Ranks are counted within this many hash buckets of each length, so that
# no task has to order all pieces of a common length.
RANK_BUCKETS = 1024

_SLOTS = pa.schema([(name, pa.int64()) for name in ("_length", "first_rank", "last_rank", "repeats", "sequence_base", "offset_base")])


class _LibraryEncoder(BytePairEncoder):
    """Word ids from the tokenizers library, kept for recent words."""

    def __init__(self, path: str):
        super().__init__(path)
        self._model = Tokenizer.from_file(path).model

    def merge(self, word: str) -> list[int]:
        symbols = "".join(map(self.byte_characters.__getitem__, word.encode("utf-8")))
        return [token.id for token in self._model.tokenize(symbols)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> _LibraryEncoder:
    return _LibraryEncoder(path)


def tokenised_pieces(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = 2048,
    end_id: int = 1,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and cut them into pieces.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens`` and, with ``keep_ids``, ``ids``. A null or empty text is
    one piece that holds only ``end_id``. Other columns are ignored.
    """

    def start() -> Callable[[str], Iterator[tuple]]:
        bpe = _encoder(tokenizer).with_empty_store()

        def run(text: str) -> Iterator[tuple]:
            ids = np.append(bpe.encode(text), np.uint32(end_id)).astype("<u4")
            for at in range(0, len(ids), max_tokens):
                piece = ids[at : at + max_tokens]
                row = (at, len(piece), zlib.crc32(piece), len(ids))
                yield (*row, piece) if keep_ids else row

        return run

    fields = {"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64()}
    if keep_ids:
        fields["ids"] = pa.list_(pa.int32())
    return map_texts(texts_by_id(docs, id_col, text_col), fields, start)


def packing_patterns(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packs a length histogram: ``[(uses, [(length, repeats), ...]), ...]``.

    Lengths are placed longest first into the shortest pattern with room, as
    often in each as it fits and as there are pieces left.
    """
    by_room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    rooms: list[int] = []  # negated, so that the most room comes first

    def keep(room: int, uses: int, parts: list[tuple[int, int]]) -> None:
        if not by_room[room]:
            heapq.heappush(rooms, -room)
        by_room[room].append((uses, parts))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = -rooms[0] if rooms else 0
            if room < length:
                uses, parts, room = left, [], max_tokens
            else:
                uses, parts = by_room[room].pop()
                if not by_room[room]:
                    heapq.heappop(rooms)
            repeats = max(1, min(room // length, left // uses))
            taken = min(uses, left // repeats)
            if not parts:
                # A new pattern is opened only as often as its pieces need it.
                repeats = min(max_tokens // length, left)
                taken = uses = left // repeats
            if taken < uses:
                keep(room, uses - taken, parts)
            keep(room - length * repeats, taken, [*parts, (length, repeats)])
            left -= taken * repeats
    return [pattern for room in sorted(by_room) for pattern in by_room[room]]


def pack(pieces: DataFrame, max_tokens: int = 2048, key_cols: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Sequences hold at most ``max_tokens``; ids and offsets have no gaps.
    Lengths must lie in 1 to ``max_tokens``. ``pieces`` is read twice and
    must give the same rows each time (a written table or a checkpoint).
    Equal keys, as in repeated rows, are told apart by their position in
    the sort; an empty table stays empty.
    """
    spark = pieces.sparkSession
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(RANK_BUCKETS)))
    counts = bucketed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")).persist()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots, used, base = [], defaultdict(int), 0
    for uses, parts in packing_patterns(histogram, max_tokens):
        offset = 0
        for length, repeats in parts:
            first = used[length]
            used[length] += uses * repeats
            slots.append((length, first, used[length], repeats, base, offset))
            offset += length * repeats
        base += uses
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy(*key_cols)
    ranked = (
        bucketed.withColumn("_place", F.row_number().over(within))
        .join(before, ["length", "_bucket"])
        .withColumn("_rank", F.col("_before") + F.col("_place") - 1)
    )
    # A pattern's lengths add up to max_tokens at most, which bounds this table whatever the input.
    # From a list of rows Spark would start further Python workers, which stay.
    columns = zip(*slots, strict=True) if slots else [()] * len(_SLOTS)
    placed = F.broadcast(spark.createDataFrame(pa.table(list(map(pa.array, columns, _SLOTS.types)), schema=_SLOTS)))
    fits = (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank") - 1)
    nth = F.col("_rank") - F.col("first_rank")
    return ranked.join(placed, fits).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("sequence_base") + F.floor(nth / F.col("repeats"))).alias("sequence_id"),
        (F.col("offset_base") + nth % F.col("repeats") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise, cut and pack whole documents; see ``tokenised_pieces`` and ``pack``."""
    shared_root(docs.sparkSession)
    return pack(tokenised_pieces(docs, tokenizer, max_tokens, end_id).checkpoint(), max_tokens)
