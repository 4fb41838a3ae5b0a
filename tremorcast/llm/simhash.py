"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints within the radius have a common variant that differs from
each in at most half the radius. Every fingerprint therefore emits its
variants, and equal variants meet. Only the variants' leading bits travel:
one row per distinct prefix, from which the receiving task builds the
remaining variants. All fingerprints that share a variant lie within the
radius of each other, so a chain of links through them loses no component
and their number grows with the fingerprints, not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.llm.components import connected_components, local_components
from tremorcast.llm.rows import map_texts, texts_by_id
from tremorcast.sources.storage import shared_root

_BITS = 64
_SEED = 42
# A cell whose fingerprints would build more variants than this (about 90 MB while they are sorted) is split by further bits.
MAX_CELL_VARIANTS = 2_000_000
_SPLIT_BITS = 8


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased and words end at ASCII white space only. A text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    tail = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], _SEED) for i, j in zip(starts.tolist(), tail, strict=False)]
    ones = np.zeros(_BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.array(hashes[at : at + 65_536], dtype="<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(hashes)))


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; null text counts as empty."""

    def start() -> Callable[[str], list[tuple]]:
        return lambda text: [(_signed(fingerprint(text, shingle_words)),)]

    return map_texts(texts_by_id(docs, id_col, text_col), {"fingerprint": pa.int64()}, start)


def _signed(mask: int) -> int:
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def _flips(first: int, last: int, most: int) -> list[int]:
    """Masks of at most ``most`` bits among the bits ``first`` to ``last``, counted from the top."""
    bits = [1 << (_BITS - 1 - i) for i in range(first, last)]
    return [sum(chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def _spread(cells: DataFrame, first: int, last: int, half: int) -> DataFrame:
    """One row per fingerprint and variant of its bits ``first`` to ``last``.

    ``flipped`` holds the bits changed so far, at most ``half`` of them.
    """
    by_used = [F.array(*[F.lit(_signed(m)) for m in _flips(first, last, half - used)]) for used in range(half + 1)]
    masks: Column = by_used[half]
    for used in range(half - 1, -1, -1):
        masks = F.when(F.bit_count("flipped") == used, by_used[used]).otherwise(masks)
    flipped = F.col("flipped").bitwiseXOR(F.col("mask"))
    top = F.lit(_signed((1 << _BITS) - (1 << (_BITS - last))))
    spread = cells.select("fingerprint", "flipped", F.explode(masks).alias("mask")).select("fingerprint", flipped.alias("flipped"))
    return spread.withColumn("prefix", F.col("fingerprint").bitwiseXOR(F.col("flipped")).bitwiseAND(top))


def _cell_links(depth: int, half: int):
    """A function that links the fingerprints of one cell, whose first ``depth`` bits are settled."""
    flips = [np.array(_flips(depth, _BITS, half - used), dtype=np.uint64) for used in range(half + 1)]

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        prints = cell["fingerprint"].to_numpy().view(np.uint64)
        flipped = cell["flipped"].to_numpy().view(np.uint64)
        used = np.bitwise_count(flipped)
        own = prints ^ flipped
        variants, owners = [], []
        for k, masks in enumerate(flips):
            members = np.flatnonzero(used == k).astype(np.int32)
            variants.append((own[members, None] ^ masks[None, :]).ravel())
            owners.append(np.repeat(members, len(masks)))
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant)
        variant, owner = variant[order], owner[order]
        same = np.flatnonzero(variant[1:] == variant[:-1])
        pairs = np.unique(np.stack([owner[same], owner[same + 1]], axis=1), axis=0)
        near = np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]]) <= 2 * half
        root = local_components(len(prints), *pairs[near].T)
        linked = np.flatnonzero(root != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})

    return run


def near_links(prints: DataFrame, max_distance: int = 4, max_cell_variants: int = MAX_CELL_VARIANTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within an even ``max_distance``.

    ``prints`` has distinct values in ``fingerprint``. The prefix length
    follows their number, and cells that still gather too many variants are
    split by further bits, so every task's memory is bounded.
    """
    if max_distance % 2 or not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be even and at most 8")
    half = max_distance // 2
    count = prints.count()
    depth = 4
    while depth < 32 and count * comb(_BITS, half) > (max_cell_variants // 4) << depth:
        depth += 2
    cells = _spread(prints.select("fingerprint", F.lit(0).cast("long").alias("flipped")), 0, depth, half)
    found = []
    while True:
        sizes = [len(_flips(depth, _BITS, half - used)) for used in range(half + 1)]
        size = F.element_at(F.array(*map(F.lit, sizes)), F.bit_count("flipped") + 1)
        crowded = cells.groupBy("prefix").agg(F.sum(size).alias("size")).where(F.col("size") > max_cell_variants)
        crowded = crowded.select("prefix").checkpoint()
        split = depth < _BITS and not crowded.isEmpty()
        settled = cells.join(crowded, "prefix", "left_anti") if split else cells
        found.append(settled.groupBy("prefix").applyInPandas(_cell_links(depth, half), "a long, b long"))
        if not split:
            break
        deeper = min(depth + _SPLIT_BITS, _BITS)
        cells = _spread(cells.join(crowded, "prefix", "left_semi"), depth, deeper, half)
        # A prefix now includes the bits settled before.
        depth = deeper
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    return links


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``max_distance`` bits.

    One row per input row: ``doc_id``, ``fingerprint`` and ``component_id``,
    the smallest id reachable over such links. Equal texts share a
    fingerprint and so a component; texts without words (null, empty, white
    space) have fingerprint 0 and are linked like any other. A null id never
    names a component unless all ids in it are null. An empty table gives an
    empty result; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(firsts, max_distance)).withColumnRenamed("node", "fingerprint")
    smallest = (
        groups.join(firsts, "fingerprint").groupBy("component").agg(F.min("first_id").alias("component_first"))
    )
    named = groups.join(smallest, "component").select("fingerprint", "component_first")
    per_print = firsts.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_first", "first_id").alias("component_id")
    )
    return prints.join(per_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
