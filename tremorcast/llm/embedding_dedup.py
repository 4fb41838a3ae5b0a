"""Near-duplicate embeddings of equal label by cosine similarity.

Vectors are scaled to length one and quantised to whole numbers of at most
127. Products of quantised tiles are exact in single precision, and each
vector's measured quantisation error bounds how far they are from the true
cosine. Pairs that the bound cannot decide are computed again in double
precision. A tile returns link counts and a spanning set of links, never
its pairs.

Linked vectors are close in every direction, so vectors are first dealt into
slabs along one direction: only neighbouring slabs are compared. Slabs that
hold many vectors are cut into blocks, and each pair of blocks is one task.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.llm.components import connected_components, local_components
from tremorcast.sources.storage import shared_root

BLOCK_ROWS = 2048
# The slabs' direction is fitted on about this many vectors; it affects speed only.
DIRECTION_SAMPLE = 4096
_SLACK = 1e-6


def _main_direction(vectors: DataFrame) -> list[float]:
    """The direction along which a bounded sample of vectors varies most."""
    count = vectors.count()
    share = min(1.0, DIRECTION_SAMPLE / max(count, 1))
    sample = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("vector")
    rows = [r["vector"] for r in sample.limit(4 * DIRECTION_SAMPLE).collect()]
    if not rows:
        return []
    width = max(map(len, rows))
    return np.linalg.svd(np.array([r for r in rows if len(r) == width]), full_matrices=False)[2][0].tolist()


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers, scales and error lengths with ``unit = scale * whole + error``."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """For two tiles of unit vectors, where the cosine reaches the threshold."""
    (a, a_scale, a_error), (b, b_scale, b_error) = quantise(left), quantise(right)
    near = (a.astype(np.float32) @ b.astype(np.float32).T) * a_scale[:, None] * b_scale[None, :]
    # |x.y - x'.y'| <= |x'||y - y'| + |x - x'||y|, with |y| = 1 and |x'| <= 1 + |x - x'|
    bound = (1 + a_error)[:, None] * b_error[None, :] + a_error[:, None] + _SLACK
    linked = near - bound >= threshold
    rows, columns = np.nonzero((near + bound >= threshold) & ~linked)
    for at in range(0, len(rows), 65_536):
        i, j = rows[at : at + 65_536], columns[at : at + 65_536]
        linked[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
    return linked


def _tile_links(threshold: float):
    """Compares the two blocks of one tile; both are the same block on the diagonal."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        out = []
        ids, copies = tile["rep_id"].to_numpy(), tile["copies"].to_numpy()
        home, block = tile["home"].to_numpy(), tile["block"].to_numpy()
        widths = tile["vector"].map(len).to_numpy()
        for width in np.unique(widths):
            rows = widths == width
            left = np.flatnonzero(rows & (block == tile["low"].iloc[0]))
            right = np.flatnonzero(rows & (block == tile["high"].iloc[0]))
            if not len(left) or not len(right):
                continue
            x, y = (np.stack(tile["vector"].to_numpy()[part]) for part in (left, right))
            linked = linked_pairs(x, y, threshold)
            linked &= home[left][:, None] | home[right][None, :]
            diagonal = tile["low"].iloc[0] == tile["high"].iloc[0]
            if diagonal:
                np.fill_diagonal(linked, False)
            i, j = np.nonzero(linked)
            root = local_components(len(tile), left[i], right[j])
            counts = np.zeros(len(tile), dtype=np.int64)
            counts[left] += linked @ copies[right]
            if not diagonal:
                counts[right] += copies[left] @ linked
            some = np.flatnonzero(counts)
            out.append(pd.DataFrame({"rep_id": ids[some], "links": counts[some], "root_id": ids[root[some]]}))
        return pd.concat(out) if out else pd.DataFrame({"rep_id": [], "links": [], "root_id": []})

    return run


def _divided(vector: Column, by: Column) -> Column:
    # The divisor stands in an array of its own, as inside the function it would be computed for every component.
    return F.zip_with(vector, F.array_repeat(by, F.size(vector)), lambda x, divisor: x / divisor)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    One row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable, its own
    included) and ``kept`` (the row carries its component's smallest id).
    Rows with a null label or id and vectors that are null, empty, all
    zero, or hold null or non-finite components link with nothing. Equal
    vectors are compared once and counted as often as they occur; vectors
    of different width never link. Other columns are ignored.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0)).alias("raw"),
    )
    largest = F.array_max(F.transform("raw", F.abs))
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & (largest > 0)
    )
    rows = rows.withColumn("raw", F.when(usable, F.col("raw")))
    # Scaling by the largest component first keeps the length finite and above zero.
    scaled = _divided(F.col("raw"), largest)
    length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x))
    distinct = (
        rows.where(F.col("raw").isNotNull())
        .groupBy("label", "raw")
        .agg(F.min("vec_id").alias("rep_id"), F.count(F.lit(1)).alias("copies"))
        .select("label", "raw", "rep_id", "copies", scaled.alias("scaled"), length.alias("length"))
        .select("label", "raw", "rep_id", "copies", _divided(F.col("scaled"), F.col("length")).alias("vector"))
        .checkpoint()
    )
    direction = F.array(*map(F.lit, _main_direction(distinct))) if not distinct.isEmpty() else F.array(F.lit(0.0))
    reach = sqrt(2 - 2 * threshold) + _SLACK
    along = F.aggregate(
        F.zip_with("vector", direction, lambda x, d: x * F.coalesce(d, F.lit(0.0))), F.lit(0.0), lambda t, x: t + F.coalesce(x, F.lit(0.0))
    )
    # A slab also receives the next one's vectors as guests; two guests are compared in their own slab.
    slabs = distinct.drop("raw").withColumn("own", F.floor(along / reach)).withColumn(
        "slab", F.explode(F.array(F.col("own"), F.col("own") - 1))
    )
    slabs = slabs.withColumn("home", F.col("own") == F.col("slab"))
    sizes = slabs.groupBy("label", "slab").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    dealt = (
        slabs.join(sizes, ["label", "slab"])
        .withColumn("block", F.pmod(F.xxhash64("rep_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    id_type = vectors.schema[id_col].dataType.simpleString()
    tiles = (
        dealt.select("label", "slab", "low", "high", "block", "home", "rep_id", "copies", "vector")
        .groupBy("label", "slab", "low", "high")
        .applyInPandas(_tile_links(threshold), f"rep_id {id_type}, links long, root_id {id_type}")
        .checkpoint()
    )
    links = tiles.groupBy("rep_id").agg(F.sum("links").alias("links"))
    groups = connected_components(tiles, "rep_id", "root_id").withColumnRenamed("node", "rep_id")
    found = (
        distinct.join(links, "rep_id", "left")
        .join(groups, "rep_id", "left")
        .select(
            "label", "raw",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "rep_id").alias("component_id"),
        )
    )
    return rows.join(found, ["label", "raw"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
