"""Exact duplicate texts by progressive refinement, with DataFrame functions only.

Texts are first grouped by their length and a hash of their first
characters. Only texts that still have company are compared by the SHA-256
of the whole. Texts never travel between tasks: each refinement moves a few
numbers per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.operators.joins import lookup_join
from tremorcast.sources.storage import shared_root

PREFIX_CHARS = 256
# Groups to look up in memory (about 50 MB); beyond that every text is digested and the groups are joined.
BROADCAST_GROUPS = 1_000_000


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """Find texts that are equal up to runs of ASCII white space.

    One row per input row: ``doc_id``, ``keep_id`` (the smallest id with
    this text), ``group_size`` (rows with this text), ``kept`` (the row
    carries ``keep_id``) and ``text_sha256``. The digest is null for texts
    that were told apart without it, unless ``digest_all`` asks for all.
    Null and empty texts are equal. Rows repeated with their id are all kept
    or all dropped. Null ids are kept only if no equal text has an id. An
    empty table gives an empty result; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    keyed = rows.select(
        "doc_id",
        "text",
        F.length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
    )
    groups = keyed.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select("length", "prefix", F.lit(True).alias("shared")).checkpoint()
    digest = F.sha2(F.encode("text", "UTF-8"), 256)
    if groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS:
        matched = keyed.join(F.broadcast(groups), ["length", "prefix"], "left")
        digest = digest if digest_all else F.when(F.col("shared"), digest)
        refined = matched.select("doc_id", "shared", digest.alias("text_sha256"))
    else:
        refined = keyed.withColumn("text_sha256", digest).drop("text").join(groups, ["length", "prefix"], "left")
        refined = refined.select("doc_id", "shared", "text_sha256")
    refined = refined.checkpoint()
    copies = (
        refined.where("shared")
        .groupBy(F.col("text_sha256").alias("digest"))
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    keep_id = F.coalesce("first_id", "doc_id")
    # Texts without a digest would all meet in one task, so they are spread by their id.
    return lookup_join(refined, copies, "text_sha256", "digest", "doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
