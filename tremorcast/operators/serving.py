"""Publishing scored rows to the keyed serving table and its cell dump.

The serving table has one row per ``STATE#YEAR#MM`` key. Publishing refuses
null keys and keeps one row per key, so a lookup join can never multiply rows. Tables are
written range-partitioned and sorted by key, so a key lookup touches one
file's row groups (Parquet min/max statistics prune the rest).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.config import CELL_COUNT, CELL_LABEL, CELL_MAG, CELL_PROB
from tremorcast.functions.binary import ascii_bytes, int64_to_be_bytes
from tremorcast.functions.keys import export_key
from tremorcast.functions.numbers import plain_text, shortest_scientific
from tremorcast.sources.storage import write_new_version
from pyspark.sql import types as T

SERVING_COLUMNS = ("rowkey", "quake_count", "max_mag", "label_quake_ge_4", "pred_prob_ge_4")

SERVING_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType(), True),
    T.StructField("quake_count", T.LongType(), True),
    T.StructField("max_mag", T.DoubleType(), True),
    T.StructField("label_quake_ge_4", T.IntegerType(), True),
    T.StructField("pred_prob_ge_4", T.DoubleType(), True),
])


class PublishError(ValueError):
    """Raised when rows cannot be published because they lack a key."""


def serving_rows(scored: DataFrame, entity: str = "state") -> DataFrame:
    """Scored rows keyed for serving (export key rules), count as BIGINT."""
    return scored.select(
        export_key(F.col(entity).cast("string"), F.col("year"), F.col("month")).alias("rowkey"),
        F.col("quake_count").cast("long").alias("quake_count"),
        "max_mag", "label_quake_ge_4", "pred_prob_ge_4",
    )


def key_violations(rows: DataFrame) -> DataFrame:
    """Keys that block publishing: the null key and keys on several rows."""
    counts = rows.groupBy("rowkey").agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where(F.col("rowkey").isNull() | (F.col("rows") > 1))
    return bad.select(
        "rowkey",
        F.when(F.col("rowkey").isNull(), "null_key").otherwise("duplicate").alias("kind"),
        "rows",
    )


def check_keys(rows: DataFrame) -> None:
    """Raise :class:`PublishError` if a row has no key."""
    sample = rows.where(F.col("rowkey").isNull()).limit(1).collect()
    if sample:
        raise PublishError(f"cannot publish a row without a key: {sample[0].asDict()}")


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """Of the rows that share a key, the one with the greatest measures, in
    table order; all its measures come from that row."""
    best = F.max(F.struct(*SERVING_COLUMNS[1:])).alias("best")
    return rows.groupBy("rowkey").agg(best).select("rowkey", "best.*")


def _sorted_by_key(rows: DataFrame) -> DataFrame:
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, "rowkey").sortWithinPartitions("rowkey")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Publish one row per key as a new version of the serving table at
    ``path``, and return the table as read back.

    Copies of a row collapse. Of differing rows with one key, the others go
    to the table ``<path>-rejected``. A row without a key stops the job
    before anything is written.
    """
    rows = rows.select(*SERVING_COLUMNS)
    check_keys(rows)
    chosen = one_row_per_key(rows)
    write_new_version(rows.subtract(chosen), f"{path}-rejected")
    written = write_new_version(_sorted_by_key(chosen), path)
    return rows.sparkSession.read.schema(SERVING_SCHEMA).parquet(written)


def drop_repeated_keys(rows: DataFrame) -> DataFrame:
    """Rows whose key occurs exactly once (null keys dropped)."""
    once = rows.groupBy("rowkey").agg(F.count(F.lit(1)).alias("_n")).where(
        (F.col("_n") == 1) & F.col("rowkey").isNotNull()
    ).select("rowkey")
    return rows.join(once, "rowkey", "left_semi")


def upsert(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New rows (repeated keys dropped) plus existing rows whose key is not
    new; ``from_new`` tells them apart. Keys match exactly."""
    fresh = drop_repeated_keys(new_rows).select(*SERVING_COLUMNS).withColumn("from_new", F.lit(True))
    kept = existing.select(*SERVING_COLUMNS).join(
        fresh.select("rowkey"), "rowkey", "left_anti"
    ).withColumn("from_new", F.lit(False))
    return fresh.unionByName(kept)


def upsert_new_version(existing: DataFrame, new_rows: DataFrame, table_dir: str) -> DataFrame:
    """Write :func:`upsert` as the next version of ``table_dir`` (never over
    the version being read) and return it as read back."""
    merged = _sorted_by_key(upsert(existing, new_rows))
    path = write_new_version(merged, table_dir)
    schema = T.StructType(SERVING_SCHEMA.fields + [T.StructField("from_new", T.BooleanType(), True)])
    return new_rows.sparkSession.read.schema(schema).parquet(path)


def run_seq() -> int:
    """A write sequence number for one run, later than any earlier run's:
    the current time in microseconds."""
    return time.time_ns() // 1000


def encode_cells(rows: DataFrame, seq: int) -> DataFrame:
    """Four store cells per serving row, in the encodings the text front
    end reads: the count as eight big-endian bytes, the label as decimal
    text, magnitude and probability as the shortest plain decimal text that
    reads back as the same double. Every cell carries ``seq``."""
    df = rows.select(
        "rowkey", "quake_count", "label_quake_ge_4",
        "max_mag", shortest_scientific(F.col("max_mag")).alias("_mag_sci"),
        "pred_prob_ge_4", shortest_scientific(F.col("pred_prob_ge_4")).alias("_prob_sci"),
    )
    cells = F.array(
        F.struct(F.lit(CELL_COUNT).alias("column"), int64_to_be_bytes(F.col("quake_count")).alias("value")),
        F.struct(F.lit(CELL_MAG).alias("column"), ascii_bytes(plain_text(F.col("max_mag"), F.col("_mag_sci"))).alias("value")),
        F.struct(F.lit(CELL_LABEL).alias("column"), ascii_bytes(F.col("label_quake_ge_4").cast("string")).alias("value")),
        F.struct(F.lit(CELL_PROB).alias("column"), ascii_bytes(plain_text(F.col("pred_prob_ge_4"), F.col("_prob_sci"))).alias("value")),
    )
    out = df.select("rowkey", F.explode(cells).alias("c"))
    return out.select(
        "rowkey", "c.column", F.coalesce(F.col("c.value"), F.lit(b"")).alias("value"),
        F.lit(seq).cast("long").alias("seq"),
    )


def compare_with_history(clean_keyed: DataFrame, decoded: DataFrame) -> DataFrame:
    """Keys on one side only, or whose history rows never carry the
    serving count and label. ``clean_keyed`` has ``rowkey``,
    ``quake_count`` and ``label_quake_ge_4``."""
    hist_keys = clean_keyed.select("rowkey").distinct().withColumn("_in_hist", F.lit(True))
    serv = decoded.select(
        "rowkey", F.col("quake_count").alias("_s_count"), F.col("label_quake_ge_4").alias("_s_label")
    )
    h = clean_keyed.alias("h")
    s = serv.alias("s")
    matched = (
        h.join(
            s,
            (F.col("h.rowkey") == F.col("s.rowkey"))
            & (F.col("h.quake_count") == F.col("s._s_count"))
            & (F.col("h.label_quake_ge_4") == F.col("s._s_label")),
            "left_semi",
        )
        .select("rowkey").distinct().withColumn("_matched", F.lit(True))
    )
    both = hist_keys.join(serv.select("rowkey").withColumn("_in_serv", F.lit(True)), "rowkey", "full_outer")
    both = both.join(matched, "rowkey", "left")
    kind = (
        F.when(F.col("_in_serv").isNull(), "only_history")
        .when(F.col("_in_hist").isNull(), "only_serving")
        .when(F.col("_matched").isNull(), "differs")
    )
    return both.select("rowkey", kind.alias("kind")).where(F.col("kind").isNotNull())


def publish_serving(
    rows: DataFrame, target: str, mode: str = "replace", existing: DataFrame | None = None
) -> DataFrame:
    """Publish keyed rows to the serving table at ``target``.

    ``mode="replace"`` checks the keys and replaces the table by a new version;
    ``mode="upsert"`` merges into ``existing`` (new keys replace matching
    keys, other keys stay; repeated new keys are left out) and writes the
    result as a new version under ``target``. Returns the table as read
    back.
    """
    if mode == "replace":
        return publish(rows, target)
    if mode == "upsert":
        if existing is None:
            existing = rows.sparkSession.createDataFrame([], SERVING_SCHEMA)
        return upsert_new_version(existing, rows, target)
    raise ValueError(f"unknown mode {mode!r}; expected 'replace' or 'upsert'")
