"""Lookup requests as table jobs: normalise, validate, key and classify.

Two front ends answer the same search form differently:

* text  -- missing fields become empty, every field is trimmed, the state
  is upper-cased and must be one of the 48 contiguous states; the key keeps
  the month text, padded to two characters but never cut.
* typed -- the state is upper-cased but not trimmed, year and month are
  bound as 32-bit integers (all white space removed first); no state list.

Whether a key exists is decided by the key alone: a key exists when any
store cell carries it. Requests are joined to the store's distinct keys;
adaptive execution turns that join into a broadcast when the key table
turns out small, and splits skewed partitions when one key (a popular
state and month) dominates the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.config import TEXT_YEAR_BOUNDS, TYPED_YEAR_BOUNDS
from tremorcast.functions.keys import text_key, typed_key
from tremorcast.functions.numbers import DECIMAL_TEXT, parse_int_text
from tremorcast.functions.text import strip_all_space, trim_space
from tremorcast.operators.joins import lookup_join


def normalize_text(requests: DataFrame) -> DataFrame:
    """Text-profile fields: null becomes empty, state upper-cased then
    trimmed, year and month trimmed."""
    return requests.select(
        "request_id",
        trim_space(F.upper(F.coalesce(F.col("state"), F.lit("")))).alias("state"),
        trim_space(F.coalesce(F.col("year"), F.lit(""))).alias("year"),
        trim_space(F.coalesce(F.col("month"), F.lit(""))).alias("month"),
    )


def normalize_typed(requests: DataFrame) -> DataFrame:
    """Typed-profile parameters: state upper-cased untrimmed; year and
    month as 32-bit integers after removing all white space, else null."""
    return requests.select(
        "request_id",
        F.upper(F.col("state")).alias("state"),
        parse_int_text(strip_all_space(F.col("year"))).alias("year"),
        parse_int_text(strip_all_space(F.col("month"))).alias("month"),
    )


def _text_fields(requests: DataFrame) -> list:
    return [
        trim_space(F.upper(F.coalesce(F.col("state"), F.lit("")))).alias("state_text"),
        trim_space(F.coalesce(F.col("year"), F.lit(""))).alias("year_text"),
        trim_space(F.coalesce(F.col("month"), F.lit(""))).alias("month_text"),
    ]


def _typed_fields() -> list:
    return [
        F.upper(F.col("state")).alias("state_typed"),
        parse_int_text(strip_all_space(F.col("year"))).alias("year_typed"),
        parse_int_text(strip_all_space(F.col("month"))).alias("month_typed"),
    ]


PROFILES = ("text", "typed")


def normalize_requests(requests: DataFrame, profile: str) -> DataFrame:
    """Request fields as the ``profile`` front end reads them."""
    if profile == "text":
        return normalize_text(requests)
    if profile == "typed":
        return normalize_typed(requests)
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def with_request_fields(requests: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Both profiles' fields, keys and completeness flags on each request.

    With ``codes`` (the state code list) ``in_domain`` is added for the text profile.
    """
    df = requests.select("*", *_text_fields(requests), *_typed_fields())
    df = df.withColumn(
        "incomplete_text",
        (F.col("state_text") == "") | (F.col("year_text") == "") | (F.col("month_text") == ""),
    ).withColumn(
        "incomplete_typed",
        F.col("state").isNull() | F.col("year_typed").isNull() | F.col("month_typed").isNull(),
    ).withColumn(
        "key_text", text_key(F.col("state_text"), F.col("year_text"), F.col("month_text"))
    ).withColumn(
        "key_typed", typed_key(F.col("state_typed"), F.col("year_typed"), F.col("month_typed"))
    )
    if codes is not None:
        lower48 = codes.where(F.col("lower48")).select(F.col("code").alias("_domain_code")).distinct()
        df = df.join(lower48, F.col("state_text") == F.col("_domain_code"), "left").withColumn(
            "in_domain", F.col("_domain_code").isNotNull()
        ).drop("_domain_code")
    return df


def bounds_flags(state: Column, year: Column, month: Column) -> tuple[Column, Column]:
    """Whether normalised text fields are out of the search forms' bounds,
    for the text form (years 1900-2040) and the typed form (1900-2100);
    null when any field is empty. Year and month must read as decimal
    numbers with whole values; the state may have at most two characters
    (Unicode code points)."""
    def whole(c):
        d = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
        return F.when(d == F.floor(d), d)

    y = whole(year)
    m = whole(month)
    long_state = F.length(state) > 2
    bad_month = m.isNull() | (m < 1) | (m > 12)

    def out_of_range(bounds):
        lo, hi = bounds
        return long_state | bad_month | y.isNull() | (y < lo) | (y > hi)

    empty = (state == "") | (year == "") | (month == "")
    return (
        F.when(~empty, out_of_range(TEXT_YEAR_BOUNDS)),
        F.when(~empty, out_of_range(TYPED_YEAR_BOUNDS)),
    )


def check_bounds(normalized_text: DataFrame) -> DataFrame:
    """Flags for what the search forms would refuse, on text-profile
    values; null when any field is empty."""
    text, typed = bounds_flags(F.col("state"), F.col("year"), F.col("month"))
    return normalized_text.select(
        "request_id", text.alias("out_of_range_text"), typed.alias("out_of_range_typed")
    )


def classify(
    fields: DataFrame, store_keys: DataFrame, bounds: bool = False
) -> DataFrame:
    """Add ``hit_text``, ``hit_typed``, ``status_text`` and ``status_typed``.

    ``fields`` comes from :func:`with_request_fields` with ``codes``;
    ``store_keys`` holds the store's row keys. Each request meets the
    store's distinct keys once per profile, through :func:`lookup_join`.
    With ``bounds`` the search forms' limits are enforced too: a request
    they would refuse gets status 'out_of_range' (after the completeness
    and state checks, before the store lookup).
    """
    keys = store_keys.select("rowkey").distinct()
    k_text = keys.select(F.col("rowkey").alias("_text_key"))
    k_typed = keys.select(F.col("rowkey").alias("_typed_key"))
    df = lookup_join(fields, k_text, "key_text", "_text_key", "request_id")
    df = lookup_join(df, k_typed, "key_typed", "_typed_key", "request_id")
    df = df.withColumn("hit_text", F.col("_text_key").isNotNull()).withColumn(
        "hit_typed", F.col("_typed_key").isNotNull()
    ).drop("_text_key", "_typed_key")
    return _with_status(with_bounds(df) if bounds else df)


def classify_profile(
    fields: DataFrame, store_keys: DataFrame, profile: str, bounds: bool = False
) -> DataFrame:
    """Like :func:`classify` for one profile only ('text' or 'typed'):
    adds ``hit_<profile>`` and ``status_<profile>`` with a single lookup
    join, for jobs that need one front end's outcome."""
    key = f"key_{profile}"
    keys = store_keys.select(F.col("rowkey").alias("_store_key")).distinct()
    df = lookup_join(fields, keys, key, "_store_key", "request_id")
    df = df.withColumn(f"hit_{profile}", F.col("_store_key").isNotNull()).drop("_store_key")
    if bounds:
        df = with_bounds(df)
    status = status_text(df.columns) if profile == "text" else status_typed(df.columns)
    return df.withColumn(f"status_{profile}", status)


def with_bounds(fields: DataFrame) -> DataFrame:
    """Add ``out_of_range_text`` and ``out_of_range_typed`` (from the
    text-profile fields); :func:`status_text` and :func:`status_typed` then
    report 'out_of_range'."""
    text, typed = bounds_flags(F.col("state_text"), F.col("year_text"), F.col("month_text"))
    return fields.withColumn("out_of_range_text", text).withColumn("out_of_range_typed", typed)


def _flag(df_columns, name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False)) if name in df_columns else F.lit(False)


def status_text(columns=()) -> Column:
    """First matching outcome of the text profile; 'out_of_range' only
    when the bounds flags are among ``columns``."""
    return (
        F.when(F.col("incomplete_text"), "incomplete")
        .when(~F.col("in_domain"), "invalid_state")
        .when(_flag(columns, "out_of_range_text"), "out_of_range")
        .when(~F.col("hit_text"), "not_found")
        .otherwise("ok")
    )


def status_typed(columns=()) -> Column:
    """First matching outcome of the typed profile; 'out_of_range' only
    when the bounds flags are among ``columns``."""
    return (
        F.when(F.col("incomplete_typed"), "incomplete")
        .when(_flag(columns, "out_of_range_typed"), "out_of_range")
        .when(~F.col("hit_typed"), "not_found")
        .otherwise("ok")
    )


def _with_status(df: DataFrame) -> DataFrame:
    cols = df.columns
    return df.withColumn("status_text", status_text(cols)).withColumn("status_typed", status_typed(cols))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Requests per profile and status."""
    both = classified.select(
        F.explode(
            F.array(
                F.struct(F.lit("text").alias("profile"), F.col("status_text").alias("status")),
                F.struct(F.lit("typed").alias("profile"), F.col("status_typed").alias("status")),
            )
        ).alias("o")
    ).select("o.profile", "o.status")
    return both.groupBy("profile", "status").agg(F.count(F.lit(1)).alias("requests"))


def lookup_batch(classified: DataFrame) -> DataFrame:
    """Text-profile requests that reach the store, with key and hit flag."""
    return classified.where(F.col("status_text").isin("not_found", "ok")).select(
        "request_id", F.col("key_text").alias("rowkey"), (F.col("status_text") == "ok").alias("hit")
    )


def unanswered_keys(classified: DataFrame) -> DataFrame:
    """Valid text-profile keys the store lacks, with demand and first ask."""
    missed = classified.where(F.col("status_text") == "not_found")
    return missed.groupBy(F.col("key_text").alias("rowkey")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")
    )


def top_requested_keys(classified: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most requested valid keys, ties by ascending key.

    The aggregate is partial per task; ``orderBy().limit()`` keeps only the
    top rows of each partition before merging them.
    """
    batch = lookup_batch(classified)
    counts = batch.groupBy("rowkey").agg(
        F.count(F.lit(1)).alias("requests"), F.max("hit").alias("hit")
    )
    order = [F.col("requests").desc(), F.col("rowkey").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "rowkey", "requests", "hit",
    )


def approx_distinct_keys(classified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per requested state: exact requests and an estimate of distinct keys
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    batch = classified.where(F.col("status_text").isin("not_found", "ok"))
    return batch.groupBy(F.col("state_text").alias("state")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("key_text", rsd).cast("double").alias("approx_keys"),
    )
