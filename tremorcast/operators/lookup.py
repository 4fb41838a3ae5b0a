"""Answers to lookup requests: typed records and display reports.

Each request is joined to the decoded store row of its key. Display rules
differ per front end:

* text  -- magnitude and percentage to two decimals of the exact binary
  value, exact ties away from zero ('0.13 %' for 0.00125).
* typed -- magnitude printed as Java prints a double (shortest round-trip
  digits), percentage to two decimals with exact ties to even ('0.12 %').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.numbers import (
    format_two_decimals_half_away, format_two_decimals_half_even, with_double_text,
)
from tremorcast.operators.cells import fixed_measures, sniffed_measures
from tremorcast.operators.joins import lookup_join
from tremorcast.operators.requests import status_text, status_typed

MEASURES = ("quake_count", "max_mag", "label_quake_ge_4", "pred_prob_ge_4")


def lookup_report(fields: DataFrame, store: DataFrame, profile: str) -> DataFrame:
    """Every request answered under ``profile`` ('text' or 'typed').

    ``store`` holds one row per key with the four typed measures: a
    decoded cell dump or a published serving table.
    """
    if profile == "text":
        return report_text(fields, store)
    if profile == "typed":
        return report_typed(fields, store)
    raise ValueError(f"unknown profile {profile!r}; expected 'text' or 'typed'")


def occurred(label: Column) -> Column:
    """'Yes' for label 1, 'No' for any other label, null for null."""
    return F.when(label.isNull(), None).when(label == 1, "Yes").otherwise("No")


def text_display(mag: Column, prob: Column) -> tuple[Column, Column]:
    return (
        format_two_decimals_half_away(mag),
        F.concat(format_two_decimals_half_away(prob * 100), F.lit(" %")),
    )


def typed_percent(prob: Column) -> Column:
    return F.concat(format_two_decimals_half_even(prob * 100), F.lit(" %"))


def _with_store_row(fields: DataFrame, store: DataFrame, profile: str) -> DataFrame:
    """Fetch each request's store row by its profile key and set the
    profile's hit flag and status; measures are kept only for 'ok' rows.

    One lookup join both decides whether the key exists and fetches its
    row; the store has one row per key. Fields carrying bounds flags (see
    :func:`tremorcast.operators.requests.with_bounds`) also get
    'out_of_range'.
    """
    key_col = f"key_{profile}"
    status_col = f"status_{profile}"
    renamed = store.select(F.col("rowkey").alias("_store_key"), *[F.col(m).alias(f"_s_{m}") for m in MEASURES])
    joined = lookup_join(fields, renamed, key_col, "_store_key", "request_id")
    joined = joined.withColumn(f"hit_{profile}", F.col("_store_key").isNotNull())
    cols = joined.columns
    joined = joined.withColumn(status_col, status_text(cols) if profile == "text" else status_typed(cols))
    ok = F.col(status_col) == "ok"
    for m in MEASURES:
        joined = joined.withColumn(m, F.when(ok, F.col(f"_s_{m}")))
    return joined.drop("_store_key", *[f"_s_{m}" for m in MEASURES])


def report_text(fields: DataFrame, decoded_fixed: DataFrame) -> DataFrame:
    """Every request as the text front end answers it.

    ``fields`` comes from :func:`with_request_fields` with the state codes;
    ``decoded_fixed`` has one typed row per store key.
    """
    df = _with_store_row(fields, decoded_fixed, "text")
    mag, pct = text_display(F.col("max_mag"), F.col("pred_prob_ge_4"))
    reaches = F.col("status_text").isin("not_found", "ok")
    return df.select(
        "request_id",
        F.col("status_text").alias("status"),
        F.col("state_text").alias("state"),
        F.col("year_text").alias("year"),
        F.col("month_text").alias("month"),
        F.when(reaches, F.col("key_text")).alias("rowkey"),
        "quake_count",
        mag.alias("max_mag"),
        occurred(F.col("label_quake_ge_4")).alias("quake_occurred"),
        pct.alias("pred_prob_percent"),
    )


def report_typed(fields: DataFrame, decoded_sniffed: DataFrame) -> DataFrame:
    """Every request as the typed front end answers it."""
    df = _with_store_row(fields, decoded_sniffed, "typed")
    df = with_double_text(df, "max_mag", "_mag_text", "java")
    reaches = F.col("status_typed").isin("not_found", "ok")
    return df.select(
        "request_id",
        F.col("status_typed").alias("status"),
        F.col("state_typed").alias("state"),
        F.col("year_typed").alias("year"),
        F.col("month_typed").alias("month"),
        F.when(reaches, F.col("key_typed")).alias("rowkey"),
        "quake_count",
        F.col("_mag_text").alias("max_mag"),
        occurred(F.col("label_quake_ge_4")).alias("quake_occurred"),
        typed_percent(F.col("pred_prob_ge_4")).alias("pred_prob_percent"),
    )


def typed_records(fields: DataFrame, decoded_sniffed: DataFrame) -> DataFrame:
    """The seven-field typed record for each request; key fields echo the
    request, and every field is null unless the request was answered."""
    df = _with_store_row(fields, decoded_sniffed, "typed")
    ok = F.col("status_typed") == "ok"
    return df.select(
        "request_id",
        F.col("status_typed").alias("status"),
        F.when(ok, F.col("state_typed")).alias("state"),
        F.when(ok, F.col("year_typed")).alias("year"),
        F.when(ok, F.col("month_typed")).alias("month"),
        *MEASURES,
    )


def risk_report(pivoted: DataFrame) -> DataFrame:
    """Each store row formatted under both front ends' display rules.

    Both decodings are computed from the same pivoted row in one pass.
    """
    fixed = fixed_measures()
    sniffed = sniffed_measures()
    decoded = pivoted.select(
        "rowkey",
        *[c.alias(f"{n}_f") for n, c in fixed.items()],
        *[c.alias(f"{n}_s") for n, c in sniffed.items()],
    )
    decoded = with_double_text(decoded, "max_mag_s", "_mag_text", "java")
    mag_t, pct_t = text_display(F.col("max_mag_f"), F.col("pred_prob_ge_4_f"))
    return decoded.select(
        "rowkey",
        mag_t.alias("max_mag_text"),
        occurred(F.col("label_quake_ge_4_f")).alias("quake_occurred_text"),
        pct_t.alias("pred_prob_percent_text"),
        F.col("_mag_text").alias("max_mag_typed"),
        occurred(F.col("label_quake_ge_4_s")).alias("quake_occurred_typed"),
        typed_percent(F.col("pred_prob_ge_4_s")).alias("pred_prob_percent_typed"),
    )
