"""Jobs over the lookup request log: normalise, validate, key, classify,
answer and summarise requests as whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import cells as C
from tremorcast.operators import lookup as L
from tremorcast.operators import requests as R
from tremorcast.plans import sql
from tremorcast.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def classified_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Requests with both profiles' fields, keys and statuses, and the
    pivoted store they were checked against."""
    pivoted = C.pivot_cells(read_table(spark, data_dir, "serving_cells"))
    fields = R.with_request_fields(_requests(spark, data_dir), read_table(spark, data_dir, "state_codes"))
    return R.classify(fields, pivoted.select("rowkey")), pivoted


def text_classified_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with the text profile's fields, key and status (one join)."""
    fields = R.with_request_fields(_requests(spark, data_dir), read_table(spark, data_dir, "state_codes"))
    return R.classify_profile(fields, read_table(spark, data_dir, "serving_cells"), "text")


def normalize_requests_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-profile request fields."""
    return R.normalize_text(_requests(spark, data_dir))


NORMALIZE_REQUESTS_TEXT_SQL = f"""
SELECT request_id, {sql.trim_ws("upper(coalesce(state, ''))")} AS state,
       {sql.trim_ws("coalesce(year, '')")} AS year, {sql.trim_ws("coalesce(month, '')")} AS month
FROM lookup_requests
"""


def normalize_requests_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed-profile request parameters."""
    return R.normalize_typed(_requests(spark, data_dir))


NORMALIZE_REQUESTS_TYPED_SQL = f"""
SELECT request_id, state_typed AS state, year_typed AS year, month_typed AS month
FROM ({sql.REQUEST_FIELDS})
"""


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request lacks a required field, per profile."""
    fields = R.with_request_fields(_requests(spark, data_dir))
    return fields.select("request_id", "incomplete_text", "incomplete_typed")


CHECK_REQUIRED_SQL = f"SELECT request_id, incomplete_text, incomplete_typed FROM ({sql.REQUEST_FIELDS})"


def check_state_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request's text-profile state is a contiguous US state."""
    fields = R.with_request_fields(_requests(spark, data_dir), read_table(spark, data_dir, "state_codes"))
    return fields.select("request_id", F.col("state_text").alias("state"), "in_domain")


CHECK_STATE_DOMAIN_SQL = f"SELECT request_id, state_text AS state, in_domain FROM ({sql.REQUEST_FIELDS})"


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request is out of the search forms' bounds."""
    return R.check_bounds(R.normalize_text(_requests(spark, data_dir)))


CHECK_BOUNDS_SQL = f"""
SELECT request_id,
  CASE WHEN NOT empty THEN long_state OR bad_month OR y IS NULL OR y < 1900 OR y > 2040 END AS out_of_range_text,
  CASE WHEN NOT empty THEN long_state OR bad_month OR y IS NULL OR y < 1900 OR y > 2100 END AS out_of_range_typed
FROM (
  SELECT request_id, (state = '' OR year = '' OR month = '') AS empty, length(state) > 2 AS long_state,
         (m IS NULL OR m < 1 OR m > 12) AS bad_month, y
  FROM (
    SELECT *,
      CASE WHEN yd = floor(yd) THEN yd END AS y, CASE WHEN md = floor(md) THEN md END AS m
    FROM (
      SELECT *, CASE WHEN regexp_matches(year, '{sql.DEC}') THEN TRY_CAST(year AS DOUBLE) END AS yd,
                CASE WHEN regexp_matches(month, '{sql.DEC}') THEN TRY_CAST(month AS DOUBLE) END AS md
      FROM ({NORMALIZE_REQUESTS_TEXT_SQL})
    )
  )
)
"""


def request_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's store key under both profiles' rules."""
    fields = R.with_request_fields(_requests(spark, data_dir))
    return fields.select("request_id", "key_text", "key_typed")


REQUEST_ROW_KEYS_SQL = f"SELECT request_id, key_text, key_typed FROM ({sql.REQUEST_FIELDS})"


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per request and profile."""
    classified, _ = classified_requests(spark, data_dir)
    return classified.select("request_id", "status_text", "status_typed")


CLASSIFY_REQUESTS_SQL = f"SELECT request_id, status_text, status_typed FROM ({sql.CLASSIFIED_REQUESTS})"


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per profile and outcome."""
    classified, _ = classified_requests(spark, data_dir)
    return R.outcome_counts(classified)


REQUEST_OUTCOME_COUNTS_SQL = f"""
SELECT 'text' AS profile, status_text AS status, count(*) AS requests FROM ({sql.CLASSIFIED_REQUESTS}) GROUP BY 2
UNION ALL
SELECT 'typed', status_typed, count(*) FROM ({sql.CLASSIFIED_REQUESTS}) GROUP BY 2
"""


def lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-profile requests that reach the store, with key and hit flag."""
    return R.lookup_batch(text_classified_requests(spark, data_dir))


_BATCH = f"""
SELECT request_id, key_text AS rowkey, status_text = 'ok' AS hit, state_text, requested_at
FROM ({sql.CLASSIFIED_REQUESTS}) WHERE status_text IN ('not_found', 'ok')
"""

LOOKUP_BATCH_SQL = f"SELECT request_id, rowkey, hit FROM ({_BATCH})"


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid keys the store lacks, with demand and first request time."""
    return R.unanswered_keys(text_classified_requests(spark, data_dir))


UNANSWERED_REQUESTS_SQL = f"""
SELECT rowkey, count(*) AS requests, min(requested_at) AS first_requested_at
FROM ({_BATCH}) WHERE NOT hit GROUP BY rowkey
"""


def top_requested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most requested valid keys."""
    return R.top_requested_keys(text_classified_requests(spark, data_dir), 20)


TOP_REQUESTED_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, rowkey) AS INTEGER) AS rank, rowkey, requests, hit
FROM (SELECT rowkey, count(*) AS requests, bool_or(hit) AS hit FROM ({_BATCH}) GROUP BY rowkey)
ORDER BY requests DESC, rowkey LIMIT 20
"""


def approx_distinct_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested state: requests and an estimate of distinct keys."""
    return R.approx_distinct_keys(text_classified_requests(spark, data_dir))


def _fields_and_store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    fields = R.with_request_fields(_requests(spark, data_dir), read_table(spark, data_dir, "state_codes"))
    return fields, C.pivot_cells(read_table(spark, data_dir, "serving_cells"))


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed result record of each request."""
    fields, pivoted = _fields_and_store(spark, data_dir)
    return L.typed_records(fields, C.decode_sniffed(pivoted))


ASSEMBLE_RECORDS_SQL = f"""
SELECT request_id, status_typed AS status,
  CASE WHEN ok THEN state_typed END AS state, CASE WHEN ok THEN year_typed END AS year,
  CASE WHEN ok THEN month_typed END AS month, CASE WHEN ok THEN d.quake_count END AS quake_count,
  CASE WHEN ok THEN d.max_mag END AS max_mag, CASE WHEN ok THEN d.label_quake_ge_4 END AS label_quake_ge_4,
  CASE WHEN ok THEN d.pred_prob_ge_4 END AS pred_prob_ge_4
FROM (SELECT *, status_typed = 'ok' AS ok FROM ({sql.CLASSIFIED_REQUESTS})) r
LEFT JOIN ({sql.SNIFFED_DECODED}) d ON r.key_typed = d.rowkey
"""


def lookup_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered as the text front end answers it."""
    fields, pivoted = _fields_and_store(spark, data_dir)
    return L.report_text(fields, C.decode_fixed(pivoted))


LOOKUP_REPORT_TEXT_SQL = f"""
SELECT request_id, status_text AS status, state_text AS state, year_text AS year, month_text AS month,
  CASE WHEN status_text IN ('not_found', 'ok') THEN key_text END AS rowkey,
  CASE WHEN ok THEN d.quake_count END AS quake_count,
  {sql.two_decimals_half_away("CASE WHEN ok THEN d.max_mag END")} AS max_mag,
  CASE WHEN ok AND d.label_quake_ge_4 IS NOT NULL THEN CASE WHEN d.label_quake_ge_4 = 1 THEN 'Yes' ELSE 'No' END END
    AS quake_occurred,
  CASE WHEN ok AND d.pred_prob_ge_4 IS NOT NULL
       THEN {sql.two_decimals_half_away("d.pred_prob_ge_4 * 100")} || ' %' END AS pred_prob_percent
FROM (SELECT *, status_text = 'ok' AS ok FROM ({sql.CLASSIFIED_REQUESTS})) r
LEFT JOIN ({sql.FIXED_DECODED}) d ON r.key_text = d.rowkey
"""


def lookup_report_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered as the typed front end answers it."""
    fields, pivoted = _fields_and_store(spark, data_dir)
    return L.report_typed(fields, C.decode_sniffed(pivoted))


LOOKUP_REPORT_TYPED_SQL = f"""
SELECT request_id, status_typed AS status, state_typed AS state, year_typed AS year, month_typed AS month,
  CASE WHEN status_typed IN ('not_found', 'ok') THEN key_typed END AS rowkey,
  CASE WHEN ok THEN d.quake_count END AS quake_count,
  {sql.java_double_text("CASE WHEN ok THEN d.max_mag END")} AS max_mag,
  CASE WHEN ok THEN CASE WHEN d.label_quake_ge_4 = 1 THEN 'Yes' ELSE 'No' END END AS quake_occurred,
  CASE WHEN ok THEN {sql.two_decimals_half_even("d.pred_prob_ge_4 * 100")} || ' %' END AS pred_prob_percent
FROM (SELECT *, status_typed = 'ok' AS ok FROM ({sql.CLASSIFIED_REQUESTS})) r
LEFT JOIN ({sql.SNIFFED_DECODED}) d ON r.key_typed = d.rowkey
"""
