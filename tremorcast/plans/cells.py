"""Jobs over the serving store's cell dump: pivot, decode, profile,
point lookup and display formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.functions.keys import export_key
from tremorcast.operators import cells as C
from tremorcast.operators.lookup import risk_report as risk_report_rows
from tremorcast.operators.serving import compare_with_history
from tremorcast.plans import sql
from tremorcast.plans.history import cleaned_history
from tremorcast.sources.tables import read_table

# Default key of the point lookup: the store's most written key.
DEFAULT_LOOKUP_KEY = "CA#2024#09"


def pivoted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.pivot_cells(read_table(spark, data_dir, "serving_cells"))


def pivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row key with the latest raw value of each measure."""
    return pivoted_cells(spark, data_dir)


PIVOT_CELLS_SQL = sql.LATEST_CELLS


def decode_cells_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows typed with one fixed encoding per measure."""
    return C.decode_fixed(pivoted_cells(spark, data_dir))


DECODE_CELLS_FIXED_SQL = sql.FIXED_DECODED


def decode_cells_sniffed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows typed by guessing each value's encoding from its length."""
    return C.decode_sniffed(pivoted_cells(spark, data_dir))


DECODE_CELLS_SNIFFED_SQL = sql.SNIFFED_DECODED


def cell_encoding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and distinct row keys per column name and value encoding."""
    return C.cell_encoding_profile(read_table(spark, data_dir, "serving_cells"))


CELL_ENCODING_PROFILE_SQL = f"""
SELECT "column", encoding, count(*) AS cells, count(DISTINCT rowkey) AS rowkeys
FROM (
  SELECT "column", rowkey,
    CASE WHEN octet_length(value) = 0 THEN 'empty'
         WHEN regexp_full_match(hex(value), '([0-7][0-9A-F])*')
              AND regexp_matches(regexp_replace(try(decode(value)), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '{sql.DEC}')
           THEN 'numeric_text'
         WHEN octet_length(value) = 4 THEN 'binary4'
         WHEN octet_length(value) = 8 THEN 'binary8'
         ELSE 'other_text' END AS encoding
  FROM serving_cells
)
GROUP BY 1, 2
"""


def serving_keys_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys no valid request can reach, with their cell counts."""
    return C.malformed_keys(read_table(spark, data_dir, "serving_cells"))


SERVING_KEYS_MALFORMED_SQL = r"""
SELECT rowkey, count(*) AS cells FROM serving_cells
WHERE NOT regexp_full_match(rowkey, '[A-Z]{2}#[0-9]{4}#(0[1-9]|1[0-2])')
GROUP BY rowkey
"""


def serving_row_by_key(spark: SparkSession, data_dir: str, key: str = DEFAULT_LOOKUP_KEY) -> DataFrame:
    """The decoded store row with exactly this key, or no row.

    The key filter is applied to the cells before pivoting, so it reaches
    the Parquet scan and only that key's row groups are read.
    """
    cells = C.cells_for_key(read_table(spark, data_dir, "serving_cells"), key)
    return C.decode_fixed(C.pivot_cells(cells))


SERVING_ROW_BY_KEY_SQL = f"SELECT * FROM ({sql.FIXED_DECODED}) WHERE rowkey = '{DEFAULT_LOOKUP_KEY}'"


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store row formatted under both front ends' display rules."""
    return risk_report_rows(pivoted_cells(spark, data_dir))


RISK_REPORT_SQL = f"""
SELECT f.rowkey,
  {sql.two_decimals_half_away("f.max_mag")} AS max_mag_text,
  CASE WHEN f.label_quake_ge_4 IS NOT NULL THEN CASE WHEN f.label_quake_ge_4 = 1 THEN 'Yes' ELSE 'No' END END
    AS quake_occurred_text,
  CASE WHEN f.pred_prob_ge_4 IS NOT NULL THEN {sql.two_decimals_half_away("f.pred_prob_ge_4 * 100")} || ' %' END
    AS pred_prob_percent_text,
  {sql.java_double_text("s.max_mag")} AS max_mag_typed,
  CASE WHEN s.label_quake_ge_4 = 1 THEN 'Yes' ELSE 'No' END AS quake_occurred_typed,
  {sql.two_decimals_half_even("s.pred_prob_ge_4 * 100")} || ' %' AS pred_prob_percent_typed
FROM ({sql.FIXED_DECODED}) f JOIN ({sql.SNIFFED_DECODED}) s ON f.rowkey = s.rowkey
"""


def serving_vs_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on only one side of cleaned history and the store, or whose
    history rows never carry the store's count and label."""
    clean = cleaned_history(spark, data_dir)
    keyed = clean.select(
        export_key(F.col("state"), F.col("year"), F.col("month")).alias("rowkey"),
        "quake_count", "label_quake_ge_4",
    )
    return compare_with_history(keyed, C.decode_fixed(pivoted_cells(spark, data_dir)))


SERVING_VS_HISTORY_DIFF_SQL = f"""
WITH h AS (SELECT {sql.export_key('state', 'year', 'month')} AS rowkey, quake_count, label_quake_ge_4
           FROM ({sql.CLEAN_HISTORY})),
s AS ({sql.FIXED_DECODED}),
hk AS (SELECT DISTINCT rowkey FROM h),
m AS (SELECT DISTINCT h.rowkey FROM h JOIN s ON h.rowkey = s.rowkey AND h.quake_count = s.quake_count
      AND h.label_quake_ge_4 = s.label_quake_ge_4)
SELECT coalesce(hk.rowkey, s.rowkey) AS rowkey,
       CASE WHEN s.rowkey IS NULL THEN 'only_history' WHEN hk.rowkey IS NULL THEN 'only_serving'
            ELSE 'differs' END AS kind
FROM hk FULL OUTER JOIN s ON hk.rowkey = s.rowkey
LEFT JOIN m ON m.rowkey = coalesce(hk.rowkey, s.rowkey)
WHERE s.rowkey IS NULL OR hk.rowkey IS NULL OR m.rowkey IS NULL
"""
