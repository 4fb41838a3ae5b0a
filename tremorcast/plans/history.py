"""Jobs over the state-month history panel: load, clean, profile, extend,
split and encode it for the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.config import HORIZON_YEAR
from tremorcast.operators import future, history, model
from tremorcast.operators.events import monthly_panel
from tremorcast.operators.scored import preview_grid as preview_grid_rows
from tremorcast.plans import sql
from tremorcast.sources.tables import read_table


def loaded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.load_history_panel(read_table(spark, data_dir, "state_month_history"))


def cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_history(loaded_history(spark, data_dir))


def load_history_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel read with a fixed schema, magnitude as a number."""
    return loaded_history(spark, data_dir)


LOAD_HISTORY_PANEL_SQL = sql.LOADED_HISTORY


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with every value present and a finite magnitude."""
    return cleaned_history(spark, data_dir)


CLEAN_HISTORY_SQL = sql.CLEAN_HISTORY


def history_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest year before cleaning."""
    return history.history_year_range(read_table(spark, data_dir, "state_month_history"))


HISTORY_YEAR_RANGE_SQL = "SELECT min(year) AS min_year, max(year) AS max_year FROM state_month_history"


def last_history_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest year of cleaned history; fails on empty history."""
    year = history.last_history_year(cleaned_history(spark, data_dir))
    return spark.range(1).select(F.lit(year).cast("int").alias("max_year"))


LAST_HISTORY_YEAR_SQL = f"SELECT max(year) AS max_year FROM ({sql.CLEAN_HISTORY})"


def history_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct states of cleaned history with their row counts."""
    return history.history_entities(cleaned_history(spark, data_dir), "state")


HISTORY_STATES_SQL = f"SELECT state, count(*) AS rows FROM ({sql.CLEAN_HISTORY}) GROUP BY state"


def state_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: months, positive months and the base rate."""
    return history.state_label_rate(cleaned_history(spark, data_dir))


STATE_LABEL_RATE_SQL = f"""
SELECT state, count(*) AS months, count(*) FILTER (WHERE label_quake_ge_4 = 1) AS positives,
       count(*) FILTER (WHERE label_quake_ge_4 = 1) / count(*) AS rate
FROM ({sql.CLEAN_HISTORY}) GROUP BY state
"""


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future (year, month) pairs from the January after the last history
    year through December of the horizon."""
    year = history.last_history_year(cleaned_history(spark, data_dir))
    return future.future_calendar(spark, year, HORIZON_YEAR)


FUTURE_CALENDAR_SQL = sql.CALENDAR


def _grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    clean = cleaned_history(spark, data_dir)
    year = history.last_history_year(clean)
    return clean, future.future_grid(clean, year, HORIZON_YEAR, "state")


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder rows for every cleaned-history state and future month."""
    return _grid(spark, data_dir)[1]


FUTURE_GRID_SQL = sql.GRID


def extend_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned history followed by the future grid, with ``is_future``."""
    clean, grid = _grid(spark, data_dir)
    return future.extend_panel(clean, grid)


EXTEND_PANEL_SQL = sql.EXTENDED


def preview_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 future-grid rows by state, year, month."""
    return preview_grid_rows(future_grid(spark, data_dir), 20)


PREVIEW_GRID_SQL = f"SELECT * FROM ({sql.GRID}) ORDER BY state, year, month LIMIT 20"


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned history with its export key and hash split."""
    return model.hash_split(cleaned_history(spark, data_dir), "state")


SPLIT_TRAIN_TEST_SQL = sql.SPLIT


def forecast_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of history, future, total, training and test, as one row each.

    All five counts come from one aggregate over the extended panel.
    """
    clean, grid = _grid(spark, data_dir)
    split = model.hash_split(clean, "state").select("split", F.lit(False).alias("is_future"))
    rows = split.unionByName(grid.select(F.lit(None).cast("string").alias("split"), F.lit(True).alias("is_future")))
    c = rows.agg(
        F.count(F.when(~F.col("is_future"), 1)).alias("history"),
        F.count(F.when(F.col("is_future"), 1)).alias("future"),
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    )
    return c.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("rows"))
                for m in ("history", "future", "total", "train", "test")
            ])
        ).alias("r")
    ).select("r.measure", "r.rows")


FORECAST_ROW_COUNTS_SQL = f"""
SELECT 'history' AS measure, (SELECT count(*) FROM ({sql.CLEAN_HISTORY})) AS rows
UNION ALL SELECT 'future', (SELECT count(*) FROM ({sql.GRID}))
UNION ALL SELECT 'total', (SELECT count(*) FROM ({sql.EXTENDED}))
UNION ALL SELECT 'train', (SELECT count(*) FROM ({sql.SPLIT}) WHERE split = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM ({sql.SPLIT}) WHERE split = 'test')
"""


def dropped_unseen_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States of cleaned history with no training row, which scoring
    drops, with their history and future row counts."""
    clean, grid = _grid(spark, data_dir)
    split = model.hash_split(clean, "state")
    per_state = split.groupBy("state").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("_train"),
    ).where(F.col("_train") == 0)
    fut = grid.groupBy("state").agg(F.count(F.lit(1)).alias("future_rows"))
    return per_state.join(fut, "state", "left").select(
        "state", "history_rows", F.coalesce("future_rows", F.lit(0).cast("long")).alias("future_rows")
    )


DROPPED_UNSEEN_STATES_SQL = f"""
SELECT h.state, h.history_rows, coalesce(g.future_rows, 0) AS future_rows
FROM (SELECT state, count(*) AS history_rows FROM ({sql.SPLIT}) GROUP BY state
      HAVING count(*) FILTER (WHERE split = 'train') = 0) h
LEFT JOIN (SELECT state, count(*) AS future_rows FROM ({sql.GRID}) GROUP BY state) g ON h.state = g.state
"""


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.hash_split(cleaned_history(spark, data_dir), "state").where(F.col("split") == "train")


def index_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training states numbered by descending row count, ties ascending."""
    return model.index_entities(_train_rows(spark, data_dir), "state")


_INDEX = f"""
SELECT state, count(*) AS train_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, state) - 1 AS INTEGER) AS state_index
FROM ({sql.SPLIT}) WHERE split = 'train' GROUP BY state
"""

INDEX_STATES_SQL = _INDEX


def one_hot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indexed state's 0/1 vector of k-1 slots."""
    return model.one_hot_entities(index_states(spark, data_dir), "state")


_ONE_HOT = f"""
SELECT state, state_index,
       CAST(list_transform(range(0, (SELECT count(*) FROM ({_INDEX})) - 1),
            lambda i: CASE WHEN i = state_index THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS state_vec
FROM ({_INDEX})
"""

ONE_HOT_STATES_SQL = _ONE_HOT


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of each extended-panel row of an indexed state."""
    clean, grid = _grid(spark, data_dir)
    extended = future.extend_panel(clean, grid)
    train = model.hash_split(clean, "state").where(F.col("split") == "train")
    one_hot = model.one_hot_entities(model.index_entities(train, "state"), "state")
    feats = model.assemble_feature_arrays(extended, one_hot, "state")
    return feats.select("state", "year", "month", "is_future", "label_quake_ge_4", "features")


ASSEMBLE_FEATURES_SQL = f"""
SELECT e.state, e.year, e.month, e.is_future, e.label_quake_ge_4,
       list_concat(o.state_vec, [CAST(e.month AS DOUBLE), CAST(e.year AS DOUBLE)]) AS features
FROM ({sql.EXTENDED}) e JOIN ({_ONE_HOT}) o ON e.state = o.state
"""


def history_vs_events_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the stored history and the event-built panel,
    per key, from January 2000 to the event panel's last month."""
    events = read_table(spark, data_dir, "quake_events")
    return history.reconcile_with_events(cleaned_history(spark, data_dir), monthly_panel(events))


HISTORY_VS_EVENTS_RECONCILE_SQL = f"""
WITH ev AS ({sql.STATE_PANEL}),
last AS (SELECT max(year * 12 + month - 1) AS m FROM ev),
h AS (SELECT * FROM ({sql.CLEAN_HISTORY})
      WHERE year * 12 + month - 1 >= 2000 * 12 AND year * 12 + month - 1 <= (SELECT m FROM last)),
hk AS (SELECT state, year, month, count(*) AS history_rows FROM h GROUP BY 1, 2, 3),
matched AS (SELECT DISTINCT h.state, h.year, h.month FROM h JOIN ev
            ON h.state = ev.state AND h.year = ev.year AND h.month = ev.month
           AND h.quake_count = ev.quake_count AND h.label_quake_ge_4 = ev.label_quake_ge_4)
SELECT coalesce(hk.state, ev.state) AS state, coalesce(hk.year, ev.year) AS year,
       coalesce(hk.month, ev.month) AS month,
       CASE WHEN ev.state IS NULL THEN 'only_history' WHEN hk.state IS NULL THEN 'only_events'
            ELSE 'differs' END AS kind,
       coalesce(hk.history_rows, 0) AS history_rows, ev.quake_count AS events_count
FROM hk FULL OUTER JOIN ev ON hk.state = ev.state AND hk.year = ev.year AND hk.month = ev.month
LEFT JOIN matched m ON m.state = coalesce(hk.state, ev.state) AND m.year = coalesce(hk.year, ev.year)
     AND m.month = coalesce(hk.month, ev.month)
WHERE ev.state IS NULL OR hk.state IS NULL OR m.state IS NULL
"""


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data problems in the stored history, one row per issue."""
    return history.quality_report(read_table(spark, data_dir, "state_month_history"))


HISTORY_QUALITY_REPORT_SQL = f"""
WITH l AS (SELECT l.*, s.max_mag AS text FROM ({sql.LOADED_HISTORY}) l POSITIONAL JOIN state_month_history s),
c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE state IS NULL) AS null_state,
    count(*) FILTER (WHERE year IS NULL) AS null_year,
    count(*) FILTER (WHERE month IS NULL) AS null_month,
    count(*) FILTER (WHERE quake_count IS NULL) AS null_quake_count,
    count(*) FILTER (WHERE label_quake_ge_4 IS NULL) AS null_label_quake_ge_4,
    count(*) FILTER (WHERE text IS NULL) AS null_max_mag,
    count(*) FILTER (WHERE text IS NOT NULL AND max_mag IS NULL) AS unreadable_max_mag,
    count(*) FILTER (WHERE max_mag IS NOT NULL AND (isnan(max_mag) OR isinf(max_mag))) AS non_finite_max_mag,
    count(*) - (SELECT count(*) FROM ({sql.CLEAN_HISTORY})) AS dropped_by_cleaning
  FROM l
),
f AS (SELECT state, year, month, count(*) AS n FROM state_month_history
      GROUP BY state, year, month, quake_count, max_mag, label_quake_ge_4),
r AS (SELECT coalesce(sum(n - 1), 0) AS exact_repeat_rows FROM f),
k AS (SELECT coalesce(sum(rows) FILTER (WHERE variants > 1), 0) AS conflicting_key_rows
      FROM (SELECT sum(n) AS rows, count(*) AS variants FROM f GROUP BY state, year, month))
SELECT issue, CAST(rows AS BIGINT) AS rows FROM (
  SELECT * FROM c, r, k
) UNPIVOT (rows FOR issue IN (rows, null_state, null_year, null_month, null_quake_count,
                              null_label_quake_ge_4, null_max_mag, unreadable_max_mag, non_finite_max_mag,
                              dropped_by_cleaning, exact_repeat_rows, conflicting_key_rows))
"""
