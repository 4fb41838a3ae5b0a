"""Jobs that judge the forecast: on events recorded since, on held-out rows,
and with the model as it was saved."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import events as ev
from tremorcast.operators import model
from tremorcast.operators.cells import decode_fixed, pivot_cells
from tremorcast.operators.verification import resampled_aucs, verify_forecasts
from tremorcast.plans import sql
from tremorcast.plans.forecast import fit_on_hash_split, zone_panel
from tremorcast.sources.storage import job_dir
from tremorcast.sources.tables import read_table


def verify_served_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the served probabilities against what the event catalog then recorded."""
    store = decode_fixed(pivot_cells(read_table(spark, data_dir, "serving_cells")))
    return verify_forecasts(store, ev.monthly_panel(read_table(spark, data_dir, "quake_events")))


VERIFY_SERVED_FORECASTS_SQL = rf"""
WITH panel AS ({sql.STATE_PANEL}),
f AS (
  SELECT rowkey[1:2] AS state, CAST(rowkey[4:7] AS INTEGER) AS year, CAST(rowkey[9:10] AS INTEGER) AS month,
         CASE WHEN pred_prob_ge_4 BETWEEN 0 AND 1 THEN pred_prob_ge_4 END AS p
  FROM ({sql.FIXED_DECODED}) WHERE regexp_full_match(rowkey, '[A-Z]{{2}}#[0-9]{{4}}#(0[1-9]|1[0-2])')
),
c AS (
  SELECT f.state, p, CASE WHEN p IS NOT NULL THEN coalesce(label_quake_ge_4, 0) END AS y
  FROM f LEFT JOIN panel USING (state, year, month)
  WHERE f.year * 12 + f.month BETWEEN (SELECT min(year * 12 + month) FROM panel) AND (SELECT max(year * 12 + month) FROM panel)
)
SELECT state, count(*) AS forecasts, count(p) AS usable, count(*) FILTER (WHERE y = 1) AS quake_months,
       avg(p) AS mean_forecast, avg(y) AS observed_rate, avg((p - y) * (p - y)) AS brier_score
FROM c GROUP BY state
"""


def score_with_saved_model(model_path: str, panel: DataFrame) -> tuple[DataFrame, dict]:
    """Score a monthly panel with a forecast model loaded from ``model_path``.

    Returns the scored rows and a record of the run: the rows scored, the
    rows left out because the model never saw their state, and the area
    under the ROC curve. No row's magnitude or count affects its score.
    """
    loaded = PipelineModel.load(model_path)
    # Scoring, the count and the area read the panel: it is small (states x months) and built once.
    panel = panel.checkpoint()
    scored = model.score(loaded, panel)
    quality = model.exact_auc(scored, "margin", "label_quake_ge_4").first()
    report = {
        "scored_rows": quality["test_rows"],
        "rows_of_unknown_states": panel.count() - quality["test_rows"],
        "auc": quality["auc"],
    }
    return scored.select("state", "year", "month", "quake_count", "label_quake_ge_4", "pred_prob_ge_4"), report


def score_events_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forecast model, load it again and score the event panel with it."""
    fitted, _, _ = fit_on_hash_split(spark, data_dir)
    out = job_dir(spark, data_dir, "saved_model_scores")
    fitted.write().overwrite().save(f"{out}/model")
    panel = ev.monthly_panel(read_table(spark, data_dir, "quake_events"))
    scored, report = score_with_saved_model(f"{out}/model", panel)
    print("scoring report:", json.dumps(report, sort_keys=True))
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").write.mode("overwrite").text(f"{out}/report")
    return scored


def scored_zone_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows of the zone panel, scored by the zone forecast's model."""
    # The fit reads its rows many times, so the panel is built from the feed once.
    panel = zone_panel(spark, data_dir).drop("state").checkpoint()
    tagged = model.hash_split(panel, "zone_id")
    fitted = model.fit_forecast_model(tagged.where("split = 'train'"), "zone_id")
    return model.score(fitted, tagged.where("split = 'test'"))


def zone_forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of the zone forecast on held-out rows, per hundredth of probability."""
    hundredth = F.least(F.floor(F.col("pred_prob_ge_4") * 100), F.lit(99)).cast("int")
    found = scored_zone_test_rows(spark, data_dir).groupBy(hundredth.alias("hundredth")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label_quake_ge_4") == 1).alias("positives"),
        F.avg("pred_prob_ge_4").alias("mean_forecast"),
    )
    return found.select(
        F.floor(F.col("hundredth") / 10).cast("int").alias("tenth"), "hundredth", "rows", "positives", "mean_forecast",
        (F.col("positives") / F.col("rows")).alias("observed_rate"),
    )


def auc_interval(scored: DataFrame) -> DataFrame:
    """One row: test rows, positives, exact area under the ROC curve, and the
    2.5th and 97.5th percentile of that area over random resamples."""
    scored = scored.select("margin", "label_quake_ge_4").checkpoint()
    resampled = resampled_aucs(scored, "margin", "label_quake_ge_4")
    bounds = resampled.agg(F.percentile("auc", [0.025, 0.975])).first()[0] or [None, None]
    low, high = (F.lit(bound).cast("double") for bound in bounds)
    exact = model.exact_auc(scored, "margin", "label_quake_ge_4")
    return exact.select("test_rows", "positives", "auc", low.alias("auc_low"), high.alias("auc_high"))


def forecast_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test quality of the state and the zone forecast with a 95 % interval each."""
    fitted, _, test = fit_on_hash_split(spark, data_dir)
    state = auc_interval(model.score(fitted, test))
    zone = auc_interval(scored_zone_test_rows(spark, data_dir))
    return state.select(F.lit("state").alias("model"), "*").unionByName(zone.select(F.lit("zone").alias("model"), "*"))
