"""End-to-end jobs on the smallest tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tremorcast.operators import cells as C
from tremorcast.operators import model
from tremorcast.plans import forecast
from tremorcast.sources.storage import job_dir, latest_version_path


def test_refresh_writes_cells_that_decode_to_the_published_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    cells = forecast.refresh_serving_store(spark, data_dir)
    assert cells.select("seq").distinct().count() == 1
    decoded = C.decode_fixed(C.pivot_cells(cells))
    assert decoded.where(F.col("decode_error")).count() == 0
    published = spark.read.parquet(latest_version_path(spark, job_dir(spark, data_dir, "refresh", "serving")))
    assert sorted(decoded.drop("decode_error").collect()) == sorted(published.collect())
    scored = spark.read.parquet(latest_version_path(spark, job_dir(spark, data_dir, "refresh", "forecast", "scored")))
    assert published.count() == scored.select("state", "year", "month").distinct().count()


def test_requests_are_answered_from_the_refreshed_store(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    answers = forecast.lookup_refreshed_store(spark, data_dir)
    store = spark.read.parquet(latest_version_path(spark, job_dir(spark, data_dir, "refresh", "serving")))
    assert answers.count() == spark.read.parquet(os.path.join(data_dir, "lookup_requests.parquet")).count()
    reached = answers.where(F.col("status").isin("ok", "not_found"))
    assert reached.where("status = 'ok'").count() == reached.join(store, "rowkey", "left_semi").count() > 0


def test_forecast_between_named_tables_replaces_its_result(spark, data_root):
    spark.read.parquet(os.path.join(data_root, "sf0.001", "state_month_history.parquet")).createOrReplaceTempView("months_seen")
    first = sorted(forecast.forecast_table(spark, "months_seen", "months_scored").collect())
    assert sorted(forecast.forecast_table(spark, "months_seen", "months_scored").collect()) == first
    assert sorted(spark.table("months_scored").collect()) == first
    spark.sql("DROP TABLE months_scored")
    with pytest.raises(ValueError, match="no table named"):
        forecast.forecast_table(spark, "months_missing", "months_scored")


def test_backtest_covers_every_year_after_the_first(spark):
    rng = random.Random(3)
    panel = [(s, y, m, 1, 1.0, int(rng.random() < (0.7 if s == "CA" else 0.2)))
             for s in ("CA", "NV", "UT") for y in range(2001, 2006) for m in range(1, 13) if y > 2001 or s == "CA"]
    clean = spark.createDataFrame(panel, "state string, year int, month int, quake_count bigint, max_mag double, label_quake_ge_4 int")
    got = {r.test_year: r for r in forecast.backtest(clean).collect()}
    assert sorted(got) == [2002, 2003, 2004, 2005]
    assert got[2002].auc is None and got[2002].train_rows == 12  # only one state before it
    fitted = model.fit_forecast_model(clean.where("year < 2005"), "state")
    exact = model.exact_auc(model.score(fitted, clean.where("year = 2005")), "margin", "label_quake_ge_4").first()
    assert got[2005].test_rows == 36 and abs(got[2005].auc - exact.auc) < 1e-6 and got[2005].log_loss > 0


def test_zone_model_auc_counts_the_test_split(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    row = forecast.zone_model_test_auc(spark, data_dir).first()
    tagged = model.hash_split(forecast.zone_panel(spark, data_dir).drop("state"), "zone_id")
    trained = tagged.where(F.col("split") == "train").select("zone_id").distinct()
    test = tagged.where(F.col("split") == "test").join(trained, "zone_id", "left_semi")
    assert row.test_rows == test.count()
    assert row.positives + row.negatives <= row.test_rows
    assert row.auc is None or 0.0 <= row.auc <= 1.0
