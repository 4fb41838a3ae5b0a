"""Forecasts judged by later events, and the registered model jobs judged by
recomputing their results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremorcast.operators import model, verification
from tremorcast.plans import forecast, history, verification as jobs

PANEL = "state string, year int, month int, quake_count bigint, max_mag double, label_quake_ge_4 int"
STORE = "rowkey string, pred_prob_ge_4 double"


def test_served_forecasts_against_events(spark):
    panel = spark.createDataFrame([("CA", 2020, 2, 1, 4.5, 1), ("CA", 2020, 4, 1, 1.0, 0), ("NV", 2020, 3, 1, 5.0, 1)], PANEL)
    store = spark.createDataFrame(
        [("CA#2020#02", 0.5), ("CA#2020#03", 0.2), ("CA#2020#04", None), ("CA#2020#05", 0.9), ("CA#2020#01", 0.9),
         ("ca#2020#02", 0.9), ("CA#2020#2", 0.9), ("NV#2020#03", 1.5), ("WA#2020#03", 0.0), ("NV#2020#03 ", 0.3)], STORE,
    )
    rows = {r["state"]: tuple(r)[1:] for r in verification.verify_forecasts(store, panel).collect()}
    assert rows == {
        "CA": (3, 2, 1, pytest.approx(0.35), 0.5, pytest.approx((0.25 + 0.04) / 2)),
        "NV": (1, 0, 0, None, None, None),
        "WA": (1, 1, 0, 0.0, 0.0, 0.0),
    }
    assert verification.verify_forecasts(store, panel.limit(0)).count() == 0


def _auc(scores, labels):
    positive, negative = scores[labels == 1], scores[labels == 0]
    if not len(positive) or not len(negative):
        return None
    return ((positive[:, None] > negative).mean() + (positive[:, None] == negative).mean() / 2).item()


def test_interval_agrees_with_a_plain_bootstrap(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(600) < 0.2).astype(int)
    scores = np.round(rng.normal(size=600) + labels, 1)
    rows = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist(), strict=True)), "margin double, label_quake_ge_4 int")
    found = jobs.auc_interval(rows.repartition(5)).first()
    drawn = [_auc(scores[i], labels[i]) for i in rng.integers(0, 600, (4000, 600))]
    low, high = np.percentile(drawn, [2.5, 97.5])
    assert found["auc"] == pytest.approx(_auc(scores, labels))
    assert found["auc_low"] == pytest.approx(low, abs=(high - low) / 10)
    assert found["auc_high"] == pytest.approx(high, abs=(high - low) / 10)
    alone = jobs.auc_interval(rows.where("label_quake_ge_4 = 1")).first()
    assert tuple(alone)[2:] == (None, None, None)
    assert tuple(jobs.auc_interval(rows.limit(0)).first()) == (0, 0, None, None, None)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def coefficients(spark, folder):
    return {r["feature"]: r["coefficient"] for r in forecast.fit_logistic(spark, folder).collect()}


def _probability(coefficients, state, year, month):
    margin = coefficients["intercept"] + coefficients.get(f"state={state}", 0.0)
    margin += coefficients["month"] * month + coefficients["year"] * year
    return 1 / (1 + math.exp(-margin))


def test_coefficients_minimise_the_penalised_loss(spark, folder, coefficients):
    """At the minimum, no single coefficient can be changed to lower the loss."""
    train = history.split_train_test(spark, folder).where("split = 'train'").collect()
    names = [n for n in coefficients if n != "intercept"]
    x = np.array([[r["month"] if n == "month" else r["year"] if n == "year" else n == f"state={r['state']}" for n in names] for r in train], float)
    y = np.array([r["label_quake_ge_4"] == 1 for r in train], float)
    weights, scale = np.array([coefficients[n] for n in names]), x.std(axis=0, ddof=1)
    residual = 1 / (1 + np.exp(-(x @ weights + coefficients["intercept"]))) - y
    gradient = (x.T @ residual) / len(y) / scale + 0.01 * weights * scale
    assert abs(residual.mean()) < 1e-4
    assert np.abs(gradient).max() < 1e-3


def test_scores_follow_from_the_coefficients(spark, folder, coefficients):
    rows = forecast.score_history(spark, folder).collect()
    assert len(rows) == history.extend_panel(spark, folder).count()
    for r in rows[::97]:
        p = _probability(coefficients, r["state"], r["year"], r["month"])
        assert r["pred_prob_ge_4"] == pytest.approx(p, abs=1e-9)
        assert r["prediction"] == (p > 0.5)
        assert r["margin"] == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_test_quality_and_calibration(spark, folder, coefficients):
    test = history.split_train_test(spark, folder).where("split = 'test'").collect()
    scores = np.array([_probability(coefficients, r["state"], r["year"], r["month"]) for r in test])
    labels = np.array([r["label_quake_ge_4"] for r in test])
    assert forecast.model_test_auc(spark, folder).first()["auc"] == pytest.approx(_auc(scores, labels), abs=1e-6)
    bins = defaultdict(list)
    for p, label in zip(scores, labels, strict=True):
        bins[min(int(p * 10), 9)].append((p, label))
    found = {r["bin"]: r for r in forecast.forecast_calibration(spark, folder).collect()}
    assert {b: r["rows"] for b, r in found.items()} == {b: len(rows) for b, rows in bins.items()}
    for b, rows in bins.items():
        assert found[b]["mean_predicted"] == pytest.approx(np.mean([p for p, _ in rows]))
        assert found[b]["observed_rate"] == pytest.approx(np.mean([label for _, label in rows]))


def test_the_saved_model_is_the_fitted_one(spark, folder, coefficients):
    saved = forecast.save_forecast_model(spark, folder).first()
    loaded = jobs.PipelineModel.load(saved["model_path"])
    assert dict(model.model_coefficients(loaded)) == pytest.approx(coefficients)
    assert saved["features"] == len(coefficients) - 1 == saved["entities"] + 1


def test_a_saved_model_scores_the_event_panel(spark, folder, coefficients, scratch_dir, capsys):
    rows = jobs.score_events_with_saved_model(spark, folder).collect()
    assert '"rows_of_unknown_states"' in capsys.readouterr().out
    known = {r["state"] for r in history.index_states(spark, folder).collect()}
    assert rows and {r["state"] for r in rows} <= known
    for r in rows[::13]:
        assert r["pred_prob_ge_4"] == pytest.approx(_probability(coefficients, r["state"], r["year"], r["month"]), abs=1e-9)
    train = spark.createDataFrame([(s, 2000 + i, 1, 1, 1.0, i % 2) for i in range(8) for s in ("CA", "NV")], PANEL)
    fitted = model.fit_forecast_model(train)
    fitted.write().overwrite().save(f"{scratch_dir}/model")
    panel = spark.createDataFrame([("CA", 2001, 1, 1, None, 0), ("CA", 2002, 1, 5, 9.0, 1), ("XX", 2002, 1, 5, 9.0, 1)], PANEL)
    scored, report = jobs.score_with_saved_model(f"{scratch_dir}/model", panel)
    assert (report["scored_rows"], report["rows_of_unknown_states"]) == (2, 1)
    before = model.score(fitted, panel).select(*scored.columns)
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, before.collect()))


def test_zone_forecast_jobs_agree(spark, folder):
    bins = jobs.zone_forecast_calibration(spark, folder).collect()
    intervals = {r["model"]: r for r in jobs.forecast_auc_intervals(spark, folder).collect()}
    assert sum(r["rows"] for r in bins) == intervals["zone"]["test_rows"]
    assert sum(r["positives"] for r in bins) == intervals["zone"]["positives"]
    for r in bins:
        assert r["tenth"] == r["hundredth"] // 10
        assert r["hundredth"] / 100 - 1e-9 <= r["mean_forecast"] <= (r["hundredth"] + 1) / 100
        assert r["observed_rate"] == r["positives"] / r["rows"]
    assert intervals["state"]["auc"] == forecast.model_test_auc(spark, folder).first()["auc"]
    assert intervals["zone"]["auc"] == forecast.zone_model_test_auc(spark, folder).first()["auc"]
    risk = forecast.forecast_zone_risk(spark, folder)
    panel = forecast.zone_panel(spark, folder)
    assert risk.where("not is_future").count() <= panel.count()
    assert risk.where("is_future").groupBy("zone_id").count().where(F.col("count") < 12).count() == 0

