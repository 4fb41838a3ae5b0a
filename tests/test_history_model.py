"""History cleaning, future grid, splits and the logistic model."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremorcast.operators import future, history, model
from tremorcast.operators.events import month_span

RAW = "state string, year int, month int, quake_count bigint, max_mag string, label_quake_ge_4 int"
PANEL = "state string, year int, month int, quake_count bigint, max_mag double, label_quake_ge_4 int"


def test_cleaning_rules(spark):
    raw = spark.createDataFrame(
        [("CA", 2020, 1, 3, "4.5", 1), ("CA", 2021, 1, 3, None, 0), ("NV", 2020, 2, 1, "NaN", 0),
         ("NV", 2020, 3, 1, " 2.1 ", 0), ("NV", 2020, 3, 1, " 2.1 ", 0), ("ca", 2020, 4, 1, "inf", 0),
         (None, 2020, 5, 1, "1.0", 0), ("WA", 2020, 6, 1, "4,1", 0)],
        RAW,
    )
    loaded = history.load_history_panel(raw)
    assert loaded.count() == 8
    clean = history.clean_history(loaded)
    got = sorted((r.state, r.month, r.max_mag) for r in clean.collect())
    assert got == [("CA", 1, 4.5), ("NV", 3, 2.1), ("NV", 3, 2.1)]
    assert history.history_year_range(raw).first().max_year == 2021
    assert history.last_history_year(clean) == 2020


def test_empty_history_fails_clearly(spark):
    empty = spark.createDataFrame([], PANEL)
    with pytest.raises(history.EmptyHistoryError):
        history.last_history_year(empty)


def test_future_grid_shapes(spark):
    clean = spark.createDataFrame([("CA", 2038, 8, 1, 2.0, 0), ("NV", 2030, 1, 1, 2.0, 0)], PANEL)
    grid = future.future_grid(clean, 2038, 2040)
    assert grid.count() == 2 * 2 * 12
    assert grid.where(F.col("year") == 2038).count() == 0
    assert sorted(grid.columns) == sorted(PANEL.replace(",", "").split()[::2])
    for last in (2040, 2045):
        empty = future.future_grid(clean, last, 2040)
        assert empty.count() == 0 and empty.columns == grid.columns
        assert future.future_calendar(spark, last, 2040).count() == 0
    ext = future.extend_panel(clean, grid)
    assert ext.count() == 2 + 48 and ext.where("is_future").count() == 48
    assert month_span(clean) == (2030 * 12, 2038 * 12 + 7)


def test_hash_split_properties(spark):
    rows = [(s, y, m, 1, 1.0, 0) for s in ("CA", "NV", "WA") for y in range(2000, 2010) for m in range(1, 13)]
    clean = spark.createDataFrame(rows + rows[:5], PANEL)
    a = model.hash_split(clean).collect()
    b = model.hash_split(clean.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == len(rows) + 5
    by_key = {}
    for r in a:
        by_key.setdefault(r.rowkey, set()).add(r.split)
    assert all(len(v) == 1 for v in by_key.values())
    share = sum(r.split == "train" for r in a) / len(a)
    assert 0.7 < share < 0.9


def synthetic_panel(spark):
    rng = np.random.default_rng(7)
    rows = []
    states = {"CA": 1.2, "NV": 0.2, "WA": -0.5, "OR": -1.0}
    for s, effect in states.items():
        for y in range(1990, 2020):
            for m in range(1, 13):
                p = 1 / (1 + math.exp(-(effect + 0.03 * (y - 2005) + 0.02 * m)))
                rows.append((s, y, m, int(rng.integers(0, 20)), float(rng.uniform(1, 5)), int(rng.random() < p)))
    return spark.createDataFrame(rows, PANEL)


def newton_fit(x, y, reg):
    """Mean log-loss plus reg/2 * sum((b_j * sd_j)^2), intercept unpenalised."""
    n, d = x.shape
    sd = x.std(axis=0, ddof=1)
    xa = np.hstack([np.ones((n, 1)), x])
    pen = np.concatenate([[0.0], reg * sd ** 2])
    w = np.zeros(d + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) / n + pen * w
        hess = (xa * (p * (1 - p))[:, None]).T @ xa / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_model_matches_newton_solve_and_laws(spark, scratch_dir):
    clean = synthetic_panel(spark)
    train = model.hash_split(clean).where(F.col("split") == "train").drop("rowkey", "split")
    fitted = model.fit_forecast_model(train)
    coefs = dict(model.model_coefficients(fitted))
    index = model.index_entities(train).orderBy("state_index").collect()
    order = [r.state for r in index]
    pdf = train.toPandas()
    cols = [(pdf.state == s).astype(float).to_numpy() for s in order[:-1]]
    x = np.column_stack(cols + [pdf.month.to_numpy(float), pdf.year.to_numpy(float)])
    w = newton_fit(x, (pdf.label_quake_ge_4 == 1).to_numpy(float), 0.01)
    names = ["intercept"] + [f"state={s}" for s in order[:-1]] + ["month", "year"]
    assert set(coefs) == set(names)

    scored = model.score(fitted, train).toPandas()
    xs = np.column_stack([(scored.state == s).astype(float) for s in order[:-1]]
                         + [scored.month.to_numpy(float), scored.year.to_numpy(float)])
    expect = 1 / (1 + np.exp(-(w[0] + xs @ w[1:])))
    assert np.abs(scored.pred_prob_ge_4.to_numpy() - expect).max() < 1e-5
    assert np.allclose(scored.pred_prob_ge_4, 1 / (1 + np.exp(-scored.margin)), atol=1e-12)
    rate = (pdf.label_quake_ge_4 == 1).mean()
    assert abs(scored.pred_prob_ge_4.mean() - rate) < 1e-3

    # Count and magnitude are not features.
    changed = train.withColumn("quake_count", F.lit(999).cast("long")).withColumn("max_mag", F.lit(9.9))
    a = sorted(r.pred_prob_ge_4 for r in model.score(fitted, train).collect())
    b = sorted(r.pred_prob_ge_4 for r in model.score(fitted, changed).collect())
    assert a == b

    # Saving and loading changes nothing.
    from pyspark.ml import PipelineModel

    fitted.write().overwrite().save(f"{scratch_dir}/m")
    again = sorted(r.pred_prob_ge_4 for r in model.score(PipelineModel.load(f"{scratch_dir}/m"), train).collect())
    assert again == a


def test_single_state_and_unseen_states(spark):
    one = spark.createDataFrame([("CA", 2000 + i, 1, 1, 1.0, i % 2) for i in range(20)], PANEL)
    with pytest.raises(model.TooFewEntitiesError):
        model.fit_forecast_model(one)
    two = one.unionByName(spark.createDataFrame([("NV", 2000 + i, 2, 1, 1.0, i % 2) for i in range(20)], PANEL))
    fitted = model.fit_forecast_model(two)
    extra = spark.createDataFrame([("WA", 2001, 1, 1, 1.0, 0)], PANEL)
    assert model.score(fitted, two.unionByName(extra)).count() == 40


def test_exact_auc_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 15, 300).astype(float) / 10
    labels = rng.integers(0, 2, 300)
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(scores, labels)], "s double, y int")
    got = model.exact_auc(df, "s", "y").first()
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert got.test_rows == 300 and got.positives == len(pos) and got.negatives == len(neg)
    assert abs(got.auc - pairs / (len(pos) * len(neg))) < 1e-12
    only_pos = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    assert model.exact_auc(only_pos, "s", "y").first().auc is None


def test_positive_probability(spark):
    from pyspark.ml.functions import array_to_vector

    df = spark.createDataFrame([(None,), ([1.0],), ([0.25, 0.75],)], "a array<double>")
    v = df.select(F.when(F.col("a").isNotNull(), array_to_vector("a")).alias("v"))
    assert [r.p for r in v.select(model.positive_probability(F.col("v")).alias("p")).collect()] == [0.0, 0.0, 0.75]


def test_index_and_one_hot(spark):
    rows = [("NV", 2000, 1, 1, 1.0, 0)] * 3 + [("CA", 2000, 1, 1, 1.0, 0)] * 3 + [("AZ", 2000, 1, 1, 1.0, 0)]
    idx = model.index_entities(spark.createDataFrame(rows, PANEL))
    got = [(r.state, r.train_rows, r.state_index) for r in idx.orderBy("state_index").collect()]
    assert got == [("CA", 3, 0), ("NV", 3, 1), ("AZ", 1, 2)]
    vecs = {r.state: r.state_vec for r in model.one_hot_entities(idx).collect()}
    assert vecs == {"CA": [1.0, 0.0], "NV": [0.0, 1.0], "AZ": [0.0, 0.0]}


def test_forecast_job_fails_clearly_and_reports_counts(spark, scratch_dir):
    from tremorcast.plans.forecast import run_forecast

    with pytest.raises(history.EmptyHistoryError):
        run_forecast(spark.createDataFrame([], PANEL), f"{scratch_dir}/empty")
    one = spark.createDataFrame([("CA", 2000 + i, 1, 1, 1.0, i % 2) for i in range(30)], PANEL)
    with pytest.raises(model.TooFewEntitiesError):
        run_forecast(one, f"{scratch_dir}/one")
    clean = synthetic_panel(spark).where("year >= 2015")
    run = run_forecast(clean, f"{scratch_dir}/ok", horizon=2020)
    assert run.history_rows == clean.count() and run.train_rows + run.test_rows == run.history_rows
    assert run.future_rows == 4 * 12 * 1
    assert run.scored.count() == run.history_rows + run.future_rows
    assert 0.0 <= run.test_auc <= 1.0
    p = [r.pred_prob_ge_4 for r in run.scored.collect()]
    assert all(0.0 <= x <= 1.0 for x in p)
