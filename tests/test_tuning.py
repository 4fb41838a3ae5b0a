"""Choosing the model's settings on made-up seasons."""

import math

import pytest
from pyspark.ml import PipelineModel

from tremorcast.operators import model
from tremorcast.operators.history import EmptyHistoryError
from tremorcast.plans import tuning

PANEL = "state string, year int, month int, quake_count bigint, max_mag double, label_quake_ge_4 int"


def _seasons(spark):
    # Only the months 6 and 7 are active, which no straight line through the months can tell.
    rows = [(s, y, m, 1, 1.0, int(m in (6, 7))) for s in ("CA", "NV") for y in range(2000, 2008) for m in range(1, 13)]
    return spark.createDataFrame([*rows, ("ZZ", 2007, 6, 1, 1.0, 1)], PANEL)


def test_the_candidate_that_predicts_best_is_saved(spark, scratch_dir):
    clean, path = _seasons(spark), f"{scratch_dir}/model"
    candidates = (tuning.Candidate("number", 0.01), tuning.Candidate("category", 0.01), tuning.Candidate("category", 0.1))
    rows = {(r["month_as"], r["penalty"]): r for r in tuning.tune(clean, path, candidates, test_years=2).collect()}
    assert set(rows) == {(c.month_as, c.penalty) for c in candidates}
    assert all(r["test_rows"] == 48 for r in rows.values())
    assert [key for key, r in rows.items() if r["chosen"]] == [min(rows, key=lambda key: rows[key]["log_loss"])] == [("category", 0.01)]
    # One candidate again, year by year.
    losses, misses = [], []
    for year in (2006, 2007):
        fitted = tuning.fit_candidate(clean.where(f"year < {year}"), candidates[2])
        for r in model.score(fitted, clean.where(f"year = {year}")).collect():
            p, label = r["pred_prob_ge_4"], r["label_quake_ge_4"]
            losses.append(-math.log(p if label else 1 - p))
            misses.append((p - label) ** 2)
    assert rows["category", 0.1]["log_loss"] == pytest.approx(sum(losses) / 48, abs=1e-9)
    assert rows["category", 0.1]["brier_score"] == pytest.approx(sum(misses) / 48, abs=1e-9)
    saved = PipelineModel.load(path)
    # Two of three states, eleven of twelve months, and the year.
    assert saved.stages[-1].numFeatures == 2 + 11 + 1
    found = {r["month"]: r["pred_prob_ge_4"] for r in model.score(saved, clean.where("state = 'CA' and year = 2003")).collect()}
    assert min(found[6], found[7]) > max(p for m, p in found.items() if m not in (6, 7))


def test_history_of_one_label_cannot_be_tuned(spark, scratch_dir):
    with pytest.raises(EmptyHistoryError):
        tuning.tune(_seasons(spark).where("month = 1"), f"{scratch_dir}/model")
