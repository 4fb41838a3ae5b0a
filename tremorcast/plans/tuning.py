"""Choosing the forecast model's settings by how well they predict later years."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.config import ModelSettings
from tremorcast.operators import model
from tremorcast.operators.history import EmptyHistoryError
from tremorcast.plans.history import cleaned_history
from tremorcast.sources.storage import job_dir

TEST_YEARS = 5
FIT_THREADS = 8


@dataclass(frozen=True)
class Candidate:
    """The month as a plain ``number`` or as a ``category`` with a slot per month, and the L2 penalty."""

    month_as: str
    penalty: float


CANDIDATES = tuple(Candidate(month_as, penalty) for month_as in ("number", "category") for penalty in (0.001, 0.01, 0.1))


def fit_candidate(train: DataFrame, candidate: Candidate) -> PipelineModel:
    """The forecast model with a candidate's settings; the greatest month of the training rows needs no slot."""
    months = None
    if candidate.month_as == "category":
        # At most one value per calendar month.
        months = sorted(r["month"] for r in train.select("month").distinct().collect())[:-1]
    return model.fit_forecast_model(train, "state", replace(ModelSettings(), reg_param=candidate.penalty), months=months)


def tune(clean: DataFrame, model_path: str, candidates: tuple[Candidate, ...] = CANDIDATES, test_years: int = TEST_YEARS) -> DataFrame:
    """Compare the candidates, fit the best on all of ``clean`` and save it to ``model_path``.

    Each of the last ``test_years`` is predicted from the years before it,
    if those hold both labels. One row per candidate over all these
    predictions: ``test_rows``, ``log_loss``, ``brier_score`` and whether it
    was ``chosen`` for the least log loss. Rows of states that the earlier
    years lack cannot be predicted and don't count.
    """
    spark = clean.sparkSession
    clean = clean.persist()
    try:
        years = {r["year"]: r["labels"] for r in clean.groupBy("year").agg(F.collect_set(model.binary_label(F.col("label_quake_ge_4"))).alias("labels")).collect()}
        testable = [y for y in years if len({label for before in years if before < y for label in years[before]}) == 2]
        if not testable:
            raise EmptyHistoryError("no year follows years with both quiet and active months")

        def predicted(job: tuple[Candidate, int]) -> DataFrame:
            candidate, year = job
            found = model.score(fit_candidate(clean.where(F.col("year") < year), candidate), clean.where(F.col("year") == year))
            return found.select(
                F.lit(candidate.month_as).alias("month_as"), F.lit(candidate.penalty).alias("penalty"), "label", "pred_prob_ge_4"
            )

        clean = clean.withColumn("label", model.binary_label(F.col("label_quake_ge_4")))
        jobs = [(candidate, year) for candidate in candidates for year in sorted(testable)[-test_years:]]
        # Every fit is a chain of small jobs, so several run at once.
        with ThreadPoolExecutor(FIT_THREADS) as pool:
            folds = list(pool.map(predicted, jobs))
        rows = folds[0]
        for fold in folds[1:]:
            rows = rows.unionAll(fold)
        own = F.when(F.col("label") == 1, F.col("pred_prob_ge_4")).otherwise(1 - F.col("pred_prob_ge_4"))
        miss = F.col("pred_prob_ge_4") - F.col("label")
        scores = rows.groupBy("month_as", "penalty").agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(-F.log(F.greatest(own, F.lit(1e-300)))).alias("log_loss"),
            F.avg(miss * miss).alias("brier_score"),
        ).checkpoint()
        best = scores.orderBy("log_loss", "month_as", "penalty").first()
        winner = Candidate(best["month_as"], best["penalty"])
        fit_candidate(clean, winner).write().overwrite().save(model_path)
        chosen = (F.col("month_as") == winner.month_as) & (F.col("penalty") == winner.penalty)
        return scores.withColumn("chosen", chosen)
    finally:
        clean.unpersist()


def tune_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose how the forecast treats the month and how strongly it is penalised, and save the winner."""
    return tune(cleaned_history(spark, data_dir), job_dir(spark, data_dir, "models", "tuned"))
