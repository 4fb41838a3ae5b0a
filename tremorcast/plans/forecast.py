"""The forecast jobs: fit, evaluate, score, save and publish.

``forecast_state_risk`` is the whole monthly job: clean history, add future
months to the horizon, train on a random 80% of history, report the test
AUC, save the model, score every history and future row and replace the
scored table. The other jobs expose its steps on the reproducible hash
split so their results can be checked exactly.

Only scalars (the last history year, row counts, the AUC) and the fitted
model reach the driver; every table stays distributed.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorcast.config import HORIZON_YEAR, ModelSettings, SplitSettings
from tremorcast.operators import events as ev
from tremorcast.operators import future, history, model, serving
from tremorcast.operators.cells import decode_fixed, pivot_cells
from tremorcast.operators.history import EmptyHistoryError
from tremorcast.operators.lookup import report_text
from tremorcast.operators.model import ForecastRun
from tremorcast.operators.requests import with_request_fields
from tremorcast.plans.history import cleaned_history
from tremorcast.sources.storage import job_dir, write_new_version
from tremorcast.sources.tables import read_table, scan_panel


def run_forecast(
    panel: DataFrame,
    out_dir: str,
    entity: str = "state",
    horizon: int = HORIZON_YEAR,
    split_method: str = "random",
    settings: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
    keep_is_future: bool = False,
    scored_table: str | None = None,
) -> ForecastRun:
    """Fit, evaluate, save and score; write a new version of the scored table
    and a metrics record under ``out_dir``. With ``scored_table`` the
    session's catalog also names that version, in place of any earlier one.

    ``panel`` is cleaned history (no nulls in the model columns). Each row
    is tagged for training -- a seeded random share (``split_method=
    "random"``: ``rand(seed) < share``) or the reproducible hash split
    (``"hash"``) -- and the tagged panel is persisted before the first
    action, so the split, the fit and the scoring all see the same rows.
    One aggregate pass yields the last year, the row counts and the entity
    counts. Fails clearly on empty history or fewer than two training
    entities.
    """
    share = split.train_percent / 100.0
    if split_method == "random":
        tagged = panel.withColumn("_train", F.rand(split.seed) < F.lit(share))
    else:
        tagged = model.hash_split(panel, entity, split).withColumn(
            "_train", F.col("split") == "train"
        ).drop("rowkey", "split")
    tagged = tagged.persist()
    try:
        stats = tagged.agg(
            F.max("year").alias("max_year"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_train"), 1)).alias("train_rows"),
            F.countDistinct(entity).alias("entities"),
            F.countDistinct(F.when(F.col("_train"), F.col(entity))).alias("train_entities"),
        ).first()
        if stats["rows"] == 0 or stats["train_rows"] == 0:
            raise EmptyHistoryError("no training rows: cleaned history is empty")
        if stats["train_entities"] < 2:
            raise model.TooFewEntitiesError(
                f"training rows hold a single {entity}; the one-hot encoding would be empty"
            )
        max_year = int(stats["max_year"])
        clean = tagged.drop("_train")
        train = tagged.where(F.col("_train")).drop("_train")
        test = tagged.where(~F.col("_train")).drop("_train")
        grid = future.future_grid(clean, max_year, horizon, entity)
        extended = future.extend_panel(clean, grid)
        fitted = model.fit_forecast_model(train, entity, settings, check=False)
        cols = [entity, "year", "month", "quake_count", "max_mag", "label_quake_ge_4"]
        if keep_is_future:
            cols.append("is_future")
        scored = model.score(fitted, extended).select(*cols, "pred_prob_ge_4")
        # Evaluation, model save and the scored-table write are independent
        # Spark jobs; submitting them together lets them share the cluster.
        with ThreadPoolExecutor(max_workers=3) as pool:
            auc_job = pool.submit(
                lambda: model.exact_auc(model.score(fitted, test), "margin", "label_quake_ge_4").first()
            )
            save_job = pool.submit(lambda: fitted.write().overwrite().save(f"{out_dir}/model"))
            write_job = pool.submit(lambda: write_new_version(scored, f"{out_dir}/scored"))
            auc_row = auc_job.result()
            save_job.result()
            written = write_job.result()
        spark = panel.sparkSession
        result = spark.read.schema(scored.schema).parquet(written)
        if scored_table:
            spark.sql(f"DROP TABLE IF EXISTS {scored_table}")
            spark.catalog.createTable(scored_table, written, "parquet", scored.schema)
            result = spark.table(scored_table)
        run = ForecastRun(
            scored=result, model=fitted, history_rows=int(stats["rows"]),
            future_rows=int(stats["entities"]) * max(0, horizon - max_year) * 12,
            train_rows=int(stats["train_rows"]), test_rows=int(stats["rows"] - stats["train_rows"]),
            test_auc=auc_row["auc"], dropped_entities=int(stats["entities"] - stats["train_entities"]),
        )
        _write_metrics(panel.sparkSession, out_dir, run, settings)
        return run
    finally:
        tagged.unpersist()


def _write_metrics(spark: SparkSession, out_dir: str, run: ForecastRun, settings: ModelSettings) -> None:
    record = {
        "history_rows": run.history_rows, "future_rows": run.future_rows,
        "total_rows": run.history_rows + run.future_rows,
        "train_rows": run.train_rows, "test_rows": run.test_rows, "test_auc": run.test_auc,
        "dropped_entities": run.dropped_entities, "settings": asdict(settings),
    }
    print("forecast metrics:", json.dumps(record, sort_keys=True))
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "metrics string").coalesce(1) \
        .write.mode("overwrite").text(f"{out_dir}/metrics")


def forecast_state_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly state forecast job; returns the scored table as written."""
    out = job_dir(spark, data_dir, "forecast", "state")
    return run_forecast(cleaned_history(spark, data_dir), out, "state", split_method="random").scored


def zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.zone_monthly_panel(
        read_table(spark, data_dir, "quake_events"), read_table(spark, data_dir, "seismic_zones")
    )


def forecast_zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast with seismic zones as the entity, on the hash split."""
    out = job_dir(spark, data_dir, "forecast", "zone")
    panel = zone_panel(spark, data_dir).drop("state")
    run = run_forecast(panel, out, "zone_id", split_method="hash", keep_is_future=True)
    return run.scored


# Steps of the forecast on the reproducible hash split.

def fit_on_hash_split(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The state model fitted on the training rows, all cleaned history, and the test rows."""
    clean = cleaned_history(spark, data_dir)
    tagged = model.hash_split(clean, "state")
    train = tagged.where(F.col("split") == "train")
    test = tagged.where(F.col("split") == "test")
    return model.fit_forecast_model(train, "state"), clean, test


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the forecast model on the original feature scale."""
    fitted, _, _ = fit_on_hash_split(spark, data_dir)
    return spark.createDataFrame(model.model_coefficients(fitted), "feature string, coefficient double")


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and class of every history and future row."""
    fitted, clean, _ = fit_on_hash_split(spark, data_dir)
    max_year = history.last_history_year(clean)
    extended = future.extend_panel(clean, future.future_grid(clean, max_year, HORIZON_YEAR, "state"))
    scored = model.score(fitted, extended)
    return scored.select("state", "year", "month", "is_future", "margin", "pred_prob_ge_4", "prediction")


def model_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact test-split AUC of the fitted model's margin."""
    fitted, _, test = fit_on_hash_split(spark, data_dir)
    return model.exact_auc(model.score(fitted, test), "margin", "label_quake_ge_4")


def save_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forecast model, save it over any earlier one, and describe
    the saved model after loading it back."""
    fitted, _, _ = fit_on_hash_split(spark, data_dir)
    path = job_dir(spark, data_dir, "models", "state_forecast")
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    lr = loaded.stages[-1]
    return spark.createDataFrame(
        [(path, len(loaded.stages[0].labelsArray[0]), int(lr.numFeatures), float(lr.intercept))],
        "model_path string, entities int, features int, intercept double",
    )


BACKTEST_THREADS = 8


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on history up to each year Y and score year Y+1; see :func:`backtest`."""
    return backtest(cleaned_history(spark, data_dir))


def backtest(clean: DataFrame, threads: int = BACKTEST_THREADS) -> DataFrame:
    """One row per year after the first: the rows trained on, and the AUC and
    log-loss on that year's rows against their rate of positives.

    Every year costs one fit, so several are fitted at once from one
    persisted panel; all years are then evaluated in one pass. A year that
    cannot be fitted, as with a single entity before it, has null metrics.
    """
    spark = clean.sparkSession
    clean = clean.persist()
    try:
        sizes = {r["year"]: r["n"] for r in clean.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
        years = sorted(sizes)[1:]

        def scored(year: int) -> DataFrame | None:
            # A fold's rows before it, in few partitions: the fit visits them many times.
            train = clean.where(F.col("year") < year).coalesce(2)
            try:
                fitted = model.fit_forecast_model(train, "state")
            except (model.TooFewEntitiesError, EmptyHistoryError):
                return None
            found = model.score(fitted, clean.where(F.col("year") == year).coalesce(1))
            return found.select("year", "margin", "pred_prob_ge_4", "label_quake_ge_4")

        with ThreadPoolExecutor(max_workers=threads) as pool:
            folds = [fold for fold in pool.map(scored, years) if fold is not None]
        trained = [(y, sum(n for before, n in sizes.items() if before < y)) for y in years]
        rows = spark.createDataFrame(trained, "test_year int, train_rows bigint")
        found = spark.createDataFrame([], "year int, margin double, pred_prob_ge_4 double, label_quake_ge_4 int")
        for fold in folds:
            found = found.unionAll(fold)
        return rows.join(_fold_metrics(found), "test_year", "left").checkpoint()
    finally:
        clean.unpersist()


def _fold_metrics(scored: DataFrame) -> DataFrame:
    """Exact AUC and log-loss per year. A year has at most twelve rows per
    entity and copy, so ranking within it stays small."""
    positive = (F.col("label_quake_ge_4") == 1).cast("double")
    p = F.greatest(F.least(F.col("pred_prob_ge_4"), F.lit(1 - 1e-15)), F.lit(1e-15))
    ties = scored.groupBy("year", "margin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(positive).alias("positives"),
        F.sum(-(positive * F.log(p) + (1 - positive) * F.log(1 - p))).alias("loss"),
    )
    below = Window.partitionBy("year").orderBy("margin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ties.withColumn("negatives", F.col("n") - F.col("positives")).withColumn(
        "lower", F.coalesce(F.sum("negatives").over(below), F.lit(0.0))
    )
    won = F.sum(F.col("positives") * (F.col("lower") + F.col("negatives") / 2))
    pairs = F.sum("positives") * F.sum("negatives")
    return ranked.groupBy(F.col("year").alias("test_year")).agg(
        F.sum("n").alias("test_rows"),
        F.sum("positives").cast("long").alias("positives"),
        F.when(pairs > 0, won / F.when(pairs > 0, pairs)).alias("auc"),
        (F.sum("loss") / F.sum("n")).alias("log_loss"),
        (F.sum("positives") / F.sum("n")).alias("positive_rate"),
    )


def refresh_serving_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: forecast states, publish one row per key and write them as
    a new version of the store's cells; returns the written cells.

    Where history repeats a key with different values, the rows that were
    not published are listed in a table of rejected rows beside the store.
    """
    out = job_dir(spark, data_dir, "refresh")
    run = run_forecast(cleaned_history(spark, data_dir), f"{out}/forecast", "state", split_method="hash")
    table = serving.publish(serving.serving_rows(run.scored), f"{out}/serving")
    cells = serving.encode_cells(table, serving.run_seq())
    path = write_new_version(cells, f"{out}/cells", ("rowkey", "column"))
    return spark.read.schema(cells.schema).parquet(path)


def lookup_refreshed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast, publish a fresh store and answer every lookup request from
    its cells, as the text front end does."""
    store = decode_fixed(pivot_cells(refresh_serving_store(spark, data_dir)))
    fields = with_request_fields(read_table(spark, data_dir, "lookup_requests"), read_table(spark, data_dir, "state_codes"))
    return report_text(fields, store)


def forecast_table(spark: SparkSession, history_table: str, scored_table: str) -> DataFrame:
    """Forecast from a history table to a scored table, both named in the
    session's catalog; returns the scored table.

    A missing history table stops the job. The reproducible hash split
    decides the training rows, so a second run gives the same table.
    """
    if not spark.catalog.tableExists(history_table):
        raise ValueError(f"no table named {history_table} in the session's catalog")
    clean = history.clean_history(history.load_history_panel(scan_panel(spark, history_table)))
    out = job_dir(spark, f"table:{scored_table}", "forecast")
    return run_forecast(clean, out, "state", split_method="hash", scored_table=scored_table).scored


def forecast_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of the fitted model on held-out rows: test rows grouped
    into equal-width bins of predicted probability, with the mean forecast
    and the observed share of positive months in each bin."""
    fitted, _, test = fit_on_hash_split(spark, data_dir)
    scored = model.score(fitted, test)
    b = F.least(F.floor(F.col("pred_prob_ge_4") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("pred_prob_ge_4").alias("mean_predicted"),
        F.avg((F.col("label_quake_ge_4") == 1).cast("double")).alias("observed_rate"),
    )


def zone_model_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact held-out AUC of the zone forecast model on the hash split,
    comparable with the state model's ``model_test_auc``."""
    # The fit reads its rows many times, so the panel is built from the feed once.
    panel = zone_panel(spark, data_dir).drop("state").checkpoint()
    tagged = model.hash_split(panel, "zone_id")
    train = tagged.where(F.col("split") == "train")
    test = tagged.where(F.col("split") == "test")
    fitted = model.fit_forecast_model(train, "zone_id")
    return model.exact_auc(model.score(fitted, test), "margin", "label_quake_ge_4")
