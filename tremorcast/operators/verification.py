"""How good forecasts turned out to be: against later events, and how far a
quality figure could differ by chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.operators.cells import WELL_FORMED_KEY
from tremorcast.operators.events import month_span

# Enough for bounds that vary by a small part of the interval's width.
RESAMPLES = 2000


def verify_forecasts(store: DataFrame, event_panel: DataFrame) -> DataFrame:
    """Compare the probabilities a serving store hands out with what happened.

    ``store`` holds decoded serving rows. Keys that no request can reach and
    months outside the event panel's span have no outcome to compare with. A
    month without events counts as quiet. One row per state: ``forecasts``,
    the ``usable`` ones (a probability from 0 to 1), and over those
    ``quake_months``, ``mean_forecast``, ``observed_rate`` and
    ``brier_score``, the mean squared difference of forecast and outcome.
    """
    # Both the span and the outcomes are read from the panel, which is small (states x months).
    event_panel = event_panel.checkpoint()
    first, last = month_span(event_panel) or (0, -1)
    keyed = store.where(F.col("rowkey").rlike(WELL_FORMED_KEY)).select(
        F.substring("rowkey", 1, 2).alias("state"),
        F.substring("rowkey", 4, 4).cast("int").alias("year"),
        F.substring("rowkey", 9, 2).cast("int").alias("month"),
        "pred_prob_ge_4",
    )
    past = keyed.where((F.col("year") * 12 + F.col("month") - 1).between(first, last))
    outcomes = event_panel.select("state", "year", "month", F.col("label_quake_ge_4").alias("happened"))
    compared = past.join(outcomes, ["state", "year", "month"], "left").select(
        "state",
        F.when(F.col("pred_prob_ge_4").between(0, 1), F.col("pred_prob_ge_4")).alias("forecast"),
        F.coalesce("happened", F.lit(0)).alias("happened"),
    )
    outcome = F.when(F.col("forecast").isNotNull(), F.col("happened"))
    return compared.groupBy("state").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count("forecast").alias("usable"),
        F.count(F.when(outcome == 1, 1)).alias("quake_months"),
        F.avg("forecast").alias("mean_forecast"),
        F.avg(outcome).alias("observed_rate"),
        F.avg((F.col("forecast") - outcome) * (F.col("forecast") - outcome)).alias("brier_score"),
    )


def resampled_aucs(scored: DataFrame, score_col: str, label_col: str, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """The area under the ROC curve of random resamples of ``scored``: ``resample`` and ``auc``.

    Every row enters a resample a Poisson-distributed number of times, which
    is how often drawing with replacement takes it, without drawing from the
    whole table. Rows are sorted into ranges of scores. Each range counts the
    pairs within it for all resamples at once; pairs across ranges follow
    from the ranges' totals. ``auc`` is null if a resample lacks a class.
    """
    label = F.col(label_col)
    counts = scored.groupBy(F.col(score_col).cast("double").alias("score")).agg(
        F.count_if(label == 1).alias("positives"), F.count_if(label == 0).alias("negatives")
    )

    def pairs_within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lowest, won = None, np.zeros(resamples)
        positives, negatives = np.zeros(resamples), np.zeros(resamples)
        for batch in batches:
            for row in batch.itertuples():
                lowest = row.score if lowest is None else lowest
                # The draws depend on the score alone, so a repeated task draws the same.
                random = np.random.default_rng([seed, int(np.float64(row.score).view(np.uint64))])
                drawn = random.poisson([[row.positives], [row.negatives]], (2, resamples))
                won += drawn[0] * (negatives + drawn[1] / 2)
                positives += drawn[0]
                negatives += drawn[1]
        if lowest is not None:
            found = {"resample": np.arange(resamples), "positives": positives, "negatives": negatives, "won": won}
            yield pd.DataFrame({"lowest": lowest, **found})

    ranges = counts.repartitionByRange("score").sortWithinPartitions("score").mapInPandas(
        pairs_within, "lowest double, resample int, positives double, negatives double, won double"
    )
    # One row per range: at most as many as the shuffle has partitions.
    below = Window.partitionBy("resample").orderBy("lowest").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("negatives").over(below), F.lit(0.0))
    pairs = F.sum("positives") * F.sum("negatives")
    return ranges.withColumn("won", F.col("won") + F.col("positives") * lower).groupBy("resample").agg(
        F.when(pairs > 0, F.sum("won") / F.when(pairs > 0, pairs)).alias("auc")
    )
