"""Training, scoring and evaluation of the monthly risk model.

The model is MLlib's binary logistic regression on three inputs: a one-hot
encoding of the entity (state or zone; entities indexed by descending
training frequency, ties in ascending order, the last index encoded as all
zeros), the month and the year as plain numbers. Month and year enter
linearly, so forecasts extend one log-odds trend shared by all entities and
carry no seasonal cycle.

``hash_split`` is reproducible and independent of partitioning: a row goes
to training when the first eight hex digits of ``md5(seed + '#' + rowkey)``
modulo 100 fall below the training share, so rows with equal keys always
land together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.config import ModelSettings, SplitSettings
from tremorcast.functions.keys import export_key
from tremorcast.functions.ranking import with_global_position, with_running_totals
from tremorcast.operators.history import EmptyHistoryError


class TooFewEntitiesError(ValueError):
    """Raised when training rows hold fewer than two entities."""


def split_key(entity: str = "state") -> Column:
    """Export-style row key of a panel row, used to hash rows into splits."""
    return export_key(F.col(entity).cast("string"), F.col("year"), F.col("month"))


def hash_split(clean: DataFrame, entity: str = "state", split: SplitSettings = SplitSettings()) -> DataFrame:
    """Add ``rowkey`` and ``split`` ('train' or 'test') to cleaned history."""
    key = split_key(entity)
    digest = F.md5(F.concat(F.lit(f"{split.seed}#"), key))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return clean.withColumn("rowkey", key).withColumn(
        "split", F.when(h % 100 < split.train_percent, "train").otherwise("test")
    )


def index_entities(train: DataFrame, entity: str = "state") -> DataFrame:
    """Entities of the training rows numbered 0..k-1 by descending row
    count, ties by ascending value (binary order)."""
    counts = train.groupBy(entity).agg(F.count(F.lit(1)).alias("train_rows"))
    ranked = with_global_position(
        counts, [F.col("train_rows").desc(), F.col(entity).asc()], name="state_index"
    )
    return ranked.select(entity, "train_rows", F.col("state_index").cast("int"))


def one_hot_entities(index: DataFrame, entity: str = "state") -> DataFrame:
    """Each indexed entity's 0/1 vector of k-1 slots (the last entity is
    all zeros), as an array of doubles."""
    k = index.count()
    slots = k - 1
    if slots <= 0:
        vec = F.array().cast("array<double>")
    else:
        vec = F.transform(
            F.sequence(F.lit(0), F.lit(slots - 1)),
            lambda i: F.when(i == F.col("state_index"), F.lit(1.0)).otherwise(F.lit(0.0)),
        )
    return index.select(entity, "state_index", vec.alias("state_vec"))


def assemble_feature_arrays(extended: DataFrame, one_hot: DataFrame, entity: str = "state") -> DataFrame:
    """Features of each extended-panel row of an indexed entity: the
    entity vector, then month and year as doubles."""
    joined = extended.join(one_hot.select(entity, "state_vec"), entity, "inner")
    return joined.withColumn(
        "features",
        F.concat(
            F.col("state_vec"),
            F.array(F.col("month").cast("double"), F.col("year").cast("double")),
        ),
    )


def binary_label(c: Column) -> Column:
    """Model label: 1.0 for label 1, 0.0 for anything else."""
    return F.when(c == 1, F.lit(1.0)).otherwise(F.lit(0.0))


def forecast_pipeline(
    entity: str = "state", settings: ModelSettings = ModelSettings(), months: list[int] | None = None
) -> Pipeline:
    """Index and one-hot encode the entity, assemble [entity, month, year],
    and fit a binary L2 logistic regression with every setting explicit.

    With ``months``, each of these has a 0/1 slot of its own in place of the
    month's number; a month that isn't listed has all slots 0."""
    indexer = StringIndexer(
        inputCol=entity, outputCol="entity_index", handleInvalid="skip",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(inputCols=["entity_index"], outputCols=["entity_vec"], dropLast=True)
    slots = [] if months is None else [f"is_month_{m}" for m in months]
    columns = ["month"] if months is None else slots
    flags = "".join(f", CAST(month = {m} AS DOUBLE) AS {slot}" for m, slot in zip(months or [], slots, strict=True))
    assembler = VectorAssembler(inputCols=["entity_vec", *columns, "year"], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial",
        maxIter=settings.max_iter, regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net_param, tol=settings.tol,
        fitIntercept=settings.fit_intercept, standardization=settings.standardization,
        threshold=settings.threshold,
    )
    flagging = [SQLTransformer(statement=f"SELECT *{flags} FROM __THIS__")] if slots else []
    return Pipeline(stages=[indexer, encoder, *flagging, assembler, lr])


def check_trainable(train: DataFrame, entity: str = "state") -> None:
    """Fail clearly when the training rows cannot define the model."""
    n_entities = train.select(entity).distinct().limit(2).count()
    if n_entities == 0:
        raise EmptyHistoryError("no training rows: cleaned history is empty")
    if n_entities < 2:
        raise TooFewEntitiesError(
            f"training rows hold a single {entity}; the one-hot encoding would be empty"
        )


def fit_forecast_model(
    train: DataFrame,
    entity: str = "state",
    settings: ModelSettings = ModelSettings(),
    check: bool = True,
    months: list[int] | None = None,
) -> PipelineModel:
    """Fit the forecast pipeline on training rows of cleaned history
    (``check=False`` when the caller has already counted its entities)."""
    if check:
        check_trainable(train, entity)
    data = train.withColumn("label", binary_label(F.col("label_quake_ge_4")))
    return forecast_pipeline(entity, settings, months).fit(data)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``margin``, ``pred_prob_ge_4`` and ``prediction`` (0 or 1).

    Rows of entities the model never saw in training are dropped. The
    probability is read from MLlib's vector with ``vector_to_array``, so
    scoring stays in the JVM.
    """
    out = model.transform(df)
    return (
        out.withColumn("margin", vector_to_array("rawPrediction")[1])
        .withColumn("pred_prob_ge_4", vector_to_array("probability")[1])
        .withColumn("prediction", F.col("prediction").cast("int"))
    )


def model_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """Coefficients on the original feature scale: intercept, one per
    one-hot slot ('state=' + value), month and year."""
    labels = model.stages[0].labelsArray[0]
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    names = [f"state={v}" for v in labels[: len(labels) - 1]] + ["month", "year"]
    return [("intercept", float(lr.intercept))] + list(zip(names, map(float, coef)))


def positive_probability(v: Column) -> Column:
    """Second element of a class-probability vector, or 0.0 when the
    vector is missing or shorter than two."""
    arr = vector_to_array(v)
    return F.when(v.isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_element_at(arr, F.lit(2)), F.lit(0.0))
    )


def exact_auc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Exact area under the ROC curve of ``score_col``: the share of
    (positive, negative) row pairs where the positive scores higher, ties
    counting one half. Label 1 is positive, label 0 negative.

    Rows are first grouped by score (map-side combined), then a
    distributed running total of negatives gives, for each score, how many
    negatives lie below it -- no single task sees all scores.
    """
    label = F.col(label_col)
    per_score = df.groupBy(score_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(label == 1, 1)).alias("pos"),
        F.count(F.when(label == 0, 1)).alias("neg"),
    )
    ranked = with_running_totals(per_score, [F.col(score_col).asc()], ["neg"])
    agg = ranked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("before_neg") + F.col("neg") * 0.5)).alias("_num"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return agg.select("test_rows", "positives", "negatives", auc.alias("auc"))


@dataclass
class ForecastRun:
    """Everything one forecast run produces besides the written tables."""

    scored: DataFrame
    model: PipelineModel
    history_rows: int
    future_rows: int
    train_rows: int
    test_rows: int
    test_auc: float | None
    dropped_entities: int
