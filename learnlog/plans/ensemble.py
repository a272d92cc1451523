"""Model outputs: holdout metrics, model selection, blending and audits.

Inputs are the saved tables ``model_predictions`` (model, id, prediction),
``model_scores`` (model, public auc), ``blend_weights`` (model, weight),
``holdout_scores`` (model, row_id, label, score) and
``submission_template`` (id, prediction).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.operators import metrics
from learnlog.operators.joins import join_small, materialize
from learnlog.session import new_work_dir
from learnlog.sources.tables import read_table, write_submission_csv

MIN_PUBLIC_AUC = 0.8

PREDICTED_CLASSES_SQL = """
SELECT model, row_id, label, score,
       CASE WHEN score > 0.5 THEN 1 WHEN score <= 0.5 THEN 0 END AS predicted
FROM holdout_scores"""

HOLDOUT_AUC_BY_MODEL_SQL = """
WITH s AS (SELECT * FROM holdout_scores WHERE score IS NOT NULL AND label IN (0, 1)),
r AS (
  SELECT model, label,
         rank() OVER (PARTITION BY model ORDER BY score)
           + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS mid_rank
  FROM s
), c AS (
  SELECT model, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
         sum(mid_rank) FILTER (WHERE label = 1) AS rank_sum
  FROM r GROUP BY model
)
SELECT model, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM (SELECT DISTINCT model FROM holdout_scores) LEFT JOIN c USING (model)"""

HOLDOUT_ACCURACY_BY_MODEL_SQL = """
SELECT model, count(score) AS scored,
       avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE score IS NOT NULL) AS accuracy
FROM holdout_scores GROUP BY model"""

SELECT_MODELS_SQL = """
SELECT p.model, p.id, p.prediction FROM model_predictions p
WHERE p.model IN (SELECT model FROM model_scores WHERE auc >= 0.8)"""

BLEND_PREDICTIONS_SQL = """
WITH v AS (
  SELECT model, id, avg(prediction) AS value FROM model_predictions
  WHERE prediction IS NOT NULL GROUP BY model, id
)
SELECT v.id, sum(w.weight * v.value) / sum(w.weight) AS prediction
FROM v JOIN blend_weights w USING (model) GROUP BY v.id"""

PREDICTION_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT id FROM submission_template),
m AS (SELECT DISTINCT model FROM model_predictions)
SELECT m.model,
  (SELECT count(*) FROM t) AS expected,
  (SELECT count(DISTINCT p.id) FROM model_predictions p JOIN t USING (id)
     WHERE p.model = m.model AND p.prediction IS NOT NULL) AS covered,
  (SELECT count(*) FROM t) - (SELECT count(DISTINCT p.id) FROM model_predictions p JOIN t USING (id)
     WHERE p.model = m.model AND p.prediction IS NOT NULL) AS missing,
  (SELECT count(*) - count(DISTINCT p.id) FROM model_predictions p WHERE p.model = m.model) AS repeated,
  (SELECT count(*) FROM model_predictions p WHERE p.model = m.model AND p.prediction IS NULL) AS null_predictions,
  (SELECT count(*) FROM model_predictions p WHERE p.model = m.model
     AND (p.prediction < 0 OR p.prediction > 1)) AS out_of_range,
  (SELECT count(DISTINCT p.id) FROM model_predictions p WHERE p.model = m.model
     AND p.id NOT IN (SELECT id FROM t)) AS unknown_ids
FROM m"""

MODEL_LEADERBOARD_SQL = """
WITH a AS (""" + HOLDOUT_AUC_BY_MODEL_SQL + """),
c AS (""" + HOLDOUT_ACCURACY_BY_MODEL_SQL + """)
SELECT s.model, s.auc AS public_auc, a.auc AS holdout_auc, c.accuracy AS holdout_accuracy,
       s.auc >= 0.8 AS selected, w.weight, CAST(rank() OVER (ORDER BY s.auc DESC) AS INTEGER) AS rank
FROM model_scores s LEFT JOIN a USING (model) LEFT JOIN c USING (model) LEFT JOIN blend_weights w USING (model)"""

ENSEMBLE_SUBMISSION_SQL = """
WITH sel AS (
  SELECT w.model, w.weight FROM blend_weights w JOIN model_scores s USING (model) WHERE s.auc >= 0.8
), v AS (
  SELECT model, id, avg(prediction) AS value FROM model_predictions
  WHERE prediction IS NOT NULL GROUP BY model, id
), b AS (
  SELECT v.id, sum(sel.weight * v.value) / sum(sel.weight) AS prediction, count(*) AS models_used
  FROM v JOIN sel USING (model) GROUP BY v.id
)
SELECT t.id, b.prediction, CAST(coalesce(b.models_used, 0) AS INTEGER) AS models_used
FROM submission_template t LEFT JOIN b USING (id)"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation score with its predicted class (ties go to wrong)."""
    scores = _table(spark, data_dir, "holdout_scores")
    return scores.withColumn("predicted", metrics.predicted_class("score"))


def holdout_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's validation scores; NULL for a model without scores."""
    scores = _table(spark, data_dir, "holdout_scores")
    measured = metrics.roc_auc(scores, ["model"])
    return scores.select("model").distinct().join(measured, "model", "left").fillna(0, ["positives", "negatives"])


def holdout_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each model's scored validation rows whose predicted class equals the label."""
    return metrics.accuracy(_table(spark, data_dir, "holdout_scores"), ["model"])


def least_error_weights(errors: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """Weights of at least 0 with sum 1 that minimise the blend's mean squared error.

    ``errors[i, j]`` is the mean product of the errors of models i and j.
    Starts with the best single model and moves weight from the model whose
    share costs most to the one that gains most, so the error only falls.
    """
    weights = np.zeros(len(errors))
    weights[errors.diagonal().argmin()] = 1.0
    for _ in range(100_000):
        slope = errors @ weights
        to, off = slope.argmin(), np.where(weights > 0, slope, -np.inf).argmax()
        # The error is at most twice this difference above the minimum.
        if weights @ slope - slope[to] <= tolerance * (weights @ slope):
            break
        bend = errors[to, to] + errors[off, off] - 2 * errors[to, off]
        step = weights[off] if bend <= 0 else min(weights[off], (slope[off] - slope[to]) / bend)
        weights[to] += step
        weights[off] -= step
    return weights


def fit_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn blend weights from the validation scores, and show what the blend gains.

    Uses the validation rows that every model has scored and for which all
    give the same label.  Spark reduces them to one mean error product per
    pair of models; only that small matrix reaches the driver.  Returns per
    model its weight, the rows used, and the mean squared errors of the model
    alone and of the blend (NULL without any usable row).
    """
    scores = _table(spark, data_dir, "holdout_scores")
    models = [r["model"] for r in scores.select("model").distinct().orderBy("model").collect()]
    n = len(models)
    by_row = scores.groupBy("row_id").agg(
        F.min("label").alias("label"),
        F.max("label").alias("_other"),
        *[F.max(F.when(F.col("model") == m, F.col("score"))).alias(f"s{i}") for i, m in enumerate(models)],
    )
    usable = by_row.where(F.col("label") == F.col("_other")).dropna(subset=[f"s{i}" for i in range(n)])
    error = [F.col(f"s{i}") - F.col("label") for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    used, *means = usable.agg(F.count(F.lit(1)), *[F.avg(error[i] * error[j]) for i, j in pairs]).first()
    rows = [(m, None, used, None, None) for m in models]
    if used and models:
        errors = np.zeros((n, n))
        for (i, j), mean in zip(pairs, means):
            errors[i, j] = errors[j, i] = mean
        w = least_error_weights(errors)
        rows = [(m, float(w[i]), used, float(errors[i, i]), float(w @ errors @ w)) for i, m in enumerate(models)]
    return spark.createDataFrame(rows, "model string, weight double, rows bigint, alone_error double, blend_error double")


def selected_models(scores: DataFrame, weights: DataFrame | None = None, min_auc: float = MIN_PUBLIC_AUC) -> DataFrame:
    """Models with public AUC at least ``min_auc`` (and a blend weight when ``weights`` is given)."""
    sel = scores.where(F.col("auc") >= F.lit(min_auc)).select("model")
    if weights is not None:
        sel = sel.join(weights, "model").select("model", "weight")
    return sel


def select_models(spark: SparkSession, data_dir: str, min_auc: float = MIN_PUBLIC_AUC) -> DataFrame:
    """Every saved prediction row (repeats and NULLs kept) of models scoring at least ``min_auc``."""
    preds = _table(spark, data_dir, "model_predictions")
    keep = selected_models(_table(spark, data_dir, "model_scores"), min_auc=min_auc)
    return join_small(preds, keep, ["model"], "left_semi")


def model_values(predictions: DataFrame) -> DataFrame:
    """(model, id, value): the mean of a model's non-NULL predictions for an id."""
    return (
        predictions.where(F.col("prediction").isNotNull())
        .groupBy("model", "id")
        .agg(F.avg("prediction").alias("value"))
    )


def blend(values: DataFrame, weights: DataFrame) -> DataFrame:
    """(id, prediction, models_used): weighted mean of the weighted models' values per id."""
    joined = join_small(values, weights.select("model", "weight"), ["model"], "inner")
    return joined.groupBy("id").agg(
        (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("prediction"),
        F.count(F.lit(1)).cast("int").alias("models_used"),
    )


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of the blend-weighted models' predictions per id (not clipped)."""
    values = model_values(_table(spark, data_dir, "model_predictions"))
    return blend(values, _table(spark, data_dir, "blend_weights")).select("id", "prediction")


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: coverage of the template ids, repeats, NULLs, out-of-range values, unknown ids."""
    preds = _table(spark, data_dir, "model_predictions")
    template = _table(spark, data_dir, "submission_template").select("id").distinct()
    expected = template.count()
    per_id = preds.groupBy("model", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("prediction").alias("_nonnull"),
        F.count_if(F.col("prediction").isNull()).alias("_nulls"),
        F.count_if((F.col("prediction") < 0) | (F.col("prediction") > 1)).alias("_oor"),
    )
    known = per_id.join(template.withColumn("_known", F.lit(True)), "id", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    covered = F.count_if(is_known & (F.col("_nonnull") > 0))
    return known.groupBy("model").agg(
        F.lit(expected).cast("long").alias("expected"),
        covered.alias("covered"),
        (F.lit(expected) - covered).cast("long").alias("missing"),
        F.sum(F.col("_rows") - 1).cast("long").alias("repeated"),
        F.sum("_nulls").cast("long").alias("null_predictions"),
        F.sum("_oor").cast("long").alias("out_of_range"),
        F.count_if(~is_known).alias("unknown_ids"),
    )


def model_leaderboard(spark: SparkSession, data_dir: str, min_auc: float = MIN_PUBLIC_AUC) -> DataFrame:
    """Per model: public AUC, holdout AUC and accuracy, blend selection, weight and rank."""
    scores = _table(spark, data_dir, "model_scores")
    holdout = _table(spark, data_dir, "holdout_scores")
    auc = metrics.roc_auc(holdout, ["model"]).select("model", F.col("auc").alias("holdout_auc"))
    acc = metrics.accuracy(holdout, ["model"]).select("model", F.col("accuracy").alias("holdout_accuracy"))
    weights = _table(spark, data_dir, "blend_weights")
    # One row per model: the ranking window runs over the (small) model list.
    rank = F.rank().over(Window.orderBy(F.col("auc").desc()))
    return (
        scores.join(auc, "model", "left")
        .join(acc, "model", "left")
        .join(weights, "model", "left")
        .select(
            "model",
            F.col("auc").alias("public_auc"),
            "holdout_auc",
            "holdout_accuracy",
            (F.col("auc") >= F.lit(min_auc)).alias("selected"),
            "weight",
            rank.cast("int").alias("rank"),
        )
    )


def ensemble_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_auc: float = MIN_PUBLIC_AUC
) -> DataFrame:
    """Blend the selected models into one row per template id and write it as a CSV submission.

    Selected models score at least ``min_auc`` and have a blend weight.
    Returns (id, prediction, models_used); the CSV holds id and prediction.
    """
    weights = selected_models(_table(spark, data_dir, "model_scores"), _table(spark, data_dir, "blend_weights"), min_auc)
    blended = blend(model_values(_table(spark, data_dir, "model_predictions")), weights)
    template = _table(spark, data_dir, "submission_template").select("id")
    result = materialize(
        template.join(blended, "id", "left").select(
            "id", "prediction", F.coalesce(F.col("models_used"), F.lit(0)).cast("int").alias("models_used")
        )
    )
    write_submission_csv(result, out_dir or new_work_dir(spark, "ensemble"), "ensemble")
    return result
