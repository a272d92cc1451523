"""Holdout metrics, model selection, blending and audits."""

from __future__ import annotations

import numpy as np
import pytest
from oracle import assert_same, duck
from learnlog.plans import ensemble

CASES = [
    ("predicted_classes", ensemble.predicted_classes, ensemble.PREDICTED_CLASSES_SQL),
    ("holdout_auc_by_model", ensemble.holdout_auc_by_model, ensemble.HOLDOUT_AUC_BY_MODEL_SQL),
    ("holdout_accuracy_by_model", ensemble.holdout_accuracy_by_model, ensemble.HOLDOUT_ACCURACY_BY_MODEL_SQL),
    ("select_models", ensemble.select_models, ensemble.SELECT_MODELS_SQL),
    ("blend_predictions", ensemble.blend_predictions, ensemble.BLEND_PREDICTIONS_SQL),
    ("prediction_audit", ensemble.prediction_audit, ensemble.PREDICTION_AUDIT_SQL),
    ("model_leaderboard", ensemble.model_leaderboard, ensemble.MODEL_LEADERBOARD_SQL),
    ("ensemble_submission", ensemble.ensemble_submission, ensemble.ENSEMBLE_SUBMISSION_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, job, sql):
    d = request.getfixturevalue(data)
    assert assert_same(job(spark, d), d, sql) > 0


def test_blend_example(spark):
    values = spark.createDataFrame(
        [(f"m{i}", 0, v) for i, v in enumerate([0.8, 0.6, 0.4, 0.2, 1.0])], "model string, id long, value double"
    )
    weights = spark.createDataFrame(
        [(f"m{i}", w) for i, w in enumerate([0.7, 0.1, 0.1, 0.05, 0.05])], "model string, weight double"
    )
    assert ensemble.blend(values, weights).first()["prediction"] == pytest.approx(0.72)


def test_models_without_scores_keep_their_row(spark, tmp_path):
    rows = [("a", 1, 1, 0.9), ("a", 2, 0, 0.2), ("b", 1, 1, None)]
    scores = spark.createDataFrame(rows, "model string, row_id long, label int, score double")
    scores.write.parquet(f"{tmp_path}/holdout_scores.parquet")
    assert sorted(map(tuple, ensemble.holdout_auc_by_model(spark, str(tmp_path)).collect())) == [("a", 1, 1, 1.0), ("b", 0, 0, None)]
    assert sorted(map(tuple, ensemble.holdout_accuracy_by_model(spark, str(tmp_path)).collect())) == [("a", 2, 1.0), ("b", 0, None)]
    assert sorted(map(tuple, ensemble.fit_blend_weights(spark, str(tmp_path)).collect())) == [
        ("a", None, 0, None, None), ("b", None, 0, None, None)
    ]


def test_blend_weights_reach_the_least_error(spark, odd):
    found = sorted(ensemble.fit_blend_weights(spark, odd).collect())
    scores = duck(odd, "SELECT * FROM holdout_scores")
    wide = scores.pivot(index="row_id", columns="model", values="score")
    labels = scores.groupby("row_id")["label"].agg(["min", "max"])
    good = wide.notna().all(axis=1) & (labels["min"] == labels["max"])
    errors = wide[good].sub(labels["min"][good], axis=0).to_numpy()
    weights = np.array([r["weight"] for r in found])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert [r["model"] for r in found] == list(wide.columns) and {r["rows"] for r in found} == {len(errors)}
    assert found[0]["blend_error"] == pytest.approx(((errors @ weights) ** 2).mean())
    grid = [(a / 50, b / 50, (50 - a - b) / 50) for a in range(51) for b in range(51 - a)]
    assert found[0]["blend_error"] <= 1.001 * min(((errors @ np.array(g)) ** 2).mean() for g in grid)
