"""Positions, rows to score, samples, splits, class weights and rebalancing."""

from __future__ import annotations

import pytest
from oracle import assert_same

from learnlog.operators.ranks import global_positions
from learnlog.plans import rows
from learnlog.plans.rows import class_weights_table, rebalance, with_split

CASES = [
    ("log_positions", rows.log_positions, rows.LOG_POSITIONS_SQL),
    ("rows_to_score", rows.rows_to_score, rows.ROWS_TO_SCORE_SQL),
    ("class_weights", rows.class_weights, rows.CLASS_WEIGHTS_SQL),
    ("attach_predictions", rows.attach_predictions, rows.ATTACH_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, job, sql):
    d = request.getfixturevalue(data)
    assert assert_same(job(spark, d), d, sql) > 0


def test_positions_split_a_hot_key_and_stay_contiguous(spark):
    # Most rows share one key, like a shared account.
    data = [(1 if i % 10 else 2, i) for i in range(5000)]
    df = spark.createDataFrame(data, "k long, v long").repartition(5)
    got = global_positions(df, ["k", "v"], partitions=6)
    positions = sorted(r["position"] for r in got.collect())
    assert positions == list(range(5000))
    first = {r["v"]: r["position"] for r in got.where("k = 1").collect()}
    assert first[1] == 0


def test_split_share_and_determinism(spark):
    base = spark.range(200_000).withColumnRenamed("id", "row_id")
    one = with_split(base)
    share = one.where("is_valid").count() / 200_000
    assert abs(share - 0.2) < 0.005
    two = with_split(base.repartition(17))
    joined = one.join(two.withColumnRenamed("is_valid", "again"), "row_id")
    assert joined.where("is_valid <> again").count() == 0


def test_class_weights_example(spark):
    labelled = spark.createDataFrame([(1,)] * 9 + [(0,)] * 4, "answerCode int")
    weights = {r["answerCode"]: r["weight"] for r in class_weights_table(labelled).collect()}
    assert weights[1] == pytest.approx(13 / 18) and weights[0] == pytest.approx(13 / 8)
    only_ones = spark.createDataFrame([(1,)] * 3, "answerCode int")
    weights = {r["answerCode"]: (r["rows"], r["weight"]) for r in class_weights_table(only_ones).collect()}
    assert weights[0] == (0, None)


def test_rebalance_reaches_target_share(spark):
    base = spark.range(150_000).selectExpr("id AS row_id", "CAST(id % 10 < 7 AS INT) AS answerCode")
    kept = rebalance(base, 0.4865, seed=3)
    counts = {r["answerCode"]: r["count"] for r in kept.groupBy("answerCode").count().collect()}
    assert counts[0] == 45_000
    assert abs(counts[1] / (counts[0] + counts[1]) - 0.4865) < 0.005
    again = rebalance(base.repartition(9), 0.4865, seed=3)
    assert again.count() == kept.count()
