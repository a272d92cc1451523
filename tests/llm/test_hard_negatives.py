"""Hard negatives against all scores computed plainly; all vectors are made up."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from learnlog.llm import hard_negatives


def plain_negatives(rows, anchors, count, percent):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:count]:
            window = [s for s in scored if s[2] != label and percent * -top <= 100 * -s[0] <= 100 * -top]
            found |= {(anchor, positive, k, i, -top, -score) for k, (score, i, _) in enumerate(window[:count], 1)}
    return found


@pytest.mark.parametrize("scale, block_rows", [(9, 8192), (300, 50), (3_000_000_00, 70)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, scale, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    random, rows = Random(scale), []
    for i in range(260):
        # Some vectors are much alike, some repeat, and one label is rare.
        base = Random(i % 7).choices(range(-scale, scale), k=20)
        vector = [x + random.randint(-scale // 3, scale // 3) for x in base] if i % 9 else base
        rows.append((i, 5 if i % 80 == 0 else i % 3, vector[: random.choice([20, 20, 20, 11])]))
    rows.append((900, 1, []))
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("rank", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(vectors.repartition(5), F.col("vec_id") % 4 == 0, 3, 3, 80).collect()
    wanted = plain_negatives(rows, {i for i, *_ in rows if i % 4 == 0}, 3, 80)
    assert len(found) == len(wanted) > 100 and {tuple(r) for r in found} == wanted


def test_unusable_vectors_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, 0, [0.5, -0.001]), (2, None, [1.0]), (3, 0, None), (4, 0, [1.0, None]), (5, 0, [nan]), (6, 0, [-inf]), (None, 0, [1.0]), (7, 0, [])]
    usable = hard_negatives.usable_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    assert {r["vec_id"]: r["vector"] for r in usable.collect()} == {1: [128, -1], 7: []}
    none = hard_negatives.mine_hard_negatives(usable.limit(0), F.col("vec_id") == 1)
    assert none.count() == 0
    assert hard_negatives.mine_hard_negatives(usable, F.col("vec_id") == 1).count() <= 1
