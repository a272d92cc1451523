"""Learner and question scale, and recommended questions, against direct versions."""

from __future__ import annotations

import datetime as dt
from random import Random

import numpy as np
import pytest
from oracle import assert_same

from learnlog.operators.cleaning import labelled
from learnlog.operators.joint_scale import joint_scale
from learnlog.plans import guidance
from learnlog.plans.common import load_clean_log
from learnlog.schema import CLEAN_LOG


def direct_scale(rows):
    """Newton's method on all parameters at once; returns expected rates by learner and question."""
    learners, u = np.unique([r[0] for r in rows], return_inverse=True)
    questions, q = np.unique([r[1] for r in rows], return_inverse=True)
    y, n = np.array([r[2] for r in rows]), len(learners)
    design = np.zeros((len(rows), 1 + n + len(questions)))
    design[:, 0] = 1
    design[np.arange(len(rows)), 1 + u] = 1
    design[np.arange(len(rows)), 1 + n + q] = -1
    penalty = np.diag([0.0] + [1.0] * (n + len(questions)))
    x = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ x))
        x += np.linalg.solve((design.T * (p * (1 - p))) @ design + penalty, design.T @ (y - p) - penalty @ x)
    rate = lambda v: 1 / (1 + np.exp(-v))
    return dict(zip(learners.tolist(), rate(x[0] + x[1 : 1 + n]))), dict(zip(questions.tolist(), rate(x[0] - x[1 + n :])))


def test_scale_equals_a_direct_solver(spark, tiny):
    rows = [tuple(r) for r in labelled(load_clean_log(spark, tiny)).select("userID", "assessmentItemID", "answerCode").collect()]
    # A thousand questions keep the direct solver quick.
    chosen = set(sorted({r[1] for r in rows})[:1000])
    rows = [r for r in rows if r[1] in chosen]
    learners, questions = direct_scale(rows)
    scale = joint_scale(spark.createDataFrame(rows, "userID long, item string, y int"), "userID", "item", "y")
    rate = lambda v: 1 / (1 + np.exp(-v))
    found = {r["userID"]: rate(scale.mean + r["value"]) for r in scale.learners.collect()}
    assert found == pytest.approx(learners, rel=0.005)
    found = {r["item"]: rate(scale.mean - r["value"]) for r in scale.questions.collect()}
    assert found == pytest.approx(questions, rel=0.005)


def test_one_outcome_has_no_scale(spark):
    answers = spark.createDataFrame([(1, "a", 1), (2, "a", 1)], "userID long, item string, y int")
    assert joint_scale(answers, "userID", "item", "y") is None
    assert joint_scale(answers.limit(0), "userID", "item", "y") is None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_recommended_questions(spark, odd, folder):
    data_dir = odd.replace("odd", folder)
    assert assert_same(
        guidance.recommend_practice_questions(spark, data_dir), data_dir, guidance.RECOMMEND_PRACTICE_QUESTIONS_SQL
    )


def test_questions_with_several_tags_and_ties(spark):
    random, day = Random(3), dt.datetime(2020, 1, 1)
    rows = [
        (i, random.randrange(40), f"A{random.randrange(30):09d}", "t", random.choice([0, 1, 1, -1]), day, random.choice([None, 1, 2, 3]), False)
        for i in range(900)
    ]
    found = {tuple(r) for r in guidance.practice_questions(spark.createDataFrame(rows, CLEAN_LOG), 4).collect()}
    known = [r for r in rows if r[4] >= 0 and r[6]]
    mean = lambda values: sum(values) / len(values)
    rate = lambda column, value: mean([r[4] for r in known if r[column] == value])
    tag_rate, item_rate = {t: rate(6, t) for t in (1, 2, 3)}, {i: rate(2, i) for i in {r[2] for r in known}}
    wanted = set()
    for user in {r[1] for r in known}:
        own = [r for r in known if r[1] == user]
        short = {t: round(sum(tag_rate[t] - r[4] for r in own if r[6] == t), 6) for t in (1, 2, 3)}
        seen, best = {r[2] for r in rows if r[1] == user}, {}
        for r in known:
            if short[r[6]] > 0 and r[2] not in seen:
                best[r[2]] = min(best.get(r[2], (0, 0)), (-short[r[6]], r[6]))
        own_rate = mean([r[4] for r in own])
        order = sorted((s, round(abs(item_rate[i] - own_rate), 6), i, t) for i, (s, t) in best.items())
        wanted |= {(user, k, i, t, -s, m) for k, (s, m, i, t) in enumerate(order[:4], 1)}
    near = lambda rows: sorted((*r[:4], round(r[4], 5), round(r[5], 5)) for r in rows)
    assert near(found) == near(wanted) and len({r[0] for r in wanted}) > 20
