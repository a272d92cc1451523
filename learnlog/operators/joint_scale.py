"""Learners and questions on one scale, from who answered what correctly.

The chance of a correct answer is 1 / (1 + exp(-(m + a - d))), with an ability
``a`` per learner and a difficulty ``d`` per question.  The values with the
greatest likelihood, less half the sum of all squared ``a`` and ``d``, are
found by turns: with the difficulties fixed every ability takes a Newton step
of its own, then the other way round.  Abilities, and difficulties, always sum
to 0, as they do at the maximum; ``m`` takes a Newton step each time.  Answers are first counted per learner and question, so that nobody's
share of the log, however large, meets in one task.  Parameters stay in
tables; only their means and largest changes come to the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.session import new_work_dir
from learnlog.sources.tables import write_table

# Newton steps are no longer than this, which keeps the first ones from overshooting.
LONGEST_STEP = 1.5
MAX_TURNS = 200


class Scale(NamedTuple):
    """``m``, and a table of values per learner and per question (key, answered, value)."""

    mean: float
    learners: DataFrame
    questions: DataFrame


def logistic(x: Column) -> Column:
    """1 / (1 + exp(-x))."""
    return 1 / (1 + F.exp(-x))


def joint_scale(answers: DataFrame, learner: str, question: str, correct: str, tolerance: float = 0.001) -> Scale | None:
    """Fit the scale to rows of ``correct`` (0 or 1).

    Turns end when the expected remaining change of every chance on the scale
    is below ``tolerance`` of its value.  Returns None if only one outcome
    occurs, as the likelihood then has no maximum.
    """
    spark = answers.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        # Spark knows the size of a written table, so it broadcasts only small ones.
        return spark.read.parquet(write_table(df, new_work_dir(spark, "joint_scale")))

    counts = kept(
        answers.groupBy(F.col(learner).alias("u"), F.col(question).alias("q")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(correct).alias("k")
        )
    )
    total = counts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    if not total["n"] or total["k"] in (0, total["n"]):
        return None
    mean = math.log(total["k"] / (total["n"] - total["k"]))
    values = {
        side: kept(counts.groupBy(side).agg(F.sum("n").alias("answered")).withColumns({f"x_{side}": F.lit(0.0), "rate": F.lit(0.5)}))
        for side in ("u", "q")
    }
    before = 0.0
    for _ in range(MAX_TURNS):
        change = 0.0
        for side, sign in (("u", 1), ("q", -1)):
            both = counts.join(values["u"].select("u", "x_u"), "u").join(values["q"].select("q", "x_q"), "q")
            chance = logistic(F.lit(mean) + F.col("x_u") - F.col("x_q"))
            x = F.col(f"x_{side}")
            step = (sign * F.col("g") - x) / (F.col("h") + 1)
            moved = (
                both.groupBy(side)
                .agg(F.sum(F.col("k") - F.col("n") * chance).alias("g"), F.sum(F.col("n") * chance * (1 - chance)).alias("h"))
                .join(values[side].drop("g", "h", "last"), side)
                .withColumn(f"x_{side}", x + F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), step)))
                .select(side, "answered", x, "g", "h", F.col("rate").alias("last"))
            )
            moved = kept(moved)
            total = moved.agg(F.avg(x).alias("centre"), F.sum("g").alias("g"), F.sum("h").alias("h")).first()
            mean += max(-LONGEST_STEP, min(LONGEST_STEP, total["g"] / total["h"]))
            rate = logistic(F.lit(mean) + sign * F.col(f"x_{side}"))
            values[side] = moved.withColumn(f"x_{side}", x - total["centre"]).withColumn("rate", rate)
            change = max(change, values[side].agg(F.max(F.abs(F.col("rate") / F.col("last") - 1))).first()[0])
        # Changes shrink by about the same factor each turn; this is what their rest adds up to.
        if change == 0 or (change < before and change * change / (before - change) < tolerance):
            break
        before = change
    learners = values["u"].select(F.col("u").alias(learner), "answered", F.col("x_u").alias("value"))
    return Scale(mean, learners, values["q"].select(F.col("q").alias(question), "answered", F.col("x_q").alias("value")))
