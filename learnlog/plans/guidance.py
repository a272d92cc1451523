"""Jobs about what learners can do and should practise next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.operators.cleaning import labelled
from learnlog.operators.joint_scale import joint_scale, logistic
from learnlog.plans.common import load_clean_log
from learnlog.plans.logs import CLEAN_LOG_SQL
from learnlog.schema import ANSWER, ITEM, TAG, USER
from learnlog.session import new_work_dir
from learnlog.sources.tables import write_table

RECOMMENDED = 10

# Every learner with every question, which only a test on a small log can afford.
RECOMMEND_PRACTICE_QUESTIONS_SQL = CLEAN_LOG_SQL + """
, l AS (SELECT * FROM clean WHERE answerCode IN (0, 1) AND KnowledgeTag IS NOT NULL
), tags AS (SELECT KnowledgeTag, avg(answerCode) AS rate FROM l GROUP BY 1
), weak AS (
  SELECT userID, KnowledgeTag, round(count(*) * any_value(rate) - sum(answerCode), 6) AS shortfall
  FROM l JOIN tags USING (KnowledgeTag) GROUP BY ALL
), questions AS (SELECT assessmentItemID, avg(answerCode) AS rate FROM l GROUP BY 1
), learners AS (SELECT userID, avg(answerCode) AS rate FROM l GROUP BY 1
), best AS (
  SELECT userID, assessmentItemID, max(shortfall) AS shortfall, arg_min(KnowledgeTag, (-shortfall, KnowledgeTag)) AS tag
  FROM weak JOIN (SELECT DISTINCT assessmentItemID, KnowledgeTag FROM l) USING (KnowledgeTag)
  WHERE shortfall > 0 GROUP BY 1, 2
), ranked AS (
  SELECT b.userID, assessmentItemID, tag, shortfall, round(abs(q.rate - u.rate), 6) AS mismatch
  FROM best b JOIN questions q USING (assessmentItemID) JOIN learners u ON u.userID = b.userID
  ANTI JOIN clean s ON s.userID = b.userID AND s.assessmentItemID = b.assessmentItemID
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY userID ORDER BY shortfall DESC, mismatch, assessmentItemID) AS rank FROM ranked
)
SELECT userID, CAST(rank AS INTEGER) AS rank, assessmentItemID, tag AS KnowledgeTag, shortfall, mismatch
FROM numbered WHERE rank <= 10"""


def learner_question_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct rates that allow for who answered what.

    A learner's ``adjusted_rate`` is the expected rate on an average question,
    a question's the expected rate of an average learner; NULL if all answers
    of the log are correct or all are wrong.
    """
    answers = labelled(load_clean_log(spark, data_dir)).select(USER, ITEM, ANSWER)
    scale = joint_scale(answers, USER, ITEM, ANSWER)
    if scale is None:
        none = F.lit(None).cast("double")
        sides = [(answers.groupBy(key).agg(F.count(F.lit(1)).alias("answered")), key, none) for key in (USER, ITEM)]
    else:
        sides = [
            (scale.learners, USER, logistic(F.lit(scale.mean) + F.col("value"))),
            (scale.questions, ITEM, logistic(F.lit(scale.mean) - F.col("value"))),
        ]
    learners, questions = (
        df.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"), "answered", rate.alias("adjusted_rate"))
        for kind, (df, key, rate) in zip(("learner", "question"), sides)
    )
    return learners.unionByName(questions)


def _rounded(value: Column) -> Column:
    """Half up to six decimals, so that equal values compare as equal."""
    return F.round(value, 6)


def practice_questions(clean: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """The ``count`` best unseen questions for every learner.

    A learner's shortfall on a tag is how many more answers would be correct
    at the tag's overall rate.  Questions of tags with the largest shortfall
    come first, then those whose rate is nearest to the learner's own.

    Not every learner meets every question: of a learner's tags, only those
    are looked at before which fewer than ``count`` unseen questions stand.
    Questions with more than one tag aren't counted there, as they might be
    counted twice.
    """
    spark = clean.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        return spark.read.parquet(write_table(df, new_work_dir(spark, "practice_questions")))

    # Counts per learner, question and tag hold all that follows, and no learner's repeated rows.
    known = F.when(F.col(ANSWER).isin(0, 1) & F.col(TAG).isNotNull(), F.col(ANSWER))
    counts = kept(clean.groupBy(USER, ITEM, TAG).agg(F.count(known).alias("n"), F.sum(known).alias("k")))
    told = counts.where(F.col("n") > 0)
    rate = F.sum("k") / F.sum("n")
    questions = told.groupBy(ITEM).agg(rate.alias("question_rate"), F.count_distinct(TAG).alias("tags"))
    questions = kept(told.select(ITEM, TAG).distinct().join(questions, ITEM))
    seen = counts.select(USER, ITEM).distinct()

    single = questions.where(F.col("tags") == 1)
    free = single.groupBy(TAG).agg(F.count(F.lit(1)).alias("questions"))
    done = seen.join(single.select(ITEM, TAG), ITEM).groupBy(USER, TAG).agg(F.count(F.lit(1)).alias("done"))
    shortfall = _rounded(F.col("n") * F.col("tag_rate") - F.col("k")).alias("shortfall")
    weak = (
        told.groupBy(USER, TAG)
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        .join(told.groupBy(TAG).agg(rate.alias("tag_rate")), TAG)
        .select(USER, TAG, shortfall)
        .where(F.col("shortfall") > 0)
        .join(free, TAG, "left")
        .join(done, [USER, TAG], "left")
        .withColumn("unseen", F.coalesce("questions", F.lit(0)) - F.coalesce("done", F.lit(0)))
    )
    worst_first = Window.partitionBy(USER).orderBy(F.desc("shortfall"))
    equal = Window.partitionBy(USER, "shortfall")
    before = F.sum("unseen").over(worst_first) - F.sum("unseen").over(equal)
    needed = weak.withColumn("before", before).where(F.col("before") < count).select(USER, TAG, "shortfall")

    best = F.max(F.struct("shortfall", (-F.col(TAG)).alias("less"), "question_rate")).alias("best")
    own = told.groupBy(USER).agg(rate.alias("own_rate"))
    candidates = (
        needed.join(questions, TAG)
        .join(seen, [USER, ITEM], "left_anti")
        .groupBy(USER, ITEM)
        .agg(best)
        .join(own, USER)
        .select(
            USER,
            ITEM,
            (-F.col("best.less")).alias(TAG),
            "best.shortfall",
            _rounded(F.abs(F.col("best.question_rate") - F.col("own_rate"))).alias("mismatch"),
        )
    )
    order = Window.partitionBy(USER).orderBy(F.desc("shortfall"), "mismatch", ITEM)
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select(USER, "rank", ITEM, TAG, "shortfall", "mismatch")
    )


def recommend_practice_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen questions per learner, on the skills they are weakest in."""
    return practice_questions(load_clean_log(spark, data_dir))
