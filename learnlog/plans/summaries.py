"""Summary jobs: one row per learner, paper, item, tag or (learner, paper).

Solving time (``elapsed``) is the imputed per-answer time of
:mod:`learnlog.operators.sequence`, computed over the whole clean log.  Each
summary is one aggregation with map-side pre-aggregation, so a huge learner
or a popular paper never has to sit in one task; the exact median uses
global positions rather than collecting a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.functions.columns import item_id_parts, label, safe_ratio
from learnlog.operators import aggregates
from learnlog.operators.cleaning import clean_log_by_learner, labelled
from learnlog.operators.joins import join_small, materialize
from learnlog.operators.scan import DEFAULT_ROWS_PER_CHUNK
from learnlog.operators.sequence import user_sequence_features
from learnlog.plans.common import load_clean_log, raw_logs
from learnlog.plans.logs import CLEAN_LOG_SQL
from learnlog.plans.sequences import SEQUENCE_SQL
from learnlog.schema import ANSWER, ITEM, ROW_ID, TAG, TEST, TS, USER

# Approximation targets: relative standard deviation of the distinct-count
# sketch and the accuracy of the quantile sketch (rank error about 1/accuracy).
LEARNERS_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.9)

USER_SUMMARY_SQL = CLEAN_LOG_SQL + """
SELECT userID, count(*) FILTER (WHERE answerCode IN (0, 1)) AS attempts,
       count(*) FILTER (WHERE answerCode = 1) AS correct,
       (count(*) FILTER (WHERE answerCode = 1)) / nullif(count(*) FILTER (WHERE answerCode IN (0, 1)), 0) AS rate
FROM clean GROUP BY userID"""

USER_TIME_SUMMARY_SQL = SEQUENCE_SQL + """
SELECT userID, count(elapsed) AS timed, avg(elapsed) AS mean_elapsed, median(elapsed) AS median_elapsed
FROM seq GROUP BY userID"""

PAPER_USAGE_SQL = CLEAN_LOG_SQL + """
SELECT testId, count(*) AS answers, count(DISTINCT userID) AS learners FROM clean GROUP BY testId"""

PAPER_COMPOSITION_SQL = CLEAN_LOG_SQL + """
SELECT testId, count(DISTINCT assessmentItemID) AS questions, count(DISTINCT KnowledgeTag) AS tags
FROM clean GROUP BY testId"""

PAPER_COMPLETION_SQL = CLEAN_LOG_SQL + """
, q AS (SELECT testId, count(DISTINCT assessmentItemID) AS questions FROM clean GROUP BY testId),
a AS (SELECT userID, testId, count(DISTINCT assessmentItemID) AS attempted FROM clean GROUP BY userID, testId)
SELECT a.userID, a.testId, a.attempted, q.questions - a.attempted AS not_attempted,
       a.attempted / q.questions AS share_attempted
FROM a JOIN q USING (testId)"""

_MOMENTS = """count(*) AS answered, count(*) FILTER (WHERE answerCode = 1) AS correct,
       avg(answerCode) AS mean, var_samp(answerCode) AS variance, stddev_samp(answerCode) AS stddev"""

ANSWER_MOMENTS_SQL = CLEAN_LOG_SQL + """
, l AS (SELECT *, CAST(substr(assessmentItemID, 8, 3) AS INTEGER) AS last3 FROM clean WHERE answerCode IN (0, 1))
SELECT grouping, value, """ + _MOMENTS + """ FROM (
  SELECT 'testId' AS grouping, testId AS value, answerCode FROM l
  UNION ALL SELECT 'assessmentItemID', assessmentItemID, answerCode FROM l
  UNION ALL SELECT 'last3', CAST(last3 AS VARCHAR), answerCode FROM l
  UNION ALL SELECT 'KnowledgeTag', CAST(KnowledgeTag AS VARCHAR), answerCode FROM l
) WHERE value IS NOT NULL GROUP BY grouping, value"""

_BY_OUTCOME = """avg(elapsed) AS mean_all, avg(elapsed) FILTER (WHERE answerCode = 1) AS mean_correct,
       avg(elapsed) FILTER (WHERE answerCode = 0) AS mean_wrong"""

ELAPSED_BY_OUTCOME_SQL = SEQUENCE_SQL + """
, l AS (SELECT *, CAST(substr(assessmentItemID, 8, 3) AS INTEGER) AS last3 FROM seq WHERE answerCode IN (0, 1))
SELECT grouping, value, """ + _BY_OUTCOME + """ FROM (
  SELECT 'KnowledgeTag' AS grouping, CAST(KnowledgeTag AS VARCHAR) AS value, answerCode, elapsed FROM l
  UNION ALL SELECT 'assessmentItemID', assessmentItemID, answerCode, elapsed FROM l
  UNION ALL SELECT 'last3', CAST(last3 AS VARCHAR), answerCode, elapsed FROM l
) WHERE value IS NOT NULL GROUP BY grouping, value"""

_LABELLED_MOMENTS = """count(*) FILTER (WHERE answerCode IN (0, 1)) AS answered,
       count(*) FILTER (WHERE answerCode = 1) AS correct,
       avg(answerCode) FILTER (WHERE answerCode IN (0, 1)) AS mean,
       var_samp(answerCode) FILTER (WHERE answerCode IN (0, 1)) AS variance,
       stddev_samp(answerCode) FILTER (WHERE answerCode IN (0, 1)) AS stddev"""

_LABELLED_BY_OUTCOME = """avg(elapsed) FILTER (WHERE answerCode IN (0, 1)) AS mean_all,
       avg(elapsed) FILTER (WHERE answerCode = 1) AS mean_correct,
       avg(elapsed) FILTER (WHERE answerCode = 0) AS mean_wrong"""

PAPER_FEATURE_TABLE_SQL = CLEAN_LOG_SQL + """
, q AS (SELECT testId, count(DISTINCT assessmentItemID) AS questions FROM clean GROUP BY testId),
a AS (SELECT userID, testId, count(DISTINCT assessmentItemID) AS attempted FROM clean GROUP BY userID, testId),
s AS (SELECT a.testId, avg(a.attempted / q.questions) AS mean_share_attempted FROM a JOIN q USING (testId)
      GROUP BY a.testId)
SELECT testId, count(*) AS answers, count(DISTINCT userID) AS learners,
       count(DISTINCT assessmentItemID) AS questions, count(DISTINCT KnowledgeTag) AS tags,
       """ + _LABELLED_MOMENTS + """,
       any_value(s.mean_share_attempted) AS mean_share_attempted
FROM clean JOIN s USING (testId) GROUP BY testId"""

TAG_FEATURE_TABLE_SQL = SEQUENCE_SQL + """
SELECT KnowledgeTag, """ + _LABELLED_MOMENTS + ", " + _LABELLED_BY_OUTCOME + """
FROM seq WHERE KnowledgeTag IS NOT NULL GROUP BY KnowledgeTag"""

ITEM_FEATURE_TABLE_SQL = SEQUENCE_SQL + """
SELECT assessmentItemID, count(DISTINCT userID) AS learners, """ + _LABELLED_MOMENTS + ", " + _LABELLED_BY_OUTCOME + """
FROM seq GROUP BY assessmentItemID"""

USER_FEATURE_TABLE_SQL = SEQUENCE_SQL + """
SELECT userID, count(*) AS rows, count(*) FILTER (WHERE answerCode IN (0, 1)) AS attempts,
       count(*) FILTER (WHERE answerCode = 1) AS correct,
       (count(*) FILTER (WHERE answerCode = 1)) / nullif(count(*) FILTER (WHERE answerCode IN (0, 1)), 0) AS rate,
       count(elapsed) AS timed, avg(elapsed) AS mean_elapsed, median(elapsed) AS median_elapsed,
       sum(elapsed) AS total_elapsed, count(DISTINCT testId) AS tests,
       min(Timestamp) AS first_ts, max(Timestamp) AS last_ts
FROM seq GROUP BY userID"""

TEST_SITTING_SUMMARY_SQL = SEQUENCE_SQL + """
SELECT userID, testId, count(*) AS rows, count(*) FILTER (WHERE answerCode IN (0, 1)) AS answered,
       count(*) FILTER (WHERE answerCode = 1) AS correct,
       (count(*) FILTER (WHERE answerCode = 1)) / nullif(count(*) FILTER (WHERE answerCode IN (0, 1)), 0) AS rate,
       count(DISTINCT assessmentItemID) AS distinct_items, min(Timestamp) AS first_ts, max(Timestamp) AS last_ts,
       sum(elapsed) AS total_elapsed
FROM seq GROUP BY userID, testId"""


def _timed(spark: SparkSession, data_dir: str, rows_per_chunk: int) -> DataFrame:
    """Clean log with elapsed, written once because the summaries read it more than once."""
    clean = clean_log_by_learner(raw_logs(spark, data_dir), rows_per_chunk)
    feats = user_sequence_features(clean, keys=(), elapsed=True)
    return materialize(feats.select(ROW_ID, USER, ITEM, TEST, ANSWER, TS, TAG, "last3", "elapsed"))


def _labelled_moments() -> list[Column]:
    y = label()
    return [
        F.count(y).alias("answered"),
        F.count_if(F.col(ANSWER) == 1).alias("correct"),
        F.avg(y).alias("mean"),
        F.var_samp(y).alias("variance"),
        F.stddev_samp(y).alias("stddev"),
    ]


def _labelled_by_outcome() -> list[Column]:
    e = F.col("elapsed")
    return [
        F.avg(F.when(F.col(ANSWER).isin(0, 1), e)).alias("mean_all"),
        F.avg(F.when(F.col(ANSWER) == 1, e)).alias("mean_correct"),
        F.avg(F.when(F.col(ANSWER) == 0, e)).alias("mean_wrong"),
    ]


def _user_counts() -> list[Column]:
    attempts = F.count_if(F.col(ANSWER).isin(0, 1))
    correct = F.count_if(F.col(ANSWER) == 1)
    return [attempts.alias("attempts"), correct.alias("correct"), safe_ratio(correct, attempts, None).alias("rate")]


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: labelled answers, correct answers and correct rate."""
    return load_clean_log(spark, data_dir).groupBy(USER).agg(*_user_counts())


def _time_summary(timed: DataFrame) -> DataFrame:
    means = timed.groupBy(USER).agg(F.count("elapsed").alias("timed"), F.avg("elapsed").alias("mean_elapsed"))
    medians = aggregates.exact_group_median(timed, [USER], "elapsed", ROW_ID).withColumnRenamed(
        "median", "median_elapsed"
    )
    return means.join(medians, USER, "left")


def user_time_summary(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per learner: timed answers, mean and exact median solving time."""
    return _time_summary(_timed(spark, data_dir, rows_per_chunk)).select(
        USER, "timed", "mean_elapsed", "median_elapsed"
    )


def paper_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test paper: answers and distinct learners."""
    return load_clean_log(spark, data_dir).groupBy(TEST).agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct(USER).alias("learners")
    )


def paper_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test paper: distinct questions and distinct knowledge tags seen in the log."""
    return load_clean_log(spark, data_dir).groupBy(TEST).agg(
        F.count_distinct(ITEM).alias("questions"), F.count_distinct(TAG).alias("tags")
    )


def _completion(clean: DataFrame) -> DataFrame:
    pairs = clean.select(USER, TEST, ITEM).distinct()
    questions = pairs.groupBy(TEST).agg(F.count_distinct(ITEM).alias("_q"))
    attempted = pairs.groupBy(USER, TEST).agg(F.count(F.lit(1)).alias("attempted"))
    return join_small(attempted, questions, [TEST], "inner").select(
        USER,
        TEST,
        "attempted",
        (F.col("_q") - F.col("attempted")).alias("not_attempted"),
        (F.col("attempted") / F.col("_q")).alias("share_attempted"),
    )


def paper_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (learner, paper): paper questions not attempted and the share attempted."""
    return _completion(load_clean_log(spark, data_dir, reuse=True))


def answer_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct-answer mean, counts, variance and stddev per paper, item, question number and tag."""
    rows = item_id_parts(load_clean_log(spark, data_dir)).where(F.col(ANSWER).isin(0, 1))
    stacked = rows.selectExpr(
        ANSWER,
        f"stack(4, 'testId', {TEST}, 'assessmentItemID', {ITEM}, 'last3', CAST(last3 AS STRING), "
        f"'KnowledgeTag', CAST({TAG} AS STRING)) AS (grouping, value)",
    )
    return stacked.where(F.col("value").isNotNull()).groupBy("grouping", "value").agg(*_labelled_moments())


def elapsed_by_outcome(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Mean solving time of all, correct and wrong answers per tag, item and question number."""
    rows = _timed(spark, data_dir, rows_per_chunk).where(F.col(ANSWER).isin(0, 1))
    stacked = rows.selectExpr(
        ANSWER,
        "elapsed",
        f"stack(3, 'KnowledgeTag', CAST({TAG} AS STRING), 'assessmentItemID', {ITEM}, "
        "'last3', CAST(last3 AS STRING)) AS (grouping, value)",
    )
    return stacked.where(F.col("value").isNotNull()).groupBy("grouping", "value").agg(*_labelled_by_outcome())


def paper_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per paper: usage, composition, answer moments and mean share attempted."""
    clean = load_clean_log(spark, data_dir, reuse=True)
    base = clean.groupBy(TEST).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct(USER).alias("learners"),
        F.count_distinct(ITEM).alias("questions"),
        F.count_distinct(TAG).alias("tags"),
        *_labelled_moments(),
    )
    share = _completion(clean).groupBy(TEST).agg(F.avg("share_attempted").alias("mean_share_attempted"))
    return base.join(share, TEST, "left")


def tag_feature_table(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per knowledge tag: answer moments and solving times by outcome."""
    rows = _timed(spark, data_dir, rows_per_chunk).where(F.col(TAG).isNotNull())
    return rows.groupBy(TAG).agg(*_labelled_moments(), *_labelled_by_outcome())


def item_feature_table(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per item: learners, answer moments and solving times by outcome."""
    rows = _timed(spark, data_dir, rows_per_chunk)
    return rows.groupBy(ITEM).agg(
        F.count_distinct(USER).alias("learners"), *_labelled_moments(), *_labelled_by_outcome()
    )


def user_feature_table(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per learner: counts, rate, solving times, papers and active period."""
    timed = _timed(spark, data_dir, rows_per_chunk)
    base = timed.groupBy(USER).agg(
        F.count(F.lit(1)).alias("rows"),
        *_user_counts(),
        F.sum("elapsed").alias("total_elapsed"),
        F.count_distinct(TEST).alias("tests"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )
    times = _time_summary(timed)
    return base.join(times, USER, "left").select(
        USER, "rows", "attempts", "correct", "rate", "timed", "mean_elapsed", "median_elapsed",
        "total_elapsed", "tests", "first_ts", "last_ts",
    )


def test_sitting_summary(
    spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Per (learner, paper): answers, correct rate, questions covered, time span, solving time."""
    timed = _timed(spark, data_dir, rows_per_chunk)
    answered = F.count_if(F.col(ANSWER).isin(0, 1))
    correct = F.count_if(F.col(ANSWER) == 1)
    return timed.groupBy(USER, TEST).agg(
        F.count(F.lit(1)).alias("rows"),
        answered.alias("answered"),
        correct.alias("correct"),
        safe_ratio(correct, answered, None).alias("rate"),
        F.count_distinct(ITEM).alias("distinct_items"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
        F.sum("elapsed").alias("total_elapsed"),
    )


def approx_paper_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct learners per paper from a mergeable distinct-count sketch."""
    return load_clean_log(spark, data_dir).groupBy(TEST).agg(
        F.greatest(F.approx_count_distinct(USER, LEARNERS_RSD), F.lit(1)).alias("learners_approx")
    )


def approx_elapsed_quantiles(
    spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Approximate quartiles and 90th percentile of solving time per tag, from a quantile sketch."""
    rows = _timed(spark, data_dir, rows_per_chunk).where(F.col("elapsed").isNotNull() & F.col(TAG).isNotNull())
    q = F.percentile_approx("elapsed", list(QUANTILES), QUANTILE_ACCURACY)
    out = rows.groupBy(TAG).agg(F.count(F.lit(1)).alias("timed"), q.alias("_q"))
    return out.select(TAG, "timed", *[F.col("_q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUANTILES)])


LEARNER_TAG_STATE_SQL = CLEAN_LOG_SQL + """
SELECT userID, KnowledgeTag, count(*) AS attempts, count(*) FILTER (WHERE answerCode = 1) AS correct,
       (count(*) FILTER (WHERE answerCode = 1)) / count(*) AS rate, max(Timestamp) AS last_ts
FROM clean WHERE answerCode IN (0, 1) AND KnowledgeTag IS NOT NULL GROUP BY userID, KnowledgeTag"""


def learner_tag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and knowledge tag: attempts, correct answers, rate and time of the latest one, for serving."""
    answers = labelled(load_clean_log(spark, data_dir)).where(F.col(TAG).isNotNull())
    counts = answers.groupBy(USER, TAG).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col(ANSWER) == 1).alias("correct"), F.max(TS).alias("last_ts")
    )
    return counts.select(USER, TAG, "attempts", "correct", (F.col("correct") / F.col("attempts")).alias("rate"), "last_ts")
