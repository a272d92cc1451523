"""Per-answer sequence jobs: gaps, solving times, prior statistics, neighbours.

Every job works over the clean log of both files, with a learner's rows in
(Timestamp, row_id) order, and returns one row per clean-log row (or per
group where stated).  ``SEQUENCE_SQL`` states the features with plain
per-learner windows; the jobs compute the same values with chunked scans
(:mod:`learnlog.operators.sequence`) so that a huge learner is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.operators import encoding, sequence
from learnlog.operators.joins import join_small, materialize
from learnlog.operators.scan import CHUNK, DEFAULT_ROWS_PER_CHUNK, HOT, is_chunked
from learnlog.operators.cleaning import clean_log_by_learner
from learnlog.plans.common import load_clean_log, raw_logs
from learnlog.plans.logs import CLEAN_LOG_SQL
from learnlog.schema import ANSWER, ITEM, ROW_ID, TAG, TEST, TS, USER

# Every sequence feature with plain windows over the whole learner; the last
# common table expression, ``seq``, holds one row per clean-log row.
SEQUENCE_SQL = CLEAN_LOG_SQL + """, s1 AS (
  SELECT *,
    CAST(substr(assessmentItemID, 3, 1) AS INTEGER) AS first3,
    CAST(substr(assessmentItemID, 5, 3) AS INTEGER) AS mid3,
    row_number() OVER w AS seq_n,
    coalesce(sum(CASE WHEN answerCode = 1 THEN 1 ELSE 0 END)
             OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_correct,
    coalesce(date_diff('microsecond', lag(Timestamp) OVER w, Timestamp) / 1e6, 0) AS gap,
    coalesce(date_diff('microsecond', Timestamp, lead(Timestamp) OVER w) / 1e6, 0) AS raw_elapsed,
    greatest(coalesce(lag(answerCode, 1) OVER w, 0), 0) AS user_correct_lag1,
    greatest(coalesce(lag(answerCode, 2) OVER w, 0), 0) AS user_correct_lag2,
    greatest(coalesce(lead(answerCode, 1) OVER w, 0), 0) AS user_correct_lead1,
    greatest(coalesce(lead(answerCode, 2) OVER w, 0), 0) AS user_correct_lead2
  FROM clean
  WINDOW w AS (PARTITION BY userID ORDER BY Timestamp, row_id)
), s2 AS (
  SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY userID, testId ORDER BY Timestamp DESC, row_id DESC) = 1
         THEN (sum(raw_elapsed) OVER g - raw_elapsed) / nullif(count(*) OVER g - 1, 0)
         ELSE raw_elapsed END AS elapsed,
    CASE WHEN KnowledgeTag IS NOT NULL THEN count(*) OVER kt END AS tag_count,
    CASE WHEN KnowledgeTag IS NOT NULL THEN
      coalesce(sum(CASE WHEN answerCode = 1 THEN 1 ELSE 0 END) OVER kt, 0) END AS tag_correct,
    count(*) OVER f3 AS f3_count,
    coalesce(sum(CASE WHEN answerCode = 1 THEN 1 ELSE 0 END) OVER f3, 0) AS f3_correct,
    count(*) OVER m3 AS m3_count,
    coalesce(sum(CASE WHEN answerCode = 1 THEN 1 ELSE 0 END) OVER m3, 0) AS m3_correct
  FROM s1
  WINDOW g AS (PARTITION BY userID, testId),
         kt AS (PARTITION BY userID, KnowledgeTag ORDER BY Timestamp, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         f3 AS (PARTITION BY userID, first3 ORDER BY Timestamp, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         m3 AS (PARTITION BY userID, mid3 ORDER BY Timestamp, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), s3 AS (
  SELECT *,
    lag(elapsed, 1) OVER w AS e1,
    lag(elapsed, 2) OVER w AS e2,
    coalesce(sum(elapsed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS user_prior_elapsed
  FROM s2
  WINDOW w AS (PARTITION BY userID ORDER BY Timestamp, row_id)
), seq AS (
  SELECT *,
    seq_n - 1 AS user_beforecount,
    before_correct AS user_beforecorrect,
    coalesce(before_correct / nullif(seq_n - 1, 0), 0) AS user_beforeanswerrate,
    CASE WHEN seq_n = 1 THEN elapsed
         WHEN seq_n = 2 THEN (coalesce(elapsed, 0) + coalesce(e1, 0))
              / nullif(CAST(elapsed IS NOT NULL AS INTEGER) + CAST(e1 IS NOT NULL AS INTEGER), 0)
         WHEN elapsed IS NOT NULL AND e1 IS NOT NULL AND e2 IS NOT NULL THEN (elapsed + e1 + e2) / 3
         ELSE 0 END AS rolling3_time
  FROM s3
)"""

GAP_SINCE_PREVIOUS_SQL = SEQUENCE_SQL + "\nSELECT row_id, userID, gap FROM seq"
TIME_TO_NEXT_SQL = SEQUENCE_SQL + "\nSELECT row_id, userID, raw_elapsed FROM seq"
ELAPSED_TIME_SQL = SEQUENCE_SQL + "\nSELECT row_id, userID, testId, elapsed FROM seq"
USER_PRIOR_STATS_SQL = SEQUENCE_SQL + (
    "\nSELECT row_id, userID, user_beforecount, user_beforecorrect, user_beforeanswerrate FROM seq"
)
USER_TAG_PRIOR_STATS_SQL = SEQUENCE_SQL + """
SELECT row_id, userID, KnowledgeTag,
       tag_count AS user_KnowledgeTag_beforecount,
       tag_correct AS user_KnowledgeTag_beforecorrect,
       CASE WHEN KnowledgeTag IS NOT NULL THEN coalesce(tag_correct / nullif(tag_count, 0), 0) END
         AS user_KnowledgeTag_beforeanswerrate
FROM seq"""
USER_CATEGORY_PRIOR_STATS_SQL = SEQUENCE_SQL + """
SELECT row_id, userID, first3, f3_count AS user_first3_beforecount,
       f3_correct AS user_first3_beforecorrect,
       coalesce(f3_correct / nullif(f3_count, 0), 0) AS user_first3_beforeanswerrate
FROM seq"""
USER_PAPER_PRIOR_STATS_SQL = SEQUENCE_SQL + """
SELECT row_id, userID, mid3, m3_count AS user_mid3_beforecount,
       m3_correct AS user_mid3_beforecorrect,
       coalesce(m3_correct / nullif(m3_count, 0), 0) AS user_mid3_beforeanswerrate
FROM seq"""
PAST_ANSWERS_SQL = SEQUENCE_SQL + "\nSELECT row_id, userID, user_correct_lag1, user_correct_lag2 FROM seq"
FUTURE_ANSWERS_SQL = SEQUENCE_SQL + "\nSELECT row_id, userID, user_correct_lead1, user_correct_lead2 FROM seq"
ROLLING_ELAPSED_SQL = SEQUENCE_SQL + "\nSELECT row_id, userID, rolling3_time FROM seq"
USER_PRIOR_ELAPSED_SQL = SEQUENCE_SQL + "\nSELECT row_id, userID, user_prior_elapsed FROM seq"
TEST_MEAN_SOLVING_TIME_SQL = SEQUENCE_SQL + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY userID, testId ORDER BY Timestamp DESC, row_id DESC) AS from_end
  FROM seq
)
SELECT userID, testId, count(*) AS n_rows,
       sum(CASE WHEN from_end > 1 THEN raw_elapsed END) / nullif(count(*) - 1, 0) AS mean_excluding_last
FROM ordered GROUP BY userID, testId"""
CATEGORY_RUNNING_STATS_SQL = SEQUENCE_SQL + """
, cat AS (
  SELECT row_id, first3,
    count(*) OVER c AS cat_beforecount,
    coalesce(sum(CASE WHEN answerCode = 1 THEN 1 ELSE 0 END) OVER c, 0) AS cat_beforecorrect,
    coalesce(sum(elapsed) OVER c, 0) AS cat_beforeelapsed
  FROM seq
  WINDOW c AS (PARTITION BY first3 ORDER BY Timestamp, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, first3, cat_beforecount, cat_beforecorrect,
       coalesce(cat_beforecorrect / nullif(cat_beforecount, 0), 0) AS cat_beforeanswerrate,
       cat_beforeelapsed
FROM cat"""
TEST_EDGE_ROWS_SQL = CLEAN_LOG_SQL + """
, o AS (
  SELECT userID, testId, row_id,
    row_number() OVER (PARTITION BY userID, testId ORDER BY Timestamp, row_id) AS a,
    row_number() OVER (PARTITION BY userID, testId ORDER BY Timestamp DESC, row_id DESC) AS d
  FROM clean
)
SELECT userID, testId, 'first' AS edge, row_id FROM o WHERE a = 1
UNION ALL
SELECT userID, testId, 'last' AS edge, row_id FROM o WHERE d = 1"""


# A new sitting starts when a learner comes back to a paper after this long.
SITTING_GAP_SECONDS = 3600

TEST_SITTINGS_SQL = CLEAN_LOG_SQL + """
, g AS (
  SELECT *, lag(Timestamp) OVER (PARTITION BY userID, testId ORDER BY Timestamp, row_id) AS prev_ts FROM clean
), f AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR Timestamp - prev_ts > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY userID, testId ORDER BY Timestamp, row_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sitting
  FROM g
)
SELECT userID, testId, CAST(sitting AS INTEGER) AS sitting, arg_min(row_id, (Timestamp, row_id)) AS first_row_id,
       min(Timestamp) AS start_ts, max(Timestamp) AS end_ts, count(*) AS answers,
       count(*) FILTER (WHERE answerCode IN (0, 1)) AS answered, count(*) FILTER (WHERE answerCode = 1) AS correct,
       (count(*) FILTER (WHERE answerCode = 1)) / nullif(count(*) FILTER (WHERE answerCode IN (0, 1)), 0) AS rate,
       count(DISTINCT assessmentItemID) AS distinct_items
FROM f GROUP BY userID, testId, sitting"""


# Rows of one input sequence of a sequence model.
RUN_LENGTH = 100

LEARNER_SEQUENCES_SQL = SEQUENCE_SQL + """
, item_codes AS (
  SELECT assessmentItemID, CAST(row_number() OVER (ORDER BY assessmentItemID COLLATE "binary") - 1 AS INTEGER) AS item
  FROM (SELECT DISTINCT assessmentItemID FROM clean)
), tag_codes AS (
  SELECT KnowledgeTag, CAST(row_number() OVER (ORDER BY KnowledgeTag) - 1 AS INTEGER) AS tag
  FROM (SELECT DISTINCT KnowledgeTag FROM clean WHERE KnowledgeTag IS NOT NULL)
), placed AS (
  SELECT *, (row_number() OVER (PARTITION BY userID ORDER BY Timestamp DESC, row_id DESC) - 1) // 100 AS run
  FROM seq JOIN item_codes USING (assessmentItemID) LEFT JOIN tag_codes USING (KnowledgeTag)
)
SELECT userID, CAST(run AS INTEGER) AS seq, list(row_id ORDER BY Timestamp, row_id) AS row_ids,
       list(item ORDER BY Timestamp, row_id) AS items, list(tag ORDER BY Timestamp, row_id) AS tags,
       list(answerCode ORDER BY Timestamp, row_id) AS answers, list(gap ORDER BY Timestamp, row_id) AS gaps
FROM placed GROUP BY userID, run"""


def _features(spark, data_dir, rows_per_chunk, keys=(), elapsed=False) -> DataFrame:
    clean = clean_log_by_learner(raw_logs(spark, data_dir), rows_per_chunk)
    return sequence.user_sequence_features(clean, keys=keys, elapsed=elapsed)


def gap_since_previous(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Seconds since the learner's previous answer (0 on the first)."""
    return _features(spark, data_dir, rows_per_chunk).select("row_id", "userID", "gap")


def time_to_next(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Raw solving time: seconds until the learner's next answer, across tests (0 on the last)."""
    return _features(spark, data_dir, rows_per_chunk).select("row_id", "userID", "raw_elapsed")


def elapsed_time(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Solving time with each test's last answer imputed by the mean of the learner's others."""
    return _features(spark, data_dir, rows_per_chunk, elapsed=True).select("row_id", "userID", "testId", "elapsed")


def user_prior_stats(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Attempts, correct answers and correct rate over the learner's earlier answers."""
    return _features(spark, data_dir, rows_per_chunk).select(
        "row_id", "userID", "user_beforecount", "user_beforecorrect", "user_beforeanswerrate"
    )


def _key_prior(spark, data_dir, key, rows_per_chunk) -> DataFrame:
    return _features(spark, data_dir, rows_per_chunk, keys=(key,)).select(
        "row_id",
        "userID",
        key,
        f"user_{key}_beforecount",
        f"user_{key}_beforecorrect",
        f"user_{key}_beforeanswerrate",
    )


def user_tag_prior_stats(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Prior attempts, correct answers and rate of the learner on the same knowledge tag."""
    return _key_prior(spark, data_dir, "KnowledgeTag", rows_per_chunk)


def user_category_prior_stats(
    spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Prior attempts, correct answers and rate of the learner in the same major category."""
    return _key_prior(spark, data_dir, "first3", rows_per_chunk)


def user_paper_prior_stats(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Prior attempts, correct answers and rate of the learner on the same paper number."""
    return _key_prior(spark, data_dir, "mid3", rows_per_chunk)


def past_answers(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The learner's previous and second-previous answers (missing or -1 give 0)."""
    return _features(spark, data_dir, rows_per_chunk).select(
        "row_id", "userID", "user_correct_lag1", "user_correct_lag2"
    )


def future_answers(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The learner's next and second-next answers; they leak the label and serve only as features."""
    return _features(spark, data_dir, rows_per_chunk).select(
        "row_id", "userID", "user_correct_lead1", "user_correct_lead2"
    )


def rolling_elapsed(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Moving mean of solving time over the answer and the two before it."""
    return _features(spark, data_dir, rows_per_chunk, elapsed=True).select("row_id", "userID", "rolling3_time")


def user_prior_elapsed(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The learner's total solving time before each answer."""
    return _features(spark, data_dir, rows_per_chunk, elapsed=True).select(
        "row_id", "userID", "user_prior_elapsed"
    )


def test_mean_solving_time(
    spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Per (learner, test): rows and mean raw solving time of all answers but the last."""
    return sequence.test_mean_solving_time(_features(spark, data_dir, rows_per_chunk))


def category_running_stats(
    spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Running totals of all learners' earlier answers in each answer's major category."""
    feats = materialize(
        _features(spark, data_dir, rows_per_chunk, elapsed=True).select(
            "row_id", "Timestamp", "answerCode", "first3", "elapsed"
        )
    )
    return sequence.category_running_stats(feats, "first3", rows_per_chunk).select(
        "row_id", "first3", "cat_beforecount", "cat_beforecorrect", "cat_beforeanswerrate", "cat_beforeelapsed"
    )


def test_sittings(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: int = SITTING_GAP_SECONDS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Each learner's work on a paper split into sittings at pauses longer than ``gap_seconds``.

    Retakes of a paper otherwise share one (learner, paper) group and their
    pause inflates solving time.  Per sitting: number (from 1), first
    row_id, start and end, answers, labelled answers, correct answers, rate
    and distinct questions.  Sittings are counted within each time chunk of a
    learner, where the log already lies together.  What came before a chunk is
    added from a small table of the learners that are split.
    """
    group, order = [USER, CHUNK, HOT, TEST], [TS, ROW_ID]
    w = Window.partitionBy(*group).orderBy(*order)
    rows = clean_log_by_learner(raw_logs(spark, data_dir), rows_per_chunk)

    def goes_on(before: Column, now: Column) -> Column:
        pause = F.timestamp_diff("MICROSECOND", before, now) / F.lit(1e6)
        return F.coalesce(pause <= gap_seconds, F.lit(False)).cast("int")

    rows = rows.withColumn("_start", 1 - goes_on(F.lag(TS).over(w), F.col(TS)))
    rows = rows.withColumn("sitting", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if is_chunked(rows):
        chunks = rows.where(F.col(HOT)).groupBy(USER, CHUNK, TEST).agg(
            F.min(TS).alias("_first"), F.max(TS).alias("_last"), F.sum("_start").alias("_starts")
        )
        by_chunk = Window.partitionBy(USER, TEST).orderBy(CHUNK)
        chunks = chunks.withColumn("_goes_on", goes_on(F.lag("_last").over(by_chunk), F.col("_first")))
        earlier = F.sum(F.col("_starts") - F.col("_goes_on")).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
        offsets = chunks.select(USER, CHUNK, TEST, (F.coalesce(earlier, F.lit(0)) - F.col("_goes_on")).alias("_before"))
        rows = rows.join(offsets, [USER, CHUNK, TEST], "left")
        rows = rows.withColumn("sitting", F.col("sitting") + F.coalesce("_before", F.lit(0)))
    # A paper's questions differ in their last three digits, so a sitting has at most 1,000 of them.
    parts = rows.groupBy(*group, F.col("sitting").cast("int").alias("sitting")).agg(
        F.min(F.struct(TS, ROW_ID)).alias("_first"),
        F.max(TS).alias("end_ts"),
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col(ANSWER).isin(0, 1)).alias("answered"),
        F.count_if(F.col(ANSWER) == 1).alias("correct"),
        F.collect_set(F.substring(ITEM, 8, 3).cast("smallint")).alias("_items"),
    )
    whole = parts.groupBy(USER, TEST, "sitting").agg(
        F.min("_first").alias("_first"),
        F.max("end_ts").alias("end_ts"),
        *[F.sum(n).alias(n) for n in ("answers", "answered", "correct")],
        F.size(F.array_distinct(F.flatten(F.collect_list("_items")))).cast("long").alias("distinct_items"),
    )
    return whole.select(
        USER, TEST, "sitting", F.col("_first")[ROW_ID].alias("first_row_id"), F.col("_first")[TS].alias("start_ts"), "end_ts",
        "answers", "answered", "correct", F.try_divide(F.col("correct").cast("double"), "answered").alias("rate"), "distinct_items",
    )


def test_edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last row of each learner's work on each test paper."""
    return sequence.test_edge_rows(load_clean_log(spark, data_dir))


def learner_sequences(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each learner's answers cut into runs of 100 rows, counted back from the latest, as input of sequence models.

    Questions and tags come as their dictionary codes.  A row's run follows
    from its place and the learner's number of rows, so no task ever holds
    more of a learner than a run.
    """
    clean = load_clean_log(spark, data_dir, reuse=True)
    placed = sequence.user_sequence_features(clean, rows_per_chunk, keys=(), elapsed=False)
    coded = encoding.encode_columns(placed, encoding.label_dictionaries(clean, [ITEM, TAG]), [ITEM, TAG])
    coded = join_small(coded, clean.groupBy(USER).agg(F.count(F.lit(1)).alias("_rows")), [USER])
    from_end = F.col("_rows") - 1 - F.col("user_beforecount")
    row = F.struct("user_beforecount", ROW_ID, ITEM, TAG, ANSWER, "gap")
    runs = coded.groupBy(USER, F.floor(from_end / RUN_LENGTH).cast("int").alias("seq")).agg(
        F.sort_array(F.collect_list(row)).alias("_run")
    )
    names = {ROW_ID: "row_ids", ITEM: "items", TAG: "tags", ANSWER: "answers", "gap": "gaps"}
    return runs.select(USER, "seq", *[F.col("_run")[field].alias(name) for field, name in names.items()])
