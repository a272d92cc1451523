"""Row selections and numberings: positions, rows to score, samples, splits, weights.

Random choices hash (seed, row id), so they do not depend on partitioning
or order.  Positions come from range-partitioned numbering, never from a
window over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.operators.cleaning import labelled, unlabelled
from learnlog.operators.ranks import global_positions
from learnlog.operators.sampling import sample_exact, split_flag, uniform
from learnlog.operators.sequence import user_sequence_features
from learnlog.operators.scan import DEFAULT_ROWS_PER_CHUNK
from learnlog.plans.common import load_clean_log
from learnlog.plans.logs import CLEAN_LOG_SQL
from learnlog.schema import ANSWER, ITEM, ROW_ID, TAG, TEST, TS, USER
from learnlog.sources.tables import read_table

VALID_SIZE = 0.2
SPLIT_SEED = 49
SAMPLE_SIZE = 10
SAMPLE_SEED = 42
POSITIVE_SHARE = 0.4865

LOG_POSITIONS_SQL = CLEAN_LOG_SQL + """
SELECT row_id, userID, row_number() OVER (ORDER BY userID, Timestamp, row_id) - 1 AS position FROM clean"""

ROWS_TO_SCORE_SQL = CLEAN_LOG_SQL + """
SELECT row_id, userID, assessmentItemID, testId, Timestamp, KnowledgeTag,
       row_number() OVER (ORDER BY row_id) - 1 AS position
FROM clean WHERE answerCode = -1"""

CLASS_WEIGHTS_SQL = CLEAN_LOG_SQL + """
, c AS (SELECT * FROM (VALUES (0), (1)) t(answerCode)),
n AS (SELECT answerCode, count(*) AS rows FROM clean WHERE answerCode IN (0, 1) GROUP BY answerCode)
SELECT c.answerCode, coalesce(n.rows, 0) AS rows,
       sum(coalesce(n.rows, 0)) OVER () / (2.0 * nullif(coalesce(n.rows, 0), 0)) AS weight
FROM c LEFT JOIN n USING (answerCode)"""

ATTACH_PREDICTIONS_SQL = CLEAN_LOG_SQL + """
, seq AS (
  SELECT *, coalesce(sum(CASE WHEN answerCode = 1 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY userID ORDER BY Timestamp, row_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_correct,
            row_number() OVER (PARTITION BY userID ORDER BY Timestamp, row_id) - 1 AS before_count
  FROM clean
), r AS (
  SELECT row_id, userID, coalesce(before_correct / nullif(before_count, 0), 0) AS prediction,
         row_number() OVER (ORDER BY row_id) AS i
  FROM seq WHERE answerCode = -1
), t AS (SELECT id, row_number() OVER (ORDER BY id) AS i FROM submission_template)
SELECT t.id, r.row_id, r.userID, r.prediction FROM t JOIN r USING (i)
WHERE (SELECT count(*) FROM t) = (SELECT count(*) FROM r)"""


def log_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous 0-based position of every clean row in (userID, Timestamp, row_id) order."""
    clean = load_clean_log(spark, data_dir).select(ROW_ID, USER, TS)
    return global_positions(clean, [USER, TS, ROW_ID]).select(ROW_ID, USER, "position")


def score_positions(clean: DataFrame) -> DataFrame:
    """Rows to predict (answerCode -1) with their 0-based position by row_id."""
    return global_positions(unlabelled(clean), [ROW_ID])


def rows_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows to predict, one per test learner, numbered as the submission template expects."""
    rows = score_positions(load_clean_log(spark, data_dir))
    return rows.select(ROW_ID, USER, ITEM, TEST, TS, TAG, "position")


def template_positions(template: DataFrame) -> DataFrame:
    """Submission ids with their 0-based position in increasing id order."""
    return global_positions(template.select("id"), ["id"])


def attach_by_position(template: DataFrame, scored: DataFrame, value: str) -> DataFrame | None:
    """Give the i-th template id (by value) the ``value`` of the i-th scored row (by position).

    Returns None when the two sides differ in number.
    """
    ids = template_positions(template)
    if ids.count() != scored.count():
        return None
    return ids.join(scored, "position").select("id", ROW_ID, USER, F.col(value).alias("prediction"))


def attach_predictions(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Fill the template by position with each test learner's prior correct rate.

    A count mismatch between template and rows to score is an error.
    """
    clean = load_clean_log(spark, data_dir, reuse=True)
    prior = user_sequence_features(unlabelled_users(clean), rows_per_chunk=rows_per_chunk, keys=(), elapsed=False)
    scored = score_positions(prior)
    template = read_table(spark, data_dir, "submission_template")
    out = attach_by_position(template, scored.select(ROW_ID, USER, "position", "user_beforeanswerrate"), "user_beforeanswerrate")
    if out is None:
        raise ValueError("submission template and rows to predict differ in number")
    return out


def unlabelled_users(clean: DataFrame) -> DataFrame:
    """All clean rows of learners who have a row to predict."""
    users = unlabelled(clean).select(USER).distinct()
    return clean.join(users, USER, "left_semi")


def sample_rows(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, labelled rows) labelled answers, drawn without replacement with a seed."""
    return sample_exact(labelled(load_clean_log(spark, data_dir)), n, seed)


def with_split(df: DataFrame, valid_size: float = VALID_SIZE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add is_valid: each row independently in validation with probability ``valid_size``."""
    return df.withColumn("is_valid", split_flag(df, valid_size, seed))


def train_valid_split(
    spark: SparkSession, data_dir: str, valid_size: float = VALID_SIZE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Seeded row-level split of labelled answers: one fifth for validation."""
    return with_split(labelled(load_clean_log(spark, data_dir)), valid_size, seed).select(ROW_ID, "is_valid")


def class_weights_table(labelled_rows: DataFrame) -> DataFrame:
    """(answerCode, rows, weight) for classes 0 and 1 with weight n / (2 n_c)."""
    counts = labelled_rows.agg(
        F.count_if(F.col(ANSWER) == 0).alias("n0"), F.count_if(F.col(ANSWER) == 1).alias("n1")
    )
    return counts.selectExpr(f"stack(2, 0, n0, 1, n1) AS ({ANSWER}, rows)", "n0 + n1 AS _n").select(
        F.col(ANSWER).cast("int"),
        F.col("rows").cast("long"),
        F.try_divide(F.col("_n").cast("double"), F.col("rows") * 2.0).alias("weight"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class training weights balancing correct and wrong answers by inverse frequency."""
    return class_weights_table(labelled(load_clean_log(spark, data_dir)))


def rebalance(
    labelled_rows: DataFrame, positive_share: float = POSITIVE_SHARE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Downsample the over-represented class so class 1 makes up ``positive_share`` of the rows.

    Every row of the under-represented class is kept; each row of the other
    class is kept independently with the probability that brings the
    expected share to the target.
    """
    counts = labelled_rows.agg(
        F.count_if(F.col(ANSWER) == 0).alias("n0"), F.count_if(F.col(ANSWER) == 1).alias("n1")
    ).first()
    n0, n1 = counts["n0"], counts["n1"]
    s = float(positive_share)
    keep1 = keep0 = 1.0
    if n0 + n1 > 0 and n1 / (n0 + n1) > s:
        keep1 = s * n0 / ((1 - s) * n1)
    elif n0 + n1 > 0 and n1 / (n0 + n1) < s and n0 > 0:
        keep0 = (1 - s) * n1 / (s * n0)
    u = uniform(seed, ROW_ID, "rebalance")
    keep = F.when(F.col(ANSWER) == 1, u < F.lit(keep1)).otherwise(u < F.lit(keep0))
    return labelled_rows.where(keep)


def rebalance_classes(
    spark: SparkSession, data_dir: str, positive_share: float = POSITIVE_SHARE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Training rows (train file) downsampled so correct answers make up 48.65%."""
    train = labelled(load_clean_log(spark, data_dir, reuse=True)).where(~F.col("is_test"))
    return rebalance(train, positive_share, seed).select(ROW_ID, ANSWER)
