"""Profiling jobs: correct rates along item, tag and calendar dimensions.

These return the tables behind the usual exploratory charts (line charts of
rate by value, class histograms, a trend line), computed over labelled
clean-log rows unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.functions.columns import calendar_parts, item_id_parts
from learnlog.operators import aggregates
from learnlog.operators.cleaning import clean_log_by_learner, labelled
from learnlog.operators.scan import DEFAULT_ROWS_PER_CHUNK
from learnlog.operators.sequence import user_sequence_features
from learnlog.plans.common import load_clean_log, raw_logs
from learnlog.plans.features import DERIVED_LOG_SQL
from learnlog.plans.logs import CLEAN_LOG_SQL, file_column
from learnlog.schema import ANSWER, ITEM, TAG, TEST, TS, USER

PROFILE_DIMENSIONS = ("first3", "mid3", TAG, "year", "month", "day", "weekday", "hour", "minute")
HISTOGRAM_COLUMNS = ("first3", "mid3", "month", "day", "weekday", "hour", "min", TAG)
TAG_HISTOGRAM_BINS = 20
USER_KEY_GROUPINGS = ("first3", "mid3", TEST)
USER_KEY_HISTOGRAM_BINS = 10

_LABELLED_SQL = DERIVED_LOG_SQL + """, l AS (
  SELECT *, year(Timestamp) AS year, weekofyear(Timestamp) AS weekofyear FROM d WHERE answerCode IN (0, 1)
)"""

RATE_PROFILE_SQL = _LABELLED_SQL + """
SELECT dimension, value, count(*) AS n, avg(answerCode) AS rate FROM (
  SELECT 'first3' AS dimension, first3 AS value, answerCode FROM l
  UNION ALL SELECT 'mid3', mid3, answerCode FROM l
  UNION ALL SELECT 'KnowledgeTag', KnowledgeTag, answerCode FROM l
  UNION ALL SELECT 'year', year, answerCode FROM l
  UNION ALL SELECT 'month', month, answerCode FROM l
  UNION ALL SELECT 'day', day, answerCode FROM l
  UNION ALL SELECT 'weekday', weekday, answerCode FROM l
  UNION ALL SELECT 'hour', hour, answerCode FROM l
  UNION ALL SELECT 'minute', min, answerCode FROM l
) WHERE value IS NOT NULL GROUP BY dimension, value"""

SEGMENT_VALUE_COUNTS_SQL = _LABELLED_SQL + """
, c AS (
  SELECT source, value, count(*) AS n FROM (
    SELECT 'item_paper' AS source, substr(assessmentItemID, 5, 3) AS value FROM l
    UNION ALL SELECT 'test_paper', substr(testId, 8, 3) FROM l
  ) GROUP BY source, value
)
SELECT source, value, n, CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c"""

TAG_RATE_TREND_SQL = _LABELLED_SQL + """
, p AS (SELECT KnowledgeTag AS x, avg(answerCode) AS y FROM l WHERE KnowledgeTag IS NOT NULL GROUP BY KnowledgeTag)
SELECT count(*) AS points,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM p"""

WEEKLY_RATE_TREND_SQL = _LABELLED_SQL + """
SELECT CAST(year(Timestamp + INTERVAL (3 - weekday) DAY) AS INTEGER) AS iso_year,
       CAST(weekofyear AS INTEGER) AS weekofyear,
       count(*) AS answered, count(DISTINCT userID) AS learners, avg(answerCode) AS rate
FROM l GROUP BY 1, 2"""

RATE_BY_USER_KEY_SQL = _LABELLED_SQL + """
SELECT grouping, userID, value, count(*) AS n, avg(answerCode) AS rate FROM (
  SELECT 'first3' AS grouping, userID, CAST(first3 AS VARCHAR) AS value, answerCode FROM l
  UNION ALL SELECT 'mid3', userID, CAST(mid3 AS VARCHAR), answerCode FROM l
  UNION ALL SELECT 'testId', userID, testId, answerCode FROM l
) GROUP BY grouping, userID, value"""

CLASS_BALANCE_SQL = CLEAN_LOG_SQL + """
, g AS (
  SELECT * FROM (VALUES ('train_log', 0), ('train_log', 1), ('test_log', 0), ('test_log', 1)) t(file, answerCode)
), n AS (
  SELECT CASE WHEN is_test THEN 'test_log' ELSE 'train_log' END AS file, answerCode, count(*) AS rows
  FROM clean WHERE answerCode IN (0, 1) GROUP BY 1, 2
)
SELECT g.file, g.answerCode, coalesce(n.rows, 0) AS rows,
       coalesce(n.rows, 0) / nullif(sum(coalesce(n.rows, 0)) OVER (PARTITION BY g.file), 0) AS share
FROM g LEFT JOIN n ON n.file = g.file AND n.answerCode = g.answerCode"""

CALENDAR_PARTS_SQL = DERIVED_LOG_SQL + """
SELECT row_id, CAST(year(Timestamp) AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(day AS INTEGER) AS day, CAST(weekday AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hour,
       CAST(min AS INTEGER) AS min, CAST(weekofyear(Timestamp) AS INTEGER) AS weekofyear
FROM d"""

ITEM_ID_PARTS_SQL = DERIVED_LOG_SQL + """
SELECT row_id, first3, mid3, last3, substr(assessmentItemID, 2, 3) AS category_seg,
       substr(assessmentItemID, 5, 3) AS paper_seg, substr(assessmentItemID, 8, 3) AS question_seg,
       substr(testId, 8, 3) AS test_paper_seg
FROM d"""

_HISTOGRAM_SQL = """
, h_stats AS (
  SELECT {keys}, min(v) AS mn, max(v) AS mx, count(*) AS total, any_value(bins) AS bins
  FROM h_vals WHERE v IS NOT NULL GROUP BY {keys}
), h_range AS (
  SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
  FROM h_stats
), h_counts AS (
  SELECT {keys_v}, least(CAST(floor((v.v - r.lo) * r.bins / (r.hi - r.lo)) AS INTEGER), r.bins - 1) AS bin,
         count(*) AS n
  FROM h_vals v JOIN h_range r USING ({keys}) WHERE v.v IS NOT NULL GROUP BY ALL
), h_grid AS (
  SELECT r.*, CAST(unnest(range(0, r.bins)) AS INTEGER) AS bin FROM h_range r
), h AS (
  SELECT {keys_g}, g.bin, g.bin * ((g.hi - g.lo) / g.bins) + g.lo AS left_edge,
         CASE WHEN g.bin = g.bins - 1 THEN g.hi ELSE (g.bin + 1) * ((g.hi - g.lo) / g.bins) + g.lo END AS right_edge,
         coalesce(c.n, 0) AS n, g.total
  FROM h_grid g LEFT JOIN h_counts c USING ({keys}, bin)
)"""


def _histogram_sql(keys: list[str]) -> str:
    return _HISTOGRAM_SQL.format(
        keys=", ".join(keys), keys_v=", ".join(f"v.{k}" for k in keys), keys_g=", ".join(f"g.{k}" for k in keys)
    )


CLASS_HISTOGRAMS_SQL = _LABELLED_SQL + """
, h_long AS (
  SELECT 'first3' AS "column", answerCode AS class, first3 AS v FROM l
  UNION ALL SELECT 'mid3', answerCode, mid3 FROM l
  UNION ALL SELECT 'month', answerCode, month FROM l
  UNION ALL SELECT 'day', answerCode, day FROM l
  UNION ALL SELECT 'weekday', answerCode, weekday FROM l
  UNION ALL SELECT 'hour', answerCode, hour FROM l
  UNION ALL SELECT 'min', answerCode, min FROM l
  UNION ALL SELECT 'KnowledgeTag', answerCode, KnowledgeTag FROM l
), h_bins AS (
  SELECT "column", CASE WHEN "column" = 'KnowledgeTag' THEN 20 ELSE count(DISTINCT v) END AS bins
  FROM h_long GROUP BY "column"
), h_vals AS (SELECT h_long.*, bins FROM h_long JOIN h_bins USING ("column"))""" + _histogram_sql(
    ['"column"', "class"]
) + """
SELECT "column", CAST(class AS INTEGER) AS class, bin, left_edge, right_edge, n,
       n / (total * (right_edge - left_edge)) AS density
FROM h"""

USER_KEY_RATE_HISTOGRAMS_SQL = _LABELLED_SQL + """
, g AS (
  SELECT grouping, userID, value, count(*) AS n, avg(answerCode) AS rate FROM (
    SELECT 'first3' AS grouping, userID, CAST(first3 AS VARCHAR) AS value, answerCode FROM l
    UNION ALL SELECT 'mid3', userID, CAST(mid3 AS VARCHAR), answerCode FROM l
    UNION ALL SELECT 'testId', userID, testId, answerCode FROM l
  ) GROUP BY grouping, userID, value
), h_vals AS (
  SELECT grouping, 'n' AS measure, CAST(n AS DOUBLE) AS v, 10 AS bins FROM g
  UNION ALL SELECT grouping, 'rate', rate, 10 FROM g
)""" + _histogram_sql(["grouping", "measure"]) + """
SELECT grouping, measure, bin, left_edge AS lo, right_edge AS hi, n AS groups FROM h"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_parts(item_id_parts(labelled(load_clean_log(spark, data_dir))), extra=True)


def rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dimension, value, n, rate) for category, paper, tag and each calendar part, in one pass."""
    rows = _labelled(spark, data_dir).withColumn("minute", F.col("min"))
    pairs = ", ".join(f"'{d}', CAST(`{d}` AS INT)" for d in PROFILE_DIMENSIONS)
    stacked = rows.selectExpr(f"stack({len(PROFILE_DIMENSIONS)}, {pairs}) AS (dimension, value)", ANSWER)
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(ANSWER).alias("rate"))
    )


def segment_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each paper segment occurs in item ids and in test ids, ranked."""
    rows = labelled(load_clean_log(spark, data_dir))
    stacked = rows.selectExpr(
        f"stack(2, 'item_paper', substring({ITEM}, 5, 3), 'test_paper', substring({TEST}, 8, 3)) AS (source, value)"
    )
    return aggregates.ranked_counts(stacked, ["source"], "value").select(
        "source", "value", "n", F.col("rank").cast("int")
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histograms per column and class, each class over its own range."""
    rows = _labelled(spark, data_dir)
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in HISTOGRAM_COLUMNS)
    long = rows.selectExpr(f"stack({len(HISTOGRAM_COLUMNS)}, {pairs}) AS (column, v)", f"{ANSWER} AS class")
    distinct = long.where(F.col("v").isNotNull()).groupBy("column").agg(F.count_distinct("v").alias("_d"))
    bins = distinct.select(
        "column", F.when(F.col("column") == TAG, F.lit(TAG_HISTOGRAM_BINS)).otherwise(F.col("_d")).cast("int").alias("_b")
    )
    with_bins = long.join(F.broadcast(bins), "column")
    hist = aggregates.histogram(with_bins, ["column", "class", "_b"], "v", F.col("_b"))
    return hist.select(
        "column",
        F.col("class").cast("int").alias("class"),
        "bin",
        "left_edge",
        "right_edge",
        "n",
        (F.col("n") / (F.col("total") * (F.col("right_edge") - F.col("left_edge")))).alias("density"),
    )


def _user_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled(spark, data_dir)
    stacked = rows.selectExpr(
        USER,
        ANSWER,
        f"stack(3, 'first3', CAST(first3 AS STRING), 'mid3', CAST(mid3 AS STRING), 'testId', {TEST}) AS (grouping, value)",
    )
    return stacked.groupBy("grouping", USER, "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ANSWER).alias("rate")
    )


def rate_by_user_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: answer count and correct rate within each category, paper number and test."""
    return _user_key_groups(spark, data_dir).select("grouping", USER, "value", "n", "rate")


def user_key_rate_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bin frequency histograms of the per-learner counts and rates of each grouping."""
    groups = _user_key_groups(spark, data_dir)
    long = groups.selectExpr("grouping", "stack(2, 'n', CAST(n AS DOUBLE), 'rate', rate) AS (measure, v)")
    hist = aggregates.histogram(long, ["grouping", "measure"], "v", USER_KEY_HISTOGRAM_BINS)
    return hist.select(
        "grouping", "measure", "bin", F.col("left_edge").alias("lo"), F.col("right_edge").alias("hi"),
        F.col("n").alias("groups"),
    )


def tag_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of correct rate on tag number, one unweighted point per tag."""
    points = (
        labelled(load_clean_log(spark, data_dir))
        .where(F.col(TAG).isNotNull())
        .groupBy(TAG)
        .agg(F.avg(ANSWER).alias("y"))
        .select(F.col(TAG).cast("double").alias("x"), "y")
    )
    enough = F.count_distinct("x") >= 2
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.when(enough, F.regr_slope("y", "x")).alias("slope"),
        F.when(enough, F.regr_intercept("y", "x")).alias("intercept"),
    )


def weekly_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers, learners and correct rate per ISO week (keyed by the ISO year of its Thursday)."""
    rows = _labelled(spark, data_dir)
    thursday = F.date_add(F.to_date(F.col(TS)), F.lit(3) - F.col("weekday"))
    return (
        rows.withColumn("iso_year", F.year(thursday))
        .groupBy("iso_year", "weekofyear")
        .agg(
            F.count(F.lit(1)).alias("answered"),
            F.count_distinct(USER).alias("learners"),
            F.avg(ANSWER).alias("rate"),
        )
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of correct and wrong answers in each file, empty classes included."""
    counts = (
        labelled(load_clean_log(spark, data_dir))
        .groupBy(file_column().alias("file"), ANSWER)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = spark.createDataFrame(
        [(f, c) for f in ("train_log", "test_log") for c in (0, 1)], f"file string, {ANSWER} int"
    )
    full = grid.join(counts, ["file", ANSWER], "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)))
    totals = full.groupBy("file").agg(F.sum("rows").alias("_t"))
    return full.join(totals, "file").select(
        "file", ANSWER, F.col("rows").cast("long"), F.try_divide(F.col("rows"), F.col("_t")).alias("share")
    )


def calendar_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday (Monday 0), hour, minute and ISO week of each answer."""
    rows = calendar_parts(load_clean_log(spark, data_dir), extra=True)
    return rows.select("row_id", "year", "month", "day", "weekday", "hour", "min", "weekofyear")


def item_id_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, paper and question number of each answer's item, as integers and as text."""
    rows = item_id_parts(load_clean_log(spark, data_dir), segments=True)
    return rows.select(
        "row_id", "first3", "mid3", "last3", "category_seg", "paper_seg", "question_seg", "test_paper_seg"
    )


TAG_MASTERY_CURVE_SQL = CLEAN_LOG_SQL + """
, n AS (
  SELECT *, row_number() OVER (PARTITION BY userID, KnowledgeTag ORDER BY Timestamp, row_id) AS attempt
  FROM clean WHERE KnowledgeTag IS NOT NULL
)
SELECT KnowledgeTag, CAST(attempt AS INTEGER) AS attempt, count(*) AS answered, avg(answerCode) AS rate
FROM n WHERE answerCode IN (0, 1) GROUP BY KnowledgeTag, attempt"""

ITEM_DIFFICULTY_DRIFT_SQL = _LABELLED_SQL + """
, m AS (
  SELECT assessmentItemID, year, month, count(*) AS answered, avg(answerCode) AS rate FROM l GROUP BY 1, 2, 3
)
SELECT m.assessmentItemID, CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month, m.answered, m.rate,
       m.rate - p.rate AS rate_change
FROM m LEFT JOIN m p ON p.assessmentItemID = m.assessmentItemID AND p.year * 12 + p.month = m.year * 12 + m.month - 1"""


def tag_mastery_curve(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Correct rate of learners' n-th attempt on each knowledge tag (n = 1, 2, ...).

    The attempt number counts all of the learner's earlier rows with the tag
    (a chunked per-learner scan); only labelled attempts enter the rate.
    """
    clean = clean_log_by_learner(raw_logs(spark, data_dir), rows_per_chunk)
    feats = user_sequence_features(clean, keys=(TAG,), elapsed=False)
    rows = feats.where(F.col(TAG).isNotNull() & F.col(ANSWER).isin(0, 1)).withColumn(
        "attempt", (F.col("user_KnowledgeTag_beforecount") + 1).cast("int")
    )
    return rows.groupBy(TAG, "attempt").agg(F.count(F.lit(1)).alias("answered"), F.avg(ANSWER).alias("rate"))


def item_difficulty_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, year and month: labelled answers, correct rate and its change from the month before.

    The change is NULL if the item has no labelled answer in the calendar month before.
    """
    monthly = (
        _labelled(spark, data_dir)
        .groupBy(ITEM, "year", "month")
        .agg(F.count(F.lit(1)).alias("answered"), F.avg(ANSWER).alias("rate"))
    )
    # One row per item and month: the window over an item's months stays small.
    number = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy(ITEM).orderBy(number).rangeBetween(-1, -1)
    return monthly.withColumn("rate_change", F.col("rate") - F.first("rate").over(w))
