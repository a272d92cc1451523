"""Log jobs: ingest, quality report, quarantine, late rows and row selections.

Each job reads the raw ``train_log`` and ``test_log`` tables from
``data_dir``.  The ``*_SQL`` constants state what a job returns in plain SQL
over the raw tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.operators import cleaning
from learnlog.operators.joins import materialize
from learnlog.plans.common import load_clean_log, raw_logs
from learnlog.session import new_work_dir
from learnlog.schema import ANSWER_LOG, ROW_ID
from learnlog.sources.tables import LOG_FILES, read_interactions_csv, write_table

# The clean log as common table expressions over the raw tables; the last
# one, ``clean``, holds its rows.
CLEAN_LOG_SQL = """
WITH raw AS (
  SELECT *, 'train_log' AS file FROM train_log
  UNION ALL
  SELECT *, 'test_log' AS file FROM test_log
), valid AS (
  SELECT *, upper(trim(assessmentItemID, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS item_clean FROM raw
), valid2 AS (
  SELECT * FROM valid
  WHERE Timestamp IS NOT NULL AND answerCode IS NOT NULL
    AND (answerCode IN (0, 1) OR (file = 'test_log' AND answerCode = -1))
    AND regexp_full_match(item_clean, 'A[0-9]{9}')
    AND testId = 'A' || substr(item_clean, 2, 3) || '000' || substr(item_clean, 5, 3)
), clean AS (
  SELECT min(row_id) AS row_id, userID, item_clean AS assessmentItemID, testId, answerCode,
         Timestamp, KnowledgeTag, file = 'test_log' AS is_test
  FROM valid2
  GROUP BY file, userID, item_clean, testId, answerCode, Timestamp, KnowledgeTag
)"""

INGEST_ANSWER_LOGS_SQL = CLEAN_LOG_SQL + "\nSELECT * FROM clean"

LABELLED_ROWS_SQL = CLEAN_LOG_SQL + "\nSELECT * FROM clean WHERE answerCode IN (0, 1)"

QUARANTINED_ROWS_SQL = """
WITH raw AS (
  SELECT *, 'train_log' AS file FROM train_log
  UNION ALL
  SELECT *, 'test_log' AS file FROM test_log
), f AS (
  SELECT *, upper(trim(assessmentItemID, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS item_clean,
         coalesce(regexp_full_match(upper(trim(assessmentItemID, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), 'A[0-9]{9}'), false) AS item_ok
  FROM raw
), r AS (
  SELECT file, row_id,
         list_sort(list_filter([
           CASE WHEN answerCode IS NOT NULL AND NOT (answerCode IN (0, 1)
                     OR (file = 'test_log' AND answerCode = -1)) THEN 'bad_answer' END,
           CASE WHEN NOT item_ok THEN 'bad_item' END,
           CASE WHEN item_ok AND NOT coalesce(testId = 'A' || substr(item_clean, 2, 3) || '000'
                     || substr(item_clean, 5, 3), false) THEN 'bad_test' END,
           CASE WHEN answerCode IS NULL THEN 'null_answer' END,
           CASE WHEN Timestamp IS NULL THEN 'null_timestamp' END], lambda x: x IS NOT NULL)) AS reasons
  FROM f
)
SELECT file, row_id, any_value(reasons) AS reasons, count(*) AS copies
FROM r WHERE len(reasons) > 0
GROUP BY file, row_id"""

LATE_ROWS_SQL = """
WITH raw AS (
  SELECT *, 'train_log' AS file FROM train_log
  UNION ALL
  SELECT *, 'test_log' AS file FROM test_log
), d AS (
  SELECT file, row_id, any_value(userID) AS userID, any_value(Timestamp) AS Timestamp
  FROM raw WHERE Timestamp IS NOT NULL GROUP BY file, row_id
), m AS (
  SELECT *, max(Timestamp) OVER (PARTITION BY file ORDER BY row_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM d
)
SELECT file, row_id, userID, Timestamp,
       date_diff('microsecond', Timestamp, before_max) / 1e6 AS lateness
FROM m WHERE date_diff('microsecond', Timestamp, before_max) / 1e6 > 3600"""

LOG_QUALITY_REPORT_SQL = """
WITH raw AS (
  SELECT *, 'train_log' AS file FROM train_log
  UNION ALL
  SELECT *, 'test_log' AS file FROM test_log
), f AS (
  SELECT *, upper(trim(assessmentItemID, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS item_clean,
         coalesce(regexp_full_match(upper(trim(assessmentItemID, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), 'A[0-9]{9}'), false) AS item_ok
  FROM raw
), flags AS (
  SELECT *, Timestamp IS NULL AS null_timestamp, answerCode IS NULL AS null_answer,
         answerCode IS NOT NULL AND NOT (answerCode IN (0, 1) OR (file = 'test_log' AND answerCode = -1)) AS bad_answer,
         NOT item_ok AS bad_item,
         item_ok AND NOT coalesce(testId = 'A' || substr(item_clean, 2, 3) || '000' || substr(item_clean, 5, 3), false)
           AS bad_test,
         KnowledgeTag IS NULL AS null_tag
  FROM f
), valid AS (
  SELECT DISTINCT file, row_id, item_clean, userID, testId, answerCode, Timestamp, KnowledgeTag FROM flags
  WHERE NOT (null_timestamp OR null_answer OR bad_answer OR bad_item OR bad_test)
), resub AS (
  SELECT file, sum(c - 1) AS n FROM (
    SELECT file, count(*) AS c FROM valid
    GROUP BY file, item_clean, userID, testId, answerCode, Timestamp, KnowledgeTag
  ) GROUP BY file
), d AS (
  SELECT file, row_id, any_value(Timestamp) AS Timestamp, count(*) AS copies
  FROM raw WHERE Timestamp IS NOT NULL GROUP BY file, row_id
), m AS (
  SELECT *, max(Timestamp) OVER (PARTITION BY file ORDER BY row_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM d
), late AS (
  SELECT file, sum(copies) AS n FROM m
  WHERE date_diff('microsecond', Timestamp, before_max) / 1e6 > 3600 GROUP BY file
), per AS (
  SELECT file, count(*) FILTER (WHERE null_timestamp) AS null_timestamp,
         count(*) FILTER (WHERE null_answer) AS null_answer, count(*) FILTER (WHERE bad_answer) AS bad_answer,
         count(*) FILTER (WHERE bad_item) AS bad_item, count(*) FILTER (WHERE bad_test) AS bad_test,
         count(*) FILTER (WHERE null_tag) AS null_tag, count(*) - count(DISTINCT row_id) AS repeated_row
  FROM flags GROUP BY file
), w AS (
  SELECT t.file, per.*, resub.n AS resubmission, late.n AS late_row
  FROM (VALUES ('train_log'), ('test_log')) t(file)
  LEFT JOIN per USING (file) LEFT JOIN resub USING (file) LEFT JOIN late USING (file)
)
SELECT file, 'null_timestamp' AS problem, CAST(coalesce(null_timestamp, 0) AS BIGINT) AS rows FROM w
UNION ALL SELECT file, 'null_answer', CAST(coalesce(null_answer, 0) AS BIGINT) FROM w
UNION ALL SELECT file, 'bad_answer', CAST(coalesce(bad_answer, 0) AS BIGINT) FROM w
UNION ALL SELECT file, 'bad_item', CAST(coalesce(bad_item, 0) AS BIGINT) FROM w
UNION ALL SELECT file, 'bad_test', CAST(coalesce(bad_test, 0) AS BIGINT) FROM w
UNION ALL SELECT file, 'null_tag', CAST(coalesce(null_tag, 0) AS BIGINT) FROM w
UNION ALL SELECT file, 'repeated_row', CAST(coalesce(repeated_row, 0) AS BIGINT) FROM w
UNION ALL SELECT file, 'resubmission', CAST(coalesce(resubmission, 0) AS BIGINT) FROM w
UNION ALL SELECT file, 'late_row', CAST(coalesce(late_row, 0) AS BIGINT) FROM w"""


def ingest_answer_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate both logs, write the quarantine and the clean log, return the clean log.

    Tables land under ``out_dir`` (default: a fresh folder under the
    session's checkpoint root) as ``quarantine`` (whole raw rows with their
    reasons, so that they can be mended and replayed) and ``clean_log``.  Both are
    written with overwrite from the same deterministic inputs, so a rerun
    after a stop yields the same tables.
    """
    out_dir = out_dir or new_work_dir(spark, "ingest")
    raw = raw_logs(spark, data_dir)
    write_table(cleaning.rejected_rows(raw), f"{out_dir}/quarantine")
    path = write_table(cleaning.clean_log(raw), f"{out_dir}/clean_log")
    return spark.read.parquet(path)


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``row_id`` to rows of CSV logs.

    One task reads a file from start to end, so its rows have consecutive
    places already, and only the files are put in order.
    """
    files = rows.groupBy("file", "file_name").agg(F.min("file_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per file.
    before = Window.orderBy(F.col("file") == "test_log", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", "file_name", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    numbered = rows.join(F.broadcast(materialize(starts)), ["file", "file_name"])
    return numbered.withColumn(ROW_ID, F.col("_start") + F.col("file_place")).drop("_start")


def ingest_csv_logs(spark: SparkSession, train_path: str, test_path: str, out_dir: str | None = None) -> DataFrame:
    """Read two headered CSV logs, number their rows, and clean them like ``ingest_answer_logs``.

    ``row_id`` is a row's number over both logs from 0, the training log
    first, files of a folder in order of their names, and every row counted.
    Writes ``unreadable`` (rows with cells that aren't of their column's type,
    with the text of all cells), ``quarantine`` and ``clean_log`` under
    ``out_dir``, and returns the clean log.
    """
    out_dir = out_dir or new_work_dir(spark, "ingest-csv")
    files = [read_interactions_csv(spark, path).withColumn("file", F.lit(name)) for name, path in zip(LOG_FILES, (train_path, test_path))]
    rows = files[0].unionByName(files[1])
    # Places within a file hold for one reading only, so the rows are written before they are numbered.
    rows = rows.withColumn("cells", F.when(F.size("unreadable") > 0, F.col("cells")))
    numbered = _numbered(spark.read.parquet(write_table(rows, f"{out_dir}/delivered")))
    readable = F.size("unreadable") == 0
    write_table(numbered.where(~readable).select("file", ROW_ID, "unreadable", "cells"), f"{out_dir}/unreadable")
    raw = numbered.where(readable).select(*ANSWER_LOG.fieldNames(), "file")
    write_table(cleaning.rejected_rows(raw), f"{out_dir}/quarantine")
    return spark.read.parquet(write_table(cleaning.clean_log(raw), f"{out_dir}/clean_log"))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (file, problem) for every defect kind of the raw logs."""
    return cleaning.quality_report(raw_logs(spark, data_dir))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid raw row once, with its sorted reasons and delivery count."""
    return cleaning.quarantined_rows(raw_logs(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than an hour behind an earlier-delivered row, per file."""
    return cleaning.late_rows(raw_logs(spark, data_dir))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-log rows with a known outcome, all clean-log columns."""
    return cleaning.labelled(load_clean_log(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log, computed without writing it."""
    return load_clean_log(spark, data_dir)


def file_column() -> F.Column:
    """'train_log' or 'test_log' from the clean log's is_test flag."""
    return F.when(F.col("is_test"), F.lit("test_log")).otherwise(F.lit("train_log"))
