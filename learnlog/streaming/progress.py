"""Streaming summaries: learner progress, tag rates and hourly activity.

Each job runs a Structured Streaming query over the answer-log folder (see
:mod:`learnlog.streaming.sources`), with its checkpoint beside its table.
Hourly activity is a windowed aggregation in update mode into a changelog table
(:mod:`learnlog.streaming.sinks`); the other two add up what each micro-batch
brings.  Running a
job again with the same ``work_dir`` resumes from the checkpoint: files
already processed are not read again, and a micro-batch replayed after a
stop overwrites its own output, so rows are neither lost nor counted twice.
The functions process what is available, then return the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.functions.columns import label, safe_ratio
from learnlog.plans.logs import CLEAN_LOG_SQL
from learnlog.session import new_work_dir
from learnlog.streaming.incremental import BatchLog
from learnlog.streaming.sinks import BATCH, changelog_writer, latest, run_available
from learnlog.streaming.sources import EVENT_TIME, clean_stream, log_streams, read_log_stream
from learnlog.schema import ANSWER, TAG, TS, USER

# Hourly activity keeps the rows of a micro-batch and of the days before in its state, so it takes less at a time.
HOURLY_BATCH_BYTES = 1 << 27

# What each stream converges to, stated over the clean log of the batch tables.
STREAM_USER_PROGRESS_SQL = CLEAN_LOG_SQL + """
SELECT userID, count(*) FILTER (WHERE answerCode IN (0, 1)) AS answered,
       count(*) FILTER (WHERE answerCode = 1) AS correct,
       (count(*) FILTER (WHERE answerCode = 1)) / nullif(count(*) FILTER (WHERE answerCode IN (0, 1)), 0) AS rate,
       min(Timestamp) AS first_ts, max(Timestamp) AS last_ts
FROM clean GROUP BY userID"""

STREAM_TAG_RATES_SQL = CLEAN_LOG_SQL + """
SELECT KnowledgeTag, count(*) AS answered, count(*) FILTER (WHERE answerCode = 1) AS correct,
       (count(*) FILTER (WHERE answerCode = 1)) / count(*) AS rate
FROM clean WHERE answerCode IN (0, 1) AND KnowledgeTag IS NOT NULL GROUP BY KnowledgeTag"""

STREAM_HOURLY_ACTIVITY_SQL = CLEAN_LOG_SQL + """
SELECT date_trunc('hour', Timestamp) AS hour_start, count(*) AS answers, count(DISTINCT userID) AS learners,
       count(*) FILTER (WHERE answerCode IN (0, 1)) AS answered,
       avg(answerCode) FILTER (WHERE answerCode IN (0, 1)) AS rate
FROM clean GROUP BY 1"""


def _run(spark: SparkSession, aggregated: DataFrame, work_dir: str, keys: list[str], project=None) -> DataFrame:
    table = f"{work_dir}/table"
    writer = aggregated.writeStream.outputMode("update").foreachBatch(changelog_writer(table, project))
    run_available(writer, f"{work_dir}/checkpoint")
    return latest(spark, table, keys)


def _run_increments(spark: SparkSession, data_dir: str, work_dir: str, summarise) -> DataFrame:
    """Summaries of each micro-batch's new clean rows, which add up to those of the whole log.

    A row is new if it repeats none stored by an earlier micro-batch, however
    long ago that was; so no row comes too late, and the stream keeps no state
    in memory.
    """
    table, stored = f"{work_dir}/table", BatchLog(spark, work_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(stored.store_new(batch, batch_id)).write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")

    run_available(read_log_stream(spark, data_dir).writeStream.foreachBatch(write), f"{work_dir}/checkpoint")
    return spark.read.parquet(table)


def stream_user_progress(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per learner: answered, correct, rate, first and last answer time, kept current by a stream."""

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy(USER).agg(
            F.count(label()).alias("answered"),
            F.count_if(F.col(ANSWER) == 1).alias("correct"),
            F.min(TS).alias("first_ts"),
            F.max(TS).alias("last_ts"),
        )

    parts = _run_increments(spark, data_dir, work_dir or new_work_dir(spark, "stream_user_progress"), summarise)
    out = parts.groupBy(USER).agg(
        F.sum("answered").alias("answered"),
        F.sum("correct").alias("correct"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return out.select(
        USER, "answered", "correct", safe_ratio(F.col("correct"), F.col("answered"), None).alias("rate"),
        "first_ts", "last_ts",
    )


def stream_tag_rates(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per knowledge tag: labelled answers, correct answers and rate, kept current by a stream."""

    def summarise(rows: DataFrame) -> DataFrame:
        labelled = rows.where(F.col(ANSWER).isin(0, 1) & F.col(TAG).isNotNull())
        return labelled.groupBy(TAG).agg(
            F.count(F.lit(1)).alias("answered"), F.count_if(F.col(ANSWER) == 1).alias("correct")
        )

    parts = _run_increments(spark, data_dir, work_dir or new_work_dir(spark, "stream_tag_rates"), summarise)
    out = parts.groupBy(TAG).agg(F.sum("answered").alias("answered"), F.sum("correct").alias("correct"))
    return out.select(TAG, "answered", "correct", (F.col("correct") / F.col("answered")).alias("rate"))


def stream_hourly_activity(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per event-time hour: answers, distinct learners, labelled answers and correct rate.

    One-hour tumbling windows of the answer time.  The stream keeps one
    state row per (hour, learner) with that learner's counts, so distinct
    learners are never gathered into one set; the hourly totals, including
    the exact learner count, are an aggregation over the stored per-learner
    rows.  Window state is kept for the 16-day watermark delay, so rows up
    to 15 days behind later-timed rows still count; older windows are final
    and leave the state store.
    """
    work_dir = work_dir or new_work_dir(spark, "stream_hourly_activity")
    rows = clean_stream(log_streams(spark, data_dir, HOURLY_BATCH_BYTES))
    hour = F.date_trunc("HOUR", F.col(TS)).alias("hour_start")
    agg = rows.groupBy(F.window(EVENT_TIME, "1 hour"), hour, USER).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(label()).alias("answered"),
        F.count_if(F.col(ANSWER) == 1).alias("correct"),
    )
    per_learner = _run(spark, agg, work_dir, ["hour_start", USER], project=lambda b: b.drop("window"))
    return per_learner.groupBy("hour_start").agg(
        F.sum("answers").alias("answers"),
        F.count(F.lit(1)).alias("learners"),
        F.sum("answered").alias("answered"),
        F.try_divide(F.sum("correct").cast("double"), F.sum("answered")).alias("rate"),
    )
