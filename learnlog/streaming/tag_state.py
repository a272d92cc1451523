"""The learners' knowledge state as a stored table with one version per delivery.

A delivery only adds the states that it changes, in ``changes/version=<v>``;
nothing stored is rewritten.  A learner's state on a tag at version v is the
one with the highest version up to v, so every version stays readable.  Files
are split by a hash of the learner, and a delivery reads only the parts with
learners of its own.  New rows are told from repeated ones, and finished
deliveries from broken ones, as in :mod:`learnlog.streaming.incremental`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.operators.cleaning import labelled
from learnlog.operators.joins import materialize
from learnlog.operators.ranks import global_positions
from learnlog.plans.logs import CLEAN_LOG_SQL
from learnlog.schema import ANSWER, ROW_ID, TAG, TS, USER
from learnlog.session import new_work_dir
from learnlog.sources.tables import read_answer_logs
from learnlog.streaming.incremental import Batch, BatchLog, learner_bucket

DELIVERIES = 10

CHANGES = (
    "userID bigint, KnowledgeTag int, attempts bigint, correct bigint, rate double, last_ts timestamp_ntz, "
    "new_attempts bigint, version int, bucket int"
)

VERSIONED_TAG_STATE_SQL = CLEAN_LOG_SQL + """
, ids AS (
  SELECT file, row_id, row_number() OVER (PARTITION BY file ORDER BY row_id) - 1 AS place,
         count(*) OVER (PARTITION BY file) AS n
  FROM (SELECT DISTINCT file, row_id FROM raw)
), grown AS (
  SELECT CAST(10 * place // n + 1 AS INTEGER) AS version, userID, KnowledgeTag, count(*) AS new_attempts,
         count(*) FILTER (WHERE answerCode = 1) AS new_correct, max(Timestamp) AS new_ts
  FROM clean c JOIN ids i ON i.row_id = c.row_id AND (i.file = 'test_log') = c.is_test
  WHERE answerCode IN (0, 1) AND KnowledgeTag IS NOT NULL GROUP BY ALL
), state AS (
  SELECT *, sum(new_attempts) OVER w AS attempts, sum(new_correct) OVER w AS correct, max(new_ts) OVER w AS last_ts
  FROM grown WINDOW w AS (PARTITION BY userID, KnowledgeTag ORDER BY version)
)
SELECT version, userID, KnowledgeTag, CAST(attempts AS BIGINT) AS attempts, CAST(correct AS BIGINT) AS correct,
       correct / attempts AS rate, last_ts, new_attempts FROM state"""


def plan_deliveries(raw: DataFrame, deliveries: int = DELIVERIES) -> list[Batch]:
    """Cut each file's distinct row ids, in order, into ``deliveries`` parts of equal size (one more at most)."""
    ranked = global_positions(raw.select("file", ROW_ID).distinct(), ["file", ROW_ID])
    files = ranked.groupBy("file").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    part = F.expr(f"CAST({deliveries} * (position - first) DIV n AS INT)").alias("part")
    # One row per file and delivery.
    ends = ranked.join(F.broadcast(files), "file").groupBy("file", part).agg(F.min(ROW_ID).alias("lo"), F.max(ROW_ID).alias("hi"))
    ranges: dict[int, dict[str, tuple[int, int]]] = {k: {} for k in range(deliveries)}
    for r in ends.collect():
        ranges[r["part"]][r["file"]] = (r["lo"], r["hi"] + 1)
    return [Batch(k, ranges[k]) for k in range(deliveries)]


def changes(spark: SparkSession, work_dir: str, version: int) -> DataFrame:
    """Every state that a delivery up to ``version`` has set."""
    return spark.read.schema(CHANGES).parquet(f"{work_dir}/changes").where(F.col("version") <= version)


def latest(changed: DataFrame) -> DataFrame:
    """The state of each learner and tag after all of ``changed``."""
    values = ("attempts", "correct", "rate", "last_ts")
    newest = F.max_by(F.struct(*values), "version").alias("state")
    return changed.groupBy(USER, TAG).agg(newest).select(USER, TAG, *[F.col(f"state.{v}") for v in values])


def tag_state_at(spark: SparkSession, work_dir: str, version: int) -> DataFrame:
    """The stored table as it was at ``version``."""
    return latest(changes(spark, work_dir, version))


def add_delivery(log: BatchLog, raw: DataFrame, delivery: Batch) -> None:
    """Store the clean rows that ``delivery`` brings, and the states they change."""
    path = f"{log.work_dir}/changes/version={delivery.index + 1}"
    answers = labelled(log.new_clean_rows(raw, delivery)).where(F.col(TAG).isNotNull())
    fresh = answers.groupBy(USER, TAG).agg(
        F.count(F.lit(1)).alias("new_attempts"), F.count_if(F.col(ANSWER) == 1).alias("_correct"), F.max(TS).alias("_ts")
    )
    fresh = materialize(fresh.withColumn("bucket", learner_bucket()))
    if delivery.index:
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        before = latest(changes(log.spark, log.work_dir, delivery.index).where(F.col("bucket").isin(touched)))
        fresh = fresh.join(before.drop("rate"), [USER, TAG], "left")
    else:
        none = {"attempts": F.lit(0), "correct": F.lit(0), "last_ts": F.lit(None).cast("timestamp_ntz")}
        fresh = fresh.withColumns(none)
    attempts = F.coalesce("attempts", F.lit(0)) + F.col("new_attempts")
    correct = F.coalesce("correct", F.lit(0)) + F.col("_correct")
    fresh.select(
        USER, TAG, attempts.alias("attempts"), correct.alias("correct"), (correct / attempts).alias("rate"),
        F.greatest("last_ts", "_ts").alias("last_ts"), "new_attempts", "bucket",
    ).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    log.commit(delivery, path)


def versioned_tag_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, deliveries: int = DELIVERIES
) -> DataFrame:
    """Store the knowledge state after each delivery of the logs and list what each one changed.

    A rerun over the same logs with the same ``work_dir`` goes on after the last finished delivery.
    """
    log = BatchLog(spark, work_dir or new_work_dir(spark, "versioned_tag_state"))
    raw = read_answer_logs(spark, data_dir)
    done = log.committed()
    for delivery in plan_deliveries(raw, deliveries):
        if delivery.index not in done:
            add_delivery(log, raw, delivery)
    return changes(spark, log.work_dir, deliveries).select(
        "version", USER, TAG, "attempts", "correct", "rate", "last_ts", "new_attempts"
    )
