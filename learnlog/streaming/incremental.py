"""Batch-by-batch merges into stored tables, with a commit log for restarts.

Rows arrive in batches of increasing delivery id within each log file.  A
work folder holds:

- ``clean/batch=<k>/bucket=<b>``: the new clean rows of batch k (valid, not
  repeating a row already stored: repeated deliveries and resubmissions are
  dropped against everything stored before), bucketed by a hash of the
  learner so that a batch only reads the stored buckets of its own learners;
- ``<table>/v=<k>``: the stored table after batch k;
- ``commits/batch=<k>``: written last, once batch k is fully stored.

A rerun with the same work folder goes on after the last committed delivery
id of each file, so it merges whatever has arrived since.  An uncommitted batch
is redone and overwrites its partial output: nothing is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from learnlog.operators.cleaning import numbered_answers, with_item_names
from learnlog.operators.joins import join_small, materialize
from learnlog.operators.scan import DEFAULT_ROWS_PER_CHUNK
from learnlog.operators.sequence import user_sequence_features
from learnlog.plans.logs import CLEAN_LOG_SQL
from learnlog.plans.sequences import USER_PRIOR_STATS_SQL
from learnlog.schema import ANSWER, CLEAN_LOG, IS_TEST, ITEM, ROW_ID, TAG, TEST, TS, USER
from learnlog.session import new_work_dir
from learnlog.sources.tables import LOG_FILES, read_answer_logs

DEFAULT_BATCHES = 4
# Learner hash buckets of the stored clean rows.
BUCKETS = 64
# Files that a batch may write for one bucket, so that a learner with very many rows is written by several tasks.
FILES_PER_BUCKET = 8

# What the stored tables equal after the last batch, over the clean log.
UPSERT_USER_SUMMARY_SQL = CLEAN_LOG_SQL + """
SELECT userID, count(*) FILTER (WHERE answerCode IN (0, 1)) AS attempts,
       count(*) FILTER (WHERE answerCode = 1) AS correct,
       (count(*) FILTER (WHERE answerCode = 1)) / nullif(count(*) FILTER (WHERE answerCode IN (0, 1)), 0) AS rate,
       max(row_id) AS max_row_id
FROM clean GROUP BY userID"""
INCREMENTAL_USER_PRIOR_STATS_SQL = USER_PRIOR_STATS_SQL


def learner_bucket() -> F.Column:
    """Hash bucket of the learner, 0 .. BUCKETS - 1."""
    return F.pmod(F.xxhash64(F.col(USER)), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class Batch:
    """Delivery-id ranges [lo, hi) per log file that make up one batch."""

    index: int
    ranges: dict[str, tuple[int, int]]

    def condition(self) -> F.Column:
        cond = F.lit(False)
        for name, (lo, hi) in self.ranges.items():
            cond = cond | ((F.col("file") == name) & (F.col(ROW_ID) >= lo) & (F.col(ROW_ID) < hi))
        return cond


def plan_batches(
    raw: DataFrame, n_batches: int = DEFAULT_BATCHES, stored: dict[str, int] | None = None, first: int = 0
) -> list[Batch]:
    """Cut the delivery ids that are not stored yet into batches (one small aggregate).

    A batch takes an ``n_batches``-th of each file's whole range.  ``stored``
    has the end of each file's stored range; batches start there and go on
    until every file is used up.  They are numbered from ``first``.
    """
    bounds = {r["file"]: (r["lo"], r["hi"]) for r in raw.groupBy("file").agg(
        F.min(ROW_ID).alias("lo"), F.max(ROW_ID).alias("hi")).collect()}
    at = {name: max(lo, (stored or {}).get(name, lo)) for name, (lo, _) in bounds.items()}
    batches = []
    while any(at[name] <= hi for name, (_, hi) in bounds.items()):
        ranges = {}
        for name in LOG_FILES:
            if name in bounds and at[name] <= bounds[name][1]:
                lo, hi = bounds[name]
                end = min(hi + 1, at[name] + (hi - lo + n_batches) // n_batches)
                ranges[name] = (at[name], end)
                at[name] = end
        batches.append(Batch(first + len(batches), ranges))
    return batches


class BatchLog:
    """The stored clean rows and commit log of one incremental job."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(path)
        except AnalysisException:
            return None

    def committed(self) -> set[int]:
        """Indices of batches whose output is complete."""
        commits = self._read(f"{self.work_dir}/commits")
        if commits is None:
            return set()
        return {r["batch"] for r in commits.select("batch").collect()}

    def progress(self) -> tuple[dict[str, int], str | None]:
        """End of each file's stored delivery ids, and the table after the last batch."""
        commits = self._read(f"{self.work_dir}/commits")
        if commits is None:
            return {}, None
        ends = {r["file"]: r["hi"] for r in commits.groupBy("file").agg(F.max("hi").alias("hi")).collect()}
        return ends, commits.orderBy(F.desc("batch")).first()["version"]

    def commit(self, batch: Batch, version_path: str) -> None:
        """Record batch ``batch`` as complete (written after all its output)."""
        rows = [(batch.index, name, lo, hi, version_path) for name, (lo, hi) in batch.ranges.items()]
        df = self.spark.createDataFrame(rows, "batch int, file string, lo bigint, hi bigint, version string")
        df.drop("batch").write.mode("overwrite").parquet(f"{self.work_dir}/commits/batch={batch.index}")

    def stored_clean(self, before: int, buckets: list[int] | None = None) -> DataFrame:
        """Clean rows stored by batches before ``before`` (only ``buckets`` when given).

        The batch and bucket filters prune whole folders of the stored table.
        """
        extra = [T.StructField("batch", T.IntegerType()), T.StructField("bucket", T.IntegerType())]
        stored = self._read(f"{self.work_dir}/clean", T.StructType(list(CLEAN_LOG.fields) + extra))
        if stored is None or before == 0:
            return self.spark.createDataFrame([], CLEAN_LOG)
        stored = stored.where(F.col("batch") < before)
        if buckets is not None:
            stored = stored.where(F.col("bucket").isin(buckets))
        return stored.drop("batch", "bucket")

    def new_clean_rows(self, raw: DataFrame, batch: Batch) -> DataFrame:
        """Store and return batch's clean rows that repeat nothing stored earlier."""
        return self.store_new(raw.where(batch.condition()), batch.index)

    def stored_beside(self, arrived: DataFrame, index: int) -> DataFrame:
        """Clean rows of batches before ``index`` that ``arrived`` rows can repeat.

        These are of the same learner bucket and day, so a delivery is compared
        with what is stored for its own days and not with the whole log.
        """
        day = F.to_date(TS).alias("_day")
        places = materialize(arrived.select(learner_bucket().alias("bucket"), day).distinct())
        # At most BUCKETS numbers come back to the Spark driver; there is one place per bucket and day.
        buckets = [r["bucket"] for r in places.select("bucket").distinct().collect()]
        stored = self.stored_clean(index, buckets).select("*", learner_bucket().alias("bucket"), day)
        return stored.join(F.broadcast(places), ["bucket", "_day"], "left_semi").drop("bucket", "_day")

    def store_new(self, arrived: DataFrame, index: int) -> DataFrame:
        """Store the clean rows among ``arrived`` raw rows that repeat nothing of earlier batches.

        Equal answers have the same learner and time, so they meet in the task
        that writes their file: one shuffle of the new rows drops repetitions,
        those of stored rows too, and sorts the rest into files.
        """
        rows = numbered_answers(arrived).withColumn("_stored", F.lit(False))
        if index:
            stored = self.stored_beside(arrived, index).withColumn("_item", F.substring(ITEM, 2, 9).cast("int"))
            rows = rows.unionByName(stored.drop(ITEM, TEST).withColumn("_stored", F.lit(True)))
        part = F.pmod(F.xxhash64(TS), F.lit(FILES_PER_BUCKET)).alias("_part")
        met = rows.select("*", learner_bucket().alias("bucket"), part).repartition("bucket", "_part")
        once = met.groupBy("bucket", "_part", IS_TEST, USER, "_item", ANSWER, TS, TAG).agg(
            F.min(ROW_ID).alias(ROW_ID), F.max("_stored").alias("_stored")
        )
        path = f"{self.work_dir}/clean/batch={index}"
        new = with_item_names(once.where(~F.col("_stored"))).select(*CLEAN_LOG.names, "bucket")
        new.write.mode("overwrite").partitionBy("bucket").parquet(path)
        return self.spark.read.schema(CLEAN_LOG).parquet(path)


def _run_batches(spark, data_dir, work_dir, n_batches, table, merge) -> DataFrame:
    raw = read_answer_logs(spark, data_dir)
    log = BatchLog(spark, work_dir)
    stored, current = log.progress()
    for batch in plan_batches(raw, n_batches, stored, first=max(log.committed(), default=-1) + 1):
        version = f"{log.work_dir}/{table}/v={batch.index}"
        new_rows = log.new_clean_rows(raw, batch)
        previous = spark.read.parquet(current) if current else None
        merge(previous, new_rows, log, batch).write.mode("overwrite").parquet(version)
        log.commit(batch, version)
        current = version
    return spark.read.parquet(current)


def _summary_merge(previous: DataFrame | None, new_rows: DataFrame, log: BatchLog, batch: Batch) -> DataFrame:
    fresh = new_rows.groupBy(USER).agg(
        F.count_if(F.col(ANSWER).isin(0, 1)).alias("attempts"),
        F.count_if(F.col(ANSWER) == 1).alias("correct"),
        F.max(ROW_ID).alias("max_row_id"),
    )
    if previous is None:
        merged = fresh
    else:
        old = previous.select(
            USER, F.col("attempts").alias("_a"), F.col("correct").alias("_c"), F.col("max_row_id").alias("_m")
        )
        merged = old.join(fresh, USER, "full_outer").select(
            USER,
            (F.coalesce("_a", F.lit(0)) + F.coalesce("attempts", F.lit(0))).alias("attempts"),
            (F.coalesce("_c", F.lit(0)) + F.coalesce("correct", F.lit(0))).alias("correct"),
            F.greatest("_m", "max_row_id").alias("max_row_id"),
        )
    return merged.select(
        USER,
        F.col("attempts").cast("long"),
        F.col("correct").cast("long"),
        F.try_divide(F.col("correct").cast("double"), F.col("attempts")).alias("rate"),
        F.col("max_row_id").cast("long"),
    )


def upsert_user_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Merge each batch of new rows into a stored per-learner summary (insert or update)."""
    work_dir = work_dir or new_work_dir(spark, "upsert_user_summary")
    return _run_batches(spark, data_dir, work_dir, n_batches, "summary", _summary_merge)


def _prior_merge_factory(rows_per_chunk: int):
    def merge(previous: DataFrame | None, new_rows: DataFrame, log: BatchLog, batch: Batch) -> DataFrame:
        changed = materialize(new_rows.select(USER).distinct())
        buckets = [r["b"] for r in changed.select(learner_bucket().alias("b")).distinct().collect()]
        history = join_small(log.stored_clean(batch.index + 1, buckets), changed, [USER], "left_semi")
        recomputed = user_sequence_features(history, rows_per_chunk=rows_per_chunk, keys=(), elapsed=False).select(
            ROW_ID, USER, "user_beforecount", "user_beforecorrect", "user_beforeanswerrate"
        )
        if previous is None:
            return recomputed
        kept = join_small(previous, changed, [USER], "left_anti")
        return kept.unionByName(recomputed)

    return merge


def incremental_user_prior_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Keep per-row prior attempts and correct rate current, recomputing only learners with new rows.

    A late row can precede a learner's stored rows in time and so change
    their values; every learner with a new row is recomputed from all their
    stored rows, and only their rows of the stored table are replaced.
    """
    work_dir = work_dir or new_work_dir(spark, "incremental_user_prior_stats")
    return _run_batches(spark, data_dir, work_dir, n_batches, "prior_stats", _prior_merge_factory(rows_per_chunk))

