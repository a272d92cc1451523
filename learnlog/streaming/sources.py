"""The answer logs as a stream: validated, de-duplicated, watermarked.

Each log kind (train_log, test_log) is a folder source; new files are picked
up as they land.  Validation is the batch rule set of
:mod:`learnlog.operators.cleaning`, applied row by row.  Repeated deliveries
and resubmissions are equal in every column but the delivery id, so one
``dropDuplicatesWithinWatermark`` on those columns removes both; its state is
kept for the watermark delay, which covers rows arriving up to that long
after later-timed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.operators.cleaning import DEFECTS, with_defects
from learnlog.schema import ANSWER, ANSWER_LOG, IS_TEST, ITEM, ROW_ID, TAG, TEST, TS, USER
from learnlog.sources.tables import LOG_FILES

EVENT_TIME = "event_time"
# Rows may arrive up to 15 days after later-timed rows; state is kept a day longer.
LATENESS = "16 days"
# Bytes of the files of one log kind that a micro-batch takes; a larger file is taken alone.
BATCH_BYTES = 1 << 30


def log_streams(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> list[DataFrame]:
    """One stream of raw rows with a ``file`` column per log kind.

    ``data_dir`` is watched for files named like the log kind
    (``train_log*.parquet``, ``test_log*.parquet``), and for part files in
    folders of such names.  Micro-batches are cut by size, so that a log in
    many small files takes no more of them than one in few.
    """
    parts = []
    for name in LOG_FILES:
        stream = (
            spark.readStream.schema(ANSWER_LOG)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{data_dir}/{name}*.parquet")
            .withColumn("file", F.lit(name))
        )
        parts.append(stream)
    return parts


def read_log_stream(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Both log kinds as one stream of raw rows."""
    train, test = log_streams(spark, data_dir, batch_bytes)
    return train.unionByName(test)


def clean_stream(parts: list[DataFrame], lateness: str = LATENESS) -> DataFrame:
    """Valid rows of all streams with cleaned item ids, each answer once.

    Every stream has its own watermark, and the slowest one counts: a log of
    few files, read to its end early, doesn't make rows of the others late.
    """
    valid = [_valid_rows(raw).withWatermark(EVENT_TIME, lateness) for raw in parts]
    return reduce(DataFrame.unionByName, valid).dropDuplicatesWithinWatermark(
        [IS_TEST, USER, ITEM, TEST, ANSWER, TS, TAG]
    )


def _valid_rows(raw: DataFrame) -> DataFrame:
    """Valid rows with ``event_time``: the zone-less Timestamp read as UTC, as watermarks and time windows need it."""
    flagged = with_defects(raw)
    valid = flagged
    for d in DEFECTS:
        valid = valid.where(~F.col(d))
    return valid.select(
        ROW_ID,
        USER,
        F.col("item_clean").alias(ITEM),
        TEST,
        ANSWER,
        TS,
        TAG,
        (F.col("file") == "test_log").alias(IS_TEST),
        F.timestamp_seconds(F.unix_timestamp(F.col(TS))).alias(EVENT_TIME),
    )
