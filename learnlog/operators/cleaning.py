"""Validation, quarantine and de-duplication of raw answer logs.

A raw row is invalid when

- ``null_timestamp``: Timestamp is NULL;
- ``null_answer``: answerCode is NULL;
- ``bad_answer``: answerCode is not an allowed code (0 or 1 in the train file,
  -1, 0 or 1 in the test file);
- ``bad_item``: the item id, trimmed of surrounding spaces and upper-cased,
  is not "A" followed by nine ASCII digits (full-width characters stay
  invalid);
- ``bad_test``: the item id is valid but testId is not "A", the item's
  characters 2-4, "000", characters 5-7.

The clean log keeps valid rows with the cleaned item id, one row per
delivery id, and among valid rows equal in every column but the delivery id
(a resubmission) only the smallest id.  It is the input of every other job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.functions.columns import ITEM_ID_PATTERN, clean_item_id
from learnlog.operators.scan import (
    CHUNK, DEFAULT_ROWS_PER_CHUNK, HOT, is_chunked, prefix_aggregates, range_chunks, time_chunks, unsplit,
)
from learnlog.schema import ANSWER, IS_TEST, ITEM, ROW_ID, TAG, TEST, TS, USER

DEFECTS = ("null_timestamp", "null_answer", "bad_answer", "bad_item", "bad_test")
REPORT_PROBLEMS = DEFECTS + ("null_tag", "repeated_row", "resubmission", "late_row")

# Rows arriving more than this many seconds behind an earlier-delivered row are late.
LATE_AFTER_SECONDS = 3600
# Delivery ids per chunk of the running-maximum scan over arrival order.
ARRIVAL_CHUNK_IDS = 100_000
# Rows that one task of that scan is meant to hold.
ARRIVAL_ROWS_PER_TASK = 500_000

CONTENT_COLS = (USER, ITEM, TEST, ANSWER, TS, TAG)


def _allowed_answer(file_col: Column) -> Column:
    return F.when(file_col == "test_log", F.col(ANSWER).isin(-1, 0, 1)).otherwise(F.col(ANSWER).isin(0, 1))


def _test_of(item: Column) -> Column:
    """The id of the test that a valid item belongs to."""
    return F.concat(F.lit("A"), F.substring(item, 2, 3), F.lit("000"), F.substring(item, 5, 3))


def with_defects(raw: DataFrame) -> DataFrame:
    """Add ``item_clean`` and one boolean column per validity rule.

    ``raw`` carries the log columns and ``file`` ('train_log' or 'test_log').
    """
    item = clean_item_id(F.col(ITEM))
    item_ok = F.coalesce(item.rlike(ITEM_ID_PATTERN), F.lit(False))
    return raw.withColumns(
        {
            "item_clean": item,
            "null_timestamp": F.col(TS).isNull(),
            "null_answer": F.col(ANSWER).isNull(),
            "bad_answer": F.col(ANSWER).isNotNull() & ~_allowed_answer(F.col("file")),
            "bad_item": ~item_ok,
            "bad_test": item_ok & ~F.coalesce(F.col(TEST) == _test_of(item), F.lit(False)),
        }
    )


def _any_defect() -> Column:
    out = F.lit(False)
    for d in DEFECTS:
        out = out | F.col(d)
    return out


def clean_log(raw: DataFrame) -> DataFrame:
    """The clean log: valid rows, cleaned item ids, no repeats or resubmissions.

    One aggregation does both de-duplications: rows repeating a delivery id
    are identical, so grouping valid rows by every column but the id and
    keeping the smallest id removes repeated deliveries and resubmissions in
    one shuffle, with map-side pre-aggregation.  NULL tags group together.
    """
    valid = with_defects(raw).where(~_any_defect())
    return (
        valid.groupBy(
            F.col("file"),
            F.col(USER),
            F.col("item_clean").alias(ITEM),
            F.col(TEST),
            F.col(ANSWER),
            F.col(TS),
            F.col(TAG),
        )
        .agg(F.min(ROW_ID).alias(ROW_ID))
        .select(ROW_ID, USER, ITEM, TEST, ANSWER, TS, TAG, (F.col("file") == "test_log").alias(IS_TEST))
    )


def numbered_answers(raw: DataFrame) -> DataFrame:
    """Valid rows as numbers only, for shuffles: a valid item id is a number, and the test id follows from it."""
    return with_defects(raw).where(~_any_defect()).select(
        ROW_ID, USER, F.substring("item_clean", 2, 9).cast("int").alias("_item"), ANSWER, TS, TAG,
        (F.col("file") == "test_log").alias(IS_TEST),
    )


def with_item_names(rows: DataFrame) -> DataFrame:
    """Add the item and test ids of rows that :func:`numbered_answers` made."""
    named = rows.withColumn(ITEM, F.concat(F.lit("A"), F.lpad(F.col("_item").cast("string"), 9, "0")))
    return named.withColumn(TEST, _test_of(F.col(ITEM))).drop("_item")


def clean_log_by_learner(raw: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The clean log, cut and partitioned by learner as :func:`learnlog.operators.scan.time_chunks` does it.

    Equal answers have the same learner and time, so they meet in the
    partition that the learner's windows need anyway: the log is shuffled once
    for both.
    """
    chunked = time_chunks(numbered_answers(raw), [USER], TS, rows_per_chunk, stats_source=raw)
    split = is_chunked(chunked)
    once = chunked.groupBy(USER, *([CHUNK, HOT] if split else []), "_item", ANSWER, TS, TAG, IS_TEST).agg(
        F.min(ROW_ID).alias(ROW_ID)
    )
    named = with_item_names(once if split else unsplit(once))
    return named.select(ROW_ID, USER, ITEM, TEST, ANSWER, TS, TAG, IS_TEST, CHUNK, HOT)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Invalid raw rows as delivered, one per (file, row_id), with every broken rule and the delivery count."""
    reasons = F.array_compact(F.array(*[F.when(F.col(d), F.lit(d)) for d in DEFECTS]))
    rest = [c for c in raw.columns if c not in ("file", ROW_ID)]
    return (
        with_defects(raw)
        .where(_any_defect())
        .groupBy("file", ROW_ID)
        .agg(F.first(F.struct(*rest, F.array_sort(reasons).alias("reasons"))).alias("_r"), F.count(F.lit(1)).alias("copies"))
        .select("file", ROW_ID, "_r.*", "copies")
    )


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """The rejected rows by their keys only."""
    return rejected_rows(raw).select("file", ROW_ID, "reasons", "copies")


def arrival_lateness(raw: DataFrame, chunk_ids: int = ARRIVAL_CHUNK_IDS) -> DataFrame:
    """Per (file, row_id): how far it lags earlier deliveries.

    ``lateness`` is the greatest Timestamp among rows of the same file with a
    smaller row_id minus the row's own, in seconds (NULL for the first row
    and without a Timestamp).
    ``copies`` counts the deliveries of the row.  The running maximum over
    arrival order is a chunked scan over ranges of delivery ids, so no single
    task holds a whole file; the number of tasks grows with the log.
    """
    delivered = range_chunks(raw, ROW_ID, chunk_ids)
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // ARRIVAL_ROWS_PER_TASK)
    rows = (
        delivered.repartition(tasks, "file", CHUNK)
        .groupBy("file", CHUNK, ROW_ID)
        .agg(F.first(USER).alias(USER), F.first(TS).alias(TS), F.count(F.lit(1)).alias("copies"))
    )
    scanned = prefix_aggregates(rows, ["file"], [ROW_ID], {"_before_max": ("max", F.col(TS))}, totals_of=delivered)
    lateness = F.timestamp_diff("MICROSECOND", F.col(TS), F.col("_before_max")) / F.lit(1e6)
    return scanned.select("file", ROW_ID, USER, TS, "copies", lateness.alias("lateness"))


def late_rows(raw: DataFrame, min_lateness: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows delivered more than ``min_lateness`` seconds behind an earlier delivery."""
    return (
        arrival_lateness(raw)
        .where(F.col("lateness") > F.lit(float(min_lateness)))
        .select("file", ROW_ID, USER, TS, "lateness")
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Rows per (file, problem) in the raw logs; problems without rows give 0.

    Rule defects and NULL tags count raw rows.  ``repeated_row`` counts each
    delivery beyond the first of a row_id, ``resubmission`` each valid row
    beyond the first with equal content, ``late_row`` raw rows more than an
    hour behind an earlier delivery.
    """
    flagged = with_defects(raw).withColumn("null_tag", F.col(TAG).isNull())
    per_rule = flagged.groupBy("file").agg(
        *[F.count_if(F.col(p)).alias(p) for p in DEFECTS + ("null_tag",)],
    )
    valid_ids = flagged.where(~_any_defect()).select(
        "file", ROW_ID, F.col("item_clean").alias("_item"), USER, TEST, ANSWER, TS, TAG
    ).distinct()
    resub = valid_ids.groupBy("file", "_item", USER, TEST, ANSWER, TS, TAG).agg(
        (F.count(F.lit(1)) - 1).alias("_extra")
    ).groupBy("file").agg(F.sum("_extra").alias("resubmission"))
    is_late = F.col("lateness") > F.lit(float(LATE_AFTER_SECONDS))
    arrived = arrival_lateness(raw).groupBy("file").agg(
        F.sum(F.when(is_late, F.col("copies"))).alias("late_row"), F.sum(F.col("copies") - 1).alias("repeated_row")
    )
    files = raw.sparkSession.createDataFrame([("train_log",), ("test_log",)], "file string")
    wide = files.join(per_rule, "file", "left").join(resub, "file", "left").join(arrived, "file", "left")
    stack = ", ".join(f"'{p}', CAST(coalesce({p}, 0) AS BIGINT)" for p in REPORT_PROBLEMS)
    return wide.selectExpr("file", f"stack({len(REPORT_PROBLEMS)}, {stack}) AS (problem, rows)")


def labelled(clean: DataFrame) -> DataFrame:
    """Clean-log rows with a known outcome (answerCode 0 or 1)."""
    return clean.where(F.col(ANSWER).isin(0, 1))


def unlabelled(clean: DataFrame) -> DataFrame:
    """Clean-log rows to predict (answerCode -1)."""
    return clean.where(F.col(ANSWER) == -1)


def rows_with_answer(clean: DataFrame, code: int) -> DataFrame:
    """Rows with one answer code: -1 for rows to predict, 0 or 1 for one class."""
    return clean.where(F.col(ANSWER) == F.lit(code))


def fill_missing(df: DataFrame, cols: list[str], value: float = 0) -> DataFrame:
    """Replace NULL by ``value`` in the named columns only."""
    return df.fillna(value, subset=list(cols))
