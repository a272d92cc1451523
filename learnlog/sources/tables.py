"""Declared-schema readers and writers.

Parquet tables are read by column name and cast to the declared type, so a
file whose columns come in another order or with wider types still loads the
same way.  Only the declared columns are selected, which lets the scan prune
every other column.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlog.schema import ANSWER_LOG, ROW_ID, SUBMISSION, TABLE_SCHEMAS

LOG_FILES = ("train_log", "test_log")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` conformed to its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return _conform(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), schema)


def read_answer_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw answer-log files as one DataFrame with a ``file`` column.

    ``file`` is 'train_log' or 'test_log'.  Nothing is cleaned here; see
    :mod:`learnlog.operators.cleaning`.
    """
    parts = [read_table(spark, data_dir, f).withColumn("file", F.lit(f)) for f in LOG_FILES]
    return parts[0].unionByName(parts[1])


def read_interactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV answer log: a file, or a folder of files with one header line each.

    Columns are matched by header name and read as the log's types, without
    ``row_id``.  Text keeps its commas, quotes, line breaks and outer white
    space; an empty cell is NULL.  A cell that can't be read becomes NULL too,
    and its column is named in ``unreadable``; ``cells`` keeps the text of all
    columns.  A row with too many or too few cells, or a missing column, has
    "cells" among its names.  ``file_name`` and ``file_place`` give the order of
    the rows.

    Quoted text may hold line breaks, so a file is read by one task: deliver
    large logs in many files.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "emptyValue": "", "enforceSchema": False}
    names = spark.read.options(**options).csv(path).columns
    schema = ", ".join(f"`{name}` STRING" for name in [*names, "_broken"])
    raw = spark.read.options(**options, columnNameOfCorruptRecord="_broken").schema(schema).csv(path)
    fields = [f for f in ANSWER_LOG.fields if f.name != ROW_ID]
    cells = {f.name: F.nullif(F.col(f.name), F.lit("")) if f.name in names else F.lit(None).cast("string") for f in fields}
    parsed = {f.name: cells[f.name].try_cast(f.dataType) for f in fields}
    missing = F.lit(any(f.name not in names for f in fields))
    faults = [F.when(cells[n].isNotNull() & parsed[n].isNull(), F.lit(n)) for n in cells]
    return raw.select(
        *[column.alias(name) for name, column in parsed.items()],
        F.array_compact(F.array(*faults, F.when(F.col("_broken").isNotNull() | missing, F.lit("cells")))).alias("unreadable"),
        F.struct(*[column.alias(name) for name, column in cells.items()]).alias("cells"),
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("file_place"),
    )


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered ``id, prediction`` CSV: a submission template or an earlier run."""
    return spark.read.option("header", True).schema(SUBMISSION).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def submission_name(model: str, auc: float | None, acc: float | None, run_time: datetime | None = None) -> str:
    """``YYYYMMDD_HHMMSS_<model>_auc_<.4f>_acc_<.4f>.csv`` for a scored run."""
    stamp = (run_time or datetime.now()).strftime("%Y%m%d_%H%M%S")
    if auc is None or acc is None:
        return f"{stamp}_{model}.csv"
    return f"{stamp}_{model}_auc_{auc:.4f}_acc_{acc:.4f}.csv"


def write_submission_csv(
    df: DataFrame,
    out_dir: str,
    model: str,
    auc: float | None = None,
    acc: float | None = None,
    run_time: datetime | None = None,
    single_file: bool = False,
) -> str:
    """Write ``id, prediction`` as a headered CSV folder named for the run.

    Rows are sorted by id.  ``single_file`` gathers the output into one part
    file, which only suits submissions that fit one task.
    """
    path = f"{out_dir.rstrip('/')}/{submission_name(model, auc, acc, run_time)}"
    out = df.select("id", "prediction").orderBy("id")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
