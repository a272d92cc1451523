"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlog.operators.cleaning import clean_log
from learnlog.operators.joins import materialize
from learnlog.sources.tables import read_answer_logs


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw answer-log files, with a ``file`` column."""
    return read_answer_logs(spark, data_dir)


def load_clean_log(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """The clean log derived from the raw files in ``data_dir``.

    Jobs that read the log several times pass ``reuse=True``: the clean log
    is then written once to the checkpoint folder and read back, instead of
    validating and de-duplicating the raw files on every pass.
    """
    clean = clean_log(read_answer_logs(spark, data_dir))
    return materialize(clean) if reuse else clean
