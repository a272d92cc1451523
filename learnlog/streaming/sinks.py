"""An idempotent changelog sink for streaming aggregates, and its reader.

In update mode a streaming aggregate emits, per micro-batch, the current
value of every key it changed.  ``changelog_writer`` stores each batch's rows
under ``<path>/_batch=<id>`` with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it.  ``latest`` reads
the newest value of every key.  Together with the query's checkpoint this
gives a table that neither loses nor double-counts rows across restarts,
without rewriting the whole table on every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def changelog_writer(path: str, project: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = project(batch) if project else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over all stored batches."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(query_builder, checkpoint: str):
    """Start a streaming write that processes what is available, then wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
