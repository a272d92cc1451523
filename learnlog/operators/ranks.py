"""Contiguous positions in a global order without a single-task window.

A window with no partition key puts every row in one task.  Instead the rows
are range-partitioned on the full order key (so even a huge learner is split
across partitions), each partition is sorted and numbered locally, and the
partition sizes - one number per partition - give each partition's offset.
The numbered table is checkpointed before it is counted, so both reads see
the same partitions; the offsets (one row per partition) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.operators.joins import materialize


def global_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based place of each row in ``order_cols`` order.

    The order should be total (end with a unique key) for positions to be
    reproducible.  ``partitions`` defaults to the session's shuffle
    partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    )
    numbered = materialize(local)
    # One count per partition comes back: at most ``n`` numbers.
    sizes = sorted((r["_pid"], r["count"]) for r in numbered.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, size in sizes:
        offsets.append((pid, total))
        total += size
    table = spark.createDataFrame(offsets, "_pid int, _offset long")
    first_id = F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        numbered.join(F.broadcast(table), "_pid", "left")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mid") - first_id).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )
