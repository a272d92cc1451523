"""Aggregations that need more than one groupBy: histograms, exact medians, ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.operators.joins import join_small, materialize
from learnlog.operators.ranks import global_positions


def histogram(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    bins: Column | int,
) -> DataFrame:
    """Equal-width histogram of ``value`` for each ``keys`` group.

    Per group the range runs from the group's minimum ``lo`` to maximum
    ``hi`` (widened by 0.5 each way when they are equal), cut into ``bins``
    bins (an int, or a column of the per-group statistics row holding the bin
    count); bin i is [lo + i*w, lo + (i+1)*w) and the last bin also holds
    ``hi``.  Returns keys, bin, left_edge, right_edge, n (0 for empty bins)
    and total (the group's non-NULL values).  The per-group statistics are a
    few rows per group and are broadcast; values are counted with map-side
    pre-aggregation.
    """
    vals = values.where(F.col(value).isNotNull())
    stats = vals.groupBy(*keys).agg(
        F.min(value).cast("double").alias("_min"),
        F.max(value).cast("double").alias("_max"),
        F.count(F.lit(1)).alias("total"),
    )
    if isinstance(bins, int):
        stats = stats.withColumn("_bins", F.lit(bins))
    else:
        stats = stats.withColumn("_bins", bins)
    same = F.col("_min") == F.col("_max")
    stats = materialize(
        stats.withColumns(
            {
                "_lo": F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")),
                "_hi": F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")),
            }
        ).drop("_min", "_max")
    )
    index = F.least(
        F.floor((F.col(value) - F.col("_lo")) * F.col("_bins") / (F.col("_hi") - F.col("_lo"))),
        F.col("_bins") - 1,
    ).cast("int")
    counts = (
        vals.join(F.broadcast(stats.select(*keys, "_lo", "_hi", "_bins")), list(keys))
        .withColumn("bin", index)
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)))
    step = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    left = F.col("bin") * step + F.col("_lo")
    right = F.when(F.col("bin") == F.col("_bins") - 1, F.col("_hi")).otherwise((F.col("bin") + 1) * step + F.col("_lo"))
    return (
        grid.join(F.broadcast(counts), [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            left.alias("left_edge"),
            right.alias("right_edge"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "total",
        )
    )


def exact_group_median(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str) -> DataFrame:
    """Exact median of ``value`` per ``keys`` group without gathering a group in one place.

    All non-NULL values get a global position in (keys, value, tiebreak)
    order (range partitioning splits even a huge group).  A group's middle
    positions follow from its first position and count; those one or two
    rows are fetched by a join on the unique position and averaged.  The
    target positions (at most two per group) are broadcast when their count
    is within the broadcast limit, so the ranked rows are only scanned.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, value, tiebreak)
    ranked = global_positions(vals, [*keys, value, tiebreak], name="_pos")
    groups = ranked.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = (F.col("_first") + F.floor((F.col("_n") - 1) / 2)).cast("long")
    hi = (F.col("_first") + F.ceil((F.col("_n") - 1) / 2)).cast("long")
    targets = groups.select(*keys, F.explode(F.array_distinct(F.array(lo, hi))).alias("_pos"))
    picked = join_small(ranked.select("_pos", F.col(value).alias("_v")), targets, ["_pos"], "inner")
    return picked.groupBy(*keys).agg(F.avg("_v").alias("median"))


def ranked_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, value) and a gapless rank within keys, most frequent first, ties by value."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col(value).asc())
    return counts.withColumn("rank", F.row_number().over(w))
