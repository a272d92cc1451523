"""Ordered scans that stay parallel when one group is huge.

A running total over an ordered group is naturally a window partitioned by
the group key, but then every row of one group lands in one task: a single
learner (a shared kiosk account) or a major category can hold a large share
of all rows.  The helpers here cut each group into ordered *chunks*, run the
window inside ``(group, chunk)`` and add the totals of the earlier chunks,
which come from a small per-chunk table.  The result is the same as the plain
window; only the work is spread out.

Chunks must follow the scan order: every row of chunk ``c`` comes before every
row of chunk ``c + 1`` in the group's order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.operators.joins import materialize

CHUNK = "_chunk"
HOT = "_hot"

# Rows one task is meant to scan for one group; a group with more rows is
# split into roughly this many rows per chunk.
DEFAULT_ROWS_PER_CHUNK = 1_000_000

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}
# Metadata key on the _hot column: whether any group was split.
CHUNKED = "chunked"


def is_chunked(df: DataFrame) -> bool:
    """Whether :func:`time_chunks` split any group of ``df`` (read from column metadata)."""
    return bool(df.schema[HOT].metadata.get(CHUNKED, True)) if HOT in df.columns else False


def unsplit(df: DataFrame) -> DataFrame:
    """Add ``_chunk`` and ``_hot`` as constants, for a table none of whose groups is split."""
    return df.withColumns({CHUNK: F.lit(0), HOT: F.lit(False).alias(HOT, metadata={CHUNKED: False})})


def time_chunks(
    df: DataFrame,
    group_cols: Sequence[str],
    ts: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    stats_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``_chunk`` and ``_hot``: split groups larger than ``rows_per_chunk`` by time.

    A group with n rows spanning s seconds is cut into time slices of
    ``(s + 1) * rows_per_chunk / n`` seconds, so about n / rows_per_chunk
    chunks of similar size when its rows are spread over time.  Rows with
    equal timestamps always share a chunk, so the chunk order agrees with any
    order that starts with the timestamp.  Other groups get chunk 0.

    The hot-group table is materialized and broadcast.  Its size is bounded:
    each hot group has more than ``rows_per_chunk`` rows, so there are fewer
    than N / rows_per_chunk of them for N input rows.  ``_hot`` is a column
    that is constant within each (group, chunk); when no group is hot it is
    the literal false.  The output is hash partitioned by
    ``group_cols + [_chunk]`` (by ``group_cols`` alone when nothing was
    split) so that the windows and joins that follow need no further
    exchange of the large side.

    ``stats_source`` (default ``df``) is the table the group sizes and time
    spans are counted from.  Chunks only need to be the same for every row of
    a group, not exact, so a cheaper superset such as the raw log (before
    de-duplication) serves as well.
    """
    secs = F.unix_timestamp(F.col(ts))
    counted = df if stats_source is None else stats_source
    hot = materialize(
        counted.where(F.col(ts).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(secs).alias("_t0"), F.max(secs).alias("_t1"))
        .where(F.col("_n") > F.lit(rows_per_chunk))
        .select(
            *group_cols,
            "_t0",
            ((F.col("_t1") - F.col("_t0") + 1) * F.lit(float(rows_per_chunk)) / F.col("_n")).alias("_width"),
        ),
        prune_empty=True,
    )
    if hot.isEmpty():
        # No group needs splitting: constant columns let the optimizer drop
        # every branch that only serves hot groups.  It also drops constants
        # from window partition keys, so partition by the group alone.
        return unsplit(df).repartition(*group_cols)
    else:
        out = df.join(F.broadcast(hot), list(group_cols), "left")
        chunk = F.when(
            F.col("_t0").isNotNull(),
            F.floor((secs - F.col("_t0")) / F.col("_width")).cast("int"),
        ).otherwise(F.lit(0))
        out = out.withColumns(
            {
                CHUNK: F.coalesce(chunk, F.lit(0)),
                HOT: F.col("_t0").isNotNull().alias(HOT, metadata={CHUNKED: True}),
            }
        ).drop("_t0", "_width")
    return out.repartition(*group_cols, CHUNK)


def range_chunks(df: DataFrame, order_col: str, width: int) -> DataFrame:
    """Add ``_chunk`` = order_col // width for a dense, increasing key such as a delivery id."""
    return df.withColumn(CHUNK, F.floor(F.col(order_col) / F.lit(width)).cast("long"))


def prefix_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggs: dict[str, tuple[str, Column]],
    inclusive: bool = False,
    totals_of: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over each group's earlier rows, chunk by chunk.

    ``aggs`` maps an output name to ``(kind, value)`` with kind 'sum', 'max'
    or 'min'.  The frame is the group's strictly earlier rows in
    ``order_cols`` order (``inclusive`` adds the row itself).  Sums of an
    empty frame are 0; max and min are NULL.  ``df`` must carry ``_chunk``.
    ``totals_of`` (default ``df``) is a table with the same totals per chunk
    that is cheaper to read again.
    """
    keys = [*group_cols, CHUNK]
    end = 0 if inclusive else -1
    w_local = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumns({f"_l_{n}": _AGGS[k](v).over(w_local) for n, (k, v) in aggs.items()})

    totals = (df if totals_of is None else totals_of).groupBy(*keys).agg(*[_AGGS[k](v).alias(f"_t_{n}") for n, (k, v) in aggs.items()])
    w_chunks = Window.partitionBy(*group_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *[_AGGS[k](F.col(f"_t_{n}")).over(w_chunks).alias(f"_o_{n}") for n, (k, _) in aggs.items()]
    )
    joined = local.join(offsets, keys, "left")
    combined = {}
    for n, (k, _) in aggs.items():
        lo, off = F.col(f"_l_{n}"), F.col(f"_o_{n}")
        if k == "sum":
            combined[n] = F.coalesce(lo, F.lit(0)) + F.coalesce(off, F.lit(0))
        elif k == "max":
            combined[n] = F.greatest(lo, off)
        else:
            combined[n] = F.least(lo, off)
    drop = [c for n in aggs for c in (f"_l_{n}", f"_o_{n}")]
    return joined.withColumns(combined).drop(*drop)
