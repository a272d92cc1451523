"""Joins of the log with small tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.session import new_work_dir

# Largest side, in rows, that is shipped to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame, prune_empty: bool = False) -> DataFrame:
    """Write ``df`` as a table under the session's checkpoint folder and read it back.

    Used for derived tables that are read more than once, so the work behind
    them runs once.  The folder is shared storage, so a lost executor does not
    lose the table.  Its columns are compressed, and each reader takes only
    those it needs.  With ``prune_empty`` an empty result comes back as an
    empty local table, which lets the optimizer drop the joins and
    aggregations that read it.
    """
    path = new_work_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    if prune_empty and written.isEmpty():
        return written.limit(0)
    return written


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting it when it has at most ``max_rows`` rows.

    The small side is materialized and its row count measured rather than
    assumed; beyond the limit the join falls back to a shuffle join, where
    adaptive execution can still split skewed keys.
    """
    small = materialize(small)
    side = F.broadcast(small) if small.count() <= max_rows else small
    return big.join(side, list(on), how)

