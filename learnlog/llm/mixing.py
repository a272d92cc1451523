"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled but fixed order.  A
document's virtual finish time is the number of tokens its source has sent up
to and including it, divided by the source's target.  Serving all documents
in order of their finish times keeps the sources in proportion at every
moment, so the first ``budget`` tokens of that order are the mix.

Both running totals (tokens within a source, tokens over all sources) are
sums over ranges: the order is cut into many narrow ranges, the ranges are
summed with map-side aggregation, and only rows of one range meet in a
window.  A source that holds most of the rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.storage import stored

# Rows that one range of a running total holds on average.
ROWS_PER_RANGE = 5_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _running_total(df: DataFrame, group: list[str], place: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row, by ``place`` (a range number) and ``order``."""
    sums = df.groupBy(*group, place).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*group, place, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, place).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.join(starts, [*group, place])
        .withColumn(name, F.col("_start") + F.sum(value).over(within))
        .drop("_start")
    )


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight): tokens the mix should take.

    All targets together are ``share`` of all tokens, split by weight.  No
    target exceeds ``max_repeats`` times its source's size; what is cut off is
    shared again by weight among the others.  That is a water level: sources
    are filled in order of (limit / weight), and those below the level stop at
    their limit.  ``sources`` has one row per source.
    """
    filled = Window.orderBy(F.col("_limit") / F.col("weight"), "_key")
    below = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (F.col("_budget") - F.coalesce(F.sum("_limit").over(below), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("_limit", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("_budget", budget)
        .withColumn("_level", level)
        # The level only counts where the source is not filled by it; past
        # the first such source it no longer changes.
        .withColumn("_open", F.when(F.col("_level") * F.col("weight") < F.col("_limit"), F.col("_level")))
        .withColumn("_final", F.first("_open", ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.coalesce(F.least("_limit", F.col("_final") * F.col("weight")), F.col("_limit")))
        .drop("_limit", "_budget", "_level", "_open", "_final")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    carried: Sequence[str] = (),
    shuffled_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has ``doc_id, source, size`` (tokens); ``weights`` has one row
    ``source, weight`` per source, NULL being a source of its own.  Returns
    ``doc_id, source, size, source_size, target, copies, taken``, one row per
    row of ``sizes``; ``taken`` is ``copies * size``.  The columns in
    ``carried`` come along, such as a key that tells rows with equal ids apart.
    Sources are shuffled by a hash of the columns ``shuffled_by``; where ids
    may be missing or repeated, name a carried hash of the text too.

    Documents are taken whole, up to ``max_repeats`` times.  Documents
    without tokens are taken never.  Rows repeating an id are separate
    documents.  A source absent from ``weights``, or with a weight that is not
    positive, has the target 0.  The same table gives the same mix whatever
    its partitioning.
    """
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("source")))
    sizes = stored(
        sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), *carried), "mix-sizes"
    ).withColumn("_key", key)
    totals = sizes.groupBy("_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    weights = weights.where(F.col("weight") > 0).select(key.alias("_key"), F.col("weight").cast("double"))
    weighted = totals.join(weights, "_key")
    # One row per source, read by several steps below.
    targets = stored(
        totals.join(source_targets(weighted.drop("_rows"), share, max_repeats).select("_key", "target"), "_key", "left")
        .fillna(0.0, ["target"])
        .withColumn("_ranges", F.ceil(F.col("_rows") / ROWS_PER_RANGE)),
        "mix-targets",
    )

    # A uniform hash shuffles each source; its ranges hold equal shares.
    unit = F.xxhash64(*shuffled_by, F.lit(seed)) / F.lit(2.0**64) + 0.5
    queued = (
        sizes.join(targets, "_key")
        .withColumn("_at", unit)
        .withColumn("_range", F.floor(F.col("_at") * F.col("_ranges")))
    )
    queued = stored(_running_total(queued, ["_key"], "_range", ["_at", "doc_id", *carried, "size"], "size", "_sent"), "mix-queues")

    cut = _cut(queued, max_repeats)
    copies = sum((_finish(i) <= F.lit(cut)).cast("long") for i in range(max_repeats))
    return (
        queued.withColumn("copies", F.when((F.col("size") > 0) & (F.col("target") > 0), copies).otherwise(0).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken", *carried)
    )


def _finish(repeat: int | Column) -> Column:
    """Virtual finish time of a document; each repeat of a source starts where the one before it ended."""
    return (repeat * F.col("source_size") + F.col("_sent")) / F.col("target")


def _cut(queued: DataFrame, max_repeats: int) -> float:
    """The last finish time within the budget, which is the sum of all targets.

    Finish times are summed by narrow ranges; only the range in which the
    budget ends is looked at row by row.
    """
    per_source = queued.select("_key", "target", "_rows").distinct()
    total = per_source.agg(F.sum("target").alias("budget"), F.sum("_rows").alias("rows")).first()
    budget, ranges = total["budget"] or 0.0, max(1, (total["rows"] or 0) // ROWS_PER_RANGE)
    served = (
        queued.where((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("_repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select("size", _finish(F.col("_repeat")).alias("_time"))
        .withColumn("_slot", F.floor(F.col("_time") * ranges))
    )
    # One row per range.
    running = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = served.groupBy("_slot").agg(F.sum("size").alias("_sum")).withColumn(
        "_start", F.coalesce(F.sum("_sum").over(running), F.lit(0))
    )
    last = slots.where(F.col("_start") <= budget).orderBy(F.desc("_slot")).select("_slot", "_start").first()
    if last is None:
        return 0.0
    within = Window.orderBy("_time").rangeBetween(Window.unboundedPreceding, 0)
    rows = served.where(F.col("_slot") == last["_slot"]).withColumn("_total", F.sum("size").over(within) + last["_start"])
    end = rows.where(F.col("_total") <= budget).agg(F.max("_time")).first()[0]
    return end if end is not None else last["_slot"] / ranges
