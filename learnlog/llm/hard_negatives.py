"""Find hard negatives: vectors of another label that score just below an anchor's positives.

Both searches, for the best positives and for negatives in their windows, are
threshold joins over inverted lists in the manner of L2AP:

- Leading dimensions of a vector whose norm is too small to reach the
  threshold against any anchor by themselves are left out of the lists.
- Going through the lists adds up partial scores.  What the left out
  dimensions can add is bounded by the norms of both sides; pairs that can't
  reach the threshold with it are dropped, and only the others are completed.
- Thresholds start high and are lowered for those anchors whose windows
  aren't full yet.

Anchors meet all rows, in blocks: a task holds one block of rows and one of
anchors.  It returns only the best few per anchor and window, and Spark ranks
those of all tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.storage import stored, with_row_key
from learnlog.llm.workers import map_groups

# Rows and anchors that meet in one task, and anchors whose scores are in memory together.
BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 256

# Dimensions that share a list; norms are known between them.
PART = 8

# Starting thresholds for positives, as shares of the greatest possible score,
# and for negatives, as shares of the way from a window's top to its floor.
POSITIVE_SHARES = (0.7, 0.45, 0.25)
NEGATIVE_SHARES = (0.25, 0.5, 1.0)


class Block(NamedTuple):
    """Vectors with their ids and labels, and the norms of their first 0, 1, 2, ... parts."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray


class Matches(NamedTuple):
    """Pairs of an anchor and a row (by their places in their blocks) with their scores."""

    anchor: np.ndarray
    row: np.ndarray
    score: np.ndarray


def read_block(table: pa.Table, dims: int) -> Block:
    """The columns ``vec_id, label, vector``; shorter vectors end in zeros."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(sizes), -(-max(dims, 1) // PART) * PART), np.int64)
    vectors[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = (
        lists.flatten().to_numpy()
    )
    squares = (vectors.astype(np.float64) ** 2).reshape(len(vectors), -1, PART).sum(axis=2)
    # A little more than the norm, so that rounding never drops a pair.
    norms = np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (1, 0))), axis=1)) * (1 + 1e-9)
    return Block(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, norms)


class InvertedLists:
    """The rows of a block by dimension, for scores of at least ``least`` with the anchors given."""

    def __init__(self, rows: Block, anchors: Block, least: float):
        # Norms grow from part to part, so the parts that can't reach the threshold come first.
        left_out = (rows.norms[:, 1:] * anchors.norms[:, 1:].max(axis=0) < least).sum(axis=1)
        self.order = np.argsort(left_out, kind="stable")
        self.labels = rows.labels[self.order]
        self.left_out = left_out[self.order]
        self.norms = rows.norms[self.order, self.left_out]
        # Sums of products of this size are exact as floating point numbers, which are faster.
        peak = float(np.abs(rows.vectors).max(initial=0)) * float(np.abs(anchors.vectors).max(initial=0))
        self.number = np.float64 if peak * rows.vectors.shape[1] < 2**53 else np.int64
        self.vectors = rows.vectors[self.order].astype(self.number)

    def matches(self, anchors: Block, least: np.ndarray, same_label: bool) -> Matches:
        """All pairs of one label, or of two, that score at least their anchor's threshold."""
        wanted = anchors.vectors.astype(self.number)
        partial = np.zeros((len(wanted), len(self.vectors)), self.number)
        for part in reversed(range(wanted.shape[1] // PART)):
            listed = np.searchsorted(self.left_out, part, "right")
            dims = slice(part * PART, (part + 1) * PART)
            partial[:, :listed] += wanted[:, dims] @ self.vectors[:listed, dims].T
        rest = anchors.norms[:, self.left_out] * self.norms
        wanted_label = (anchors.labels[:, None] == self.labels) == same_label
        anchor, row = np.nonzero(wanted_label & (partial + rest >= least[:, None]))
        score = partial[anchor, row]
        for part in range(self.left_out.max(initial=0)):
            open_ = np.flatnonzero(self.left_out[row] > part)
            dims = slice(part * PART, (part + 1) * PART)
            score[open_] += np.einsum("ij,ij->i", wanted[anchor[open_], dims], self.vectors[row[open_], dims])
        good = score >= least[anchor]
        return Matches(anchor[good], self.order[row[good]], score[good].astype(np.int64))


def _first(matches: Matches, group: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` matches of each group, by falling score, then id."""
    order = np.lexsort((ids[matches.row], -matches.score, group))
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < count]


def best_positives(anchors: Block, rows: Block, count: int) -> Matches:
    """The ``count`` best other rows of each anchor's label in a block."""
    open_, found = np.arange(len(anchors.ids)), []
    highest = anchors.norms[:, -1] * rows.norms[:, -1].max(initial=0)
    for share in (*POSITIVE_SHARES, None):
        if not len(open_):
            break
        some = Block(*(values[open_] for values in anchors))
        least = np.full(len(open_), -np.inf) if share is None else highest[open_] * share
        good = InvertedLists(rows, some, least.min()).matches(some, least, same_label=True)
        other = some.ids[good.anchor] != rows.ids[good.row]
        good = Matches(*(values[other] for values in good))
        full = np.bincount(good.anchor, minlength=len(open_)) >= count
        done = full[good.anchor] | (share is None)
        good = Matches(*(values[done] for values in good))
        first = _first(good, good.anchor, rows.ids, count)
        found.append(Matches(open_[good.anchor[first]], good.row[first], good.score[first]))
        open_ = open_[~full]
    return Matches(*map(np.concatenate, zip(*found)))


def best_negatives(
    anchors: Block, tops: np.ndarray, percent: int, rows: Block, count: int
) -> tuple[np.ndarray, Matches]:
    """The ``count`` best rows of other labels within each window of a block.

    ``tops`` has a row of window tops per anchor, negative where there is none; a
    window reaches down to ``percent`` of its top.  Returns the window of
    each match and the matches.
    """
    lowest = np.where(tops >= 0, tops, np.inf).min(axis=1)
    open_, windows, found = np.flatnonzero(np.isfinite(lowest)), [], []
    for share in NEGATIVE_SHARES:
        if not len(open_):
            break
        some, low = Block(*(values[open_] for values in anchors)), lowest[open_]
        # A little below, as the exact check of the window follows.
        least = low * (1 - share * (1 - percent / 100)) * (1 - 1e-12) - 0.5
        good = InvertedLists(rows, some, least.min()).matches(some, least, same_label=False)
        # If the lowest window is full, so are all above it.
        full = np.bincount(good.anchor[good.score <= low[good.anchor]], minlength=len(open_)) >= count
        done = full[good.anchor] | (share == NEGATIVE_SHARES[-1])
        good = Matches(*(values[done] for values in good))
        for window in range(tops.shape[1]):
            top = tops[open_[good.anchor], window]
            # The percentage rounded up, without products that exceed 64 bits.
            floor = top // 100 * percent - -(top % 100 * percent) // 100
            inside = (good.score <= top) & (good.score >= floor)
            held = Matches(*(values[inside] for values in good))
            first = _first(held, held.anchor, rows.ids, count)
            windows.append(np.full(len(first), window))
            found.append(Matches(open_[held.anchor[first]], held.row[first], held.score[first]))
        open_ = open_[~full]
    if not found:
        return np.zeros(0, np.int64), Matches(*(np.zeros(0, np.int64),) * 3)
    return np.concatenate(windows), Matches(*map(np.concatenate, zip(*found)))


def usable_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector``: the rows with an id, a label and finite components, as whole numbers.

    A component ``x`` becomes ``floor(scale * x)``.
    """
    x = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists(x, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad).select(
        "vec_id", "label", F.transform(x, lambda x: F.floor(x * scale)).alias("vector")
    )


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], each, schema: str) -> DataFrame:
    """Bring every block of rows together with every block of anchors."""
    row_blocks, anchor_blocks = blocks
    dealt_rows = rows.withColumn("_a", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    dealt_anchors = anchors.withColumn("_r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    return map_groups(dealt_rows, dealt_anchors, ["_r", "_a"], each, schema)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score a little less.

    ``vectors`` has ``vec_id, label, vector`` (whole numbers, see
    ``usable_vectors``); the score of two vectors is their inner product,
    which must fit into 64 bits.  An anchor's positives are its first
    ``positives`` other rows of the same label, by falling score, then id.  Its
    negatives for one of them are the first ``negatives`` rows of other labels
    whose score lies between ``percent`` of the positive's and the positive's.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.  A positive with a negative score has no
    such rows.  Rows with an anchor's own id are never its partners; an anchor
    id on several rows is searched once, by the smallest of them.
    """
    rows = stored(vectors.select("vec_id", "label", "vector"), "vectors")
    anchors = stored(
        rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_v")).select("vec_id", "_v.*"),
        "anchors",
    )
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = tuple(-(-df.count() // BLOCK_ROWS) or 1 for df in (rows, anchors))
    place = F.xxhash64("_row.file", "_row.place")
    rows = with_row_key(rows).withColumn("_r", F.pmod(place, F.lit(blocks[0])).cast("int")).drop("_row")
    anchors = anchors.withColumn("_a", F.pmod(F.xxhash64("vec_id"), F.lit(blocks[1])).cast("int"))

    def batches(table: pa.Table):
        for at in range(0, len(table), ANCHORS_AT_ONCE):
            part = table.slice(at, ANCHORS_AT_ONCE)
            yield part, read_block(part, dims)

    def find_positives(row_table: pa.Table, anchor_table: pa.Table):
        parts = [(np.zeros(0, np.int64),) * 3]
        if len(row_table):
            block = read_block(row_table, dims)
            for _, some in batches(anchor_table):
                found = best_positives(some, block, positives)
                parts.append((some.ids[found.anchor], block.ids[found.row], found.score))
        return map(np.concatenate, zip(*parts))

    def find_negatives(row_table: pa.Table, anchor_table: pa.Table):
        parts = [(np.zeros(0, np.int64),) * 4]
        if len(row_table):
            block = read_block(row_table, dims)
            for part, some in batches(anchor_table):
                tops = np.array([t + [-1] * (positives - len(t)) for t in part["tops"].to_pylist()], np.int64)
                window, found = best_negatives(some, tops, percent, block, negatives)
                parts.append((some.ids[found.anchor], window + 1, block.ids[found.row], found.score))
        return map(np.concatenate, zip(*parts))

    def first(found: DataFrame, keys: list[str], count: int, name: str) -> DataFrame:
        # Spark limits each task's rows of a group before they are brought together.
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn(name, F.row_number().over(order)).where(F.col(name) <= count)

    found = _meet(rows, anchors, blocks, find_positives, "anchor_id bigint, vec_id bigint, score bigint")
    best = stored(
        first(found, ["anchor_id"], positives, "place").select(
            "anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    tops = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list("positive_score"), False).alias("tops"))
    # Windows lie below positives that score 0 or more.
    found = _meet(
        rows, anchors.join(tops, "vec_id"), blocks, find_negatives, "anchor_id bigint, place int, vec_id bigint, score bigint"
    )
    return (
        first(found, ["anchor_id", "place"], negatives, "rank")
        .join(best, ["anchor_id", "place"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
