"""Find stretches of a text that repeat with a fixed period, and collapse them.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that is at least two periods and ``min_length`` words long and can't be
extended.  Runs are found by internal pattern matching:

- Prefix doubling ranks all factors of 1, 2, 4, ... words, and with that the
  suffixes.  In the suffix array, the occurrences of a factor are one range.
- A run of period ``q`` contains an aligned block of a power of two of words
  that occurs again ``q`` words later.  So every block asks for its
  occurrences in the window of distances that its length is responsible for.
  A wavelet matrix over the suffix array counts the values of a range that
  lie in a window, and gives the first of them.
- Occurrences in a window no longer than the block are an arithmetic
  progression: their number and the first two give all.  Their distances from
  the block are the candidate periods.
- Equal factors on both sides of a candidate, found by the ranks, tell how far
  its period reaches.

All steps run on whole arrays, for the words of several texts at once; a
marker that occurs nowhere else parts the texts.  The candidates of one block
length number at most twice the words, also where one word fills a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.workers import map_rows

# Shorter runs are ordinary speech.
MIN_LENGTH = 12

# Texts of about this size are searched together; a longer one is searched
# alone, with 200 bytes a word.
SEARCHED_BYTES = 2**20
SEARCHED_ROWS = 4096


def factor_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all factors of 1, 2, 4, ... words, until none occurs twice.

    The rank of a factor is the number of suffixes that are smaller than all
    suffixes which begin with it.  ``words`` must end with a word that occurs
    only once.
    """
    order = np.argsort(words, kind="stable")
    ranks = [np.empty(len(words), np.int32)]
    ranks[0][order] = _group_starts(words[order])
    # Positions whose factor occurs elsewhere; no other rank will change.
    open_ = np.flatnonzero(np.bincount(ranks[0], minlength=len(words))[ranks[0]] > 1)
    while len(open_):
        last, length = ranks[-1], 1 << (len(ranks) - 1)
        front = last[open_].astype(np.int64)
        keys = front * len(words) + last[open_ + length]
        order = np.argsort(keys)
        keys, open_, front = keys[order], open_[order], front[order]
        starts = _group_starts(keys)
        ranks.append(last.copy())
        ranks[-1][open_] = front + starts - _group_starts(front)
        open_ = open_[np.bincount(starts, minlength=len(starts))[starts] > 1]
    return ranks


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For every place of an ordered array, the first place with the same value."""
    new = np.append(True, ordered[1:] != ordered[:-1])
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))


class WaveletMatrix:
    """Counts and finds the values of a range of an array that lie below a limit."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            one = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range [start, end) are smaller than its limit."""
        count = np.zeros(len(start), np.int64)
        for bit, zeros in self.levels:
            one = (limit >> bit & 1).astype(bool)
            low, high = zeros[start], zeros[end]
            count += np.where(one, high - low, 0)
            start, end = np.where(one, zeros[-1] + start - low, low), np.where(one, zeros[-1] + end - high, high)
        return count

    def ranked(self, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value of each range that has ``place`` smaller ones."""
        found = np.zeros(len(start), np.int64)
        for bit, zeros in self.levels:
            low, high = zeros[start], zeros[end]
            one = place >= high - low
            place = np.where(one, place - (high - low), place)
            found += one.astype(np.int64) << bit
            start, end = np.where(one, zeros[-1] + start - low, low), np.where(one, zeros[-1] + end - high, high)
        return found


def distance_windows(longest: int, min_length: int) -> Iterator[tuple[int, int, int]]:
    """(level, first, last): the distances at which blocks of 2**level words look for themselves.

    A run of period q is q words longer than its stretch of words that occur
    again q words later.  That stretch contains an aligned block if it has
    twice the block's length less one.
    """

    def level(distance: int) -> int:
        return (max(min_length, 2 * distance) - distance + 1).bit_length() - 2

    first = 1
    while 2 * first <= longest:
        at = level(first)
        last = first
        if 2 * first >= min_length:
            last = 2 ** (at + 2) - 2
        else:
            while 2 * (last + 1) < min_length and level(last + 1) == at:
                last += 1
        # Occurrences are a progression in windows no longer than the block.
        for start in range(first, last + 1, 1 << at):
            yield at, start, min(start + (1 << at) - 1, last)
        first = last + 1


def _shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from ``a`` and ``b`` on (step 1), or before them (step -1)."""
    length = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        size = 1 << level
        if step > 0:
            same = ranks[level][a + length] == ranks[level][b + length]
        else:
            # Before the first word stands a marker, so factors that would begin there differ.
            left = a - length - size
            inside = np.maximum(left, 0)
            same = (left >= 0) & (ranks[level][inside] == ranks[level][inside + b - a])
        length += np.where(same, size, 0)
    return length


def find_runs(words: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs as rows (start, end, period), ordered by start, then end.

    ``words`` begins and ends with markers, which occur once each; ``longest``
    is the greatest number of words between two markers.
    """
    ranks = factor_ranks(words)
    order = np.empty(len(words), np.int64)
    order[ranks[-1]] = np.arange(len(words))
    occurrences = WaveletMatrix(order)
    found = [np.zeros((0, 3), np.int64)]
    for level, first, last in distance_windows(longest, min_length):
        if level >= len(ranks) - 1:  # No factor of that length occurs twice.
            continue
        block = np.arange(0, len(words), 1 << level)
        start = ranks[level][block].astype(np.int64)
        end = start + np.bincount(ranks[level], minlength=len(words))[start]
        often = end - start > 1
        block, start, end = block[often], start[often], end[often]
        before = occurrences.below(start, end, np.minimum(block + first, len(words)))
        count = occurrences.below(start, end, np.minimum(block + last + 1, len(words))) - before
        hit = count > 0
        block, start, end, before, count = block[hit], start[hit], end[hit], before[hit], count[hit]
        near = occurrences.ranked(start, end, before)
        step = occurrences.ranked(start, end, np.minimum(before + 1, end - start - 1)) - near
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        again = np.repeat(near, count) + nth * np.repeat(step, count)
        block = np.repeat(block, count)
        period = again - block
        run = np.stack([block - _shared(ranks, block, again, -1), again + _shared(ranks, block, again, 1), period], axis=1)
        found.append(run[run[:, 1] - run[:, 0] >= np.maximum(min_length, 2 * period)])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period has the same reach; the smallest comes first.
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    return runs[new]


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Find the runs of every ``text`` and keep only their first period.

    Words are what stands between ASCII white space.  Returns one row per row:
    ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in
    words, ordered by start, then period) and ``collapsed``, the words that no
    run holds after its first period, joined by one space.  NULL and blank
    texts have no words and no runs.  Runs may overlap.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def make():
        def each(columns):
            ids, texts = columns
            split = [(text or b"").split() for text in texts]
            codes = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
            sizes = np.array([len(words) for words in split])
            # Every text stands between two markers.
            marker = np.cumsum(np.append(0, sizes + 1))
            words = np.empty(marker[-1] + 1, np.int64)
            text_words = np.ones(len(words), bool)
            text_words[marker] = False
            words[marker] = len(codes) + np.arange(len(marker))
            words[text_words] = np.fromiter(map(codes.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
            runs = find_runs(words, int(sizes.max(initial=0)), min_length)
            change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words)) - np.bincount(runs[:, 1], minlength=len(words))
            kept = np.cumsum(change) == 0
            place = np.searchsorted(runs[:, 0], marker)
            for i, text in enumerate(split):
                own = runs[place[i] : place[i + 1]]
                begin = marker[i] + 1
                if len(own):
                    n, text = len(text), compress(text, kept[begin : begin + len(text)].tolist())
                    own = sorted((a - begin, p, b - a) for a, b, p in own.tolist())
                else:
                    n = len(text)
                yield ids[i], n, [{"start": a, "length": n, "period": p} for a, p, n in own], b" ".join(text)

        return each

    schema = (
        f"doc_id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
        "collapsed binary"
    )
    found = map_rows(docs.select("doc_id", "text"), make, schema, SEARCHED_ROWS, SEARCHED_BYTES)
    return found.withColumn("collapsed", found["collapsed"].cast("string"))


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line about the runs of every text, from what ``collapse_runs`` returns.

    ``n_runs``; ``start, length, period, exponent_milli`` (thousandths of
    periods) of the longest run, the first of equally long ones, NULL without
    runs; ``runs_sha256`` of all runs, a line ``start,length,period`` each; and
    ``collapsed_sha256``.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"]))
    longest = found.withColumn("_longest", F.array_min(order))
    start, length, period = F.col("_longest.start"), -F.col("_longest.less"), F.col("_longest.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
