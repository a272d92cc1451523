"""Content-defined chunk boundaries.

A gear hash runs over the bytes of a text; a boundary lies where the hash of
the last 32 bytes is small.  Equal passages therefore get equal boundaries
wherever they stand, and an edit moves only the boundaries next to it.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One pseudo-random 32-bit value per byte value.
GEAR = (mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: ``h = (h << 1) + GEAR[byte]`` in 32 bits.

    A byte is shifted out after 32 steps, so the hash is a sum over the last
    32 bytes; doubling the summed length five times gives it for all positions
    at once.
    """
    h = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return h


class ChunkSizes(NamedTuple):
    """Bytes of a chunk: never under ``least`` (but at the end), ``usual`` on average, never over ``most``."""

    least: int
    usual: int
    most: int


def chunk_ends(data: bytes, sizes: ChunkSizes) -> list[int]:
    """End offsets of the chunks of ``data``; none for empty data.

    Boundaries are normalised: before the usual size only one hash in
    ``4 * usual`` counts, after it one in ``usual / 4``, which draws chunk
    lengths towards the usual size.
    """
    n = len(data)
    if n <= sizes.least:
        return [n] if n else []
    h = gear_hash(np.frombuffer(data, np.uint8))
    easy = np.flatnonzero(h < np.uint32(2**32 * 4 // sizes.usual))
    hard = (easy[h[easy] < np.uint32(2**30 // sizes.usual)] + 1).tolist()
    easy = (easy + 1).tolist()
    ends, start = [], 0
    while n - start > sizes.least:
        i = bisect_left(hard, start + sizes.least)
        if i < len(hard) and hard[i] <= start + sizes.usual:
            end = hard[i]
        else:
            i = bisect_left(easy, start + sizes.usual)
            end = min(easy[i] if i < len(easy) else n, start + sizes.most, n)
        ends.append(end)
        start = end
    if start < n:
        ends.append(n)
    return ends
