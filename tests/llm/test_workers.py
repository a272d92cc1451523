"""Memory that a finished task no longer needs goes back to the machine."""

from __future__ import annotations

import resource

from learnlog.llm.workers import release_memory


def resident_bytes() -> int:
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * resource.getpagesize()


def test_released_memory_leaves_the_process():
    release_memory()
    before = resident_bytes()
    # One kept object after the others holds all of them in the process otherwise.
    held = [bytes(2000) for _ in range(50_000)]
    kept = held[-1]
    del held
    release_memory()
    assert resident_bytes() - before < 20 * 2**20 and len(kept) == 2000
