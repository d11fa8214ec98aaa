"""Submitting independent Spark jobs at the same time.

Fitting several small models one after another leaves most executors idle;
each fit is its own chain of Spark jobs, so running them from separate driver
threads lets the scheduler interleave their tasks. Results come back in the
order of the given names.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def in_parallel(jobs: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    if len(jobs) <= 1:
        return {name: fn() for name, fn in jobs.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(jobs))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}
