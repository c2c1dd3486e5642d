"""Submitting independent Spark actions as concurrent jobs.

A job made of several small, independent actions (one write per report, one
per landed table) leaves most executor slots idle if the actions run one
after another.  Started from separate threads, their Spark jobs share the
executors; the scheduler still runs every task of every job.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import InheritableThread

T = TypeVar("T")


def run_together(actions: list[Callable[[], T]]) -> list[T]:
    """Run ``actions`` at once and return their results in order; the first
    failure is raised after all of them have finished."""
    results: list = [None] * len(actions)
    errors: list[BaseException] = []

    def guarded(i: int, action: Callable[[], T]) -> None:
        try:
            results[i] = action()
        except BaseException as e:
            errors.append(e)

    threads = [InheritableThread(target=guarded, args=(i, a)) for i, a in enumerate(actions)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return results
