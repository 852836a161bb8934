"""Submitting independent Spark jobs together.

A load writes several tables that do not depend on each other (eight
snapshots, seven silver tables, four dimensions).  Submitted one after the
other, a small table's job leaves most of the cluster idle while the next
one waits; submitted from several driver threads, Spark runs their tasks
side by side.  Each job is still planned and executed by Spark; only the
submission is concurrent.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

T = TypeVar("T")

# Most jobs submitted at once.
MAX_CONCURRENT_JOBS = 8


def run_together(tasks: dict[str, Callable[[], T]], max_jobs: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run independent job-submitting callables concurrently; results keyed as given.

    The first failure is raised after all submitted work has finished.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = {name: pool.submit(copy_context().run, task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}
