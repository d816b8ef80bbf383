"""Registry of the jobs available from the CLI."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}
SELF_WRITING_JOBS: set[str] = set()


def job(function: Job) -> Job:
    """Register a function as a job under its name, with its docstring as help text. The CLI writes its result."""
    JOBS[function.__name__] = function
    return function


def storing_job(function: Job) -> Job:
    """Register a job that writes its own main output, so the CLI does not write a second copy."""
    SELF_WRITING_JOBS.add(function.__name__)
    return job(function)
