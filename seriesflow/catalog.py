"""Job discovery and metadata for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from seriesflow import plans, streaming

Job = Callable[..., DataFrame]


def _is_job_function(name: str, function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name.

    A job is a public function whose first two parameters are `spark` and `data_dir`.
    """
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs.update(
                (name, job) for name, job in functions if _is_job_function(name, job)
            )
    return dict(sorted(jobs.items()))


def accepts_warehouse(job: Job) -> bool:
    """Return whether the job has a `warehouse` parameter."""
    return "warehouse" in inspect.signature(job).parameters


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
