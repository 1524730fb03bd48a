"""Registry of jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from wickline import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name.

    A job is a public function that requires only `spark` and `data_dir` and returns a DataFrame.
    """
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(importlib.import_module(module_info.name))
    return registry


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, excluding imported ones."""
    candidates = {
        name: member for name, member in vars(module).items() if _is_job(member)
    }
    return {
        name: job
        for name, job in candidates.items()
        if job.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )
