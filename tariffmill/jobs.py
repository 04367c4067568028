"""Job discovery. A job is a public function whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tariffmill import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_")
        and _is_job(member)
        and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
