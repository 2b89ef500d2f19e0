"""Job discovery and lookup by name.

A job is any public function whose first two parameters are ``spark`` and ``data_dir``, whose other
parameters have defaults, and which returns a DataFrame. Jobs need no explicit registration.
"""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "reports",
    "plans",
    "events",
    "analysis",
    "quality",
    "streaming",
    "models",
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return required_params == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs_by_name = {}
    for package in (import_module(f"readtrail.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if member.__module__ == module.name and _is_job(member):
                    jobs_by_name[name] = member
    return jobs_by_name
