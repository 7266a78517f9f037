"""Discovery of jobs that run on a data directory.

A job is any public function in ``plans``, ``streaming`` or ``models`` whose first parameters are
``spark`` and ``data_dir``, so new jobs need no registration.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from learnflow import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in module order."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming, models)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def get_job_parameters(job: Job) -> dict[str, object]:
    """Return a job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
