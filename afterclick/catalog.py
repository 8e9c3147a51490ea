"""Discovery of the library's entry points."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "afterclick.plans",
    "afterclick.reports",
    "afterclick.streaming",
    "afterclick.models",
)


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, reports and models by name: functions whose first parameters are ``spark`` and ``data_dir``."""
    registry = {}
    for package in map(import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    registry[name] = function
    return registry
