"""Discovery of jobs and reports by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from shiftbook import models, plans, reports, streaming


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public functions whose first two parameters are ``(spark, data_dir)``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``(spark, data_dir)`` entry points, ordered by package, module and source line."""
    modules = [
        import_module(module_info.name)
        for package in (plans, reports, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
