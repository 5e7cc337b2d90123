"""Discovery of report and job entry points by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import jobs, models, plans, streaming


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only positional parameters are ``spark`` and ``source``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, jobs, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_entry_point(function)
    }


def options(function: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return an entry point's keyword-only parameters."""
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _is_entry_point(function: Callable) -> bool:
    return not function.__name__.startswith("_") and inspect.getfullargspec(
        function
    ).args == ["spark", "source"]
