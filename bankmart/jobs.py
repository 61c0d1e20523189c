"""Job discovery.

A job is a public function that takes ``(spark, data_dir, settings)`` and returns a DataFrame. Any
job defined in the packages below is automatically available on the command line.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from bankmart import models, plans, reports, streaming

_JOB_PARAMETERS = ["spark", "data_dir", "settings"]


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, ordered by the module that defines them."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, reports, models, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == _JOB_PARAMETERS
    }
