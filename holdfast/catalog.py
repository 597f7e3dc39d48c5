"""Discovery of job and report entry points."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast import plans, streaming


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports by name: public non-reader functions from `(spark, inputs)` to a DataFrame."""
    entry_points = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            entry_points |= {
                name: function
                for name, function in functions
                if _is_entry_point(function)
            }
    return dict(sorted(entry_points.items()))


def _is_entry_point(function: Callable) -> bool:
    """Check whether a function is an entry point. Extra required parameters must be paths, e.g. to a saved model."""
    signature = inspect.signature(function)
    required_params = [p for p in signature.parameters.values() if p.default is p.empty]
    return (
        [p.name for p in required_params if p.annotation is not str]
        == ["spark", "inputs"]
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith(("_", "read_", "stream_"))
    )
