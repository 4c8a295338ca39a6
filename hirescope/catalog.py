"""Discovery of the queries and jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirescope import jobs, learning, plans, streaming


def get_runnables() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, jobs, streaming, learning)
        for module in pkgutil.iter_modules(package.__path__)
    )
    members = (
        member
        for module in modules
        for member in inspect.getmembers(module, _is_runnable)
    )
    return dict(sorted(dict(members).items()))


def _is_runnable(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name for name, arg in signature.parameters.items() if arg.default is arg.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
