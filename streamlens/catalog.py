"""Discover queries and streaming jobs in ``streamlens.plans`` or other modules, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from streamlens import plans


def discover_queries(modules: Sequence[ModuleType] = ()) -> dict[str, Callable]:
    return _find_functions_by_signature(modules, "spark", "data_dir")


def discover_streaming_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Callable]:
    jobs = _find_functions_by_signature(
        modules, "spark", "source", "output", "checkpoint"
    )
    return {name.removesuffix("_job"): job for name, job in jobs.items()}


def _find_functions_by_signature(
    modules: Sequence[ModuleType], *leading_params: str
) -> dict[str, Callable]:
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = modules or [
        importlib.import_module(module.name) for module in module_infos
    ]
    return {
        name: fn
        for module in modules
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and tuple(inspect.signature(fn).parameters)[: len(leading_params)]
        == leading_params
    }
