"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockpot import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs exported by the modules in :mod:`stockpot.plans`, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }
