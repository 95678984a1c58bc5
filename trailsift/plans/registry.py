"""Plan discovery and reference SQL lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailsift import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return this package's public functions with signature ``(spark, data_dir)``, by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = [*inspect.signature(function).parameters]
            if not name.startswith("_") and parameters == ["spark", "data_dir"]:
                plans_by_name[name] = function
    return dict(sorted(plans_by_name.items()))


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB SQL, or None for ML, sampled or approximate results."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
