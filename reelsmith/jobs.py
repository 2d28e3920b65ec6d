"""Registry of built-in jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelsmith.plans import (
    analytics,
    checks,
    cleaning,
    learning,
    loading,
    maintenance,
    reports,
)
from reelsmith.streaming import replays

# A job is any public function defined in these modules and annotated to return a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        cleaning,
        loading,
        reports,
        checks,
        maintenance,
        analytics,
        learning,
        replays,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and function.__annotations__.get("return") == "DataFrame"
    and not name.startswith("_")
}
