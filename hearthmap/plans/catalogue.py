"""Registry of built-in jobs, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthmap.plans import (
    distributions,
    extracts,
    features,
    geometry,
    maps,
    models,
    profiles,
    proximity,
    storage,
    trends,
    valuation,
)

_MODULES = (
    storage,
    extracts,
    profiles,
    trends,
    distributions,
    geometry,
    maps,
    proximity,
    features,
    models,
    valuation,
)

# A job is a public function whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
