"""Serialisation support for running this package's Python functions on executors that do not have it installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they are serialised with each task instead of imported on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
