"""Serialization support so that executor-side Python helpers do not depend on worker setup."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so workers need not install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
