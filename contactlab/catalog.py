"""Every named query of the library, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contactlab.plans import (
    calibration,
    class_file,
    contact_accuracy,
    contact_maps,
    drift,
    jobs,
    model_runs,
    model_selection,
    models,
    quality,
    score_feed,
    training_sets,
    wide_export,
)
from contactlab.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    contact_accuracy,
    class_file,
    score_feed,
    wide_export,
    model_runs,
    models,
    jobs,
    quality,
    drift,
    contact_maps,
    training_sets,
    model_selection,
    calibration,
    streams,
]


def queries() -> dict[str, Query]:
    """Public functions of the plan modules taking (spark, data_dir) and returning a DataFrame."""
    found: dict[str, Query] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "data_dir"):
                continue
            if code.co_argcount - len(fn.__defaults__ or ()) != 2:
                continue
            if getattr(fn, "__annotations__", {}).get("return") not in (DataFrame, "DataFrame"):
                continue
            found[name] = fn
    return found
