"""Catalog of built-in queries. Each takes a SparkSession and a directory of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.models import queries as models
from eventlens.plans.avrofiles import queries as avrofiles
from eventlens.plans.joblogs import queries as joblogs
from eventlens.plans.jobreports import queries as jobreports
from eventlens.plans.records import queries as records
from eventlens.plans.series import queries as series
from eventlens.plans.sessions import queries as sessions
from eventlens.plans.transfer import queries as transfer
from eventlens.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    joblogs,
    jobreports,
    sessions,
    series,
    records,
    avrofiles,
    transfer,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
