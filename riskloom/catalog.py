"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.analysis import queries as analysis
from riskloom.estimates import queries as estimates
from riskloom.history import queries as history
from riskloom.jobs import queries as jobs
from riskloom.models import queries as models
from riskloom.plans import queries as plans
from riskloom.quality import queries as quality
from riskloom.streaming import queries as streaming

Queries = dict[str, Callable[..., DataFrame]]


def discover_queries(*modules: ModuleType) -> Queries:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    plans, analysis, quality, history, jobs, streaming, estimates, models
)
