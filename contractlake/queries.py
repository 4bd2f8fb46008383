"""Registry of all built-in queries over a directory of source tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contractlake.agronomy import queries as agronomy
from contractlake.models import queries as models
from contractlake.plans import queries as plans
from contractlake.quality import queries as quality
from contractlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, streaming, quality, agronomy, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
