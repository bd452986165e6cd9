"""Registry of queries by name. Each takes a SparkSession and a folder of tables and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scopeline.analytics import queries as analytics
from scopeline.models import queries as models
from scopeline.plans import queries as plans
from scopeline.quality import queries as quality
from scopeline.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
