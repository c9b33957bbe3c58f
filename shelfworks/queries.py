"""Registry of all queries that run on a folder of tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfworks.plans.changes import queries as changes
from shelfworks.plans.documents import queries as documents
from shelfworks.plans.learning import queries as learning
from shelfworks.plans.matching import queries as matching
from shelfworks.plans.quality import queries as quality
from shelfworks.plans.reports import queries as reports
from shelfworks.plans.staging import queries as staging
from shelfworks.plans.warehouse import queries as warehouse
from shelfworks.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    changes,
    documents,
    staging,
    warehouse,
    streaming,
    quality,
    reports,
    matching,
    learning,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
