"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.baskets import queries as baskets
from tillflow.plans.ingest import queries as ingest
from tillflow.plans.landing import queries as landing
from tillflow.plans.live import queries as live
from tillflow.plans.maintenance import queries as maintenance
from tillflow.plans.models import queries as models
from tillflow.plans.quality import queries as quality
from tillflow.plans.reports import queries as reports

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: func
    for module in (
        ingest,
        landing,
        live,
        quality,
        maintenance,
        reports,
        baskets,
        models,
    )
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}
