"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.queries import (
    cards,
    changelog,
    changes,
    estimates,
    landing,
    ledger,
    snapshots,
    statements,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        landing,
        ledger,
        statements,
        cards,
        snapshots,
        changes,
        changelog,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
