"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    bars,
    datasets,
    downloads,
    evaluation,
    feed,
    indicators,
    jobs,
    models,
    streams,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        jobs,
        bars,
        downloads,
        indicators,
        datasets,
        feed,
        models,
        evaluation,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
