"""Discovery of named queries for the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from balcao.plans import (
    analysis,
    classification,
    data_page,
    deliveries,
    estimates,
    etl,
    finance,
    overview,
    quality,
    store_app,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    etl,
    deliveries,
    quality,
    overview,
    data_page,
    analysis,
    finance,
    store_app,
    upkeep,
    streams,
    classification,
    estimates,
)


def get_named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no exact expected result, as with approximations."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
