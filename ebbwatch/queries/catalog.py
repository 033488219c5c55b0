"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbwatch.queries import (
    auditing,
    behaviour,
    delivery,
    eligibility,
    learning,
    lifecycle,
    loading,
    monitoring,
    reporting,
    scoring,
    streams,
)

QUERY_MODULES = (
    loading,
    behaviour,
    eligibility,
    learning,
    scoring,
    monitoring,
    lifecycle,
    reporting,
    auditing,
    delivery,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
