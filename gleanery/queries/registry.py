"""Registry for looking up queries by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from gleanery.queries import (
    catalog,
    insights,
    models,
    records,
    replies,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in pipeline order."""
    return {
        name: member
        for module in (replies, records, catalog, reports, insights, models, streams)
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
