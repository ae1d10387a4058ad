"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumeline.plans.air import queries as air
from plumeline.plans.archive import queries as archive
from plumeline.plans.feed import queries as feed
from plumeline.plans.models import queries as models
from plumeline.plans.sensors import queries as sensors
from plumeline.plans.spatial import queries as spatial
from plumeline.plans.topics import queries as topics
from plumeline.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (feed, topics, streaming, archive, air, sensors, spatial, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
