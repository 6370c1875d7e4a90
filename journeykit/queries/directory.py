"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from journeykit.queries import (
    audience,
    conversion,
    evaluation,
    features,
    ingestion,
    journeys,
    live,
    modelling,
    reports,
    samples,
    sessions,
    upkeep,
)

TOPICS = (
    ingestion,
    samples,
    sessions,
    journeys,
    conversion,
    audience,
    reports,
    features,
    modelling,
    evaluation,
    upkeep,
    live,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``TOPICS`` modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
