"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playtide.plans import (
    dashboard,
    history,
    ingest,
    models,
    movers,
    rules,
    streams,
    upkeep,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in (
            ingest,
            dashboard,
            movers,
            upkeep,
            rules,
            history,
            streams,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
