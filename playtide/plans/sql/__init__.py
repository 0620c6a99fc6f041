"""DuckDB SQL reference implementations of the named queries, used to verify results in tests.

The statements favour clarity over speed and share no code with the Spark jobs. They expect the
input tables as views and return timezone-naive UTC timestamps. ``{{name}}`` is a placeholder for
the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load a SQL file, recursively expanding its placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
