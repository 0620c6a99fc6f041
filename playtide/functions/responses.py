"""Column expressions for parsing raw HTTP responses."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_troubled",
}
# Randomize the envelope's field names so a response body cannot spoof them.
_VALUES, _END = (f"{name}_{uuid.uuid4().hex}" for name in ("values", "end"))


def is_http_success() -> Column:
    """Return whether ``http_status`` is below 400, or null if no response was received."""
    return F.col("http_status") < 400


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse ``fields`` from JSON, returning null unless the text is exactly one valid object.

    Fields with mismatched types are null. Spark's parser ignores content after the first value,
    so the text is wrapped in an array with a sentinel that must parse as the second element.
    The parser also tolerates both type and syntax errors. When it flags a corrupt record, a second
    parse without type conversion distinguishes the two.
    """
    envelope = F.concat(
        F.lit(f'{{"{_VALUES}":['), text, F.lit(f',{{"{_END}":true}}]}}')
    )

    def parse_envelope(fields_ddl: str) -> Column:
        schema = f"{_VALUES} ARRAY<STRUCT<{fields_ddl}>>, _troubled STRING"
        return F.from_json(envelope, schema, _STRICT_JSON)

    def is_well_formed(parsed: Column) -> Column:
        return parsed["_troubled"].isNull() & F.get(parsed[_VALUES], 1)[_END]

    def extract_payload(parsed: Column) -> Column:
        is_valid = is_well_formed(parsed) | evaluate_once(
            parse_envelope(f"{_END} BOOLEAN"), is_well_formed
        )
        return F.when(is_valid, F.get(parsed[_VALUES], 0).dropFields(_END))

    return evaluate_once(parse_envelope(f"{fields}, {_END} BOOLEAN"), extract_payload)
