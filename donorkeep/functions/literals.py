"""Convert Python values to SQL literals. Safe for arbitrary values taken from the data."""

import json
from collections.abc import Iterable
from datetime import date


def nested_literal(value: list | dict, sql_type: str) -> str:
    """Encode an array, map or struct as a ``from_json`` call, which Catalyst constant-folds into one literal.

    Single quotes and dollar signs are JSON-escaped so they cannot affect SQL parsing or variable substitution.
    """
    json_str = (
        json.dumps(value, default=str).replace("'", r"\u0027").replace("$", r"\u0024")
    )
    return f"from_json(r'{json_str}', '{sql_type}')"


def string_array_literal(values: Iterable[str]) -> str:
    return nested_literal(list(values), "array<string>")


def date_literal(value: date | None) -> str:
    return "date(null)" if value is None else f"date'{value.isoformat()}'"


def double_literal(number: float) -> str:
    return f"double('{float(number)!r}')"
