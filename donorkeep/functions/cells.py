"""Parsers for manually entered cells. Invalid values become null instead of raising, even in ANSI mode."""

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _extract_full_match(cell: str, pattern: str) -> str:
    """Extract group 1 if the pattern matches the whole cell, ignoring outer whitespace; otherwise an empty string."""
    return rf"regexp_extract(string({cell}), r'\A(?U:\s*){pattern}(?U:\s*)\z', 1)"


def as_typed(cell: str) -> str:
    return cell


def tidy_text(cell: str) -> str:
    """Collapse each run of Unicode whitespace to one space and trim, preserving case."""
    return rf"trim(regexp_replace({cell}, r'(?U)\s+', ' '))"


def parse_date(cell: str) -> str:
    """Parse a valid yyyy-MM-dd date. A valid time of day may follow and is discarded."""
    date_str = _extract_full_match(cell, f"({_DATE_PATTERN})(?:{_TIME_PATTERN})?")
    return f"try_cast({date_str} as date)"


def parse_number(cell: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number_str = _extract_full_match(cell, f"({_DECIMAL_PATTERN})")
    return f"nullif(nullif(try_cast(nullif({number_str}, '') as double), double('inf')), double('-inf'))"
