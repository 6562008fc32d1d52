"""Builders for SQL expressions that turn regex matches into spans. The expressions run row by row in the JVM.

A span has ``start`` and ``end`` in code points and ``byte_start`` and ``byte_end`` in UTF-8 bytes. All offsets are
zero-based and end-exclusive. No step is quadratic in the text length or the number of matches.
"""

from collections.abc import Sequence

from donorkeep.functions.literals import string_array_literal

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_MAX_BYTES_PER_CHARACTER = 4


def regex_literal(pattern: str) -> str:
    """Quote a regex pattern as a raw SQL string literal."""
    return "r'" + pattern.replace("'", r"\x27") + "'"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine_template: str) -> str:
    """Compute an inclusive prefix scan over a non-empty array of non-negative numbers in O(log n) passes.

    ``combine_template`` is an associative expression with two ``{}`` placeholders for its operands.
    """
    combined = combine_template.format(
        "own", "coalesce(get(so_far, slot - shiftleft(1, pass)), 0)"
    )
    passes = f"sequence(0, int(log2(size({values}))))"
    return f"aggregate({passes}, {values}, (so_far, pass) -> transform(so_far, (own, slot) -> {combined}))"


def regex_spans(text: str, pattern: str, prefilter: str = "") -> str:
    """Extract the leftmost non-overlapping matches as spans, each with its matched ``value``.

    Offsets are cumulative sums of the match and gap lengths. ``prefilter`` is a substring present in every match;
    texts without it are skipped. A null text has no matches.
    """

    def build_end_offsets(length_fn: str) -> str:
        strides = f"transform(found, (value, place) -> {length_fn}(gaps[place]) + {length_fn}(value))"
        return let("strides", strides, prefix_scan("strides", "{} + {}"))

    spans = f"""transform(found, (value, place) -> named_struct(
        'start', ends[place] - length(value), 'end', ends[place],
        'byte_start', byte_ends[place] - octet_length(value), 'byte_end', byte_ends[place],
        'value', value))"""
    with_offsets = let(
        "ends",
        build_end_offsets("length"),
        let("byte_ends", build_end_offsets("octet_length"), spans),
    )
    with_gaps = let("gaps", f"split({text}, {regex_literal(pattern)})", with_offsets)
    matches = f"if(contains({text}, '{prefilter}'), regexp_extract_all({text}, {regex_literal(pattern)}, 0), array())"
    return let("found", matches, f"if(size(found) > 0, {with_gaps}, array())")


def context(text_bytes: str, span: str) -> str:
    """Extract the characters before and after a span from the text's UTF-8 bytes, including any other matches.

    The byte slices are wide enough that any truncated multi-byte character falls outside the context window.
    """
    bytes_before, bytes_after = (
        _MAX_BYTES_PER_CHARACTER * n_chars
        for n_chars in (_CONTEXT_BEFORE, _CONTEXT_AFTER)
    )
    before = f"substr({text_bytes}, greatest({span}.byte_start - {bytes_before}, 0) + 1, least({span}.byte_start, {bytes_before}))"
    after = f"substr({text_bytes}, {span}.byte_end + 1, {bytes_after})"
    return f"right(string({before}), {_CONTEXT_BEFORE}) || ' ' || left(string({after}), {_CONTEXT_AFTER})"


def sort_spans(spans: str, kinds: Sequence[str]) -> str:
    """Sort spans by start offset, then by the position of their ``kind`` in ``kinds``."""
    keyed = f"transform({spans}, span -> struct(span.start, array_position({string_array_literal(kinds)}, span.kind), span))"
    return f"transform(sort_array({keyed}), keyed -> keyed.span)"


def running_max_end(spans: str) -> str:
    """Compute the maximum ``byte_end`` preceding each of the sorted spans, followed by the overall maximum."""
    return let(
        "stops",
        f"array_prepend({spans}.byte_end, 0)",
        prefix_scan("stops", "greatest({}, {})"),
    )


def drop_covered(spans: str, protected_kinds: Sequence[str]) -> str:
    """Drop spans contained in an earlier span, unless their kind is in ``protected_kinds``. Spans must be sorted."""
    predicate = f"array_contains({string_array_literal(protected_kinds)}, span.kind) or span.byte_end > reached[place]"
    return let(
        "listed",
        spans,
        let(
            "reached",
            running_max_end("listed"),
            f"filter(listed, (span, place) -> {predicate})",
        ),
    )


def format_spans(spans: str) -> str:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
