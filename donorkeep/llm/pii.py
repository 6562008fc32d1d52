"""Detect and redact PII using only built-in SQL functions, without a shuffle.

A recogniser's regex finds candidate spans, its validator filters them, and context words raise or lower their score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from donorkeep.llm import spans
from donorkeep.llm.spans import let, regex_literal

MIN_SCORE = 0.5

_SUPPORT, _DOUBT = 0.35, 0.2
# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "serial",
    "order",
    "invoice",
    "isbn",
    "sku",
    "tracking",
)

_DIGITS_EXPR = "regexp_replace(hit.value, '[^0-9]', '')"


def _luhn_check(min_digits: int, max_digits: int) -> str:
    """Build an SQL predicate that validates the value's digit count and Luhn checksum."""
    digit = "(ascii(substr(digits, -place, 1)) - 48)"
    term = f"if(place % 2 = 1, {digit}, 2 * {digit} - if({digit} > 4, 9, 0))"
    checksum = (
        f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {term})"
    )
    has_valid_length = (
        f"length(digits) >= {min_digits} and length(digits) <= {max_digits}"
    )
    return let(
        "digits", _DIGITS_EXPR, f"if({has_valid_length}, {checksum} % 10 = 0, false)"
    )


def _mod_97_check() -> str:
    """Build the IBAN checksum predicate: move the first four characters to the end, read A as 10, expect 1 mod 97."""
    rotated = "split(replace(substr(hit.value, 5) || left(hit.value, 4), ' '), '')"
    step = "if(symbol <= '9', rest * 10 + ascii(symbol) - 48, rest * 100 + ascii(symbol) - 55) % 97"
    return f"aggregate({rotated}, 0, (rest, symbol) -> {step}) = 1"


@dataclass(frozen=True)
class Recogniser:
    """A PII rule: a Java regex ``pattern``, an SQL ``validator`` on ``hit.value``, and a base ``score`` before context.

    ``mask`` replaces the span in redacted text. ``clue`` is a substring that every match contains.
    """

    kind: str
    mask: str
    pattern: str
    score: float
    context_words: Sequence[str]
    validator: str = "true"
    clue: str = ""

    def spans(self) -> str:
        def context_contains(words: Sequence[str]) -> str:
            return (
                "int(context rlike "
                + regex_literal(rf"(?i)\b(?:{'|'.join(words)})\b")
                + ")"
            )

        score = f"{self.score} + {_SUPPORT} * {context_contains(self.context_words)} - {_DOUBT} * {context_contains(_NEGATIVE_CONTEXT_WORDS)}"
        score = let("context", spans.context("encoded", "hit"), score)
        validated = f"filter({spans.regex_spans('text', self.pattern, self.clue)}, hit -> {self.validator})"
        scored = f"""transform({validated}, hit -> struct('{self.kind}' as kind, hit.start, hit.end, hit.byte_start,
            hit.byte_end, double(least({score}, 1)) as score, '{self.mask}' as mask))"""
        return let("encoded", "binary(text)", scored)


_CARD_CONTEXT_WORDS = ("card", "credit", "debit", "visa", "mastercard", "amex", "cvv")
_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and stack
# overflows on long runs of letters or digits. These recognisers score high enough to be reported in any context.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        "[EMAIL]",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
        clue="@",
    ),
    Recogniser(
        "ip",
        "[IP]",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        ("ip", "address", "host", "client", "login"),
        r"forall(split(hit.value, r'\.'), part -> part rlike r'\A0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])\z')",
    ),
    Recogniser(
        "card",
        "[CARD]",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _CARD_CONTEXT_WORDS,
        _luhn_check(14, 19),
    ),
    Recogniser(
        "phone",
        "[PHONE]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        f"{_DIGITS_EXPR} rlike '^.{{10,15}}$'",
        clue="+",
    ),
)
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        "[IBAN]",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.8,
        ("iban", "account", "bank", "transfer"),
        _mod_97_check(),
    ),
    # The core patterns consume adjacent numbers and then fail validation; these two match only standard digit groups.
    Recogniser(
        "grouped_card",
        "[CARD]",
        r"[2-6](?<![\w.-].)(?:[0-9]{12,15}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)",
        0.6,
        _CARD_CONTEXT_WORDS,
        _luhn_check(13, 16),
    ),
    Recogniser(
        "grouped_phone",
        "[PHONE]",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.6,
        _PHONE_CONTEXT_WORDS,
        clue="+",
    ),
    # These two have no checksum or country code, so they need a context word to reach the score threshold.
    Recogniser(
        "local_phone",
        "[PHONE]",
        r"[(2-9](?<![\w.+-].)(?:(?<=\()[2-9][0-9]{2}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        "[SSN]",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.35,
        ("ssn", "social security", "taxpayer"),
        "not hit.value rlike '^(?:000|666|9)|-00-|-0000'",
        clue="-",
    ),
)


def _build_spans_expr(recognisers: Sequence[Recogniser], min_score: float) -> str:
    candidate_spans = (
        f"concat({', '.join(recogniser.spans() for recogniser in recognisers)})"
    )
    filtered_spans = f"filter({candidate_spans}, span -> span.score >= {min_score})"
    sorted_spans = spans.sort_spans(
        filtered_spans, [recogniser.kind for recogniser in recognisers]
    )
    return spans.drop_covered(
        sorted_spans, [recogniser.kind for recogniser in CORE_RECOGNISERS]
    )


def find(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = CORE_RECOGNISERS + EXTENDED_RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``pii`` column of detected spans with ``kind`` and ``score``, sorted by start and then recogniser order.

    Core spans may overlap; any other span is dropped if an earlier one covers it. Null and empty texts get an empty
    list. All rows, including duplicates, and all columns are preserved, except an existing ``pii`` column. Empty
    input gives empty output. Very long texts are searched without chunking.
    """
    return documents.withColumn("pii", expr(_build_spans_expr(recognisers, min_score)))


def redact(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = CORE_RECOGNISERS + EXTENDED_RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans that ``find`` detects in ``text`` with masks such as ``[EMAIL]``.

    Overlapping spans share the first span's mask. Null texts, texts without PII and all other columns are unchanged.
    """
    # Slice by byte offset, which takes constant time; a code point offset requires a scan from the start of the text.
    preceding_text = (
        "string(substr(bytes, reached[place] + 1, span.byte_start - reached[place]))"
    )
    segments = f"transform(masked, (span, place) -> if(span.byte_start < reached[place], '', {preceding_text} || span.mask))"
    joined = f"array_join({segments}, '') || string(substr(bytes, element_at(reached, -1) + 1))"
    redacted = let(
        "bytes", "binary(text)", let("reached", spans.running_max_end("masked"), joined)
    )
    text_expr = let(
        "masked",
        _build_spans_expr(recognisers, min_score),
        f"if(size(masked) = 0, text, {redacted})",
    )
    return documents.withColumn("text", expr(text_expr))
