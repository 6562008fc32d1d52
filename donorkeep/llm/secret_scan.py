"""Detect credentials using only SQL functions, and classify them by ownership across the corpus.

A value shared by many owners is treated as a documentation example. A random-looking value with a single owner may
be live. Values are hashed on detection, so no plaintext credential is shuffled, stored or returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from donorkeep.frames import aggregate_by
from donorkeep.llm import spans
from donorkeep.llm.spans import let, regex_literal
from donorkeep.sources.storage import materialize

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SHARED = "shared"
LIVE = "live"
MAX_EXAMPLE_OWNERS = 3

_MIN_ENTROPY_BITS = 2.5
# Common placeholders used instead of a real credential.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|password|xxxx|12345678"


@dataclass(frozen=True)
class Detector:
    """Detects a credential as capture ``group`` of the Java regex ``pattern``, with at least ``min_length`` characters.

    The span covers the whole match. ``clue`` is a substring present in every match, used as a prefilter.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    clue: str = ""

    def candidates(self) -> str:
        secret = (
            f"regexp_extract(hit.value, {regex_literal(self.pattern)}, {self.group})"
            if self.group
            else "hit.value"
        )
        looks_random = f"{_entropy_expr()} >= {_MIN_ENTROPY_BITS} and not secret rlike {regex_literal(_PLACEHOLDER_PATTERN)}"
        candidate = f"""struct('{self.kind}' as kind, hit.start, hit.end, sha2(secret, 256) as secret_sha256,
            {looks_random} as looks_random)"""
        matches = f"filter({spans.regex_spans('text', self.pattern, self.clue)}, hit -> length({secret}) >= {self.min_length})"
        return f"transform({matches}, hit -> {let('secret', secret, candidate)})"


def _entropy_expr() -> str:
    """Build a SQL expression for the Shannon entropy of ``secret``, in bits per character."""
    frequency = "1 - length(replace(secret, symbol)) / length(secret)"
    frequencies = f"transform(array_distinct(split(secret, '')), symbol -> {frequency})"
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"


CORE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", clue="AKIA"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
# Published token formats, and contexts where a credential appears without a key name.
EXTENDED_DETECTORS = (
    Detector(
        "prefixed_token", r"(?:gh[opsur]|[rs]k_live|npm|hf)_[A-Za-z0-9]{24,}", clue="_"
    ),
    Detector("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}", clue="xox"),
    Detector(
        "web_token",
        r"eyJ(?<![\w-]...)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        clue="eyJ",
    ),
    Detector("bearer", r"Bearer ([\w.~+/=-]{20,})", 1, clue="Bearer "),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 6, clue="://"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        1,
        40,
        clue="PRIVATE KEY",
    ),
)


def ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct ``repositories`` and ``owners`` per ``secret_sha256``, treating null as a distinct name.

    Each level is partially aggregated before its shuffle, so even a hot key in a third of the corpus overloads no task.
    """
    locations = candidates.select("secret_sha256", "owner", "repository").distinct()
    per_owner = aggregate_by(
        locations, ["secret_sha256", "owner"], "count(*) as repositories"
    )
    return aggregate_by(
        per_owner,
        ["secret_sha256"],
        "sum(repositories) as repositories",
        "count(*) as owners",
    )


def scan(
    documents: DataFrame,
    repository_expr: str = "repository",
    owner_expr: str = "owner",
    detectors: Sequence[Detector] = CORE_DETECTORS + EXTENDED_DETECTORS,
    example_owner_threshold: int = MAX_EXAMPLE_OWNERS,
) -> DataFrame:
    """Return ``doc_id`` and credential ``findings`` for each input row, sorted by start offset, then detector order.

    ``repository_expr`` and ``owner_expr`` are SQL expressions. A finding has ``kind``, ``start`` and ``end``
    (zero-based code points, end exclusive), ``secret_sha256``, the counts of ``repositories`` and ``owners`` with that
    value, and the first matching ``verdict``:

    - ``example``: at least ``example_owner_threshold`` owners have it;
    - ``placeholder``: it has low entropy or matches a placeholder pattern;
    - ``shared``: several owners have it, for example after a fork;
    - ``live``: one owner has it, in any number of repositories.

    Null and empty texts have no findings. Rows with null or duplicate ids remain separate, and duplicates do not
    inflate owner counts. Extra columns are ignored, empty input gives empty output, and long texts are scanned in full.
    """
    candidates_expr = (
        f"concat({', '.join(detector.candidates() for detector in detectors)})"
    )
    scanned = documents.selectExpr(
        "doc_id",
        f"string({repository_expr}) as repository",
        f"string({owner_expr}) as owner",
        f"{spans.sort_spans(candidates_expr, [detector.kind for detector in detectors])} as candidates",
        "monotonically_increasing_id() as row_id",
    )
    scanned = materialize(scanned, "secret-candidates")
    candidates = scanned.selectExpr(
        "* except (candidates)", "posexplode(candidates) as (place, found)"
    )
    candidates = candidates.selectExpr("* except (found)", "found.*")
    verdict_expr = f"""case when owners >= {example_owner_threshold} then '{EXAMPLE}' when not looks_random then '{PLACEHOLDER}'
        when owners > 1 then '{SHARED}' else '{LIVE}' end"""
    # Materialize the counts so Spark knows their size and can split skewed partitions on the candidate side of the join.
    classified = candidates.join(
        materialize(ownership(candidates), "ownership"), "secret_sha256"
    ).selectExpr(
        "row_id",
        "doc_id",
        "place",
        f"struct(kind, start, end, secret_sha256, repositories, owners, {verdict_expr} as verdict) as finding",
    )
    findings_expr = (
        "sort_array(collect_list(struct(place, finding))).finding as findings"
    )
    without_findings = scanned.filter("size(candidates) = 0").selectExpr(
        "doc_id", "array() as findings"
    )
    return (
        aggregate_by(classified, ["row_id", "doc_id"], findings_expr)
        .drop("row_id")
        .unionByName(without_findings)
    )
