"""Tests for PII and secret detection. All addresses, numbers and keys below are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from donorkeep.llm import pii, queries, secret_scan
from tests.llm.corpus import (
    documents,
    with_conflicting_columns,
    with_edge_case_rows,
    write_tables,
)
from tests.support import make_dataframe, get_physical_plan

CARD = "4111111111111111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "\n",
        ".",
        "-",
        "_",
        "+",
        "@",
        "(",
        ")",
        "=",
        ":",
        "'",
        '"',
        "😀",
        "é",
        "x",
        "0",
        "7",
        "256",
    ],
    *[
        "a@b.c",
        "10.0.0.1",
        "0001.2.3.255",
        CARD,
        "4111 1111-1111 1111",
        "+1 (202) 555-0143",
        "+4912345",
    ],
    *[
        "token",
        "PassWord = ",
        "api_key:",
        "toKen=",
        "AKIA",
        "ABCDEF012345",
        "0123456789abcdef" * 2,
        "abcdef01",
    ],
]


def _compute_reference_report(
    doc_id: int | None, text: str | None, rules: dict
) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = Counter(kind for _, _, kind, _ in spans)
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        doc_id,
        *[counts[kind] for kind in rules],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.personal_data_findings, PII_RULES),
        (queries.secret_findings, SECRET_RULES),
    ],
)
def test_core_spans_match_regex_reference_without_python_udfs(
    spark, tmp_path, query, kinds
):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(600)
    )
    result_df = query(spark, write_tables(tmp_path, documents=rows))
    expected = Counter(_compute_reference_report(*row, kinds) for row in rows)
    assert Counter(row[: len(kinds) + 2] for row in result_df.collect()) == expected
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(result_df))


def test_scales_to_long_runs_and_many_matches(spark, tmp_path):
    texts = [
        "1" * 400_000,
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "a@b" + ".c" * 200_000,
        "é 10.0.0.1 " * 30_000,
    ]
    folder = write_tables(tmp_path, documents=enumerate(texts))
    actual = sorted(
        row[:3] for row in queries.personal_data_findings(spark, folder).collect()
    )
    assert actual == [(0, 0, 0), (1, 0, 0), (2, 0, 0), (3, 1, 0), (4, 0, 30_000)]
    assert sorted(
        row.n_hex for row in queries.secret_findings(spark, folder).collect()
    ) == [0, 0, 0, 1, 1]
    assert (
        pii.redact(documents(spark, [(0, texts[-1])])).first().text
        == "é [IP] " * 30_000
    )


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        f"😀 pay {IBAN}, née a.b@c.org": "😀 pay [IBAN], née [EMAIL]",
        f"pay {IBAN.replace(' ', '')}": "pay [IBAN]",
        f"{CARD} {CARD}": "[CARD] [CARD]",
        f"+1 (202) 555-0143 {CARD}": "[PHONE] [CARD]",
        "root@10.0.0.1!": "[EMAIL]!",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "call (202) 555-0143 or fax 202-555-0144": "call [PHONE] or fax [PHONE]",
    }
    unchanged = [
        None,
        "",
        f"pay {IBAN[:-1]}3",
        f"{CARD[:-1]}2",
        "part 123-45-6789",
        "ssn 000-45-6789",
        "202-555-0143",
    ]
    cases |= {text: text for text in unchanged}
    docs_df = documents(spark, enumerate(cases))
    redacted_df = pii.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_context_applies_across_adjacent_matches(spark):
    cases = {
        "phone: 212-555-1234, 212-555-9876": "phone: [PHONE], [PHONE]",
        "212-555-1234, 212-555-9876 fax": "[PHONE], [PHONE] fax",
        "SSN 123-45-6789 234-56-7890": "SSN [SSN] [SSN]",
    }
    assert [
        row.text for row in pii.redact(documents(spark, enumerate(cases))).collect()
    ] == list(cases.values())


def test_context_window_is_measured_in_characters(spark):
    cases = {}
    for filler in "~§€😀":
        for extra_chars in (0, 1):
            cases[f"{filler * 99} fax {filler * (35 + extra_chars)} 212-555-1234"] = (
                1 - extra_chars
            )
            cases[f"212-555-1234 {filler * (15 + extra_chars)} fax {filler * 99}"] = (
                1 - extra_chars
            )
    assert [
        len(row.pii) for row in pii.find(documents(spark, enumerate(cases))).collect()
    ] == list(cases.values())


def test_context_words_adjust_score(spark):
    docs_df = documents(
        spark, enumerate(["version 1.2.3.4", "see 1.2.3.4", "1.2.3.4 is my IP"])
    )
    assert [
        row.pii[0].score
        for row in pii.find(docs_df.selectExpr("*", "1 as pii")).collect()
    ] == [0.5, 0.7, 1.0]


def test_ownership_separates_copied_examples_from_live_credentials(spark):
    example = "token=Zq81hT0xLm42"
    live = "secret: 9fK2mQ7pXa11"
    shared = "Bearer q8Zr1mT5vX0cL7nB2kD9w"
    rows = [
        *[
            (doc_id, example, f"repo{doc_id % 50}", f"owner{doc_id % 5}")
            for doc_id in range(300)
        ],
        *[
            (300, live, "site", "ann"),
            (300, live, "site", "ann"),
            (None, live, "tool", "ann"),
        ],
        *[(301, shared, "site", "ann"), (302, shared, "site", None)],
        *[
            (303, "password=aaaaaaaa token=your_token_here", "site", "bob"),
            (304, None, None, None),
        ],
    ]
    corpus_df = with_conflicting_columns(
        make_dataframe(
            spark, rows, "doc_id long, text string, repository string, owner string"
        )
    )
    scanned_rows = secret_scan.scan(corpus_df).collect()
    assert Counter(row.doc_id for row in scanned_rows) == Counter(
        row[0] for row in rows
    )
    verdict_counts = Counter(
        (finding.verdict, finding.repositories, finding.owners)
        for row in scanned_rows
        for finding in row.findings
    )
    assert verdict_counts == {
        ("example", 50, 5): 300,
        ("live", 2, 1): 3,
        ("shared", 2, 2): 2,
        ("placeholder", 1, 1): 2,
    }


def test_ownership_counts_match_reference(spark):
    rng = random.Random(4)
    values = [rng.randbytes(20).hex() for _ in range(120)]
    secrets_by_doc = [
        rng.choices(values, [1 / rank for rank in range(1, 121)], k=rng.randrange(4))
        for _ in range(200)
    ]
    doc_repos = [
        (
            rng.choice(["site", "tool", None]),
            rng.choice(["ann", "bob", "cy", "di", None]),
        )
        for _ in secrets_by_doc
    ]
    rows = [
        (doc_id, " ".join(secrets), *repo)
        for doc_id, (secrets, repo) in enumerate(zip(secrets_by_doc, doc_repos))
    ]

    def get_expected_finding(value: str) -> tuple:
        repositories = {
            repo for secrets, repo in zip(secrets_by_doc, doc_repos) if value in secrets
        }
        num_owners = len({owner for _, owner in repositories})
        verdict = (
            "example"
            if num_owners >= secret_scan.MAX_EXAMPLE_OWNERS
            else "shared" if num_owners > 1 else "live"
        )
        return (
            hashlib.sha256(value.encode()).hexdigest(),
            len(repositories),
            num_owners,
            verdict,
        )

    scanned_df = secret_scan.scan(
        make_dataframe(
            spark, rows, "doc_id long, text string, repository string, owner string"
        )
    )
    actual = {
        row.doc_id: [finding[3:] for finding in row.findings]
        for row in scanned_df.collect()
    }
    assert actual == {
        doc_id: list(map(get_expected_finding, secrets))
        for doc_id, secrets in enumerate(secrets_by_doc)
    }


def test_only_owner_specific_values_add_spans(spark, tmp_path):
    example_url = "db://app:k2J9xW4qLp@host"
    private_url = "db://app:r7Tn3Vb8Ze@host"
    rows = [
        (doc_id, example_url, "en", f"owner{doc_id}/repo") for doc_id in range(3)
    ] + [(3, private_url, "en", "ann/repo")]
    findings_df = queries.secret_findings(spark, write_tables(tmp_path, documents=rows))
    assert [row.spans for row in sorted(findings_df.collect())] == [
        "",
        "",
        "",
        "url_password:2:20",
    ]
