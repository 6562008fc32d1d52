import hashlib
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from donorkeep.llm import periodic_runs, queries
from donorkeep.llm.periodic_runs import RunSettings
from donorkeep.llm.suffix_tree import SuffixTrees
from tests.llm.corpus import documents, generate_text, with_edge_case_rows


def find_reference_runs(
    words: list, settings: RunSettings = RunSettings()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, using a brute-force search over periods."""
    word_ids = np.unique_inverse(np.array(words, object)).inverse_indices
    periods = {}
    for period in range(1, len(words) // settings.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).tolist()
        for start, stop in zip(boundaries[::2], boundaries[1::2]):
            if stop + period - start >= max(
                settings.min_words, settings.min_repeats * period
            ):
                periods.setdefault((start, stop + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_reference_runs(text: str | None) -> tuple[tuple, str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = find_reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return tuple(runs), " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )


def _generate_repetitive_text(rng: random.Random) -> str:
    """Generate a random prefix followed by nested repeats, truncated at a random position."""
    inner = f"{generate_text(rng, rng.randint(1, 4), 6)}\n" * rng.randint(1, 30)
    outer = f"{inner}{generate_text(rng, rng.randint(1, 9))} " * rng.randint(1, 5)
    return f"{generate_text(rng, rng.randint(0, 9))} {outer[: rng.randint(len(outer) // 2, len(outer))]}"


def test_suffix_ranks_and_longest_common_extensions_match_brute_force():
    rng = random.Random(1)
    texts = [
        [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(size)] + [0]
        for size in range(40)
    ]
    texts.append([1] * 70 + [0])
    trees = SuffixTrees(np.concatenate(texts))
    start = 0
    for text in texts:
        positions = range(len(text))
        assert list(np.argsort(trees.ranks[start : start + len(text)])) == sorted(
            positions, key=lambda i: text[i:]
        )
        pairs = np.array(list(combinations(positions, 2)), int).reshape(-1, 2)
        expected = [
            next(k for k in positions if text[i + k] != text[j + k]) for i, j in pairs
        ]
        assert list(trees.common_extension(*(pairs.T + start))) == expected
        start += len(text)


@pytest.mark.parametrize("settings", [RunSettings(2, 2), RunSettings(5, 3)])
def test_runs_match_brute_force_on_short_texts_and_fibonacci_words(settings):
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        [],
        *product(range(2), repeat=11),
        [],
        *product(range(3), repeat=6),
        *fibonacci,
    ]
    actual = periodic_runs.find_runs(
        np.concatenate(texts).astype(int), np.array(list(map(len, texts))), settings
    )
    assert actual.T.tolist() == [
        [i, *run]
        for i, text in enumerate(texts)
        for run in find_reference_runs(text, settings)
    ]


@pytest.mark.parametrize(
    "settings", [RunSettings(), RunSettings(2, 2), RunSettings(5, 3), RunSettings(9, 4)]
)
def test_chunking_long_texts_preserves_runs(monkeypatch, settings):
    rng = random.Random(3)
    texts = [
        " ".join(
            _generate_repetitive_text(rng) for _ in range(rng.randint(0, 3))
        ).split()
        for _ in range(60)
    ]
    texts += [rng.choices("ab", k=size) for size in range(60)]
    monkeypatch.setattr(periodic_runs, "_WORDS_AT_ONCE", 7)
    word_ids = np.unique_inverse(
        [word for text in texts for word in text]
    ).inverse_indices
    actual = periodic_runs.find_runs(
        word_ids, np.array(list(map(len, texts))), settings
    )
    assert actual.T.tolist() == [
        [i, *run]
        for i, text in enumerate(texts)
        for run in find_reference_runs(text, settings)
    ]


def test_finds_long_periods_in_large_input_with_bounded_memory():
    words = np.random.default_rng(0).zipf(1.2, 3_000_000).clip(max=50_000) + 1
    words[999:151_001] = [0, *np.tile(words[-50_000:], 3), 1]
    tracemalloc.start()
    try:
        actual = periodic_runs.find_runs(words, np.array([len(words)]), RunSettings())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.T.tolist() == [[0, 1000, 150_000, 50_000]]
    assert peak_bytes < 48 * len(words)


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rng = random.Random(2)
    edge_cases = [
        "a " * 23,
        "a " * 24,
        "a A " * 12,
        f"{generate_text(rng, 700)} " * 3,
        "é b " * 30,
    ]
    rows = with_edge_case_rows(
        [*[_generate_repetitive_text(rng) for _ in range(200)], *edge_cases]
    )
    actual = periodic_runs.collapse_runs(
        documents(spark, rows).selectExpr("*", "1 as runs")
    ).collect()
    expected = Counter(
        (doc_id, *collapse_reference_runs(text)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.runs)), row.text) for row in actual)
        == expected
    )
    assert max(len(row.runs) for row in actual) > 3 and {
        row["a.b"] for row in actual
    } == {"extra"}


def test_report_selects_earliest_run_with_most_repeats(spark):
    texts = ["a b c " * 8 + "x y " * 13 + "x " + "p q " * 13 + "p", None]
    repetitive_row, null_row = sorted(
        queries.build_periodic_run_report(documents(spark, enumerate(texts))).collect()
    )
    digests = [
        hashlib.sha256(text).hexdigest()
        for text in (b"0,24,3\n24,27,2\n51,27,2\n", b"a b c x y p q", b"")
    ]
    assert repetitive_row[1:] == (3, 24, 27, 2, 13_500, *digests[:2])
    assert null_row[1:] == (0, None, None, None, None, digests[2], digests[2])


def test_empty_input_returns_empty_report(spark):
    assert queries.build_periodic_run_report(documents(spark, [])).count() == 0
