"""Test that windowed processing of very long texts bounds memory usage without changing results."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from donorkeep.llm import language_model, texts, toxicity
from donorkeep.llm.language_model import HierarchicalSoftmax, MaxEntSettings
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PASSAGE = generate_text(random.Random(1), 3000).replace("w", "Wörtchen")


def _compute_language_model_results(rows: pa.Array) -> list[np.ndarray]:
    keys, counts = np.unique_counts(
        language_model.hash_tokens(pa.array([PASSAGE[:-300]]))[0]
    )
    empty_buckets = pa.table({"bucket": np.zeros(0, int), "mass": np.zeros(0)})
    hierarchy = HierarchicalSoftmax(
        keys, counts, empty_buckets, MaxEntSettings(width=16, hash_bits=8)
    )
    weights = hierarchy.settings.in_units(
        np.random.default_rng(1).uniform(-0.7, 0.7, (512, 16))
    )
    gradient_stats = np.zeros((2, weights.size))
    for _, positions, tokens, histories in hierarchy.windows(rows):
        hierarchy.add_gradient(
            gradient_stats, weights, tokens, histories, (positions % 97 + 0.5) / 97
        )
    scored = language_model._score_slice(
        pa.record_batch({"doc_id": range(len(rows)), "text": rows}), hierarchy, weights
    )
    return [
        gradient_stats,
        *map(np.array, [*scored.columns[1:-1], *scored["rare"].values.flatten()]),
    ]


def _compute_toxicity_results(rows: pa.Array) -> list[np.ndarray]:
    matrix = toxicity.SparseRows.of_texts(
        rows, pd.Index(toxicity._distinct_features(pa.array([PASSAGE[:300]])))
    )
    return [matrix.sizes, matrix.columns, matrix.values, *toxicity._feature_sets(rows)]


pytestmark = pytest.mark.parametrize(
    "results", [_compute_language_model_results, _compute_toxicity_results]
)


def _assert_matches_unwindowed(
    compute_results, rows: pa.Array, actual: list[np.ndarray], monkeypatch
) -> None:
    monkeypatch.setattr(texts, "_WINDOW_BYTES", 2**30)
    for windowed, unwindowed in zip(actual, compute_results(rows), strict=True):
        np.testing.assert_allclose(windowed, unwindowed, rtol=1e-9)


def test_peak_memory_is_bounded_for_20mb_text(results, monkeypatch):
    rows = pa.array(["before", f"{PASSAGE}\n" * (20_000_000 // len(PASSAGE)), "after"])
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = results(rows), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20_000_000
    _assert_matches_unwindowed(results, rows, actual, monkeypatch)


@pytest.mark.parametrize("window_bytes", [1, 40])
def test_small_and_blank_windows_match_unwindowed_results(
    results, monkeypatch, window_bytes
):
    rows = pa.array(
        [
            PASSAGE[:900],
            *EDGE_CASE_TEXTS[:-1],
            " " * 99,
            f"a b{' ' * 99}c {PASSAGE[:200]} ",
        ]
    )
    monkeypatch.setattr(texts, "_WINDOW_BYTES", window_bytes)
    _assert_matches_unwindowed(results, rows, results(rows), monkeypatch)
