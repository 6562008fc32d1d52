"""Test that windowed and unwindowed processing produce the same shingles."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from donorkeep.llm import texts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.mark.parametrize("width", [1, 2, 5])
@pytest.mark.parametrize("window_bytes", [1, 7, 40])
def test_windowing_preserves_shingles(monkeypatch, width, window_bytes):
    padded_texts = [
        (" " * 50).join("abcdefg"[:num_words]) + " " * 90 for num_words in range(8)
    ]
    rows = pa.chunked_array(
        [[generate_text(random.Random(1), 200), *EDGE_CASE_TEXTS[:-1]], padded_texts]
    )
    expected = texts.hash_shingles(rows, width)
    monkeypatch.setattr(texts, "_WINDOW_BYTES", window_bytes)
    assert [array.tolist() for array in texts.hash_shingles(rows, width)] == [
        array.tolist() for array in expected
    ]


def test_peak_memory_is_proportional_to_output_for_20mb_text(monkeypatch):
    passage = generate_text(random.Random(1), 3000) + "\n"
    rows = pa.array(["before", passage * (20_000_000 // len(passage)), "after"])
    tracemalloc.start()
    try:
        (hashes, sizes), (_, peak_bytes) = (
            texts.hash_shingles(rows, 5),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.2 * hashes.nbytes
    monkeypatch.setattr(texts, "_WINDOW_BYTES", 2**30)
    assert all(map(np.array_equal, texts.hash_shingles(rows, 5), (hashes, sizes)))


def test_empty_input_returns_no_shingles():
    assert [
        len(array) for array in texts.hash_shingles(pa.array([], pa.string()), 5)
    ] == [0, 0]
