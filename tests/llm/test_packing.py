import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from donorkeep.llm import packing
from donorkeep.llm.packing_plan import (
    enumerate_patterns,
    non_negative_least_squares,
    plan_packing,
)
from donorkeep.llm.queries import PACKING_TOKENIZER
from donorkeep.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_dataframe


def _validate_and_count_sequences(histogram: dict[int, int], capacity: int) -> int:
    """Assert that the packing plan covers the histogram exactly and return its sequence count."""
    layouts = plan_packing(histogram, capacity)
    packed_counts = Counter()
    for layout in layouts:
        assert (
            0
            < sum(length * repeats for length, repeats in layout.parts)
            == capacity - layout.room
            <= capacity
        )
        for length, repeats in layout.parts:
            packed_counts[length] += repeats * layout.count
    assert packed_counts == histogram
    return sum(layout.count for layout in layouts)


def test_nnls_solution_satisfies_kkt_conditions():
    sizes, repeats = enumerate_patterns(40)
    assert ((sizes * repeats).sum(axis=1) == 40).all()
    matrix = np.stack(
        [np.bincount(lengths, counts, 41) for lengths, counts in zip(sizes, repeats)],
        axis=1,
    )
    target = np.append(0, np.random.default_rng(1).uniform(0, 100, 40))
    solution = non_negative_least_squares(sizes, repeats.astype(float), target)
    gradient = matrix.T @ (matrix @ solution - target)
    assert (
        solution.min() >= 0
        and gradient.min() > -1e-6
        and np.abs(gradient[solution > 0]).max() < 1e-6
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(1, 40),
    st.lists(st.tuples(st.integers(0, 39), st.sampled_from([1, 2, 7, 10**10]))),
)
def test_plan_covers_any_histogram_exactly(capacity, entries):
    _validate_and_count_sequences(
        {length % capacity + 1: count for length, count in entries}, capacity
    )


def _compute_optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum sequence count by dynamic programming over subsets, trying each piece as the last."""

    @cache
    def pack_subset(subset: tuple[int, ...]) -> tuple[int, int]:
        subproblems = (
            (*pack_subset(subset[:i] + subset[i + 1 :]), length)
            for i, length in enumerate(subset)
        )
        candidates = (
            (bins, fill + length) if fill + length <= capacity else (bins + 1, length)
            for bins, fill, length in subproblems
        )
        return min(candidates, default=(0, capacity))

    return pack_subset(tuple(sorted(lengths)))[0]


def test_packing_is_near_optimal_for_small_inputs():
    rng, gap_counts = random.Random(3), Counter()
    for _ in range(100):
        lengths = [rng.randint(1, 22) for _ in range(rng.randint(1, 10))]
        gap_counts[
            _validate_and_count_sequences(Counter(lengths), 30)
            - _compute_optimal_sequence_count(lengths, 30)
        ] += 1
    assert gap_counts.keys() <= {0, 1} and gap_counts[0] >= 90


def test_patterns_find_perfect_packing_missed_by_best_fit():
    assert _validate_and_count_sequences({40: 3000, 30: 6000}, 100) == 3000


@pytest.mark.parametrize("copies", [1, 10**6])
def test_realistic_histogram_packs_close_to_lower_bound(copies):
    lengths = np.minimum(
        np.random.default_rng(2).lognormal(6.4, 1, 50_000).astype(int) + 1, 4096
    )
    histogram = {
        length: count * copies for length, count in Counter(lengths.tolist()).items()
    }
    assert _validate_and_count_sequences(histogram, 4096) <= 1.003 * math.ceil(
        int(lengths.sum()) * copies / 4096
    )


@pytest.mark.parametrize("file_name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_match_tokenizer_output(spark, tiny_blocks, file_name):
    rng = random.Random(1)
    edge_case_text = "It's  ΟΔΟΣ é ́x İ 'll a\x1cb\x85c <|endoftext|>d 3.14"
    rows = with_edge_case_rows(
        [edge_case_text, *[generate_text(rng, size) for size in range(150)]]
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 200, start, tuple(ids[start : start + 200]))
            for start in range(0, len(ids), 200)
        )

    pieces_df = packing.tokenize_into_pieces(
        documents(spark, rows), vocabulary_path(file_name), end_id=1, capacity=200
    )
    packed_df = packing.pack(
        with_conflicting_columns(pieces_df).selectExpr(
            "*", "'old' as offset", "0 as rank"
        ),
        200,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 200
    )
    assert expected == Counter(
        (
            *row[:3],
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        packing.pack(
            make_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )
