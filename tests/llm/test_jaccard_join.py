import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from donorkeep.llm import jaccard_join
from donorkeep.llm.arrays import mix64
from donorkeep.llm.dataflow import in_tiles
from donorkeep.llm.jaccard_join import JoinSettings, drop_near_duplicates, self_join
from donorkeep.llm.prefix_signatures import TokenOrder
from tests.llm.corpus import (
    documents,
    compute_degrees_and_components,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def _shingles(text: str | None, width: int) -> set:
    words = split_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def _brute_force_join(rows: list[tuple], join: JoinSettings) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    sets = [_shingles(text, join.shingle_words) for _, text in rows]
    sizes = np.array(list(map(len, sets)))
    overlaps = np.array([[len(a & b) for b in sets] for a in sets])
    adjacency = (overlaps > 0) & (
        100 * overlaps
        >= round(100 * join.threshold) * (sizes[:, None] + sizes - overlaps)
    )
    return [
        (*row, component, degree)
        for *row, (degree, component) in zip(
            ids, sizes.tolist(), compute_degrees_and_components(ids, adjacency)
        )
    ]


def _generate_near_duplicates() -> list[str]:
    """Generate chains of near-duplicates, texts that share a long passage, and many exact duplicates."""
    rng = random.Random(1)
    texts = [
        generate_text(rng, size) for size in (3, 8, 9, 12, 20, 36, 70, 130, 260, 600)
    ]
    for _ in range(400):
        words = rng.choice(texts).split()
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randrange(3)] = generate_text(
            rng, rng.randrange(4)
        ).split()
        texts.append(" ".join(words))
    passage = generate_text(rng, 90)
    texts += [f"{generate_text(rng, size % 30)} {passage}" for size in range(90)]
    return texts + [texts[6].upper().replace(" ", "\n ")] * 200


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([0, 0.5, 0.9, 1]),
    st.sampled_from(["1/3", "4/5", "9/10", "1"]),
    st.integers(0, 10**6),
)
def test_sets_exactly_at_threshold_share_a_signature(
    overlap, split_ratio, frequent_fraction, threshold, seed
):
    threshold = Fraction(threshold)
    rng = np.random.default_rng(seed)
    num_unshared = int(overlap / threshold) - overlap
    num_left_only = round(split_ratio * num_unshared)
    tokens = mix64(np.arange(overlap + num_unshared) + seed)
    # Worst case: the shared tokens are the most frequent, so they sort last.
    frequent_tokens = tokens[: round(frequent_fraction * len(tokens))]
    order = TokenOrder(
        frequent_tokens,
        np.sort(rng.integers(1, 10, len(frequent_tokens)))[::-1],
        triple_count=5,
    )
    left = tokens[: overlap + num_left_only]
    right = np.append(tokens[:overlap], tokens[overlap + num_left_only :])
    sets = order.ordered_sets(np.append(left, right), np.array([len(left), len(right)]))
    signatures = order.signatures(*sets, threshold)
    within_miss_limit = (
        signatures.misses
        <= np.array([num_left_only, num_unshared - num_left_only])[signatures.owners]
    )
    assert set(signatures.hashes[within_miss_limit & (signatures.owners == 0)]) & set(
        signatures.hashes[within_miss_limit & (signatures.owners == 1)]
    )
    for set_index in (0, 1):
        is_shared = (signatures.owners == set_index) & np.isin(
            signatures.hashes, signatures.hashes[signatures.owners != set_index]
        )
        assert len(set(signatures.misses[is_shared])) >= signatures.required[set_index]


def test_single_shared_frequent_token_yields_no_candidate_pair():
    tokens = mix64(np.arange(199))
    order = TokenOrder(np.roll(tokens, 99), np.full(199, 9), triple_count=100)
    sets = order.ordered_sets(
        np.append(tokens[:100], tokens[99:]), np.array([100, 100])
    )
    signatures = order.signatures(*sets, Fraction(4, 5))
    assert not set(signatures.hashes[signatures.owners == 0]) & set(
        signatures.hashes[signatures.owners == 1]
    )


@pytest.mark.parametrize(
    "join",
    [
        JoinSettings(),
        JoinSettings(pair_count=2, triple_count=20, block_sets=7),
        JoinSettings(
            threshold=0.5, shingle_words=2, max_frequent=10, block_shingles=3000
        ),
    ],
)
def test_degrees_and_components_match_brute_force(spark, join):
    rows = with_edge_case_rows(_generate_near_duplicates())
    assert Counter(
        map(tuple, self_join(documents(spark, rows), join).collect())
    ) == Counter(_brute_force_join(rows, join))


def test_deduplicating_large_clusters_matches_brute_force(spark):
    rows = list(enumerate(_generate_near_duplicates()))
    join = JoinSettings(block_sets=5)
    deduplicated = drop_near_duplicates(documents(spark, rows), join).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[2] for row in _brute_force_join(rows, join)}
    )


@pytest.fixture
def tiled_rows(monkeypatch) -> list[int]:
    """Record the number of rows that each join sends to tiles for pairwise block comparison."""
    counts = []

    def in_tiles_spy(members_df):
        tiles_df = in_tiles(members_df)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "in_tiles", in_tiles_spy)
    return counts


def _generate_edited_copies(edit_counts: list[int]) -> list[tuple]:
    """Generate one copy of a 150-word text per edit count, replacing that many words with a token unique to the copy."""
    rng = random.Random(4)
    words, rows = generate_text(rng, 150).split(), []
    for doc_id, count in enumerate(edit_counts):
        positions = rng.sample(range(len(words)), count)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"own{doc_id}" if n in positions else word
                    for n, word in enumerate(words)
                ),
            )
        )
    return rows


def test_near_duplicates_get_exact_degrees_without_all_pairs_comparison(
    spark, tiled_rows
):
    rows = _generate_edited_copies([1] * 600 + [2, 2, 3, 4])
    join = JoinSettings(block_sets=10)
    assert Counter(
        map(tuple, self_join(documents(spark, rows), join).collect())
    ) == Counter(_brute_force_join(rows, join))
    assert 0 < tiled_rows[0] < 10 * len(rows)


def test_deduplicates_large_component_without_comparing_all_blocks(spark, tiled_rows):
    rows = _generate_edited_copies([1, 2] * 300)
    deduplicated = drop_near_duplicates(
        documents(spark, rows), JoinSettings(block_sets=10)
    ).collect()
    assert [row.doc_id for row in deduplicated] == [0] and tiled_rows[0] < 10 * len(
        rows
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text, other_text = (generate_text(random.Random(seed), 100) for seed in (1, 2))
    expected = [
        (3, text + " end"),
        (3, other_text),
        (7, None),
        (8, None),
        (9, ""),
        (None, "no id"),
        (None, "nor here"),
    ]
    duplicates = [
        (4, text),
        (None, text.upper()),
        (3, other_text),
        (7, None),
        (None, "no id"),
    ]
    df = documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)
