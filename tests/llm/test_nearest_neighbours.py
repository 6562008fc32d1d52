import math

import numpy as np
import pytest

from donorkeep.llm.binary_codes import Coder, MultiIndex
from donorkeep.llm.nearest_neighbours import SearchSettings, search
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe


def _vectors(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize("count", [1, 30, 499, 10_000])
def test_probing_retrieves_all_codes_within_hamming_radius(count):
    codes = np.random.default_rng(1).integers(2**64, size=(500, 2), dtype=np.uint64)
    codes[1], codes[2] = codes[0], ~codes[0]
    index = MultiIndex(codes)
    for code in codes[:5]:
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        radius = np.sort(distances)[min(count, len(codes)) - 1]
        assert (
            index.nearest(code, count).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )


@pytest.mark.parametrize("dimension", [8, 100])
def test_learned_rotation_is_orthogonal(dimension):
    sample = np.random.default_rng(2).normal(size=(300, dimension))
    rotation = Coder.fit(
        sample, np.linalg.norm(sample, axis=1).max(), 64, seed=1
    ).rotation
    assert np.linalg.svd(rotation, compute_uv=False) == pytest.approx(1)


@pytest.mark.parametrize("spread", [0, 1])
def test_recall_against_brute_force_across_shards(spark, spread):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, spread, size=(3000, 1))
    vectors_df = _vectors(spark, enumerate(matrix.tolist()))
    neighbours_df = search(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        10,
        SearchSettings(shard_values=24_000, audit_queries=40),
    )
    neighbours_df = neighbours_df.toPandas().sort_values(["query_id", "rank"])
    assert neighbours_df["rank"].tolist() == list(range(1, 11)) * 150
    true_positives = 0
    for query_id, hits in neighbours_df.groupby("query_id"):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert hits.score.tolist() == pytest.approx(
            sorted(scores[hits.vec_id], reverse=True), rel=1e-12
        )
        true_positives += len(set(hits.vec_id) & set(np.argsort(-scores)[:10]))
    assert true_positives >= 0.95 * len(neighbours_df)


def test_search_breaks_ties_by_lowest_id_and_skips_invalid_rows(spark):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        *enumerate(edge_cases),
        (None, [9.0, 9.0]),
        *[(vec_id, [1.0, 0.3]) for vec_id in range(10, 400)],
        (11, [1.0, 0.3]),
    ]
    vectors_df = _vectors(spark, rows)
    neighbours_df = search(
        vectors_df, vectors_df.where("vec_id < 12"), 3, SearchSettings(shard_values=300)
    )
    assert sorted(row[:3] for row in neighbours_df.collect()) == [
        *[(10, 1, 11), (10, 2, 11), (10, 3, 12)],
        *[(11, 1, 10), (11, 2, 12), (11, 3, 13)],
    ]


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (1, 0), (3, 6)])
def test_search_returns_all_neighbours_when_fewer_than_k(spark, size, expected):
    vectors_df = _vectors(spark, [(vec_id, [1.0, -vec_id]) for vec_id in range(size)])
    assert search(vectors_df, vectors_df).count() == expected


def test_search_only_matches_vectors_of_same_dimension(spark):
    rows = [(vec_id, [1.0, vec_id] + [0.5] * (vec_id < 3)) for vec_id in range(10)]
    neighbours_df = search(
        _vectors(spark, rows), _vectors(spark, [rows[0], rows[9], (20, [1.0])]), k=3
    )
    assert sorted(row[:3] for row in neighbours_df.collect()) == [
        (0, 1, 1),
        (0, 2, 2),
        (9, 1, 8),
        (9, 2, 7),
        (9, 3, 6),
    ]
