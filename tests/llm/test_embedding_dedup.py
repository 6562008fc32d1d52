import math
from collections import Counter

import numpy as np
import pytest

from donorkeep.llm.embedding_dedup import DedupSettings, ShardSearch, near_duplicates
from donorkeep.llm.small_world import SmallWorld
from donorkeep.llm.vectors import l2_normalise
from tests.llm.corpus import compute_degrees_and_components, with_conflicting_columns
from tests.support import make_dataframe


def _generate_clustered_embeddings(rng, size: int) -> np.ndarray:
    """Generate a cluster with a third of the rows and many small ones; cosine similarities straddle the threshold."""
    centroids = l2_normalise(rng.normal(size=(size // 3, 32)))
    cluster_ids = np.where(
        rng.random(size) < 1 / 3, 0, rng.integers(len(centroids), size=size)
    )
    return centroids[cluster_ids] + rng.normal(size=(size, 32)) * rng.uniform(
        0, 0.035, size=(size, 1)
    )


def test_graph_has_smaller_upper_layers_and_finds_near_duplicates():
    rng = np.random.default_rng(1)
    vectors = l2_normalise(rng.normal(size=(3000, 16)))
    graph = SmallWorld.build(vectors, degree=16, build_beam=32, seed=1)
    layer_sizes = [
        np.count_nonzero((layer < graph.size).any(axis=1)) for layer in graph.layers
    ]
    assert layer_sizes[0] == 3000 and 100 < layer_sizes[1] < 300 and layer_sizes[2] < 30
    hits = graph.within(
        l2_normalise(vectors[:500] + rng.normal(0, 0.01, (500, 16))), 0.98, beam=32
    )
    assert hits.diagonal().mean() > 0.99


@pytest.mark.parametrize("size", [1, 2, 1500])
def test_restored_graph_matches_original(size):
    vectors, queries = np.split(
        l2_normalise(np.random.default_rng(4).normal(size=(size + 200, 8))), [size]
    )
    original = SmallWorld.build(vectors, degree=2, build_beam=4, seed=1)
    restored = SmallWorld.restore(vectors, original.edges())
    assert [layer.tolist() for layer in restored.layers] == [
        layer.tolist() for layer in original.layers
    ]
    assert (
        restored.within(queries, 0.8, beam=4) == original.within(queries, 0.8, beam=4)
    ).all()


def test_empty_shards_do_not_drop_edges(spark):
    rows = [(vec_id, [1.0, vec_id / 1000], 0) for vec_id in range(12)]
    embeddings_df = make_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = near_duplicates(embeddings_df, settings=DedupSettings(shard_rows=1))
    assert sorted(map(tuple, result_df.collect())) == [
        (vec_id, 11, 0, vec_id == 0) for vec_id in range(12)
    ]


def test_every_row_reports_beam_width_and_audited_recall(spark):
    matrix = _generate_clustered_embeddings(np.random.default_rng(6), 400)
    rows = [
        *zip(range(400), matrix.tolist(), [0] * 400),
        (400, [1.0, 0.0], 1),
        (401, None, 0),
    ]
    embeddings_df = make_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    settings = DedupSettings(shard_rows=150, degree=2, beam=2)
    *clustered_rows, singleton_row, invalid_row = sorted(
        near_duplicates(embeddings_df, settings=settings, with_audit=True).collect()
    )
    assert len(clustered_rows) == 400
    assert all(
        row.beam > settings.beam and settings.recall <= row.audited_recall <= 1
        for row in clustered_rows
    )
    assert [(row.beam, row.audited_recall) for row in (singleton_row, invalid_row)] == [
        (settings.beam, 1),
        (None, None),
    ]


def test_failed_recall_audit_increases_beam_width():
    vectors = l2_normalise(np.random.default_rng(2).normal(size=(2000, 48)))
    settings = DedupSettings(degree=8, beam=8)
    graph = SmallWorld.build(vectors, settings.degree, settings.beam, settings.seed)
    search = ShardSearch(graph, vectors, vectors, settings)
    beam_width, recall = search.audit
    assert beam_width > 8 and recall >= settings.recall
    assert sum(len(queries) for queries, _ in search.links()) > 0.98 * len(vectors)


def test_beam_width_increases_until_unreachable_nodes_are_found():
    vectors = l2_normalise(np.random.default_rng(5).normal(size=(200, 48)))
    graph = SmallWorld.build(vectors, degree=8, build_beam=8, seed=1)
    for layer in graph.layers:
        layer[(layer >= 150) & (layer < 200)] = graph.size
    search = ShardSearch(graph, vectors, vectors, DedupSettings(degree=8, beam=8))
    assert search.audit == (256, 1)
    assert [(list(queries), list(nodes)) for queries, nodes in search.links()] == [
        (list(range(200)),) * 2
    ]


@pytest.mark.parametrize("shard_rows", [150, 10_000])
def test_degrees_and_components_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(3)
    matrix = _generate_clustered_embeddings(rng, 900) * rng.uniform(
        0.1, 10, size=(900, 1)
    )
    matrix[800:] = matrix[800]
    ids = [None, 5, *range(2, 900)]
    labels = rng.integers(2, size=900)
    adjacency = (l2_normalise(matrix) @ l2_normalise(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    expected = [
        (vec_id, *node_stats, vec_id == node_stats[1])
        for vec_id, node_stats in zip(
            ids, compute_degrees_and_components(ids, adjacency)
        )
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [
        (vector, 0)
        for vector in [*invalid_vectors, *invalid_vectors, [1.0], [1.0, 0.0]]
    ] + [(matrix[800].tolist(), None)] * 2
    rows = [
        *zip(ids, matrix.tolist(), labels.tolist()),
        *[(1000 + n, *singleton) for n, singleton in enumerate(singletons)],
    ]
    expected += [(1000 + n, 0, 1000 + n, True) for n in range(len(singletons))]
    embeddings_df = with_conflicting_columns(
        make_dataframe(spark, rows, "vec_id long, embedding array<double>, label int")
    )
    result_df = near_duplicates(
        embeddings_df, settings=DedupSettings(shard_rows=shard_rows)
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
