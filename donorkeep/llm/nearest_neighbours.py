"""Approximate maximum inner product search (MIPS) using multi-index hashing.

Rows are partitioned into bounded-size shards and queries into blocks. Each task indexes the binary codes of one
shard, retrieves all codes within a Hamming radius of each query in one block, and reranks the candidates by exact
inner product. The radius is calibrated by an audit: a brute-force search of the same shard for a sample of queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from donorkeep.frames import first_per_key, union_by_name, aggregate_by
from donorkeep.llm.binary_codes import Coder, MultiIndex
from donorkeep.llm.dataflow import map_groups
from donorkeep.llm.vectors import VALID_EMBEDDING_FILTER, to_embedding_matrix
from donorkeep.settings import SEED
from donorkeep.sources.storage import materialize

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "audit_recall": pa.float64(),
    }
)
_NEIGHBOURS_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, audit_recall double"
)
_MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Codes have ``bits`` bits (a multiple of 64) and are fitted on at most ``sample_rows`` rows.

    Each shard's search radius is calibrated to reach the target ``recall`` on ``audit_queries`` sampled queries.
    ``shard_values`` is the approximate maximum number of vector components per shard or query block.
    """

    bits: int = 256
    sample_rows: int = 4096
    recall: float = 0.97
    audit_queries: int = 100
    shard_values: int = 2**22
    seed: int = SEED


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


class _Shard:
    def __init__(self, rows: pa.Table, coder: Coder):
        rows = rows.sort_by("vec_id")
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = to_embedding_matrix(rows)
        self._coder = coder
        self._index = MultiIndex(coder.row_codes(self._vectors))

    def _coded(self, queries: pa.Table) -> zip:
        vectors = to_embedding_matrix(queries)
        return zip(
            queries["vec_id"].to_pylist(), vectors, self._coder.query_codes(vectors)
        )

    def depths(self, queries: pa.Table, k: int) -> np.ndarray:
        """Return the search depth (number of candidates) needed to retrieve each true neighbour of each query."""
        depths = []
        for query_id, vector, code in self._coded(queries):
            candidates = np.flatnonzero(self._ids != query_id)
            true_neighbours = candidates[
                _top_k_indices((self._vectors @ vector)[candidates], k)
            ]
            distances = self._index.distances(code, np.arange(len(self._ids)))
            depths.append(
                np.searchsorted(np.sort(distances), distances[true_neighbours]) + 1
            )
        return np.concatenate([[1], *depths])

    def search(self, queries: pa.Table, k: int, depth: int) -> list[np.ndarray]:
        """Rerank each query's ``depth`` nearest codes and return the query ids, row ids and scores of the top ``k``."""
        hits = []
        for query_id, vector, code in self._coded(queries):
            candidates = self._index.nearest(code, depth)
            candidates = candidates[self._ids[candidates] != query_id]
            # Unlike a matrix product, this guarantees identical scores for identical vectors.
            scores = (self._vectors[candidates] * vector).sum(axis=1)
            top_k = _top_k_indices(scores, k)
            hits.append(
                (
                    np.full(len(top_k), query_id),
                    self._ids[candidates[top_k]],
                    scores[top_k],
                )
            )
        return [np.concatenate(column) for column in zip(*hits)]


def _search_tile(
    tile: pa.Table, coder: Coder, audit_sample: pa.Table, k: int, target_recall: float
) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    rows = tile.filter(pc.invert(tile["is_query"]))
    if len(queries) == 0 or len(rows) == 0:
        return _HITS_SCHEMA.empty_table()
    shard = _Shard(rows, coder)
    depths = shard.depths(audit_sample, k)
    max_self_matches = np.unique_counts(rows["vec_id"].to_numpy()).counts.max()
    depth = max(
        np.quantile(depths, target_recall, method="higher"), k + max_self_matches
    )
    hits = shard.search(queries, k, depth)
    return pa.table(
        [*hits, np.full(len(hits[0]), np.mean(depths <= depth))], schema=_HITS_SCHEMA
    )


def _search_pool(
    rows: DataFrame,
    queries: DataFrame,
    pool_stats: Row,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return each shard's top ``k`` rows per query for a single embedding dimension."""
    spark, (dimension, n_rows, max_norm, n_queries) = rows.sparkSession, pool_stats
    rows, queries = (
        df.filter(f"size(embedding) = {dimension}") for df in (rows, queries)
    )

    def sample(df: DataFrame, size: int, total: int) -> pa.Table:
        hashed_df = df.selectExpr(
            "*", f"pmod(xxhash64(vec_id, {settings.seed}), {total}) as draw"
        )
        return (
            hashed_df.filter(f"draw < {2 * size}")
            .orderBy("draw", "vec_id", "embedding")
            .limit(size)
            .toArrow()
        )

    train_sample = sample(rows, settings.sample_rows, n_rows)
    audit_sample = sample(queries, settings.audit_queries, n_queries)
    coder = Coder.fit(
        to_embedding_matrix(train_sample or rows.limit(1).toArrow()),
        max_norm,
        settings.bits,
        settings.seed,
    )
    search_state_bc = spark.sparkContext.broadcast(
        (coder, audit_sample or queries.limit(1).toArrow())
    )

    n_shards = math.ceil(n_rows * dimension / settings.shard_values)
    # Use more blocks than memory requires if cores would be idle and each has enough queries to amortize an index build.
    parallel_blocks = min(
        spark.sparkContext.defaultParallelism // n_shards,
        n_queries // settings.audit_queries,
    )
    n_blocks = max(
        math.ceil(n_queries * dimension / settings.shard_values), parallel_blocks
    )
    sharded_df = rows.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id, monotonically_increasing_id()), {n_shards}) as shard",
    )
    sharded_df = materialize(sharded_df, "shards")
    index_df = sharded_df.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) block", "false is_query"
    )
    query_df = queries.selectExpr(
        "*",
        f"explode(sequence(0L, {n_shards - 1})) shard",
        f"pmod(xxhash64(vec_id), {n_blocks}) block",
        "true is_query",
    )
    tiles_df = index_df.unionByName(query_df).selectExpr(
        "*", f"int((shard * {n_blocks} + block) % {_MAX_PARTITIONS}) as task"
    )
    return map_groups(
        tiles_df.repartitionById(min(n_shards * n_blocks, _MAX_PARTITIONS), "task"),
        ["task", "shard", "block"],
        lambda tile: _search_tile(tile, *search_state_bc.value, k, settings.recall),
        "query_id long, vec_id long, score double, audit_recall double",
    )


def search(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top ``k`` rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (exact inner product).

    ``audit_recall`` is the recall measured in the row's shard. Ties are broken by smallest id, and rows with the
    query's own id are excluded. Each embedding dimension is indexed separately. Rows and queries are dropped if their
    id or vector is null, or the vector is zero or has a null or non-finite component. Duplicate rows can each be
    returned; queries are deduplicated by id, keeping the vector that sorts first. The result is empty if either input
    is empty. Extra columns are ignored.
    """
    rows, queries = (
        df.selectExpr("bigint(vec_id) as vec_id", "embedding").filter(
            f"vec_id is not null and {VALID_EMBEDDING_FILTER}"
        )
        for df in (rows, queries)
    )
    queries = materialize(first_per_key(queries, "vec_id", "embedding"), "queries")
    keys = ["size(embedding) as dimension"]
    norm_expr = "aggregate(embedding, 0D, (length, part) -> hypot(length, part))"
    stats_df = aggregate_by(rows, keys, "count(*)", f"max({norm_expr})").join(
        aggregate_by(queries, keys, "count(*)"), "dimension"
    )
    if not (
        hits := [
            _search_pool(rows, queries, pool_stats, k, settings)
            for pool_stats in stats_df.collect()
        ]
    ):
        return rows.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
    rank_expr = (
        "row_number() over (partition by query_id order by score desc, vec_id) as rank"
    )
    return (
        union_by_name(hits)
        .selectExpr("query_id", rank_expr, "vec_id", "score", "audit_recall")
        .filter(f"rank <= {k}")
    )
