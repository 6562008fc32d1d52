"""Near-duplicate detection for embeddings, using one small-world graph index per shard.

Identical vectors are collapsed into one node. Each label's nodes are hash-partitioned into shards of bounded size. One
task builds a shard's graph, queries it with the shard's own nodes and persists it; other tasks query it with each later
shard. Each graph is therefore built once, and each node pair is considered by exactly one task. A task increases its
beam width until a recall audit against brute-force search passes, verifies cosine similarities in double precision,
and returns a spanning forest and link counts instead of individual pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from donorkeep.frames import union_by_name, aggregate_by
from donorkeep.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkSummary,
    add_component_columns,
)
from donorkeep.llm.dataflow import in_tiles, map_groups
from donorkeep.llm.small_world import BATCH_SIZE, SmallWorld, paired_products
from donorkeep.llm.vectors import (
    VALID_EMBEDDING_FILTER,
    to_embedding_matrix,
    l2_normalise,
)
from donorkeep.operators.blocks import shuffle_partitions
from donorkeep.settings import SEED
from donorkeep.sources.storage import Scratch, materialize

# The graph uses single precision, so it is searched with a slightly lower threshold than verification uses.
_ROUNDING_MARGIN = 1e-4
_LINKS_AND_AUDIT_SCHEMA = (
    f"{LINK_SUMMARY_SCHEMA}, pool long, block int, beam int, recall double"
)
_LINKS_AND_GRAPH_SCHEMA = f"{_LINKS_AND_AUDIT_SCHEMA}, blocks int, edges binary"


@dataclass(frozen=True)
class DedupSettings:
    """Settings for embedding deduplication. Vectors are linked if their cosine similarity is at least ``threshold``.

    Each graph has up to roughly ``shard_rows`` nodes, each of which selects ``degree`` neighbours. The ``beam`` width
    is doubled until a sample of ``audit_queries`` queries reaches the target ``recall``.
    """

    threshold: float = 0.98
    shard_rows: int = 8192
    degree: int = 16
    beam: int = 32
    recall: float = 0.995
    audit_queries: int = 256
    seed: int = SEED


class ShardSearch:
    """Searches one graph with one shard of queries. If ``queries`` is None, the graph's own nodes are the queries."""

    def __init__(
        self,
        graph: SmallWorld,
        indexed: np.ndarray,
        queries: np.ndarray | None,
        settings: DedupSettings,
    ):
        self._graph = graph
        self._indexed = indexed
        self._settings = settings
        self._is_own = queries is None
        self._queries = indexed if self._is_own else queries

    def _hits(
        self, queries: np.ndarray, beam: int, query_ids: np.ndarray
    ) -> np.ndarray:
        min_similarity = self._settings.threshold - _ROUNDING_MARGIN
        # Use any extra beam width for additional entry points, to cover nodes that are unreachable through edges.
        return self._graph.within(
            queries,
            min_similarity,
            beam,
            query_ids if self._is_own else None,
            beam - self._settings.beam,
        )

    def _audit_sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Sample queries for the audit. Cross-shard queries rarely have links, so they are supplemented with graph nodes."""
        rng = np.random.default_rng(self._settings.seed)
        query_ids, node_ids = (
            rng.permutation(len(vectors))[: self._settings.audit_queries]
            for vectors in (self._queries, self._indexed)
        )
        sample = self._queries[query_ids]
        return query_ids, (
            sample if self._is_own else np.vstack([sample, self._indexed[node_ids]])
        )

    @cached_property
    def audit(self) -> tuple[int, float]:
        """The first beam width that passes the recall audit, and its measured recall.

        The audit always passes once the beam is wide enough to use every node as an entry point.
        """
        query_ids, sample = self._audit_sample()
        ground_truth = sample @ self._indexed.T >= self._settings.threshold
        if self._is_own:
            ground_truth[np.arange(len(query_ids)), query_ids] = False
        expected_counts = ground_truth.sum(axis=1)
        beam = self._settings.beam
        while True:
            miss_rates = (ground_truth & ~self._hits(sample, beam, query_ids)).sum(
                axis=1
            ) / np.maximum(expected_counts, 1)
            if miss_rates.sum() <= (1 - self._settings.recall) * np.count_nonzero(
                expected_counts
            ):
                return beam, 1 - miss_rates.sum() / max(
                    np.count_nonzero(expected_counts), 1
                )
            beam *= 2

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield verified (query, node) index pairs, one batch of queries at a time."""
        beam, _ = self.audit
        for query_ids in np.array_split(
            np.arange(len(self._queries)), math.ceil(len(self._queries) / BATCH_SIZE)
        ):
            queries = self._queries[query_ids]
            hits = self._hits(queries, beam, query_ids)
            if self._is_own:
                hits &= np.arange(len(self._indexed)) < query_ids[:, None]
            batch_rows, node_ids = np.nonzero(hits)
            is_linked = (
                paired_products(queries, self._indexed, batch_rows, node_ids)
                >= self._settings.threshold
            )
            yield query_ids[batch_rows[is_linked]], node_ids[is_linked]


def _sort_graph_nodes(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by([(name, "ascending") for name in ("block", "draw", "node")])


def _build_search_result(
    search: ShardSearch, members: pa.Table, query_offset: int
) -> pa.Table:
    """Return the search's link summary for ``members``, plus one audit row per shard involved."""
    summary, (beam, recall) = LinkSummary(members), search.audit
    for query_ids, node_ids in search.links():
        summary.add(query_offset + query_ids, node_ids)
    shards = members.select(["pool", "block"]).take(np.unique([0, query_offset]))
    audits = shards.append_column(
        "beam", pa.repeat(pa.scalar(beam, pa.int32()), len(shards))
    )
    audits = audits.append_column("recall", pa.repeat(recall, len(shards)))
    return pa.concat_tables([summary.table(), audits], promote_options="default")


def _index_shard(shard: pa.Table, settings: DedupSettings) -> pa.Table:
    """Index a shard and return its internal links, plus a row of serialized ``edges`` if later shards will query it."""
    shard = _sort_graph_nodes(shard)
    vectors = l2_normalise(to_embedding_matrix(shard))
    graph = SmallWorld.build(vectors, settings.degree, settings.beam, settings.seed)
    search_result = _build_search_result(
        ShardSearch(graph, vectors, None, settings), shard, 0
    )
    is_last = shard["block"][0].as_py() == shard["blocks"][0].as_py() - 1
    edges = pa.array([] if is_last else [graph.edges()], pa.binary())
    graph_row = shard.select(["pool", "block", "blocks"])[: len(edges)].append_column(
        "edges", edges
    )
    return pa.concat_tables([search_result, graph_row], promote_options="default")


def _query_shard(tile: pa.Table, settings: DedupSettings) -> pa.Table:
    """Find the links between a tile's two shards. The earlier shard's graph is passed as an extra row."""
    members = _sort_graph_nodes(tile.filter(tile["edges"].is_null()))
    num_indexed = np.count_nonzero(
        members["block"].to_numpy() == tile["low"][0].as_py()
    )
    if not 0 < num_indexed < len(members):
        return pa.table({})
    vectors, queries = np.split(
        l2_normalise(to_embedding_matrix(members)), [num_indexed]
    )
    graph = SmallWorld.restore(vectors, tile["edges"].drop_null()[0].as_py())
    return _build_search_result(
        ShardSearch(graph, vectors, queries, settings), members, num_indexed
    )


def _assign_shards(
    nodes: DataFrame, settings: DedupSettings, scratch: Scratch
) -> DataFrame:
    """Assign each node to a ``pool`` of comparable nodes and to one ``block`` of that pool's ``blocks`` shards."""
    members = nodes.selectExpr(
        "struct(item.scope, size(item.embedding) as dimension) as kind",
        "node",
        "copies",
        "item.embedding",
        "xxhash64(item.embedding) as draw",
    )
    pools = aggregate_by(
        members,
        ["kind"],
        "min(node) as pool",
        f"int(ceil(count(*) / {settings.shard_rows})) as blocks",
    )
    pooled_nodes = members.join(scratch.store(pools, "pools"), "kind")
    return pooled_nodes.selectExpr(
        "* except (kind)", "int(pmod(draw, blocks)) as block"
    )


def _search_shards(
    sharded_nodes: DataFrame, settings: DedupSettings, scratch: Scratch
) -> DataFrame:
    """Return the links within each shard and between all shard pairs in a pool, along with the search audits."""

    def apply_per_group(
        df: DataFrame, keys: list[str], func: Callable, schema: str
    ) -> DataFrame:
        # Groups are small but compute-heavy, so repartition explicitly to prevent size-based partition coalescing.
        repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
        return map_groups(repartitioned, keys, partial(func, settings=settings), schema)

    indexed = scratch.store(
        apply_per_group(
            sharded_nodes, ["pool", "block"], _index_shard, _LINKS_AND_GRAPH_SCHEMA
        ),
        "graphs",
    )
    graphs = indexed.filter("edges is not null").selectExpr(
        "pool",
        "block as low",
        "explode(sequence(block + 1, blocks - 1)) as high",
        "edges",
    )
    tiles = union_by_name([in_tiles(sharded_nodes).filter("low < high"), graphs])
    intra_shard = indexed.filter("edges is null").drop("blocks", "edges")
    return intra_shard.union(
        apply_per_group(
            tiles, ["pool", "low", "high"], _query_shard, _LINKS_AND_AUDIT_SCHEMA
        )
    )


def _aggregate_node_audits(
    sharded_nodes: DataFrame, search_results: DataFrame
) -> DataFrame:
    """Return each node's maximum beam width and minimum recall across all searches involving its shard."""
    shard_keys = ["pool", "block"]
    audits = aggregate_by(
        search_results.filter("node is null"),
        shard_keys,
        "max(beam) as beam",
        "min(recall) as audited_recall",
    )
    return (
        sharded_nodes.select("node", *shard_keys)
        .join(audits, shard_keys)
        .drop(*shard_keys)
    )


def near_duplicates(
    vectors: DataFrame,
    scope_expr: str = "label",
    settings: DedupSettings = DedupSettings(),
    with_audit: bool = False,
) -> DataFrame:
    """Find near-duplicate embeddings and group them into connected components.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked to it), ``component_id``
    (the smallest id in its component, including its own) and ``kept`` (whether the row has that id).

    Two rows are compared only if the SQL expression ``scope_expr`` has the same non-null value for both and their
    vectors have the same dimension; pass a constant to compare all rows. Vectors that are null, empty or zero, or that
    contain a null or non-finite element, have no links. Rows with duplicate ids are treated separately, so duplicate
    rows link to each other. Rows with a null id are compared but never supply a component id. Extra columns are
    ignored, and empty input produces empty output.

    ``with_audit`` adds the maximum ``beam`` and minimum ``audited_recall`` of the searches involving each row.
    Recall is 1 if the audit queries have no links. Both columns are null for rows excluded from the search.
    """
    item_expr = f"if(({scope_expr}) is not null and {VALID_EMBEDDING_FILTER}, struct({scope_expr} as scope, embedding), null) as item"
    rows = vectors.selectExpr("bigint(vec_id) as vec_id", item_expr)
    with Scratch(vectors.sparkSession) as scratch:
        nodes = aggregate_by(
            rows.filter("item is not null"),
            ["item"],
            "min(vec_id) as first_id",
            "count(*) as copies",
        )
        nodes = scratch.store(
            nodes.selectExpr("*", "monotonically_increasing_id() as node"), "vectors"
        )
        sharded_nodes = _assign_shards(nodes, settings, scratch)
        search_results = _search_shards(sharded_nodes, settings, scratch)
        if with_audit:
            search_results = scratch.store(search_results, "searches")
            nodes = nodes.join(
                _aggregate_node_audits(sharded_nodes, search_results), "node"
            )
        summaries = search_results.filter("node is not null").select(
            "node", "root", "links"
        )
        result = rows.join(
            add_component_columns(nodes, summaries, scratch), "item", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) as n_links",
            "if(item is null, vec_id, component_id) as component_id",
            *(["beam", "audited_recall"] if with_audit else []),
        )
        return materialize(
            result.selectExpr("*", "vec_id <=> component_id as kept"), "near-duplicates"
        )
