"""Compute each item's connected component and link count from verified links."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from donorkeep.frames import aggregate_by
from donorkeep.llm.dataflow import Batches, map_batches
from donorkeep.sources.storage import Scratch

MAX_LOCAL_EDGES_KEY = "spark.donorkeep.llm.maxLocalEdges"
LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place. On entry and exit, ``roots`` maps each node to the smallest node in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


class LinkSummary:
    """Reduces a task's links to a spanning forest and per-node counts, so the task need not emit individual pairs.

    A node represents ``copies`` identical items, and a link to it is counted that many times.
    """

    def __init__(self, nodes: pa.Table):
        self._nodes = nodes["node"].to_numpy()
        self._copies = nodes["copies"].to_numpy()
        self._roots = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links given as row indices into the node table. Pass each link only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        _union_components(self._roots, left, right)

    def table(self) -> pa.Table:
        summary = pa.table(
            {
                "node": self._nodes,
                "root": self._nodes[self._roots],
                "links": self._links,
            }
        )
        return summary.filter(self._links > 0)


def _label_components_locally(batches: Batches) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["node"], batch["other"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        _union_components(roots, node_indices[::2], node_indices[1::2])
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign every endpoint of the ``(node, other)`` edges a ``label`` unique to its connected component.

    Each iteration labels every node with its lowest-hash neighbour and contracts nodes that share a label, shrinking
    any graph by a constant factor in expectation. High-degree nodes cause no skew, as the minimum is aggregated before
    the shuffle. Once the edge count is within the ``MAX_LOCAL_EDGES_KEY`` setting, a single task runs union-find.
    """
    max_local_edges = int(edges.sparkSession.conf.get(MAX_LOCAL_EDGES_KEY, "1000000"))
    mappings = []
    while not mappings or edges.count() > max_local_edges:
        min_hash_endpoint = f"if(xxhash64(node, {len(mappings)}) < xxhash64(other, {len(mappings)}), node, other)"
        candidates = edges.selectExpr(
            f"{min_hash_endpoint} as offer", "explode(array(node, other)) as node"
        )
        mapping = aggregate_by(
            candidates,
            ["node"],
            f"min_by(offer, xxhash64(offer, {len(mappings)})) as label",
        )
        mappings.append(mapping := scratch.store(mapping, "names"))
        for _ in range(2):
            edges = edges.join(mapping, "node").selectExpr(
                "other as node", "label as other"
            )
        contracted = edges.filter("node != other").selectExpr(
            "least(node, other) node", "greatest(node, other) other"
        )
        edges = scratch.store(contracted.distinct(), "edges")
    labels = map_batches(
        edges.coalesce(1), _label_components_locally, "node long, label long"
    )
    for mapping in reversed(mappings):
        merged_labels = scratch.store(labels, "labels").selectExpr(
            "node as label", "label as merged"
        )
        # A label is one of the component's own nodes, so a fully contracted component cannot collide with another.
        labels = mapping.join(merged_labels, "label", "left").selectExpr(
            "node", "coalesce(merged, label) as label"
        )
    return scratch.store(labels, "labels")


def label_forest_nodes(summaries: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the component ``label`` of every ``node`` in materialized ``LinkSummary`` tables."""
    return connected_components(
        summaries.filter("node != root").selectExpr("node", "root as other"), scratch
    )


def add_component_columns(
    nodes: DataFrame, summaries: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the smallest ``first_id`` in the component) to each node.

    A node represents ``copies`` identical items, which count as linked to each other. ``summaries`` holds the per-task
    ``LinkSummary`` tables. The added ``label`` distinguishes components even when ids are null or duplicated.
    """
    summaries = scratch.store(summaries, "links")
    linked = aggregate_by(summaries, ["node"], "sum(links) as links").join(
        label_forest_nodes(summaries, scratch), "node"
    )
    linked = scratch.store(
        linked.join(nodes.select("node", "first_id"), "node"), "linked"
    )
    component_ids = aggregate_by(linked, ["label"], "min(first_id) as smallest_id")
    return nodes.join(
        linked.drop("first_id").join(component_ids, "label"), "node", "left"
    ).selectExpr(
        *nodes.columns,
        "coalesce(label, node) as label",
        "coalesce(links, 0) + copies - 1 as n_links",
        "coalesce(smallest_id, first_id) as component_id",
    )
