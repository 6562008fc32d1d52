"""An exact Jaccard self-join on word shingles, and near-duplicate removal built on it.

1. Count repeated shingles so that frequent ones sort last in every set.
2. Compute each set's prefix signatures (see ``prefix_signatures``) and collapse identical sets into one node.
3. Assign each signature to its smallest set, the leader. All sets with a signature assigned to the same leader form a
   candidate group.
4. In large groups, find families in linear time. A family's members need no pairwise comparison: they form a clique
   if link counts are required (see ``jaccard_cliques``), and otherwise are just already known to be connected.
5. Partition the remaining comparisons into tiles of bounded size. Each tile computes its intersection sizes with one
   matrix product and returns only a spanning forest and link counts, so the pairs in a large near-duplicate cluster
   are never materialized.

Shingles are identified by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from donorkeep.frames import first_per_key, listed, union_by_name, aggregate_by
from donorkeep.llm.arrays import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
)
from donorkeep.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkSummary,
    add_component_columns,
    label_forest_nodes,
)
from donorkeep.llm.dataflow import (
    Batches,
    count_keys,
    in_tiles,
    map_batches,
    map_groups,
    most_frequent,
    with_positional_names,
    split_by_bloom_filter,
)
from donorkeep.llm.jaccard_cliques import clique_links, find_cliques
from donorkeep.llm.prefix_signatures import TokenOrder
from donorkeep.llm.texts import hash_shingles, sorted_unique_per_row, text_slices
from donorkeep.sources.storage import Scratch, materialize

_PROFILE_SCHEMA = """doc_id long, row_key long, fingerprint binary, size long,
    signatures array<long>, misses array<int>, required long"""
_ROW_KEY_EXPR = "xxhash64(doc_id, text) as row_key"
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Sets of ``shingle_words``-word shingles are linked at a Jaccard similarity of ``threshold`` or more.

    The other fields tune work distribution and never affect results. Shingles seen at least ``pair_count`` times form
    signatures in pairs, and those seen at least ``triple_count`` times in triples; at most ``max_frequent`` of them are
    broadcast. A tile contains two blocks of about ``block_sets`` sets or ``block_shingles`` shingles. Groups of
    ``crowded_blocks`` or more blocks are searched for cliques first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    pair_count: int = 4
    triple_count: int = 256
    max_frequent: int = 2**19
    block_sets: int = 1024
    block_shingles: int = 2**19
    crowded_blocks: int = 2

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def blocks(self, num_sets: str, total_size: str) -> str:
        """Return a SQL expression for the number of blocks, given the set count and total shingle count."""
        load_expr = f"greatest(({num_sets}) / {self.block_sets}, ({total_size}) / {self.block_shingles})"
        return f"int(least(ceil({load_expr}), {num_sets}))"


_FamilyFinder = Callable[
    [DataFrame, JoinSettings, Scratch], tuple[DataFrame, DataFrame]
]


def _build_profiles(
    keyed_docs: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Materialize one row per document with the size, fingerprint and signatures of its shingle set."""
    counts = count_keys(
        keyed_docs,
        lambda texts: sorted_unique_per_row(
            *hash_shingles(texts, settings.shingle_words)
        )[0],
        local_minimum=2,
    )
    counts = scratch.store(
        counts.filter(f"n >= {settings.pair_count}"), "shingle-counts"
    )
    token_order = TokenOrder(
        *most_frequent(counts, settings.max_frequent), settings.triple_count
    )
    token_order = keyed_docs.sparkSession.sparkContext.broadcast(token_order)

    def profile_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ranks, sizes = token_order.value.ordered_sets(
                *hash_shingles(batch["text"], settings.shingle_words)
            )
            signatures = token_order.value.signatures(ranks, sizes, settings.ratio)
            offsets = np.searchsorted(signatures.owners, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(ranks[a:b])
                        for a, b in pairwise(sizes_to_offsets(sizes))
                    ],
                    "size": sizes,
                    "signatures": list_array(signatures.hashes, offsets),
                    "misses": list_array(signatures.misses, offsets),
                    "required": signatures.required,
                }
            )

    profiles = map_batches(keyed_docs, profile_partition, _PROFILE_SCHEMA).selectExpr(
        "*", "monotonically_increasing_id() as node"
    )
    return scratch.store(profiles, "profiles")


def _find_shared_postings(profiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return postings for distinct sets, dropping the vast majority that are not shared with a set of compatible size.

    ``reach`` is the size of the largest set that could still be similar if this is the first signature in common.
    Frequent signatures bypass the filter and are salted by node to avoid partition skew.
    """
    numerator, denominator = ratio.as_integer_ratio()
    postings = first_per_key(profiles, "fingerprint", "node").selectExpr(
        "node",
        "int(size) as size",
        "inline(arrays_zip(signatures, misses)) as (signature, misses)",
    )
    size_window = "over (partition by signature, (signature & 1) * node order by size)"
    smaller_in_range = (
        f"lag(size) {size_window} * {denominator}L >= size * {numerator}L"
    )
    larger_in_range = (
        f"lead(size) {size_window} * {numerator}L <= size * {denominator}L"
    )
    flagged = postings.selectExpr(
        "*", f"(signature & 1) = 1 or {smaller_in_range} or {larger_in_range} as shared"
    )
    return flagged.filter("shared").selectExpr(
        "signature",
        "node",
        "size",
        "misses",
        f"(size - misses) * {numerator + denominator}L div {numerator} - size as reach",
    )


def _bucket_postings(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Filter materialized postings to signatures shared by multiple sets, adding the smallest such set as ``least``."""
    buckets = aggregate_by(
        postings, ["signature"], "min(struct(size, node)) as least", "count(*) as sets"
    )
    # Materializing both sides lets Spark split the skewed join partitions of hot signatures.
    return postings.join(
        scratch.store(buckets.filter("sets > 1"), "buckets"), "signature"
    )


def _build_candidate_groups(
    profiles: DataFrame, ratio: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each ``leader`` with the candidate nodes found through its signatures, including the leader itself.

    A set is pruned if it shares fewer signatures with all other sets combined than a single match would require.
    """
    postings = scratch.store(_find_shared_postings(profiles, ratio), "postings")
    shared_counts = aggregate_by(
        postings, ["node"], "size(collect_set(misses)) as shared"
    )
    candidates = scratch.store(
        shared_counts.join(profiles, "node")
        .filter("shared >= required")
        .select("node"),
        "promising",
    )
    postings = scratch.store(
        postings.drop("misses").join(candidates, "node"), "postings"
    )
    members = _bucket_postings(postings, scratch).filter(
        "least.size <= reach and node != least.node"
    )
    return members.selectExpr(
        "least.node as leader", "inline(array(least, struct(size, node)))"
    ).distinct()


def _intersection_sizes(
    tokens: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets indexed by ``left`` and ``right``."""
    order = np.argsort(tokens)
    doc_freqs = np.diff(run_offsets(tokens[order]))
    set_indices = parent_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = parent_indices(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((len(left), len(right)))
    for start, stop in pairwise(run_offsets(columns // (_MATRIX_CELLS // len(sizes)))):
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - columns[start]] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps.astype(np.int64)


def _verify_tile(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Summarize the links between a tile's two blocks, excluding links within a family.

    A pair that appears in several groups is counted only under its smallest leader.
    """
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    tokens, sizes = sorted_unique_per_row(
        *hash_shingles(tile["text"], settings.shingle_words)
    )
    overlaps = _intersection_sizes(tokens, sizes, left, right)
    numerator, denominator = settings.ratio.as_integer_ratio()
    is_linked = (
        overlaps * (numerator + denominator)
        >= (sizes[left, None] + sizes[right]) * numerator
    )
    earlier_leaders = (
        pc.list_flatten(tile["earlier"]).to_numpy(),
        pc.list_value_length(tile["earlier"]).to_numpy(),
    )
    families = tile["family"].to_numpy()
    is_linked &= (_intersection_sizes(*earlier_leaders, left, right) == 0) & (
        families[left, None] != families[right]
    )
    rows, columns = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    summary = LinkSummary(tile)
    summary.add(left[rows], right[columns])
    return summary.table()


def _verify_tiles(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    return map_groups(
        tiles,
        ["leader", "low", "high"],
        partial(_verify_tile, settings=settings),
        LINK_SUMMARY_SCHEMA,
    )


def _with_texts(
    members: DataFrame, keyed_docs: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each member's ``copies``, ``earlier`` leaders and ``text``, which is more compact than its shingle set."""
    groups_expr = (
        f"collect_list(struct({listed(members.drop('node').columns)})) as groups"
    )
    candidates = aggregate_by(members, ["node"], groups_expr).join(nodes, "node")
    candidates = scratch.store(
        candidates.selectExpr("node", "copies", "groups", "source.*"), "candidates"
    )
    texts = split_by_bloom_filter(keyed_docs, candidates, "row_key")[0].selectExpr(
        "struct(doc_id, row_key) as source", "text"
    )
    sources = candidates.selectExpr(
        "* except (doc_id, row_key)", "struct(doc_id, row_key) as source"
    )
    enriched = (
        first_per_key(texts, "source", "source")
        .join(sources, "source")
        .selectExpr(
            "node", "copies", "text", "groups.leader as leaders", "inline(groups)"
        )
    )
    return enriched.selectExpr(
        "* except (leaders)", "filter(leaders, other -> other < leader) as earlier"
    )


def _assign_blocks(
    members: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Assign each member a ``block`` and the number of leading ``blocks`` it must be compared with.

    A group's largest family occupies its last blocks, which are compared only with the remaining blocks. Groups that
    consist of a single family are dropped.
    """
    families = aggregate_by(
        members, ["leader", "family"], "count(*) as sets", "sum(size) as size"
    )
    agg_exprs = (
        "max(struct(sets, size, family)) as largest",
        "sum(sets) as sets",
        "sum(size) as size",
    )
    groups = (
        aggregate_by(families, ["leader"], *agg_exprs)
        .filter("sets > largest.sets")
        .selectExpr(
            "leader",
            "largest.family as largest",
            f"{settings.blocks('sets', 'size')} = 1 as undivided",
            f"{settings.blocks('sets - largest.sets', 'size - largest.size')} as loose_blocks",
            f"{settings.blocks('largest.sets', 'largest.size')} as family_blocks",
        )
    )
    return members.join(scratch.store(groups, "groups"), "leader").selectExpr(
        "leader",
        "node",
        "family",
        """int(case when undivided then 0 when family = largest then loose_blocks + pmod(xxhash64(node), family_blocks)
            else pmod(xxhash64(node), loose_blocks) end) as block""",
        "if(undivided, 1, loose_blocks + if(family = largest, 0, family_blocks)) as blocks",
    )


def _find_clique_families(
    crowded: DataFrame, settings: JoinSettings, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return families whose members are all pairwise linked, and a summary of all those links."""
    cliques = find_cliques(crowded, settings.shingle_words, settings.ratio, scratch)
    return cliques.selectExpr("node", "clique as family"), clique_links(
        cliques, scratch
    )


def _find_connected_families(
    crowded: DataFrame, settings: JoinSettings, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return connected families, and a summary of just enough links to establish their connectivity.

    Each group is hash-partitioned into blocks twice, and sets are compared only within a block. The second round
    merges the components found by the first.
    """
    partitioned = crowded.selectExpr("*", "explode(array(0, 1)) as deal").selectExpr(
        "* except (earlier)",
        "cast(array() as array<long>) as earlier",
        "node as family",
        "deal * blocks + pmod(xxhash64(node, deal), blocks) as block",
    )
    links = scratch.store(
        _verify_tiles(
            partitioned.selectExpr("*", "block as low", "block as high"), settings
        ),
        "first-links",
    )
    return (
        label_forest_nodes(links, scratch).selectExpr("node", "label as family"),
        links,
    )


def _verify_candidates(
    keyed_docs: DataFrame,
    nodes: DataFrame,
    memberships: DataFrame,
    find_families: _FamilyFinder,
    settings: JoinSettings,
    scratch: Scratch,
) -> DataFrame:
    """Verify the candidate groups and return summaries of the links within and between families."""
    groups = aggregate_by(
        memberships, ["leader"], f"{settings.blocks('count(*)', 'sum(size)')} as blocks"
    )
    large_groups = scratch.store(
        groups.filter(f"blocks >= {settings.crowded_blocks}"), "crowds"
    )
    members = memberships.selectExpr("*", "bigint(null) as family")
    summaries = []
    if not large_groups.isEmpty():
        large_group_members = _with_texts(
            memberships.join(large_groups, "leader"), keyed_docs, nodes, scratch
        )
        families, family_links = find_families(large_group_members, settings, scratch)
        members = memberships.join(families, "node", "left")
        summaries = [family_links]
    # Family ids are node ids, so each unassigned node becomes a singleton family with a negative id.
    members = members.selectExpr(
        "leader", "node", "size", "coalesce(family, ~node) as family"
    )
    tiles = in_tiles(
        _with_texts(
            _assign_blocks(members, settings, scratch), keyed_docs, nodes, scratch
        )
    )
    return union_by_name([*summaries, _verify_tiles(tiles, settings)])


def _run_similarity_join(
    documents: DataFrame, find_families: _FamilyFinder, settings: JoinSettings
) -> DataFrame:
    keyed_docs = documents.selectExpr("bigint(doc_id) as doc_id", "text", _ROW_KEY_EXPR)
    with Scratch(documents.sparkSession) as scratch:
        profiles = _build_profiles(keyed_docs, settings, scratch)
        nodes = aggregate_by(
            profiles.filter("size > 0"),
            ["fingerprint"],
            "min(node) as node",
            "min(doc_id) as first_id",
            "count(*) as copies",
            "min(struct(doc_id, row_key)) as source",
        )
        nodes = scratch.store(nodes, "sets")
        memberships = scratch.store(
            _build_candidate_groups(profiles, settings.ratio, scratch), "memberships"
        )
        summaries = _verify_candidates(
            keyed_docs, nodes, memberships, find_families, settings, scratch
        )
        labelled_nodes = add_component_columns(nodes, summaries, scratch)
        result = profiles.join(labelled_nodes, "fingerprint", "left").selectExpr(
            "doc_id",
            "size as n_shingles",
            "if(size > 0, component_id, doc_id) as component_id",
            "coalesce(n_links, 0) as n_links",
            "row_key",
            "label",
        )
        return materialize(result, "jaccard-join")


def self_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Run an exact Jaccard self-join and group the documents into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows at or above the
    threshold) and ``component_id`` (the smallest id in its component, including its own).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields one shingle; null
    or blank text has no shingles and no links. Rows with duplicate ids are treated separately, so duplicate rows link
    to each other. Rows with a null id are compared but never supply a component id. Extra columns are ignored, and
    empty input produces empty output. Very long texts are shingled in windows; only their hashes are held in full.
    """
    return _run_similarity_join(documents, _find_clique_families, settings).drop(
        "row_key", "label"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``self_join`` component, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Null and blank texts are never near-duplicates and
    are retained, although rows with identical id and text are still deduplicated.
    """
    joined = _run_similarity_join(documents, _find_connected_families, settings)
    dedup_key = "label, if(label is null, row_key, 0)"
    canonical = materialize(
        first_per_key(joined, dedup_key, "doc_id nulls last, row_key"), "winners"
    )
    duplicate_keys = materialize(
        joined.select("row_key").exceptAll(canonical.select("row_key")), "losers"
    )
    columns = with_positional_names(documents).columns
    keyed_docs = documents.selectExpr("*", "bigint(doc_id)", _ROW_KEY_EXPR).toDF(
        *columns, "doc_id", "row_key"
    )
    # Shuffle only the texts that may be duplicates.
    candidates, passthrough = split_by_bloom_filter(
        keyed_docs, duplicate_keys, "row_key"
    )
    source_expr = "struct(doc_id, row_key) as source"
    candidates = first_per_key(
        candidates.selectExpr(*columns, source_expr), "source", "source"
    )
    retained = candidates.join(canonical.selectExpr(source_expr), "source", "left_semi")
    return (
        passthrough.select(*columns)
        .union(retained.select(*columns))
        .toDF(*documents.columns)
    )
