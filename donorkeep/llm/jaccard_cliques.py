"""Linear-time detection of cliques: near-duplicates of one text that are provably pairwise similar.

For any set T, if two sets lack m1 and m2 of its tokens and have e1 and e2 extra tokens, their intersection has at least
|T| - m1 - m2 tokens and their union at most |T| + e1 + e2. Therefore all sets satisfying

    m + threshold * e <= (1 - threshold) * |T| / 2

meet the Jaccard threshold with one another and need no pairwise comparison. A group's template T consists of the tokens
found in a majority of the sets in one of its blocks. A poor template only reduces the size of the clique.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from donorkeep.frames import union_by_name, aggregate_by
from donorkeep.llm.arrays import parent_indices
from donorkeep.llm.dataflow import map_groups
from donorkeep.llm.texts import hash_shingles, sorted_unique_per_row
from donorkeep.sources.storage import Scratch


def _build_template(sample: pa.Table, shingle_words: int) -> pa.Table:
    tokens, doc_freqs = np.unique_counts(
        sorted_unique_per_row(*hash_shingles(sample["text"], shingle_words))[0]
    )
    template = pa.array([tokens[2 * doc_freqs > len(sample)].tobytes()])
    return sample.select(["leader", "blocks"])[:1].append_column("template", template)


def _match_template(block: pa.Table, shingle_words: int, ratio: Fraction) -> pa.Table:
    """Return the block members within the distance bound of the template, which is passed as an extra row."""
    template = np.frombuffer(block["template"].drop_null()[0].as_py(), np.uint64)
    members = block.filter(block["template"].is_null())
    tokens, sizes = sorted_unique_per_row(
        *hash_shingles(members["text"], shingle_words)
    )
    overlaps = np.bincount(
        parent_indices(sizes)[np.isin(tokens, template)], minlength=len(sizes)
    )
    numerator, denominator = ratio.as_integer_ratio()
    distances = denominator * (len(template) - overlaps) + numerator * (
        sizes - overlaps
    )
    return members.select(["leader", "node", "copies"]).filter(
        2 * distances <= (denominator - numerator) * len(template)
    )


def find_cliques(
    members: DataFrame, shingle_words: int, ratio: Fraction, scratch: Scratch
) -> DataFrame:
    """Return disjoint cliques as materialized rows of ``node``, ``copies`` and ``clique``.

    Each node is assigned to the largest clique it qualifies for. ``members`` contains the ``node``, ``copies`` and
    ``text`` of each member of a ``leader``'s group, and the number of ``blocks`` the group must be split into to fit
    in memory.
    """
    block_expr = "int(pmod(xxhash64(node), blocks)) as block"
    members = scratch.store(
        members.selectExpr("leader", "blocks", block_expr, "node", "copies", "text"),
        "crowded",
    )
    templates = map_groups(
        members.filter("block = 0 or node = leader"),
        ["leader"],
        partial(_build_template, shingle_words=shingle_words),
        "leader long, blocks int, template binary",
    )
    matches = map_groups(
        union_by_name(
            [
                members,
                templates.selectExpr("*", "explode(sequence(0, blocks - 1)) as block"),
            ]
        ),
        ["leader", "block"],
        partial(_match_template, shingle_words=shingle_words, ratio=ratio),
        "leader long, node long, copies long",
    )
    matches = scratch.store(matches, "close-copies")
    candidates = matches.join(
        scratch.store(aggregate_by(matches, ["leader"], "count(*) as sets"), "offers"),
        "leader",
    )
    return scratch.store(
        aggregate_by(
            candidates, ["node", "copies"], "max(struct(sets, leader)).leader as clique"
        ),
        "cliques",
    )


def clique_links(cliques: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the links within each clique in ``LinkSummary`` format."""
    totals = scratch.store(
        aggregate_by(cliques, ["clique"], "min(node) as root", "sum(copies) as total"),
        "totals",
    )
    return (
        cliques.join(totals, "clique")
        .selectExpr("node", "root", "total - copies as links")
        .filter("links > 0")
    )
