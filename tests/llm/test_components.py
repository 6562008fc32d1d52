import random
from collections import defaultdict
from itertools import pairwise

import pytest

from donorkeep.llm.components import MAX_LOCAL_EDGES_KEY, connected_components
from donorkeep.sources.storage import Scratch
from tests.support import make_dataframe


@pytest.mark.parametrize("local_edges", [5, 10**6])
def test_assigns_one_label_per_chain_star_and_pair(spark, local_edges):
    ids = random.Random(1).sample(range(-(10**15), 10**15), 700)
    chain = ids[:100]
    star = ids[100:600]
    pairs = list(zip(ids[600::2], ids[601::2]))
    edges = [*pairwise(chain), *[(leaf, star[0]) for leaf in star[1:]], *pairs, *pairs]
    spark.conf.set(MAX_LOCAL_EDGES_KEY, local_edges)
    try:
        with Scratch(spark) as scratch:
            node_labels = connected_components(
                make_dataframe(spark, edges, "node long, other long"), scratch
            ).collect()
    finally:
        spark.conf.unset(MAX_LOCAL_EDGES_KEY)
    nodes_by_label = defaultdict(list)
    for node, label in node_labels:
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
