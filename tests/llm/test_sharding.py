from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from donorkeep.llm.sharding import fisher_yates, write_shards
from tests.llm.corpus import documents, with_edge_case_rows

ROWS = (
    with_edge_case_rows(f"text {i}" for i in range(1000))
    + [(7, "one row, over and over")] * 500
)


def _collect_in_shard_order(shards_df) -> list[tuple]:
    return [
        (row.doc_id, row.text) for row in shards_df.orderBy("shard", "slot").collect()
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    docs_df = documents(spark, ROWS).selectExpr(
        "*", "'old' as shard", "map('k', 1) as ticket"
    )
    return write_shards(
        docs_df, str(tmp_path_factory.mktemp("shards") / "out"), 7, bucket_bytes=20_000
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_writes_each_row_once_to_balanced_contiguous_shards(written):
    assert Counter(_collect_in_shard_order(written)) == Counter(ROWS)
    assert written.where("ticket['k'] = 1 and `a.b` = 'extra'").count() == len(ROWS)
    slots_by_shard = (
        written.select("shard", "slot").toPandas().groupby("shard").slot.apply(sorted)
    )
    assert slots_by_shard.index.tolist() == list(range(7))
    assert all(
        slots == list(range(len(slots))) and len(slots) - len(ROWS) // 7 in (0, 1)
        for slots in slots_by_shard
    )


def test_shuffle_scatters_adjacent_and_duplicate_rows(written):
    ids = [
        doc_id
        for doc_id, text in _collect_in_shard_order(written)
        if text == f"text {doc_id}"
    ]
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.1
    duplicate_counts = (
        written.where("text like 'one row%'").groupBy("shard").count().collect()
    )
    assert len(duplicate_counts) == 7 and all(
        45 < row["count"] < 100 for row in duplicate_counts
    )


def test_output_order_depends_on_seed_not_input_order_or_partitioning(
    spark, tmp_path, tiny_blocks
):
    baseline = _collect_in_shard_order(
        write_shards(documents(spark, ROWS), f"{tmp_path}/a", 3, bucket_bytes=20_000)
    )
    repartitioned_df = documents(spark, ROWS[::-1]).repartition(5)
    assert (
        _collect_in_shard_order(
            write_shards(repartitioned_df, f"{tmp_path}/b", 3, bucket_bytes=20_000)
        )
        == baseline
    )
    assert (
        _collect_in_shard_order(
            write_shards(
                repartitioned_df, f"{tmp_path}/c", 3, seed=1, bucket_bytes=20_000
            )
        )
        != baseline
    )


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, ROWS[:2]), str(tmp_path), 2)


def test_rows_with_duplicate_keys_are_ordered_deterministically(spark, tmp_path):
    docs_df = spark.range(200).selectExpr(
        "1L as doc_id", "'one text' as text", "id as version"
    )
    input_dfs = {"a": docs_df, "b": docs_df.orderBy(-docs_df.version).repartition(3)}
    first, second = (
        sorted(write_shards(input_dfs[name], f"{tmp_path}/{name}", 3).collect())
        for name in input_dfs
    )
    assert first == second


def test_output_order_matches_reference_bucketed_shuffle(spark, tmp_path):
    docs_df = spark.range(100, 1000).selectExpr(
        "id as doc_id", "concat('text ', id) as text"
    )
    hashed_rows = sorted(
        docs_df.selectExpr("xxhash64(42, doc_id, text)", "doc_id", "text").collect()
    )
    expected, num_buckets = [], 5
    for bucket_id in range(num_buckets):
        bucket = [row[1:] for row in hashed_rows if row[0] % num_buckets == bucket_id]
        rng = np.random.default_rng([42, bucket_id])
        for i, j in enumerate(rng.integers(np.arange(len(bucket)), len(bucket))):
            bucket[i], bucket[j] = bucket[j], bucket[i]
        expected += bucket
    # Each of the 900 rows has an estimated size of 27 bytes.
    assert (
        _collect_in_shard_order(
            write_shards(
                docs_df, f"{tmp_path}/out", 4, bucket_bytes=900 * 27 // num_buckets
            )
        )
        == expected
    )
