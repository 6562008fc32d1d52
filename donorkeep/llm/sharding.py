"""Seeded shuffling of a corpus of any size, using a two-pass external shuffle (Rao 1961; Sandelius 1962).

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates and writes it. The concatenated buckets form a uniform permutation, which is split into equal shards.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, octet_length, struct

from donorkeep.frames import listed, aggregate_by
from donorkeep.llm.arrays import sizes_to_offsets
from donorkeep.llm.dataflow import map_groups
from donorkeep.operators.blocks import with_row_number
from donorkeep.settings import SEED
from donorkeep.sources.storage import Scratch

BUCKET_BYTES = 2**24

# One offset per bucket is collected and broadcast: at most 64 MB, enough for 140 TB in buckets of the default size.
_MAX_BUCKETS = 2**23
_CELL_BYTES = 8


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    order = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _assign_unique_shuffle_keys(
    records: DataFrame, key_stats: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate shuffle keys (``ticket``), returning the records and a lightweight DataFrame of all keys."""
    duplicate_keys = scratch.store(
        key_stats.filter("copies > 1").select("ticket"), "shared-tickets"
    )
    # The row id depends on partitioning, so it only breaks ties between identical records.
    order_exprs = (
        "xxhash64(string(record)) as content",
        "monotonically_increasing_id() as row_id",
    )
    duplicates = records.join(duplicate_keys, "ticket", "left_semi").selectExpr(
        "*", *order_exprs
    )
    numbered = with_row_number(
        scratch.store(duplicates, "repeats"), ["ticket"], ["content", "row_id"], "copy"
    )
    rekeyed = scratch.store(
        numbered.selectExpr("xxhash64(ticket, copy) as ticket", "record"), "reissued"
    )
    shuffle_keys = (
        key_stats.filter("copies = 1").select("ticket").union(rekeyed.select("ticket"))
    )
    return (
        records.join(duplicate_keys, "ticket", "left_anti").unionByName(rekeyed),
        shuffle_keys,
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    key_columns: Sequence[str] = ("doc_id", "text"),
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to the new folder ``path``, partitioned by shard, and return the written data.

    Adds ``shard`` and ``slot``, the row's consecutive zero-based position in its shard, replacing any existing columns
    with those names. Shard row counts differ by at most one, and empty input produces an empty folder. The order
    depends on the data and the arguments, not on partitioning or retries. Nulls are treated as ordinary values. Rows
    with duplicate ``key_columns`` are all kept, and are numbered first so that they are distributed like other rows.
    Long texts are never split, so each enlarges its bucket by its own size.
    """
    if shards < 1:
        raise ValueError("At least one shard is needed")
    spark, df = df.sparkSession, df.drop("shard", "slot")
    shuffle_key = expr(f"xxhash64({seed}, {listed(key_columns)}) as ticket")
    records = df.select(shuffle_key, struct("*").alias("record"))
    fields = [col("record")[name] for name in df.columns]
    row_bytes = sum(
        coalesce(octet_length(field.cast("string")), lit(0)).cast("long") + _CELL_BYTES
        for field in fields
    )
    with Scratch(spark) as scratch:
        key_stats = records.groupBy("ticket").agg(
            count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        )
        key_stats = scratch.store(key_stats, "census")
        total_bytes, max_copies = key_stats.selectExpr(
            "coalesce(sum(bytes), 1)", "coalesce(max(copies), 0)"
        ).first()
        records, shuffle_keys = (
            _assign_unique_shuffle_keys(records, key_stats, scratch)
            if max_copies > 1
            else (records, key_stats)
        )
        n_buckets = math.ceil(total_bytes / bucket_bytes)
        if n_buckets > _MAX_BUCKETS:
            raise ValueError(
                f"bucket_bytes must be at least {math.ceil(total_bytes / _MAX_BUCKETS)} for this input"
            )
        bucket_expr = f"pmod(ticket, {n_buckets}) as bucket"
        bucket_counts = aggregate_by(
            shuffle_keys, [bucket_expr], "count(*) as records"
        ).toArrow()
        bucket_sizes = np.zeros(n_buckets, np.int64)
        bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts[
            "records"
        ].to_numpy()
        shuffled = _shuffle_buckets(
            records.selectExpr("*", bucket_expr), bucket_sizes, shards, seed
        )
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path)


def _shuffle_buckets(
    bucketed: DataFrame, bucket_sizes: np.ndarray, shards: int, seed: int
) -> DataFrame:
    bucket_starts = bucketed.sparkSession.sparkContext.broadcast(
        sizes_to_offsets(bucket_sizes)
    )
    shard_starts = -(-np.arange(shards) * bucket_sizes.sum() // shards)

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        # Sort by shuffle key first so the result does not depend on input row order.
        key_order = np.argsort(bucket["ticket"].to_numpy())
        order = key_order[
            fisher_yates(len(bucket), np.random.default_rng([seed % 2**64, bucket_id]))
        ]
        positions = bucket_starts.value[bucket_id] + np.arange(len(bucket))
        shard = (np.searchsorted(shard_starts, positions, side="right") - 1).astype(
            np.int32
        )
        return pa.table(
            {
                "record": bucket["record"].take(order),
                "slot": positions - shard_starts[shard],
                "shard": shard,
            }
        )

    schema = (
        f"{bucketed.select('record').schema.toNullable().toDDL()}, slot long, shard int"
    )
    nullable = bucketed.withColumn(
        "record", col("record").cast(bucketed.schema["record"].dataType.toNullable())
    )
    return map_groups(nullable, ["bucket"], shuffle_bucket, schema).select(
        "record.*", "slot", "shard"
    )
