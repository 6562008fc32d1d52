"""Skew-resistant row numbers and running totals for groups of any size.

A window function processes each group in a single task. To avoid that, the sort order is split into range
blocks: a window runs within each block, and a second window over the per-block totals supplies the offsets.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession

from donorkeep.frames import listed, aggregate_scalar, aggregate_by
from donorkeep.functions.literals import nested_literal
from donorkeep.functions.windows import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    window_clause,
)
from donorkeep.settings import SEED
from donorkeep.sources import storage

MIN_BLOCK_ROWS_SETTING = "spark.donorkeep.minBlockRows"
LARGE_BLOCK_ROWS = 4_000_000

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 65_536
_SAMPLED_ROWS_PER_BLOCK = 16
_STORED_BYTES_PER_KEY = 8

# Spark pads part file numbers to five digits; beyond that, file name order no longer matches row order.
_MAX_ORDERED_FILES = 100_000
# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
ROW_BITS = 33


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class RangeBlocks:
    """Range boundaries that split the ascending order of ``columns`` into blocks of roughly equal size.

    The boundaries (``cuts``) come from a bounded sample and affect only load balancing, never the results.
    Block assignment depends only on a row's values, so it is deterministic across task retries.
    """

    columns: Sequence[str]
    key_type: str
    cuts: list[dict]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        min_rows: int | None = None,
        large_rows: int = LARGE_BLOCK_ROWS,
    ) -> "RangeBlocks":
        """Estimate block boundaries from a sample of ``df``.

        ``df`` is read twice, so it should be a plain scan. It is not read if its files are too small for two blocks.
        """
        spark = df.sparkSession
        keys = df.selectExpr(*columns)
        key_type = keys.schema.simpleString()
        min_rows = min_rows or int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, "25000"))
        row_count = (
            keys.count()
            if storage.estimated_bytes(keys) > 2 * min_rows * _STORED_BYTES_PER_KEY
            else 0
        )
        target_blocks = max(
            _BLOCKS_PER_PARTITION * shuffle_partitions(spark), row_count // large_rows
        )
        num_blocks = min(target_blocks, _MAX_BLOCKS, row_count // min_rows)
        if num_blocks < 2:
            return cls(columns, key_type, [])
        stride = min(_SAMPLED_ROWS_PER_BLOCK, row_count // num_blocks)
        sample = keys.sample(fraction=stride * num_blocks / row_count, seed=SEED)
        cuts_expr = f"filter(sort_array(collect_list(struct(*))), (key, place) -> (place + 1) % {stride} = 0)"
        return cls(
            columns,
            key_type,
            json.loads(aggregate_scalar(sample, f"to_json({cuts_expr})")),
        )

    def with_block(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's block index: the number of boundaries at or below its key.

        The binary search is unrolled into one projection per step so that Spark can compile it. Each step
        embeds only the boundaries it can probe.
        """
        steps, block_index = [], "0"
        for power in reversed(range(len(self.cuts).bit_length())):
            step_cuts = nested_literal(
                self.cuts[2**power - 1 :: 2 ** (power + 1)], f"array<{self.key_type}>"
            )
            steps.append(
                f"2 * {block_index} + if(get({step_cuts}, {block_index}) <= _key, 1, 0) as _step_{power}"
            )
            block_index = f"_step_{power}"
        with_steps = df.selectExpr(
            "*", f"struct({listed(self.columns)}) as _key", *steps
        )
        return with_steps.selectExpr(*df.columns, f"{block_index} as {output_col}")


def hash_block(spark: SparkSession, hash_expr: str) -> str:
    """Return SQL that assigns a block from the leading bits of a 64-bit hash, which are uniform without sampling."""
    num_blocks = min(
        max(_BLOCKS_PER_PARTITION * shuffle_partitions(spark), 256), _MAX_BLOCKS
    )
    return f"shiftright({hash_expr}, {64 - math.ceil(math.log2(num_blocks))})"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amounts: Mapping[str, str],
    min_block_rows: int | None = None,
) -> DataFrame:
    """For each amount, add its inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_cols`` sort ascending with nulls first and must be unique within a group. ``df`` is read more than once.
    """
    blocks = RangeBlocks.fit(df, [*group_cols, *order_cols], min_block_rows)
    if not blocks.cuts:
        return _single_block_totals(df, group_cols, order_cols, amounts)

    # A single struct join key is null-safe and lets the join reuse the window's shuffle.
    keyed = blocks.with_block(df, "_block").selectExpr(
        "*", f"struct({listed([*group_cols, '_block'])}) as _cell"
    )
    across_blocks = window_clause(
        [f"_cell.{name}" for name in group_cols], ["_cell._block"]
    )
    block_totals = aggregate_by(
        keyed,
        ["_cell"],
        *[f"sum({amount}) as {name}" for name, amount in amounts.items()],
    )
    offsets = block_totals.selectExpr(
        "_cell",
        *[
            f"coalesce(sum({name}) over ({across_blocks} {PRECEDING_ROWS_FRAME}), 0) as _before_{name}"
            for name in amounts
        ],
        *[
            f"sum({name}) over ({across_blocks} {UNBOUNDED_FRAME}) as {name}_total"
            for name in amounts
        ],
    )
    in_block = window_clause(["_cell"], order_cols)
    local_totals = keyed.selectExpr(
        "*",
        *[
            f"sum({amount}) over ({in_block} {CUMULATIVE_FRAME}) as _local_{name}"
            for name, amount in amounts.items()
        ],
    )
    return local_totals.join(offsets, "_cell").selectExpr(
        *df.columns,
        *[f"_before_{name} + _local_{name} as {name}" for name in amounts],
        *[f"{name}_total" for name in amounts],
    )


def _single_block_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amounts: Mapping[str, str],
) -> DataFrame:
    window = window_clause(group_cols, order_cols)
    return df.selectExpr(
        "*",
        *[
            f"sum({amount}) over ({window} {CUMULATIVE_FRAME}) as {name}"
            for name, amount in amounts.items()
        ],
        *[
            f"sum({amount}) over ({window} {UNBOUNDED_FRAME}) as {name}_total"
            for name, amount in amounts.items()
        ],
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    min_block_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. The requirements of ``with_running_totals`` apply."""
    return with_running_totals(
        df, group_cols, order_cols, {output_col: "1"}, min_block_rows
    ).drop(f"{output_col}_total")


def sort_with_index(
    df: DataFrame, order_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort with one range shuffle and add a global 0-based row index. Partitions stay in sort order.

    Checkpointing fixes the sampled range boundaries, so the partition sizes remain valid after executor loss.
    """
    num_partitions = min(shuffle_partitions(df.sparkSession), _MAX_ORDERED_FILES)
    sorted_df = df.repartitionByRange(num_partitions, *order_cols).sortWithinPartitions(
        *order_cols
    )
    checkpointed = storage.checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() as _id")
    )
    partition_id = f"int(shiftright(_id, {ROW_BITS}))"
    partition_sizes = dict(
        aggregate_by(checkpointed, [partition_id], "count(*)").collect()
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(num_partitions)),
            initial=0,
        )
    )
    offset_expr = f"get({nested_literal(offsets, 'array<bigint>')}, {partition_id})"
    return checkpointed.selectExpr(
        *df.columns, f"{offset_expr} + (_id & {2**ROW_BITS - 1}) as {output_col}"
    )
