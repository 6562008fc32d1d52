"""Exact moments, medians and bin edges of numeric features, computed for many overlapping row subsets at once.

A single scan computes value counts per subset. The distinct values are then range-partitioned into blocks, so no task
receives all values of a feature. A first pass over the blocks computes their sizes and moments, which determines the
block containing each target rank. A second pass looks up the values at those ranks.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from donorkeep.frames import listed, aggregate_by
from donorkeep.models.passes import Batches, broadcast, collect_packed
from donorkeep.models.scoring import (
    group_rows_by_flags,
    to_feature_matrix,
    coalesce_batches,
)
from donorkeep.operators.blocks import LARGE_BLOCK_ROWS, RangeBlocks
from donorkeep.shipping import ship_package
from donorkeep.sources.storage import Scratch

BINS = 32

_COUNT_BATCH_ROWS = 2**16


@dataclass(frozen=True)
class Distribution:
    """Summary statistics of a feature's non-null values in a row subset, plus its null count.

    ``edges`` are the midpoints between adjacent bins. Low-cardinality features get one bin per value; all others use
    quantile bins.
    """

    count: int
    nulls: int
    mean: float
    variance: float
    median: float
    edges: np.ndarray


class _BlockStats(NamedTuple):
    """Count, mean, sum of squared deviations and smallest distinct values for one subset within a block."""

    count: int
    mean: float
    squares: float
    first_values: np.ndarray


def _count_distinct_values(
    column: np.ndarray, groups: Sequence[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct values and per-subset counts. Each group of rows with the same membership is counted once."""
    group_counts = [
        np.unique(column.take(rows), return_counts=True) for _, rows in groups
    ]
    values = np.unique(
        np.concatenate([group_values for group_values, _ in group_counts])
    )
    counts = np.zeros((len(groups[0][0]), len(values)), np.int64)
    for (membership, _), (group_values, frequencies) in zip(groups, group_counts):
        aligned_counts = np.zeros(len(values), np.int64)
        aligned_counts[values.searchsorted(group_values)] = frequencies
        counts[membership] += aligned_counts
    return values, counts


def value_counts(
    rows: DataFrame, features: Sequence[str], subsets: Sequence[str]
) -> DataFrame:
    """Count rows by ``feature`` index and ``value``, with subset k's count in column ``n<k>``. Nulls become NaN."""
    count_cols = [f"n{idx}" for idx in range(len(subsets))]

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _COUNT_BATCH_ROWS):
            groups = list(group_rows_by_flags(to_feature_matrix(table.column(0))))
            for feature, column in enumerate(table.columns[1:]):
                values, counts = _count_distinct_values(column.to_numpy(), groups)
                columns = [np.full(len(values), feature, np.int32), values, *counts]
                yield pa.record_batch(columns, ["feature", "value", *count_cols])

    ship_package(rows.sparkSession)
    numeric_df = rows.selectExpr(
        f"array({listed(f'({subset}) is true' for subset in subsets)}) as members",
        *[f"double({name}) as feature_{idx}" for idx, name in enumerate(features)],
    )
    counts_df = numeric_df.mapInArrow(
        count_partition,
        listed(["feature int, value double", *[f"{name} long" for name in count_cols]]),
    )
    return aggregate_by(
        counts_df,
        ["feature", "value"],
        *[f"sum({name}) as {name}" for name in count_cols],
    )


def _by_block(
    blocks: DataFrame, look: Callable[[tuple, np.ndarray, np.ndarray], object]
) -> dict[tuple, dict]:
    """Apply ``look(key, values, counts)`` per block. Return ``{(subset, feature): {block: result}}`` in block order."""
    schema = pa.schema(
        {"feature": pa.int32(), "block": pa.int32(), "content": pa.binary()}
    )

    def process_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        feature, block = (part.as_py() for part in key)
        values, *counts = map(
            np.asarray, rows.drop_columns(["feature", "block"]).sort_by("value").columns
        )
        non_empty = (
            (subset, values[freq > 0], freq[freq > 0])
            for subset, freq in enumerate(counts)
            if freq.any()
        )
        block_results = {
            subset: look((subset, feature, block), *arrays)
            for subset, *arrays in non_empty
        }
        return pa.table([[feature], [block], [pickle.dumps(block_results)]], schema)

    results = defaultdict(dict)
    packed_df = blocks.groupBy("feature", "block").applyInArrow(
        process_block, "feature int, block int, content binary"
    )
    for feature, block, block_results in sorted(
        collect_packed(packed_df), key=lambda row: row[:2]
    ):
        for subset, result in block_results.items():
            results[subset, feature][block] = result
    return results


def _stretch(
    _: tuple, values: np.ndarray, counts: np.ndarray
) -> tuple[_BlockStats, int]:
    """Return a block's summary statistics and null count."""
    not_null = ~np.isnan(values)
    nulls = int(counts[~not_null].sum())
    values = values[not_null]
    counts = counts[not_null]
    mean = np.sum(counts / counts.sum() * values)
    return (
        _BlockStats(
            int(counts.sum()),
            mean,
            np.sum(counts * (values - mean) ** 2),
            values[: BINS + 1],
        ),
        nulls,
    )


def _quantile_ranks(count: int) -> np.ndarray:
    """Return the two median ranks, then the last rank of every bin except the highest. Ranks are one-based."""
    return np.append(
        [(count + 1) // 2, (count + 2) // 2],
        np.arange(1, BINS) * (count - 1) // BINS + 1,
    )


def _build_distribution(
    block_stats: list[_BlockStats], nulls: int, rank_values: list[np.ndarray]
) -> Distribution:
    counts, means, squared_deviations, first_values = zip(*block_stats)
    weights = np.divide(counts, sum(counts))
    heads = np.concatenate(first_values)
    mean = np.sum(weights * means)
    variance = np.sum(squared_deviations) / sum(counts) + np.sum(
        weights * (np.array(means) - mean) ** 2
    )
    quantiles, next_values = np.fmin.reduce(rank_values)
    # The successor of a block's last value is the first value of the next block.
    next_values = np.fmin(
        next_values,
        np.append(heads, np.nan)[np.searchsorted(heads, quantiles, "right")],
    )
    edges = (
        heads[:-1] + heads[1:]
        if len(heads) <= BINS
        else np.unique(quantiles[2:] + next_values[2:])
    ) / 2
    median = quantiles[0] / 2 + quantiles[1] / 2
    return Distribution(
        sum(counts),
        nulls,
        float(mean),
        float(variance),
        float(median),
        edges[~np.isnan(edges)],
    )


def describe(
    rows: DataFrame, features: Sequence[str], subsets: Sequence[str]
) -> list[dict[str, Distribution]]:
    """Return feature distributions for each subset (a SQL predicate), omitting features with no non-null values in it."""
    with Scratch(rows.sparkSession) as scratch:
        counts_df = scratch.store(value_counts(rows, features, subsets), "values")
        ranges = RangeBlocks.fit(
            counts_df, ["feature", "value"], large_rows=LARGE_BLOCK_ROWS // len(subsets)
        )
        blocks_df = ranges.with_block(counts_df, "block")
        summaries, rank_offsets = _by_block(blocks_df, _stretch), {}
        for key, stats_by_block in summaries.items():
            offsets = np.cumsum(
                [0, *[stats.count for stats, _ in stats_by_block.values()]]
            )
            rank_offsets |= {
                (*key, block): (int(offsets[-1]), int(offset))
                for block, offset in zip(stats_by_block, offsets)
            }
        # Small enough to broadcast: two numbers per subset and block, and the block count is bounded.
        with broadcast(rows.sparkSession, rank_offsets) as rank_offsets_bc:

            def get_values_at_ranks(
                key: tuple, values: np.ndarray, counts: np.ndarray
            ) -> np.ndarray | None:
                """Return the value at each target rank and its successor, with NaN for those in another block."""
                total, offset = rank_offsets_bc.value[key]
                local_ranks = _quantile_ranks(total) - offset
                padded = np.append(values, [np.nan, np.nan])
                indices = np.where(
                    local_ranks > 0,
                    np.searchsorted(counts.cumsum(), local_ranks),
                    len(values),
                )
                return (
                    padded.take([indices, indices + 1])
                    if indices.min() < len(values)
                    else None
                )

            block_quantiles = _by_block(blocks_df, get_values_at_ranks)
    distributions = [{} for _ in subsets]
    for (subset, feature), stats_by_block in summaries.items():
        block_stats, nulls = zip(*stats_by_block.values())
        if non_empty := [stats for stats in block_stats if stats.count]:
            rank_values = [
                values
                for values in block_quantiles[subset, feature].values()
                if values is not None
            ]
            distributions[subset][features[feature]] = _build_distribution(
                non_empty, sum(nulls), rank_values
            )
    return distributions
