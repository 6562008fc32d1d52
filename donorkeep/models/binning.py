"""Feature binning: each trial's rows as compact bin indices, materialized once and shared by its tree models."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from donorkeep.frames import listed
from donorkeep.models.distributions import Distribution
from donorkeep.models.encoding import Encoding
from donorkeep.models.examples import Examples, split_by_trial
from donorkeep.models.routing import route_rows
from donorkeep.operators.blocks import shuffle_partitions
from donorkeep.shipping import ship_package
from donorkeep.sources.storage import materialize

BLOCK_ROWS_KEY = "spark.donorkeep.fitPartitionRows"
NO_SPLIT = -1

# The learners pack several per-block sums into one number, which has capacity for twice this many rows.
_MAX_BLOCK_ROWS = 2**15
_MAX_BLOCKS_PER_TASK = 64


@dataclass(frozen=True)
class Layout:
    """A trial's bin layout: numeric columns binned at ``edges``, then categorical columns with one bin per category.

    The bins of all columns are concatenated into one histogram. Each bin also defines a candidate split: a numeric
    split sends higher bins right, and a categorical split sends only that category right.
    """

    edges: Sequence[np.ndarray]
    categories: Sequence[int]

    @classmethod
    def of(cls, encoding: Encoding, distributions: dict[str, Distribution]) -> "Layout":
        edges = [
            (distributions[column.feature].edges - column.mean) / column.scale
            for column in encoding.numeric
        ]
        return cls(edges, [len(column.categories) for column in encoding.text])

    @cached_property
    def widths(self) -> np.ndarray:
        return np.array([*[len(edges) + 1 for edges in self.edges], *self.categories])

    @cached_property
    def starts(self) -> np.ndarray:
        """The histogram offset of each column, followed by the total number of bins."""
        return np.cumsum([0, *self.widths])

    @cached_property
    def features(self) -> np.ndarray:
        """The encoded feature index for each candidate split."""
        numeric_features = np.repeat(
            np.arange(len(self.edges)), self.widths[: len(self.edges)]
        )
        return np.concatenate(
            [numeric_features, len(self.edges) + np.arange(sum(self.categories))]
        )

    @cached_property
    def thresholds(self) -> np.ndarray:
        """The encoded threshold for each candidate split; rows above it go right."""
        numeric_thresholds = [np.append(edges, np.inf) for edges in self.edges]
        return np.concatenate([*numeric_thresholds, np.full(sum(self.categories), 0.5)])

    def right_sums(self, histograms: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the right-child sums for each split. Bins are on the last axis, where ``totals`` has length 1."""
        right = histograms.copy()
        numeric = slice(self.starts[len(self.edges)])
        right[..., numeric] = (self.features[numeric] + 1) * totals - histograms[
            ..., numeric
        ].cumsum(axis=-1)
        return right


@lru_cache(maxsize=4096)
def _hash_multiplier(seed: int, tree: int) -> np.uint64:
    return np.random.SeedSequence([seed, tree]).generate_state(1, np.uint64)[0] | 1


@dataclass(frozen=True)
class Block:
    """A subset of a trial's rows: labels, row hashes (``lots``) and ``bins`` of shape (n_columns, n_rows)."""

    labels: np.ndarray
    lots: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, encoding: Encoding, layout: Layout) -> "Block":
        bins = [
            *map(np.searchsorted, layout.edges, encoding.scaled(table)),
            *encoding.categories(table),
        ]
        labels = table["label"].to_numpy().astype(np.uint8)
        row_hashes = table["lot"].to_numpy().view(np.uint64)
        return cls(
            labels, row_hashes, np.array(bins, np.min_scalar_type(layout.widths.max()))
        )

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        return cls(
            *map(
                np.hstack,
                zip(*[(block.labels, block.lots, block.bins) for block in blocks]),
            )
        )

    def only(self, row_indices: np.ndarray) -> "Block":
        return Block(
            self.labels[row_indices],
            self.lots[row_indices],
            self.bins.take(row_indices, axis=1),
        )

    def draws(self, seed: int, tree: int) -> np.ndarray:
        """Return a uniform pseudorandom 64-bit integer per row, determined only by the row ID, seed and tree."""
        return self.lots * _hash_multiplier(seed, tree)


class BitmapRouter:
    """Routes a block's rows through trees 64 at a time, using a bitmap of the rows each candidate split sends right."""

    def __init__(self, block: Block, layout: Layout):
        self._size = len(block.labels)
        # The last bitmap represents NO_SPLIT and stays all zeros.
        bitmaps = np.zeros(
            (layout.starts[-1] + 1, 8 * math.ceil(self._size / 64)), np.uint8
        )
        for column, (bins, start, width) in enumerate(
            zip(block.bins, layout.starts, layout.widths)
        ):
            compare = np.greater if column < len(layout.edges) else np.equal
            packed = np.packbits(
                compare(bins, np.arange(width, dtype=bins.dtype)[:, None]), axis=1
            )
            bitmaps[start : start + width, : packed.shape[1]] = packed
        self._bitmaps = bitmaps.view(np.uint64)

    def leaves(self, splits: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        """For each tree, return the node each row reaches at ``depth``, as a zero-based index within that level."""
        return route_rows(self._bitmaps, self._size, splits, depth)


@dataclass(frozen=True)
class BinnedMatrix:
    """Materialized ``blocks``, one per ``trial`` and row partition (``part``), with each trial's bin layout."""

    blocks: DataFrame
    parts: int
    layouts: Sequence[Layout]

    @classmethod
    def build(
        cls,
        data: Examples,
        persist: Callable[[DataFrame, str], DataFrame] = materialize,
    ) -> "BinnedMatrix":
        """Hash-partition the training rows by ``lot``, bin them and persist the resulting blocks.

        The learners' sums are exact, so partitioning does not affect the fitted models.
        """
        spark = data.rows.sparkSession
        encodings = data.encodings
        ship_package(spark)
        layouts = list(map(Layout.of, encodings, data.distributions))
        n_parts = count_blocks(
            data.rows, max(sizes.total() for sizes in data.class_sizes)
        )
        schema = pa.schema(
            {"trial": pa.int32(), "part": pa.int32(), "content": pa.binary()}
        )

        def build_blocks(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            trials = split_by_trial(
                [table],
                (trial for trial, encoding in enumerate(encodings) if encoding.names),
            )
            blocks = {
                trial: pickle.dumps(Block.of(rows, encodings[trial], layouts[trial]))
                for trial, rows in trials
            }
            return pa.table(
                [
                    list(blocks),
                    [group_key[0].as_py()] * len(blocks),
                    list(blocks.values()),
                ],
                schema,
            )

        keyed_df = data.rows.selectExpr(
            "*", f"int(pmod(xxhash64(lot), {n_parts})) as part"
        )
        groups = keyed_df.repartitionById(
            min(n_parts, shuffle_partitions(spark)), "part"
        ).groupBy("part")
        blocks_df = groups.applyInArrow(
            build_blocks, "trial int, part int, content binary"
        )
        return cls(persist(blocks_df, "bins"), n_parts, layouts)

    def of_trials(self, trials: Iterable[int]) -> DataFrame:
        return self.blocks.filter(f"trial in ({listed(map(str, trials))})")

    def _blocks_per_task(self, trials: Sequence[int]) -> int:
        """Choose a task size that balances tasks across cores, to avoid idle cores at the end of a pass."""
        per_core = math.ceil(
            len(trials)
            * self.parts
            / self.blocks.sparkSession.sparkContext.defaultParallelism
        )
        return math.ceil(per_core / math.ceil(per_core / _MAX_BLOCKS_PER_TASK))

    def dealt(self, df: DataFrame, trials: Sequence[int], *sort_cols: str) -> DataFrame:
        """Repartition and sort the rows of ``trials`` by block, so that each task handles only a few trials."""
        per_task = self._blocks_per_task(trials)
        idx = f"(array_position(array({listed(map(str, trials))}), trial) - 1) * {self.parts} + part"
        tasks = df.repartitionById(
            math.ceil(len(trials) * self.parts / per_task),
            expr(f"int(({idx}) / {per_task})"),
        )
        return tasks.sortWithinPartitions("trial", "part", *sort_cols)

    def tasks_per_trial(self, trials: Sequence[int]) -> int:
        """Return the maximum number of tasks that one trial spans after repartitioning with ``dealt``."""
        per_task = self._blocks_per_task(trials)
        starts = range(0, len(trials) * self.parts, self.parts)
        return max(
            (start + self.parts - 1) // per_task - start // per_task + 1
            for start in starts
        )


def count_blocks(df: DataFrame, n_rows: int) -> int:
    """Return the number of blocks needed to hold ``n_rows`` rows (at least one)."""
    block_rows = min(
        int(df.sparkSession.conf.get(BLOCK_ROWS_KEY, "25000")), _MAX_BLOCK_ROWS
    )
    return max(math.ceil(n_rows / block_rows), 1)
