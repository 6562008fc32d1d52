"""Exact-size holdout splits, cross-validation folds and samples.

Rows are ordered by a seeded hash of their id, so results are deterministic regardless of input order,
partitioning or task retries. Inputs must have a ``target_name`` column and are scanned three times, so they
should be materialized. They are never shuffled.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from donorkeep.frames import aggregate_by
from donorkeep.functions.literals import nested_literal
from donorkeep.operators.blocks import hash_block
from donorkeep.settings import SEED, TEST_SHARE

TRAIN, TEST = "train", "test"
FOLDS = 5


def random_hash(key: str, salt: str, seed: int = SEED) -> str:
    """Return a SQL expression for a seeded 64-bit hash of ``key``. Different salts give independent hashes."""
    return f"xxhash64('{salt}:{seed}', {key})"


class _StratifiedSampler:
    """Orders rows pseudo-randomly within each ``stratum`` and splits them at exact ranks without a full sort.

    The first pass counts rows per hash block to locate the block containing each rank. The second pass sorts
    only those blocks to find the sort key (``ticket``) at each split boundary.
    """

    def __init__(self, df: DataFrame, stratum: str, key: str, salt: str, seed: int):
        self.stratum = stratum
        self.ticket = (
            f"struct({random_hash(key, salt, seed)} as lot, string({key}) as id)"
        )
        block = hash_block(df.sparkSession, random_hash(key, salt, seed))
        self._tickets = df.selectExpr(
            f"{stratum} as stratum", f"{block} as block", f"{self.ticket} as ticket"
        )
        self._block_sizes: dict[str, dict[int, int]] = defaultdict(dict)
        for name, block_id, size in sorted(
            aggregate_by(self._tickets, ["stratum", "block"], "count(*)").collect()
        ):
            self._block_sizes[name][block_id] = size
        self.sizes = {
            name: sum(sizes.values()) for name, sizes in self._block_sizes.items()
        }

    def per_stratum(self, values: dict, sql_type: str = "bigint") -> str:
        """Return a SQL expression that looks up the row's stratum in ``values``."""
        return f"{nested_literal(values, f'map<string, {sql_type}>')}[{self.stratum}]"

    def behind(self, boundaries: dict[str, list[int]]) -> list[str]:
        """Return one SQL predicate per boundary k, true for rows ranked after the first k in their stratum."""
        positions = {
            name: [self._place(name, rank) for rank in ranks]
            for name, ranks in boundaries.items()
        }
        sort_keys = self._tickets_at(
            [pos for group in positions.values() for pos in group]
        )
        # Boundary 0 has no sort key. Its fields are null, so it sorts before every row.
        boundary_keys = {
            name: [sort_keys.get(pos, {}) for pos in group]
            for name, group in positions.items()
        }
        boundaries_expr = self.per_stratum(
            boundary_keys, "array<struct<lot: bigint, id: string>>"
        )
        num_boundaries = max(map(len, boundaries.values()), default=1)
        return [
            f"{self.ticket} > {boundaries_expr}[{index}]"
            for index in range(num_boundaries)
        ]

    def _place(self, stratum: str, rank: int) -> tuple[str, int, int]:
        """Convert a rank within a stratum to a (stratum, block, rank within block) position."""
        sizes = self._block_sizes[stratum]
        cumulative_sizes = list(accumulate(sizes.values()))
        index = bisect_left(cumulative_sizes, rank)
        block = list(sizes)[index]
        return stratum, block, rank - (cumulative_sizes[index] - sizes[block])

    def _tickets_at(self, positions: list[tuple[str, int, int]]) -> dict[tuple, dict]:
        def isin_expr(column: str, values: set[int]) -> str:
            return f"array_contains({nested_literal(sorted(values), 'array<bigint>')}, {column})"

        ranked_df = self._tickets.filter(
            isin_expr("block", {block for _, block, _ in positions})
        ).selectExpr(
            "stratum",
            "block",
            "row_number() over (partition by stratum, block order by ticket) as place",
            "ticket",
        )
        rows = ranked_df.filter(
            isin_expr("place", {rank for _, _, rank in positions})
        ).collect()
        return {row[:3]: row.ticket.asDict() for row in rows}


def class_quotas(class_sizes: list[int], fraction: Fraction) -> list[int]:
    """Allocate ceil(fraction * n) rows across classes by largest remainder, breaking ties by lowest class index."""
    total = sum(class_sizes)
    sample_size = math.ceil(fraction * total)
    quotas = [sample_size * size // total for size in class_sizes]
    by_remainder = sorted(
        range(len(quotas)),
        key=lambda label: -(sample_size * class_sizes[label] % total),
    )
    for label in by_remainder[: sample_size - sum(quotas)]:
        quotas[label] += 1
    return quotas


def stratified_split(
    matrix: DataFrame,
    test_share: Fraction = TEST_SHARE,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``, ``fold_no`` and per-class test and train sizes to rows labelled 0 or 1.

    Test rows are sampled proportionally from each class. Remainder train rows go to the first folds for class 0
    and the last folds for class 1, so fold sizes differ by at most one, both overall and within a class.
    """
    sampler = _StratifiedSampler(
        matrix, "concat(label, target_name)", "donation_id", "split", seed
    )
    boundaries = {}
    for stratum, size in sampler.sizes.items():
        label, target = int(stratum[0]), stratum[1:]
        test_size = class_quotas(
            [sampler.sizes.get(f"{class_id}{target}", 0) for class_id in (0, 1)],
            test_share,
        )[label]
        fold_sizes = sorted(
            ((size - test_size + fold) // folds for fold in range(folds)),
            reverse=label == 0,
        )
        boundaries[stratum] = list(accumulate(fold_sizes[:-1], initial=test_size))
    test_size_expr = sampler.per_stratum(
        {stratum: ranks[0] for stratum, ranks in boundaries.items()}
    )
    after_boundary = sampler.behind(boundaries)
    return matrix.selectExpr(
        "*",
        f"if({after_boundary[0]}, '{TRAIN}', '{TEST}') as split_name",
        f"if({after_boundary[0]}, {' + '.join(f'int({predicate})' for predicate in after_boundary)}, null) as fold_no",
        f"{test_size_expr} as class_test_rows",
        f"{sampler.per_stratum(sampler.sizes)} - {test_size_expr} as class_train_rows",
    )


def donor_split(
    matrix: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` and ``test_donors``, splitting by donor so that no donor is in both train and test."""
    sampler = _StratifiedSampler(
        matrix.select("target_name", "donor_id").distinct(),
        "target_name",
        "donor_id",
        "donors",
        seed,
    )
    test_sizes = {
        target: math.ceil(test_share * num_donors)
        for target, num_donors in sampler.sizes.items()
    }
    (is_train,) = sampler.behind(
        {target: [num_donors] for target, num_donors in test_sizes.items()}
    )
    return matrix.selectExpr(
        "*",
        f"if({is_train}, '{TRAIN}', '{TEST}') as split_name",
        f"{sampler.per_stratum(test_sizes)} as test_donors",
    )


def draw_sample(matrix: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly min(size, n) rows per target without replacement, adding ``draw_no`` and ``population_rows``.

    For the same seed, a smaller sample is a prefix of a larger one.
    """
    sampler = _StratifiedSampler(matrix, "target_name", "donation_id", "sample", seed)
    (is_excluded,) = sampler.behind(
        {target: [min(size, num_rows)] for target, num_rows in sampler.sizes.items()}
    )
    return matrix.filter(f"not {is_excluded}").selectExpr(
        "*",
        f"row_number() over (partition by target_name order by {sampler.ticket}) as draw_no",
        f"{sampler.per_stratum(sampler.sizes)} as population_rows",
    )


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Return the row count and positive rate for each target and split."""
    return aggregate_by(
        split_df,
        ["target_name", "split_name"],
        "count(*) as row_count",
        "avg(label) as positive_rate",
    )
