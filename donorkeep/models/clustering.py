"""k-means that guarantees exactly k non-empty clusters, numbered by size and independent of partitioning.

MLlib samples its initial centres per partition and may leave clusters empty. This implementation tries multiple
initialisations on a hash-based sample and refines the best with Lloyd's algorithm. Each iteration is one aggregation
over all distinct points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from donorkeep.frames import listed, aggregate_by
from donorkeep.functions.literals import nested_literal
from donorkeep.operators.splits import random_hash
from donorkeep.settings import SEED
from donorkeep.sources.storage import Scratch

_SAMPLE_ITERATIONS = 60


@dataclass(frozen=True)
class KMeans:
    """k-means settings. ``starts`` initialisations are tried on at most ``sample_points`` points. Training converges
    when the fraction of rows that change cluster is at most ``unsettled``."""

    clusters: int
    starts: int = 12
    sample_points: int = 8192
    unsettled: float = 0.002
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.clusters <= self.sample_points:
            raise ValueError(
                f"The number of clusters must be between 1 and {self.sample_points}"
            )


def _squared_distance(centre: str, columns: Sequence[str]) -> str:
    return " + ".join(
        f"pow({name} - {centre}[{idx}], 2)" for idx, name in enumerate(columns)
    )


def _as_literal(centres: np.ndarray) -> str:
    return nested_literal(centres.tolist(), "array<array<double>>")


def _nearest_centre(centres: np.ndarray, columns: Sequence[str]) -> str:
    """Build a SQL expression for the zero-based index of a row's nearest centre. Ties go to the lowest index."""
    distances = f"transform({_as_literal(centres)}, (c, place) -> struct({_squared_distance('c', columns)}, place))"
    return f"array_min({distances}).place"


@dataclass(frozen=True)
class Clustering:
    """A fitted model. Rows are assigned to the nearest of ``centres``; ``means`` and ``numbers`` are per cluster."""

    columns: Sequence[str]
    centres: np.ndarray
    means: np.ndarray
    numbers: list[int]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster_no`` and the ``squared_distance`` to that cluster's mean."""
        return rows.selectExpr(
            "*", f"{_nearest_centre(self.centres, self.columns)} as _place"
        ).selectExpr(
            *rows.columns,
            f"{nested_literal(self.numbers, 'array<int>')}[_place] as cluster_no",
            f"{_squared_distance(f'{_as_literal(self.means)}[_place]', self.columns)} as squared_distance",
        )

    def to_document(self) -> list[dict]:
        clusters = sorted(zip(self.numbers, self.means.tolist()))
        return [
            {"cluster_no": cluster_no, "mean": dict(zip(self.columns, mean))}
            for cluster_no, mean in clusters
        ]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return sum(
        np.square(coords - centre_coords[:, None])
        for coords, centre_coords in zip(points.T, centres.T)
    )


def _start(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed centres with k-means++ (Arthur and Vassilvitskii 2007) and refine them on a sample of distinct points."""
    centres, sampling_weights = points[:0], weights
    for _ in range(k):
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=0)
    for _ in range(_SAMPLE_ITERATIONS):
        assignments = _squared_distances(points, centres).argmin(axis=0)
        sizes, *sums = (
            np.bincount(assignments, weights * values, k) for values in (1, *points.T)
        )
        if not sizes.all() or np.array_equal(centres, means := (sums / sizes).T):
            break
        centres = means
    return centres


def _weighted_sample(
    points_df: DataFrame, columns: Sequence[str], settings: KMeans
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct points in proportion to their row counts, with weights that correct for the sampling bias."""
    rank_expr = f"({random_hash('first_key', 'clusters', settings.seed)} / pow(2, 64) + 0.5) / rows as rank"
    sample = (
        points_df.selectExpr("*", rank_expr)
        .orderBy("rank", "first_key")
        .limit(settings.sample_points)
        .toArrow()
    )
    min_weight = (
        1 / sample["rank"][-1].as_py() if len(sample) == settings.sample_points else 0
    )
    return np.array([sample[name].to_numpy() for name in columns]).T, np.maximum(
        sample["rows"].to_numpy(), min_weight
    )


def fit_clusters(
    rows: DataFrame, columns: Sequence[str], key: str, settings: KMeans
) -> Clustering:
    """Fit k-means on ``columns``, which must be non-null. k is reduced only if there are too few distinct points.

    Clusters are numbered from 1 by descending size, with ties broken by their smallest ``key``.
    """
    with Scratch(rows.sparkSession) as scratch:
        points_df = scratch.store(
            aggregate_by(rows, columns, "count(*) as rows", f"min({key}) as first_key"),
            "points",
        )
        sample, weights = _weighted_sample(points_df, columns, settings)
        if (k := min(settings.clusters, len(sample))) == 0:
            return Clustering(columns, sample, sample, [])
        rng = np.random.default_rng(settings.seed)
        candidates = (_start(sample, weights, k, rng) for _ in range(settings.starts))
        centres, model = (
            min(
                candidates,
                key=lambda init: weights @ _squared_distances(sample, init).min(axis=0),
            ),
            None,
        )
        while True:
            previous_assignment = (
                _nearest_centre(model.centres, columns) if model else "-1"
            )
            stats = aggregate_by(
                points_df.selectExpr(
                    "*", f"{_nearest_centre(centres, columns)} as place"
                ),
                ["place"],
                "sum(rows) as rows",
                "min(first_key) as first_key",
                f"array({listed(f'sum(rows * {name}) / sum(rows)' for name in columns)}) as mean",
                f"sum(if(place = {previous_assignment}, 0, rows)) as moved",
            ).collect()
            if sum(row.moved for row in stats) <= math.floor(
                settings.unsettled * sum(row.rows for row in stats)
            ):
                return model
            means = np.array([row.mean for row in sorted(stats)])
            by_size = [
                row.place
                for row in sorted(stats, key=lambda row: (-row.rows, row.first_key))
            ]
            model = Clustering(
                columns, centres, means, (np.argsort(by_size) + 1).tolist()
            )
            while len(means) < k:
                means, model = (
                    np.vstack(
                        [
                            means,
                            sample[
                                _squared_distances(sample, means).min(axis=0).argmax()
                            ],
                        ]
                    ),
                    None,
                )
            centres = means
