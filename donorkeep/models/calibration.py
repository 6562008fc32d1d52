"""Isotonic calibration: a non-decreasing least-squares mapping from scores to donor return rates.

Adjacent scores with non-increasing rates always end up with the same value, regardless of merge order. Each range
partition can therefore be pooled independently, and only the pools are collected for a final merge on the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import aggregate_by
from donorkeep.functions.literals import nested_literal
from donorkeep.operators.blocks import RangeBlocks
from donorkeep.shipping import ship_package
from donorkeep.sources import storage

# The step count grows roughly as the cube root of the row count, so this limit is ample for any realistic dataset.
MAX_STEPS = 2**20


class CalibrationStep(NamedTuple):
    """Counts of scores and donor returns in the interval from ``lowest`` up to, but excluding, the next step."""

    lowest: float
    scores: int
    returns: int

    @property
    def rate(self) -> float:
        return self.returns / self.scores


def pool_adjacent_violators(
    steps: Iterable[tuple[float, int, int]],
) -> list[CalibrationStep]:
    """Merge steps sorted by score until rates are strictly increasing. Rates are compared using integer arithmetic."""
    pools = []
    for min_score, scores, returns in steps:
        while pools and pools[-1].returns * scores >= returns * pools[-1].scores:
            previous = pools.pop()
            min_score = previous.lowest
            scores = previous.scores + scores
            returns = previous.returns + returns
        pools.append(CalibrationStep(min_score, scores, returns))
    return pools


def _pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if pools := pool_adjacent_violators(
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        yield pa.record_batch(list(zip(*pools)), CalibrationStep._fields)


@dataclass(frozen=True)
class Calibration:
    steps: list[CalibrationStep]

    @classmethod
    def fit(cls, df: DataFrame) -> "Calibration":
        """Fit the curve to ``probability`` scores and ``returned`` labels, without rounding or binning."""
        ship_package(df.sparkSession)
        with storage.Scratch(df.sparkSession) as scratch:
            counts_df = aggregate_by(
                df,
                ["probability as lowest"],
                "count(*) scores",
                "count_if(returned) returns",
            )
            sorted_df = (
                scratch.store(counts_df, "evidence")
                .repartitionByRange("lowest")
                .sortWithinPartitions("lowest")
            )
            pools_df = scratch.store(
                sorted_df.mapInArrow(_pool_partition, counts_df.schema.toNullable()),
                "pools",
            )
            if pools_df.count() > MAX_STEPS:
                raise ValueError(
                    f"A curve of over {MAX_STEPS} steps is too large to apply"
                )
            return cls(pool_adjacent_violators(sorted(pools_df.collect())))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        return cls(
            [
                CalibrationStep(*[step[name] for name in CalibrationStep._fields])
                for step in storage.read_json_document(spark, path)
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json_document(
            spark, path, [step._asdict() | {"rate": step.rate} for step in self.steps]
        )

    def threshold(self, min_rate: float) -> float | None:
        """Return the lowest observed score with a calibrated rate of at least ``min_rate``, if any."""
        return next((step.lowest for step in self.steps if step.rate >= min_rate), None)

    def apply(self, df: DataFrame, score_col: str, output_col: str) -> DataFrame:
        """Add the rate of the last step at or below each score, falling back to the first step.

        The result is null if the score is null or the curve has no steps.
        """
        ranges = RangeBlocks(
            [score_col],
            f"struct<{score_col}: double>",
            [{score_col: step.lowest} for step in self.steps[1:]],
        )
        rates = nested_literal([step.rate for step in self.steps], "array<double>")
        rate_expr = (
            f"if({score_col} is null, null, get({rates}, _place)) as {output_col}"
        )
        return ranges.with_block(df, "_place").selectExpr(*df.columns, rate_expr)
