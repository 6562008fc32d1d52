"""Training data shared across trials, such as cross-validation folds."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from donorkeep.models.distributions import Distribution
from donorkeep.models.encoding import Encoding
from donorkeep.models.scoring import to_feature_matrix


@dataclass(frozen=True)
class Examples:
    """Materialized ``rows`` with each trial's encoding, numeric distributions and class counts. Trials are 0-indexed.

    Each row has its raw features, its ``label``, ``lot`` (a 64-bit hash of its id that seeds all its random sampling)
    and ``learns`` (a training-set membership flag per trial). Tasks encode rows for each trial on demand.
    """

    rows: DataFrame
    encodings: Sequence[Encoding]
    distributions: Sequence[dict[str, Distribution]]
    class_sizes: Sequence[Counter]


def split_by_trial(
    batches: Iterable[pa.RecordBatch | pa.Table], trials: Iterable[int]
) -> Iterator[tuple]:
    """Yield ``(trial, training rows)`` for each batch and trial, skipping trials with no training rows in the batch."""
    trials = sorted(set(trials))
    for batch in filter(len, batches):
        train_masks = to_feature_matrix(batch["learns"])
        yield from (
            (trial, batch.filter(train_masks[trial]))
            for trial in trials
            if train_masks[trial].any()
        )
