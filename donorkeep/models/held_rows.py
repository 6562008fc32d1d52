"""Compact storage of training rows, for fits that re-encode them on every pass."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from donorkeep.models.encoding import Encoding
from donorkeep.models.scoring import group_rows_by_flags, to_feature_matrix

# Small enough for an encoded batch to fit in the CPU cache.
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class HeldRows:
    """A batch of training rows used by the same set of trials, stored without loss of precision.

    ``numeric`` maps each feature to its row in the concatenation of ``singles`` (features exact in float32) and
    ``doubles`` (the rest). ``nulls`` holds flat indices into that combined matrix. ``texts`` holds each
    dictionary-encoded text feature as its distinct values and one code per row.
    """

    learns: np.ndarray
    labels: np.ndarray
    numeric: dict[str, int]
    singles: np.ndarray
    doubles: np.ndarray
    nulls: np.ndarray
    texts: dict[str, tuple[list, np.ndarray]]

    @classmethod
    def pieces(
        cls, table: pa.Table, numeric_cols: Sequence[str], text_cols: Sequence[str]
    ) -> Iterator["HeldRows"]:
        """Split a table of ``Examples`` rows into compact batches containing the given features."""
        values = np.empty((len(numeric_cols), len(table)))
        is_null = np.empty((len(numeric_cols), len(table)), bool)
        for i, name in enumerate(numeric_cols):
            values[i] = (
                table[name].cast(pa.float64(), safe=False).fill_null(0).to_numpy()
            )
            is_null[i] = table[name].is_null().to_numpy()
        with np.errstate(over="ignore"):
            singles = values.astype(np.float32)
        needs_float64 = (singles != values).any(axis=1)
        order = np.argsort(needs_float64, kind="stable")
        positions = {numeric_cols[old]: new for new, old in enumerate(order)}
        singles = singles[~needs_float64]
        doubles = values[needs_float64]
        is_null = is_null[order]
        encoded_cols = {
            name: table[name].combine_chunks().dictionary_encode("encode")
            for name in text_cols
        }
        labels = table["label"].to_numpy().astype(np.uint8)
        for trial_mask, group_indices in group_rows_by_flags(
            to_feature_matrix(table["learns"])
        ):
            for idx in np.split(
                group_indices, range(_BATCH_ROWS, len(group_indices), _BATCH_ROWS)
            ):
                nulls = np.flatnonzero(is_null.take(idx, axis=1)).astype(np.int32)
                texts = {
                    name: _levels(column, idx) for name, column in encoded_cols.items()
                }
                yield cls(
                    trial_mask,
                    labels[idx],
                    positions,
                    singles.take(idx, 1),
                    doubles.take(idx, 1),
                    nulls,
                    texts,
                )

    def design(self, encoding: Encoding) -> np.ndarray:
        """Build the design matrix: the values of ``Encoding.matrix``, followed by a row of ones for the intercept."""
        scalers = encoding.numeric
        num_rows = len(self.labels)
        design = np.empty(
            (
                len(scalers) + sum(len(enc.categories) for enc in encoding.text) + 1,
                num_rows,
            )
        )
        positions = [self.numeric[scaler.feature] for scaler in scalers]
        fill_values = np.zeros(len(self.numeric))
        fill_values[positions] = [scaler.fill for scaler in scalers]
        numeric_values = np.concatenate([self.singles, self.doubles])
        numeric_values.put(self.nulls, fill_values[self.nulls // num_rows])
        scaled = design[: len(scalers)]
        remaining = design[len(scalers) :]
        numeric_values.take(positions, axis=0, out=scaled, mode="wrap")
        scaled -= np.array([scaler.mean for scaler in scalers])[:, None]
        scaled /= np.array([scaler.scale for scaler in scalers])[:, None]
        for enc in encoding.text:
            (values, codes), vocab = self.texts[enc.feature], {
                name: i for i, name in enumerate(enc.categories)
            }
            category_ids = np.array(
                [
                    vocab.get(enc.fill if value is None else value, -1)
                    for value in values
                ],
                np.int32,
            )
            remaining[: len(vocab)] = (
                category_ids.take(codes)
                == np.arange(len(vocab), dtype=np.int32)[:, None]
            )
            remaining = remaining[len(vocab) :]
        remaining[:] = 1
        return design


def _levels(
    column: pa.DictionaryArray, row_indices: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the distinct values of the selected rows, and each row's index into those values."""
    codes = column.indices.to_numpy()[row_indices]
    in_use = np.bincount(codes) > 0
    values = column.dictionary.take(np.flatnonzero(in_use)).to_pylist()
    return values, (in_use.cumsum() - 1).take(codes).astype(
        np.min_scalar_type(len(values))
    )
