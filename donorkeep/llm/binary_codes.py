"""Learned binary codes (Gong and Lazebnik 2011) and multi-index hashing over them (Norouzi et al. 2012)."""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from donorkeep.llm.arrays import sizes_to_offsets, concat_ranges
from donorkeep.llm.vectors import l2_normalise

SUBSTRING_BITS = 16

_ROTATION_STEPS = 20
_ENCODE_BATCH_ROWS = 4096
_TABLES_PER_STEP = 8
_SUBSTRING_VALUES = np.arange(2**SUBSTRING_BITS)
_FLIP_MASKS_BY_WEIGHT = [
    _SUBSTRING_VALUES[np.bitwise_count(_SUBSTRING_VALUES) == weight]
    for weight in range(SUBSTRING_BITS + 1)
]


def _augment_to_unit_norm(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Scale rows and append a component to give them unit norm, so a larger inner product means a smaller angle."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as sign bits after centring and rotation. ``radius`` is the maximum L2 norm over all rows."""

    radius: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_bits: int, seed: int
    ) -> "Coder":
        """Fit by iterative quantisation (ITQ): initialise with PCA, then alternately update the codes and rotation."""
        augmented = _augment_to_unit_norm(sample, radius)
        centre = augmented.mean(axis=0)
        centred = augmented - centre
        components = np.linalg.eigh(centred.T @ centred)[1][:, -num_bits:]
        rotation = components @ _nearest_orthogonal(
            np.random.default_rng(seed).normal(size=(components.shape[1], num_bits))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_orthogonal(centred.T @ np.sign(centred @ rotation))
        return cls(radius, centre, rotation)

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(vectors, self.radius)

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(l2_normalise(vectors), 1.0)

    def _codes(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        batches = np.array_split(vectors, len(vectors) // _ENCODE_BATCH_ROWS + 1)
        signs = (
            (_augment_to_unit_norm(batch, radius) - self.centre) @ self.rotation > 0
            for batch in batches
        )
        return np.concatenate([np.packbits(batch, axis=1) for batch in signs]).view(
            np.uint64
        )


class MultiIndex:
    """Hamming-distance index with one hash table per code substring.

    Two codes of ``m`` substrings that differ in fewer than ``m * (r + 1)`` bits differ in at most ``r`` bits of some
    substring. Probing every table with all flips of up to ``r`` bits therefore finds every code within that distance.
    """

    def __init__(self, codes: np.ndarray):
        self._words = np.ascontiguousarray(codes.T)
        substrings = codes.view(np.uint16).T
        # Store the tables contiguously so that one vectorised lookup can probe across them.
        self._rows = np.argsort(substrings, axis=1, kind="stable").ravel()
        bucket_sizes = np.concatenate(
            [
                np.bincount(values, minlength=len(_SUBSTRING_VALUES))
                for values in substrings
            ]
        )
        self._starts = sizes_to_offsets(bucket_sizes).astype(np.int32)
        self._filled = bucket_sizes > 0

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._words.take(rows, axis=1) ^ code[:, None]).sum(
            axis=0, dtype=np.uint16
        )

    def nearest(self, code: np.ndarray, k: int) -> np.ndarray:
        """Return sorted row indices within the smallest Hamming radius containing ``k`` rows, or all if fewer exist."""
        unseen = np.ones(self._words.shape[1], bool)
        distance_counts = np.zeros(64 * len(code) + 1, np.int64)
        rows, distances = [], []
        substrings = code.view(np.uint16)
        query_buckets = np.arange(len(substrings)) << SUBSTRING_BITS | substrings
        bucket_batches = np.array_split(
            query_buckets, math.ceil(len(query_buckets) / _TABLES_PER_STEP)
        )
        # All codes at a distance below this bound have been found. Each table probe raises it by one.
        distance_bound = 0
        for flip_masks, buckets in product(_FLIP_MASKS_BY_WEIGHT, bucket_batches):
            keys = (buckets[:, None] ^ flip_masks).ravel()
            keys = keys.compress(self._filled.take(keys))
            starts = self._starts.take(keys)
            is_candidate = np.zeros_like(unseen)
            is_candidate[
                self._rows.take(
                    concat_ranges(starts, self._starts.take(keys + 1) - starts)
                )
            ] = True
            rows.append(np.flatnonzero(is_candidate & unseen))
            unseen &= ~is_candidate
            distances.append(self.distances(code, rows[-1]))
            distance_counts += np.bincount(
                distances[-1], minlength=len(distance_counts)
            )
            distance_bound += len(buckets)
            if (
                radius := np.searchsorted(distance_counts.cumsum(), min(k, len(unseen)))
            ) < distance_bound:
                break
        return np.sort(np.concatenate(rows)[np.concatenate(distances) <= radius])
