"""Bit-parallel traversal of complete binary trees, 64 rows at a time, using per-split bitmaps of rows that go right."""

from collections.abc import Iterator

import numpy as np

# Small enough for the arrays of one step to fit in the CPU cache.
_BITMAP_BATCH_SIZE = 64


def route_rows(
    bitmaps: np.ndarray, num_rows: int, splits: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """For each tree, yield the zero-based index of the node that each row reaches at ``depth``.

    Node n has children 2n and 2n + 1, and ``splits`` holds the index of its bitmap. The last bitmap must be all zeros.
    In the working buffer, each left child's bitmap overwrites its parent's, and those of all right children follow.
    """
    trees_per_batch = max(_BITMAP_BATCH_SIZE >> depth, 1)
    buffer = np.empty(
        (2**depth, min(trees_per_batch, len(splits)), bitmaps.shape[1]), np.uint64
    )
    for start in range(0, len(splits), trees_per_batch):
        trees = splits[start : start + trees_per_batch]
        leaf_indices = np.zeros((len(trees), num_rows), np.min_scalar_type(2**depth))
        node_bitmaps = buffer[:, : len(trees)]
        node_ids = np.ones(1, int)
        node_bitmaps[0] = ~bitmaps[-1]
        for level in range(depth):
            left = node_bitmaps[: 2**level]
            right = node_bitmaps[2**level : 2 ** (level + 1)]
            bitmaps.take(trees.T[node_ids], axis=0, out=right, mode="wrap")
            right &= left
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), axis=1, count=num_rows
            )
            if level < depth - 1:
                left ^= right
                node_ids = np.concatenate([2 * node_ids, 2 * node_ids + 1])
        yield from leaf_indices
