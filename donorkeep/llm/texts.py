"""Vectorised 64-bit hashing of words and shingles in Arrow batches, without creating a Python object per word."""

import re
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from donorkeep.llm.arrays import (
    mix64,
    sizes_to_offsets,
    slices_by_budget,
    concat_ranges,
)

_SLICE_BYTES = 2**19
_WINDOW_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 16
_WHITE_SPACE = re.compile(rb"\s")
_MAX_VECTORISED_WORD_LENGTH = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of ``text``, to bound task memory."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for row_slice in slices_by_budget(sizes, target_bytes):
            yield batch[row_slice]


def text_windows(texts: pa.Array) -> Iterator[tuple[int, pa.Array, bool]]:
    """Yield the texts in order, splitting very long ones at whitespace into windows that are yielded one at a time.

    Each tuple holds the row index of its first text, the texts or window, and whether its last text ends there.
    """
    next_row = 0
    for row in np.flatnonzero(
        pc.binary_length(texts).fill_null(0).to_numpy() > _WINDOW_BYTES
    ).tolist():
        if next_row < row:
            yield next_row, texts[next_row:row], True
        content = memoryview(texts[row].as_buffer())
        start = 0
        next_row = row + 1
        while start < len(content):
            boundary = _WHITE_SPACE.search(content, start + _WINDOW_BYTES)
            stop = boundary.start() if boundary else len(content)
            yield row, pa.array([content[start:stop].tobytes()]).view(
                pa.string()
            ), stop == len(content)
            start = stop
    if next_row < len(texts):
        yield next_row, texts[next_row:], True


class Words:
    """Texts split into words on ASCII separators, with A-Z lower-cased. Null texts produce no words."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: str = string.whitespace
    ):
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self._content = b" ".join([b"", *encoded, b" " * 8]).translate(
            translation_table
        )
        self._eight_bytes_from = np.ndarray(
            len(self._content) - 7, "<u8", self._content, strides=(1,)
        )
        in_word = np.frombuffer(self._content, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.per_text = np.diff(
            np.searchsorted(
                self._starts, sizes_to_offsets([len(text) + 1 for text in encoded])
            )
        )

    def first_bytes(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return (
            self._eight_bytes_from[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        hashes = mix64(mix64(self.first_bytes()) + self.lengths.view(np.uint64))
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_VECTORISED_WORD_LENGTH, 8):
            remaining = self.lengths[pending] - offset
            block = (
                self._eight_bytes_from[self._starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for word_index, start, length in zip(
            pending, self._starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._content[start : start + length]
            )
        return hashes


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each n-gram of ``width`` consecutive word hashes."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes


def _hash_shingle_batch(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts = sizes_to_offsets(words.per_text + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.per_text)] = words.hashes()
    sizes = np.maximum(words.per_text - width + 1, words.per_text > 0)
    return _hash_ngrams(padded, width)[concat_ranges(starts[:-1], sizes)], sizes


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count per text.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words. Very long texts are
    processed in windows, with the trailing words of each window carried over to the next.
    """
    hash_chunks = [np.zeros(0, np.uint64)]
    sizes = np.zeros(len(texts), np.int64)
    carryover = []
    for row, window, is_text_end in text_windows(texts):
        if is_text_end and not carryover:
            hashes, sizes[row : row + len(window)] = _hash_shingle_batch(
                Words(window), width
            )
        else:
            word_hashes = np.concatenate([*carryover, Words(window).hashes()])
            if is_text_end and sizes[row] == 0 and 0 < len(word_hashes) < width:
                word_hashes = np.pad(word_hashes, (0, width - len(word_hashes)))
            hashes = _hash_ngrams(word_hashes, width)
            sizes[row] += len(hashes)
            carryover = [] if is_text_end else [word_hashes[len(hashes) :]]
        hash_chunks.append(hashes)
    return np.concatenate(hash_chunks), sizes


def sorted_unique_per_row(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order and its distinct count. Sorts ``values`` in place."""
    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return values[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))
