"""Detect word-level periodic runs (maximal repetitions) of any period, as seen in degenerate generations and spam.

By the runs theorem (Bannai et al. 2017), every run has a Lyndon root: one period that is the longest Lyndon word at
its position under one of two opposite word orderings. That gives two candidates per word. Each is extended in constant
time, forwards with the document's suffix tree and backwards with the suffix tree of the reversed document.

Suffix trees use a few hundred bytes per word. To limit memory, a very long text is first split at unique n-grams,
which no run can span, and trees are built for the resulting segments in batches with a bounded word count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from donorkeep.llm.arrays import (
    list_array,
    mix64,
    sizes_to_offsets,
    slices_by_budget,
    concat_ranges,
)
from donorkeep.llm.dataflow import replace_column
from donorkeep.llm.suffix_tree import TERMINATOR, RangeMinima, SuffixTrees

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, text string"
)
_WORDS_AT_ONCE = 2**17


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run must span at least ``min_words`` words and at least ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run holds its period at least twice")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)

    @property
    def recurring_words(self) -> int:
        """An n-gram size for which every n-gram in a run also occurs one period earlier or later."""
        return 1 + self.min_words * (self.min_repeats - 2) // self.min_repeats


def _find_lyndon_roots(
    text: np.ndarray, doc_ends: np.ndarray, settings: RunSettings
) -> np.ndarray:
    """Return the positions, periods and forward extensions of candidates for the first Lyndon root of a run."""
    trees, candidates = SuffixTrees(text), []
    doc_end_by_position = np.repeat(doc_ends, np.diff(doc_ends, prepend=-1))
    for ranks in (trees.ranks, len(text) - trees.ranks):
        # The longest Lyndon word at a position ends where the next smaller suffix starts.
        stops = RangeMinima(ranks, trees.longest).next_smaller()
        positions = np.flatnonzero(stops < doc_end_by_position)
        periods = stops[positions] - positions
        forward = trees.common_extension(positions, stops[positions])
        # A run starts less than one period before its first root.
        viable = np.flatnonzero(2 * periods - 1 + forward >= settings.shortest(periods))
        candidates.append([positions[viable], periods[viable], forward[viable]])
    return np.hstack(candidates)


def _backward_extensions(
    text: np.ndarray, doc_ends: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Count the words before each root that repeat one period later. Only documents with a root are reversed."""
    documents, doc_indices = np.unique_inverse(np.searchsorted(doc_ends, positions))
    sizes = np.diff(doc_ends, prepend=-1)[documents]
    # Each reversed document ends with the preceding terminator; the first document wraps around to the last one.
    reversed_trees = SuffixTrees(
        text[np.repeat(doc_ends[documents] - 1, sizes) - concat_ranges(0, sizes)]
    )
    reversed_positions = (
        sizes_to_offsets(sizes)[doc_indices]
        + doc_ends[documents][doc_indices]
        - positions
    )
    return reversed_trees.common_extension(
        reversed_positions, reversed_positions - periods
    )


def _find_unsorted_runs(
    word_ids: np.ndarray, sizes: np.ndarray, settings: RunSettings
) -> np.ndarray:
    """Like ``find_runs``, but build the suffix trees of all texts in one batch and leave the result unsorted."""
    text = np.insert(word_ids + 1, np.cumsum(sizes), TERMINATOR)
    doc_ends = np.flatnonzero(text == TERMINATOR)
    positions, periods, forward = _find_lyndon_roots(text, doc_ends, settings)
    if len(positions) == 0:
        return np.zeros((4, 0), np.int64)
    backward = _backward_extensions(text, doc_ends, positions, periods)
    documents = np.searchsorted(doc_ends, positions)
    lengths = backward + periods + forward
    runs = np.array(
        [
            documents,
            positions - backward - (doc_ends - sizes)[documents],
            lengths,
            periods,
        ]
    )
    return runs[:, (backward < periods) & (lengths >= settings.shortest(periods))]


def _find_recurring_segments(
    word_ids: np.ndarray, settings: RunSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the maximal segments whose n-grams all occur more than once in the text.

    Every run lies within one segment. N-grams are compared by hash; a collision can only make a segment longer.
    """
    overlap = settings.recurring_words - 1
    ngram_hashes = np.zeros(max(len(word_ids) - overlap, 0), np.uint64)
    for shift in range(overlap + 1):
        ngram_hashes = mix64(
            ngram_hashes + word_ids[shift : shift + len(ngram_hashes)].astype(np.uint64)
        )
    order = np.argsort(ngram_hashes)
    is_repeated = np.zeros(len(ngram_hashes), bool)
    ngram_hashes.sort()
    equals_next = ngram_hashes[1:] == ngram_hashes[:-1]
    is_repeated[order[1:][equals_next]] = is_repeated[order[:-1][equals_next]] = True
    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    sizes = stops - starts + overlap
    return starts[sizes >= settings.min_words], sizes[sizes >= settings.min_words]


def find_runs(
    word_ids: np.ndarray, sizes: np.ndarray, settings: RunSettings
) -> np.ndarray:
    """Return the document, start, length and period of every run, given concatenated non-negative word ids."""
    offsets = sizes_to_offsets(sizes)
    small_docs = np.flatnonzero(sizes <= _WORDS_AT_ONCE)
    segments = [(small_docs, np.zeros_like(small_docs), sizes[small_docs])]
    for document in np.flatnonzero(sizes > _WORDS_AT_ONCE):
        starts, lengths = _find_recurring_segments(
            word_ids[offsets[document] : offsets[document + 1]], settings
        )
        segments.append((np.full_like(starts, document), starts, lengths))
    (documents, starts, lengths), batch_runs = np.hstack(segments), [
        np.zeros((4, 0), np.int64)
    ]
    for batch in slices_by_budget(lengths + 1, _WORDS_AT_ONCE):
        batch_word_ids = word_ids.take(
            concat_ranges(offsets[documents[batch]] + starts[batch], lengths[batch])
        )
        segment_indices, positions, *lengths_and_periods = _find_unsorted_runs(
            batch_word_ids, lengths[batch], settings
        )
        batch_runs.append(
            [
                documents[batch][segment_indices],
                starts[batch][segment_indices] + positions,
                *lengths_and_periods,
            ]
        )
    runs = np.hstack(batch_runs)
    return runs[:, np.lexsort(runs[[3, 1, 0]])]


def _collapse_batch(texts: pa.Array, settings: RunSettings) -> list[pa.Array]:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word)
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    documents, *run_fields = find_runs(
        words.dictionary_encode().indices.to_numpy(), np.diff(offsets), settings
    )
    starts, lengths, periods = run_fields
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(coverage_deltas, offsets[documents] + starts + periods, 1)
    np.add.at(coverage_deltas, offsets[documents] + starts + lengths, -1)
    keep_mask = coverage_deltas.cumsum()[:-1] == 0
    runs = pa.StructArray.from_arrays(run_fields, ["start", "length", "period"])
    return [
        list_array(runs, np.searchsorted(documents, np.arange(len(texts) + 1))),
        pc.binary_join(
            list_array(words.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]),
            " ",
        ),
    ]


def collapse_runs(
    documents: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Add a ``runs`` column and remove the repeats from ``text``, joining the remaining words with single spaces.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal repetition with a smallest
    ``period``, a zero-based ``start`` and a ``length``, all in words. Runs are sorted by start and period.
    A word is dropped if it falls after the first period of any run that contains it.

    Null and blank texts become empty and have no runs. All rows, including duplicates, and all other columns are
    preserved, except an existing ``runs`` column. Empty input gives empty output. No shuffle is needed. Segmenting a
    very long text does not change its runs. Segments are never split further, since a period can be of any length.
    """
    return replace_column(
        documents,
        "text",
        lambda texts: _collapse_batch(texts, settings),
        _RESULT_SCHEMA,
    )
