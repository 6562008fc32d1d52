"""Prefix signatures made of token combinations (Wang et al. 2016), for an exact Jaccard join.

All sets are sorted by a global token order, rare tokens first. Tokens are split into partitions: one for all rare
tokens, with k = 1, and several for each class of frequent tokens, with k = 2 or 3. A signature is a combination of k
tokens from one partition. If two sets share no signature within a prefix, then of ``n`` prefix tokens in a partition
at least ``n - k + 1`` are missing from the other set. Each prefix is extended until these guaranteed mismatches exceed
what the threshold allows, so similar sets always share a signature. Frequent tokens therefore match only in
combinations, which are far more selective. Each additional token that emits signatures guarantees one more shared
signature (Wang, Li and Feng 2012), so a small prefix extension filters out sets that merely have a phrase in common.

Larger sets use more partitions, which limits the combinations per token. Set sizes are therefore banded by powers of
two. A pair is matched in the band of its smaller set, so each set emits signatures for every band that could contain a
smaller similar set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from donorkeep.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from donorkeep.llm.texts import sorted_unique_per_row

_FREQUENT_FLAG = np.uint64(2**63)
_PARTS_PER_SURPLUS = 4


@dataclass(frozen=True)
class Signatures:
    """Signatures ordered by set, as parallel arrays of set index, hash and guaranteed mismatches before the last token.

    A hash is odd if the signature contains frequent tokens. ``required`` holds, for each set, the minimum number of
    distinct last tokens among the signatures it shares with any similar set.
    """

    owners: np.ndarray
    hashes: np.ndarray
    misses: np.ndarray
    required: np.ndarray


class TokenOrder:
    """Global token order: rare tokens by hash, then frequent tokens by ascending count.

    The join is exact for any counts. ``frequent_tokens`` and ``counts`` must be sorted by descending count. Tokens with
    a count of at least ``triple_count`` form three-token signatures.
    """

    def __init__(
        self, frequent_tokens: np.ndarray, counts: np.ndarray, triple_count: int
    ):
        self._index = pd.Index(frequent_tokens[::-1].copy())
        self._first_of_triples = _FREQUENT_FLAG + np.uint64(
            np.count_nonzero(counts < triple_count)
        )

    def ordered_sets(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's distinct tokens as ascending sort keys, along with the resulting set sizes."""
        ranks = self._index.get_indexer(tokens)
        is_rare = ranks < 0
        sort_keys = ranks.view(np.uint64)
        sort_keys |= _FREQUENT_FLAG
        np.copyto(sort_keys, tokens >> 1, where=is_rare)
        return sorted_unique_per_row(sort_keys, sizes)

    def signatures(
        self, sort_keys: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> Signatures:
        """Generate prefix signatures from the output of ``ordered_sets``."""
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        min_band, own_band = (
            np.frexp(size)[1].astype(np.int64) - 1 for size in (min_overlap, sizes)
        )
        n_bands = np.where(sizes > 0, own_band - min_band + 1, 0)
        set_ids = parent_indices(n_bands)
        bands = concat_ranges(min_band, n_bands)
        # Across the two classes, up to 1 + 2 tokens per partition emit no signature: in total, at most 3/4 of any
        # overlap that meets the threshold.
        n_parts = 2**bands * threshold.numerator // (4 * threshold.denominator)
        surplus = n_parts // _PARTS_PER_SURPLUS
        max_misses = (sizes - min_overlap)[set_ids] + surplus
        required = np.ones(len(sizes), np.int64)
        required[sizes > 0] += surplus[bands == min_band[set_ids]]

        lengths = max_misses + 1 + 3 * n_parts
        is_rare_only = (
            sort_keys[sizes_to_offsets(sizes)[set_ids] + max_misses] < _FREQUENT_FLAG
        )
        lengths[is_rare_only] = max_misses[is_rare_only] + 1
        prefix_ids = parent_indices(lengths)
        tokens = sort_keys[concat_ranges(sizes_to_offsets(sizes)[set_ids], lengths)]
        is_frequent = tokens >= _FREQUENT_FLAG
        hashes = mix64(
            mix64(tokens) + (is_frequent * bands[prefix_ids]).view(np.uint64)
        )

        combo_indices = np.flatnonzero(is_frequent & (n_parts[prefix_ids] > 0))
        n_extra_tokens = np.zeros(len(tokens), np.int64)
        n_extra_tokens[combo_indices] = 1 + (
            tokens[combo_indices] >= self._first_of_triples
        )
        part_ids = (hashes[combo_indices] >> 1).view(np.int64) % n_parts[
            prefix_ids[combo_indices]
        ]
        part_ids = (
            2 * (sizes_to_offsets(n_parts)[prefix_ids[combo_indices]] + part_ids)
            + n_extra_tokens[combo_indices]
        )
        part_order = np.argsort(part_ids, kind="stable")
        combo_indices = combo_indices[part_order]
        part_offsets = run_offsets(part_ids[part_order])
        part_starts = np.zeros_like(n_extra_tokens)
        rank_in_part = np.zeros_like(n_extra_tokens)
        part_starts[combo_indices] = np.repeat(part_offsets[:-1], np.diff(part_offsets))
        rank_in_part[combo_indices] = concat_ranges(0, np.diff(part_offsets))

        emits_signature = rank_in_part >= n_extra_tokens
        n_emitting_before = sizes_to_offsets(emits_signature)
        misses = (
            n_emitting_before[:-1]
            - n_emitting_before[sizes_to_offsets(lengths)[prefix_ids]]
        )
        # A rare token's signature is the same in every band, so emit it only once.
        should_emit = is_frequent | (bands == own_band[set_ids])[prefix_ids]
        last_indices = np.flatnonzero(
            emits_signature & should_emit & (misses <= max_misses[prefix_ids])
        )
        hash_sums, choices = hashes[last_indices], rank_in_part[last_indices]
        for n_chosen in range(2):
            needs_token = n_extra_tokens[last_indices] > n_chosen
            fan_out = np.where(needs_token, choices, 1)
            last_indices, hash_sums, needs_token = (
                np.repeat(x, fan_out) for x in (last_indices, hash_sums, needs_token)
            )
            choices = concat_ranges(0, fan_out)
            hash_sums[needs_token] += hashes[
                combo_indices[(part_starts[last_indices] + choices)[needs_token]]
            ]
        flagged = (mix64(hash_sums) << 1) | is_frequent[last_indices]
        return Signatures(
            set_ids[prefix_ids[last_indices]],
            flagged.view(np.int64),
            misses[last_indices].astype(np.int32),
            required,
        )
