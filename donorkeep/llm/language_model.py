"""A hashed maximum-entropy language model with a class-factored softmax (Goodman 2001; Mikolov et al. 2011).

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. Tokens are
identified by 64-bit hashes. The model is

    P(token | history) = P(class | history) * P(token | class, history)

where each factor is a softmax over the smoothed unigram log-probabilities plus the weights of the history's n-gram
and skip-gram features. Classes are ranges of frequency rank. The last class, the tail, holds all remaining tokens and
the unknown token, and is factored into a tree of further softmaxes of the same kind. Every token is therefore
conditioned on its context, and the probabilities sum to one regardless of vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from donorkeep.frames import aggregate_by
from donorkeep.functions.literals import double_literal
from donorkeep.llm.arrays import (
    list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from donorkeep.llm.dataflow import (
    Batches,
    count_keys,
    map_batches,
    most_frequent,
    sum_vectors,
)
from donorkeep.llm.texts import Words, text_slices, text_windows
from donorkeep.settings import SEED
from donorkeep.sources.storage import materialize

_END_TOKEN = 0
_START_TOKEN_HASH = np.uint64(1)
# Softmaxes computed per chunk, kept small so that the logits fit in the CPU cache.
_SOFTMAX_ROWS = 768


@dataclass(frozen=True)
class MaxEntSettings:
    """Model hyperparameters. ``features`` lists the lookback distances, in tokens, of each feature.

    Every softmax has ``width`` outcomes. There are ``2 ** hash_bits`` rows of ``width`` weights, plus the same number
    for the tail. Training splits the texts into ``steps`` batches and takes one gradient step per batch; ``damping``
    shrinks updates to weights with few observations. Counts are broadcast for at most ``broadcast_tokens`` tokens.
    The remaining tokens get their counts from a join and are hashed into at most that many tail leaves. Tokens in the
    same leaf share its probability in proportion to their smoothed counts.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 64
    hash_bits: int = 16
    steps: int = 4
    learning_rate: float = 1.0
    damping: float = 10.0
    smoothing: float = 0.1
    broadcast_tokens: int = 2**19
    seed: int = SEED

    @property
    def weight_unit(self) -> float:
        """Quantization scale. Each update is below the learning rate, so a history's summed weights fit in int16."""
        return (self.steps * self.learning_rate or 1) / (
            np.iinfo(np.int16).max // len(self.features)
        )

    def in_units(self, weights: np.ndarray) -> np.ndarray:
        return np.rint(weights / self.weight_unit).astype(np.int16)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text, including end tokens."""
    words = Words(texts)
    return (
        np.insert(words.hashes(), np.cumsum(words.per_text), _END_TOKEN),
        words.per_text + 1,
    )


@dataclass(frozen=True)
class _SoftmaxLevel:
    """A chunk of one level: token indices, softmax ids, active weight rows, unnormalised probabilities and outcomes."""

    tokens: np.ndarray
    softmaxes: np.ndarray
    rows: np.ndarray
    odds: np.ndarray
    outcomes: np.ndarray


def _count_below(cumsums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.add.reduce(
        (cumsums < thresholds).view(np.uint8), dtype=np.min_scalar_type(len(cumsums))
    ).astype(np.intp)


class _InverseCdfSampler:
    """Two-stage inverse CDF sampler for rows of unnormalised probabilities: picks a block, then an offset within it."""

    def __init__(self, width: int):
        self._stretch = max(
            size for size in range(1, math.isqrt(width) + 1) if width % size == 0
        )
        self._before_stretch = np.tri(width + 1, width, -1, np.float32)[
            :: self._stretch
        ].T.copy()
        self._within_stretch = np.tri(
            self._stretch - 1, self._stretch, dtype=np.float32
        )

    def draw(self, masses: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        rows = np.arange(len(masses))
        block_cdf = (masses @ self._before_stretch).T.copy()
        thresholds = uniforms * block_cdf[-1]
        blocks = _count_below(block_cdf[1:-1], thresholds)
        block_masses = masses.reshape(-1, self._stretch).take(
            rows * (len(block_cdf) - 1) + blocks, axis=0
        )
        inner_cdf = self._within_stretch @ block_masses.T + block_cdf.take(
            blocks * len(masses) + rows
        )
        return blocks * self._stretch + _count_below(inner_cdf, thresholds)


class RankedVocabulary:
    """Token index: frequent tokens by rank, then hash ``buckets`` for the other seen tokens, then the unknown token."""

    def __init__(self, keys: np.ndarray, buckets: np.ndarray, modulus: int):
        self._keys = pd.Index(keys)
        self._buckets = pd.Index(buckets)
        self._modulus = modulus
        self.first_rare = len(keys)
        self.unknown = len(keys) + len(buckets)

    def get_indexer(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's rank. Unseen tokens can collide with a bucket; only the counts table can identify them."""
        ranks = self._keys.get_indexer(tokens)
        rare_indices = np.flatnonzero(ranks < 0)
        buckets = self._buckets.get_indexer(
            tokens[rare_indices].view(np.int64) % self._modulus
        )
        ranks[rare_indices] = np.where(
            buckets < 0, self.unknown, self.first_rare + buckets
        )
        return ranks


def _tree_masses(leaf_masses: np.ndarray, width: int) -> np.ndarray:
    """Return the child masses of each internal node. Node n's children start at ``n * width + 1``; leaves come last."""
    n_internal = math.ceil((len(leaf_masses) - 1) / (width - 1))
    masses = np.zeros(n_internal * width + 1)
    masses[n_internal : n_internal + len(leaf_masses)] = leaf_masses
    children = masses[1:].reshape(n_internal, width)
    for node in reversed(range(n_internal)):
        masses[node] = children[node].sum()
    return children


class HierarchicalSoftmax:
    """The ranked vocabulary and the unigram priors over the outcomes of every softmax.

    Methods take ``weights`` quantized to int16, since fetching weight rows from memory dominates the cost of a softmax.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        buckets: pa.Table,
        settings: MaxEntSettings,
    ):
        self.settings = settings
        self.index = RankedVocabulary(
            keys, buckets["bucket"].to_numpy(), _bucket_count(settings)
        )
        self.log_counts = np.log10(counts + settings.smoothing)
        width = settings.width
        leaf_masses = np.concatenate(
            [
                counts + settings.smoothing,
                buckets["mass"].to_numpy(),
                [settings.smoothing],
            ]
        )
        self._first_in_tail = min(len(keys), (width - 1) * width)
        head, tail = np.split(leaf_masses, [self._first_in_tail])
        masses = np.pad(head, (0, (width - 1) * width - len(head))).reshape(
            width - 1, width
        )
        class_masses = np.append(masses.sum(axis=1), tail.sum())
        # Row c holds the token masses of class c. The class masses come next, followed by the tail's internal nodes.
        masses = np.vstack([masses, class_masses, _tree_masses(tail, width)])
        self._priors = (
            masses / np.maximum(masses.sum(axis=1, keepdims=True), settings.smoothing)
        ).astype(np.float32)
        self._salts = mix64(np.arange(len(masses)) + 1)

    def histories(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one history hash per feature and token. Uses raw token hashes, so rare words also provide context."""
        positions = concat_ranges(0, sizes)
        lags = {lag for feature in self.settings.features for lag in feature}
        lagged = {
            lag: np.where(positions < lag, _START_TOKEN_HASH, np.roll(tokens, lag))
            for lag in lags
        }
        histories = np.empty((len(self.settings.features), len(tokens)), np.uint64)
        for i, feature in enumerate(self.settings.features):
            histories[i] = (i + 1) << 48
            for lag in feature:
                histories[i] = mix64(histories[i] + lagged[lag])
        return histories

    def windows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, positions within the text, tokens and histories for each bounded-size window."""
        max_lag = max(map(max, self.settings.features))
        context = np.zeros(0, np.uint64)
        offset = 0
        for first_text, window, ends_text in text_windows(texts):
            tokens, sizes = hash_tokens(window)
            if not ends_text:
                tokens, sizes = tokens[:-1], sizes - 1
            extended = np.concatenate([context, tokens])
            histories = self.histories(extended, sizes + len(context))[
                :, len(context) :
            ]
            yield first_text + parent_indices(sizes), concat_ranges(
                offset, sizes
            ), tokens, histories
            context, offset = (
                (context[:0], 0)
                if ends_text
                else (extended[-max_lag:], offset + len(tokens))
            )

    def _levels(
        self, ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield token indices, softmax ids and outcomes per level: classes, head tokens, then the tail tree bottom-up."""
        width = self.settings.width
        in_tail = ranks >= self._first_in_tail
        yield np.arange(len(ranks)), np.full(len(ranks), width - 1), np.where(
            in_tail, width - 1, ranks // width
        )
        head_indices = np.flatnonzero(~in_tail)
        tail_indices = np.flatnonzero(in_tail)
        classes = ranks.take(head_indices) // width
        yield head_indices, classes, ranks.take(head_indices) - classes * width
        nodes = (
            ranks.take(tail_indices) - self._first_in_tail + len(self._priors) - width
        )
        while len(non_root := np.flatnonzero(nodes > 0)):
            tail_indices = tail_indices.take(non_root)
            child_indices = nodes.take(non_root) - 1
            nodes = child_indices // width
            yield tail_indices, width + nodes, child_indices - nodes * width

    def _odds(
        self, weights: np.ndarray, softmax_ids: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return unnormalised probabilities. Empty ``weights`` are treated as zeros, which gives the unigram priors."""
        masses = self._priors.take(softmax_ids, axis=0)
        if len(weights):
            logits, *remaining_weights = weights.take(rows, axis=0)
            for feature_weights in remaining_weights:
                logits += feature_weights
            factors = logits.astype(np.float32)
            factors *= self.settings.weight_unit
            masses *= np.exp(factors, out=factors)
        return masses

    def _choices(
        self, weights: np.ndarray, ranks: np.ndarray, histories: np.ndarray
    ) -> Iterator[_SoftmaxLevel]:
        """Yield, in chunks, every softmax on the path to each token."""
        bits = self.settings.hash_bits
        for token_indices, softmax_ids, outcomes in self._levels(ranks):
            rows = histories.take(token_indices, axis=1)
            rows ^= self._salts.take(softmax_ids)
            rows >>= 64 - bits
            rows = rows.view(np.int64)
            rows += (softmax_ids >= self.settings.width) * 2**bits
            for start in range(0, len(token_indices), _SOFTMAX_ROWS):
                chunk = slice(start, start + _SOFTMAX_ROWS)
                masses = self._odds(weights, softmax_ids[chunk], rows[:, chunk])
                yield _SoftmaxLevel(
                    token_indices[chunk],
                    softmax_ids[chunk],
                    rows[:, chunk],
                    masses,
                    outcomes[chunk],
                )

    def context_gains(
        self, weights: np.ndarray, ranks: np.ndarray, histories: np.ndarray
    ) -> np.ndarray:
        """Return the log10 ratio of model probability to unigram probability for each token."""
        width = self.settings.width
        ratios = np.ones(len(ranks))
        for level in self._choices(weights, ranks, histories):
            probs = level.odds.take(
                np.arange(0, level.odds.size, width) + level.outcomes
            )
            # Unlike a matrix product, einsum rounds each row the same way regardless of the other rows in the chunk.
            probs /= np.einsum("ij->i", level.odds)
            priors = self._priors.take(level.softmaxes * width + level.outcomes)
            ratios[level.tokens] = ratios.take(level.tokens) * probs / priors
        return np.log10(ratios)

    def add_gradient(
        self,
        outcome_counts: np.ndarray,
        weights: np.ndarray,
        tokens: np.ndarray,
        histories: np.ndarray,
        uniforms: np.ndarray,
    ) -> None:
        """Accumulate per-weight counts of observed and model-sampled outcomes wherever the two differ.

        Their difference is an unbiased estimate of the log-likelihood gradient that touches two weights per feature
        instead of a whole row, and their sum estimates the curvature. ``uniforms`` holds uniform samples from (0, 1).
        """
        width = self.settings.width
        sampler = _InverseCdfSampler(width)
        weight_indices = [np.zeros((2, 0), np.uint32)]
        for level in self._choices(weights, self.index.get_indexer(tokens), histories):
            sampled = sampler.draw(level.odds, uniforms[level.tokens])
            mismatches = np.flatnonzero(sampled != level.outcomes)
            outcomes = np.array(
                [level.outcomes.take(mismatches), sampled.take(mismatches)], np.uint32
            )
            row_starts = level.rows.take(mismatches, axis=1).astype(np.uint32) * width
            weight_indices.append(
                (row_starts + outcomes[:, None]).reshape(2, row_starts.size)
            )
        # Sort the indices so that the updates access memory sequentially rather than randomly.
        for counts, indices in zip(outcome_counts, np.sort(np.hstack(weight_indices))):
            np.add.at(counts, indices, counts.dtype.type(1))


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model: the materialized ``counts`` of all training tokens, plus bounded-size broadcast parameters."""

    settings: MaxEntSettings
    counts: DataFrame
    train_tokens: int
    smoothed_total: float
    factorisation: Broadcast
    weights: Broadcast

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and the log10
        probability of the whole text under the unigram (``base_score``) and the full model (``score``).

        A null text is treated as empty, so only its end token is scored. Rows with null or duplicate ids are scored
        normally, extra columns are ignored, and empty input gives empty output. Very long texts are processed in
        windows, which does not affect the result.
        """
        factorisation = self.factorisation
        weights = self.weights

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                yield _score_slice(batch, factorisation.value, weights.value)

        rare_fields = "n_rare long, rare array<struct<key long, gain_if_seen float>>"
        schema = (
            f"doc_id long, n_tokens long, log_counts double, gain double, {rare_fields}"
        )
        partial_df = map_batches(
            documents.selectExpr("bigint(doc_id) as doc_id", "text"),
            score_batches,
            schema,
        )
        partial_df = materialize(
            partial_df.selectExpr("*", "monotonically_increasing_id() as row_id"),
            "partial-scores",
        )
        smoothing = double_literal(self.settings.smoothing)
        rare_seen_df = aggregate_by(
            partial_df.selectExpr("row_id", "inline(rare)").join(self.counts, "key"),
            ["row_id"],
            "count(*) as rare_seen",
            f"sum(log10(n / {smoothing} + 1)) as above_unseen",
            "sum(gain_if_seen) as seen_gain",
        )
        base_score = (
            f"log_counts + n_rare * log10({smoothing}) + coalesce(above_unseen, 0)"
            f" - n_tokens * {double_literal(math.log10(self.smoothed_total))}"
        )
        return partial_df.join(rare_seen_df, "row_id", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - n_rare + coalesce(rare_seen, 0) as n_known",
            f"{base_score} as base_score",
            f"least({base_score} + gain + coalesce(seen_gain, 0), 0) as score",
        )


def _score_slice(
    batch: pa.RecordBatch, factorisation: HierarchicalSoftmax, weights: np.ndarray
) -> pa.RecordBatch:
    """Return partial scores that treat rare tokens as unknown, along with those tokens for the later counts join."""
    (n_tokens, n_rare), (log_counts, gain), rare_chunks = (
        np.zeros((2, len(batch)), int),
        np.zeros((2, len(batch))),
        [],
    )
    for doc_indices, _, tokens, histories in factorisation.windows(batch["text"]):
        ranks = factorisation.index.get_indexer(tokens)
        rare = ranks >= factorisation.index.first_rare
        gains = factorisation.context_gains(weights, ranks, histories)
        unknown_ranks = np.full(rare.sum(), factorisation.index.unknown)
        unknown_gains = factorisation.context_gains(
            weights, unknown_ranks, histories[:, rare]
        )
        rare_chunks.append(
            [
                tokens[rare].view(np.int64),
                (gains[rare] - unknown_gains).astype(np.float32),
            ]
        )
        gains[rare] = unknown_gains
        n_tokens += np.bincount(doc_indices, minlength=len(batch))
        n_rare += np.bincount(doc_indices[rare], minlength=len(batch))
        log_counts += np.bincount(
            doc_indices[~rare], factorisation.log_counts[ranks[~rare]], len(batch)
        )
        gain += np.bincount(doc_indices, gains, len(batch))
    rare = pa.StructArray.from_arrays(
        list(map(np.concatenate, zip(*rare_chunks))), ["key", "gain_if_seen"]
    )
    totals = {
        "n_tokens": n_tokens,
        "log_counts": log_counts,
        "gain": gain,
        "n_rare": n_rare,
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            **totals,
            "rare": list_array(rare, sizes_to_offsets(n_rare)),
        }
    )


def _count_batch_outcomes(
    batch_df: DataFrame, factorisation: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Count the observed and sampled outcomes per weight over one training batch."""
    weights_bc = batch_df.sparkSession.sparkContext.broadcast(
        weights if weights.any() else weights[:0]
    )
    size = weights.size

    def count_outcomes(batches: Batches) -> np.ndarray:
        outcome_counts = np.zeros((2, size), np.uint32)
        for batch in text_slices(batches):
            salts = batch["salt"].to_numpy() >> 1
            for (
                doc_indices,
                positions,
                tokens,
                histories,
            ) in factorisation.value.windows(batch["text"]):
                uniforms = (
                    (mix64(salts.take(doc_indices) + positions) >> 41).astype(
                        np.float32
                    )
                    + 0.5
                ) / 2**23
                factorisation.value.add_gradient(
                    outcome_counts, weights_bc.value, tokens, histories, uniforms
                )
        return outcome_counts.ravel()

    outcome_counts = sum_vectors(batch_df, count_outcomes, 2 * size)
    weights_bc.destroy()
    return outcome_counts.astype(np.float32).reshape(2, *weights.shape)


def _bucket_count(settings: MaxEntSettings) -> int:
    return max(settings.broadcast_tokens, 1)


def _aggregate_rare_buckets(
    counts_df: DataFrame, top_counts: np.ndarray, settings: MaxEntSettings
) -> pa.Table:
    """Sum the smoothed counts of tokens rarer than all ``top_counts`` by hash bucket, sorted by descending mass."""
    rare_df = (
        counts_df.where(f"n < {top_counts.min()}") if len(top_counts) else counts_df
    )
    mass_expr = f"sum(n) + count(*) * {double_literal(settings.smoothing)} as mass"
    buckets_df = aggregate_by(
        rare_df, [f"pmod(key, {_bucket_count(settings)}) as bucket"], mass_expr
    )
    return buckets_df.toArrow().sort_by(
        [("mass", "descending"), ("bucket", "ascending")]
    )


def train(
    documents: DataFrame, settings: MaxEntSettings = MaxEntSettings()
) -> MaxEntModel:
    """Count all tokens, then fit the weights on the full corpus with synchronous gradient steps.

    Sampling is seeded by row hashes and tasks return integer counts, so neither retries nor summation order affect
    the model. Rows are not deduplicated. With empty input, every token maps to the unknown token.
    """
    sc = documents.sparkSession.sparkContext
    counts_df = materialize(
        count_keys(documents, lambda texts: hash_tokens(texts)[0]), "token-counts"
    )
    n_tokens, n_distinct = counts_df.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    smoothed_total = n_tokens + settings.smoothing * (n_distinct + 1)
    keys, top_counts = most_frequent(counts_df, settings.broadcast_tokens)
    buckets = _aggregate_rare_buckets(counts_df, top_counts, settings)
    factorisation = sc.broadcast(
        HierarchicalSoftmax(keys, top_counts, buckets, settings)
    )

    salted_df = documents.selectExpr(
        "text", f"xxhash64(doc_id, text, {settings.seed}) as salt"
    )
    weights = np.zeros((2 * 2**settings.hash_bits, settings.width), np.float32)
    curvature = np.full_like(weights, settings.damping)
    for step in range(settings.steps):
        batch_df = salted_df.where(f"pmod(salt, {settings.steps}) = {step}")
        observed, sampled = _count_batch_outcomes(
            batch_df, factorisation, settings.in_units(weights)
        )
        curvature += observed + sampled
        weights += settings.learning_rate * (observed - sampled) / curvature
    weights_bc = sc.broadcast(settings.in_units(weights))
    return MaxEntModel(
        settings, counts_df, n_tokens, smoothed_total, factorisation, weights_bc
    )
