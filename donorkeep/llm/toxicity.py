"""A toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017).

Training needs confirmed toxic texts (positives) and unlabelled texts, but no labelled negatives. With ``prior`` as the
fraction of toxic texts, the risk on clean texts is estimated as

    mean over unlabelled texts - prior * mean over toxic texts

of the loss against the "clean" label. A model that overfits the positives drives this estimate below zero, which is
impossible for a true risk, so the non-negative estimator then takes a gradient ascent step on it.

Features are words and their byte prefixes, so inflected and compound forms share features with their stem.
Duplicates add no evidence: in every count and mean, exact duplicates count once and near-duplicates share one weight.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from donorkeep.frames import first_per_key, aggregate_scalar, aggregate_by
from donorkeep.llm.arrays import list_array, mix64, sizes_to_offsets, parent_indices
from donorkeep.llm.copy_weights import compute_duplicate_weights, sketch, with_weights
from donorkeep.llm.dataflow import (
    Batches,
    count_keys,
    map_batches,
    map_groups,
    with_positional_names,
    split_by_bloom_filter,
    sum_vectors,
)
from donorkeep.llm.texts import Words, sorted_unique_per_row, text_slices, text_windows
from donorkeep.settings import SEED
from donorkeep.sources.storage import Scratch

THRESHOLD = 0.3
# Limit on model features and on entries in the positives' feature matrix: about half a gigabyte each.
MAX_BROADCAST_ENTRIES = 2**25

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_STEM_BYTES = np.array([4, 5, 6, 7])
_STEM_MASKS = (2 ** (8 * _STEM_BYTES) - 1).astype(np.uint64)
_TYPICAL_WORD_COUNT = 200
# Weights are summed as integer multiples of this unit, so sums are exact and order-independent.
_WEIGHT_UNIT = 2.0**-30
_FEATURE_ROW_SCHEMA = (
    "draw long, weight double, columns array<int>, values array<float>"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling, feature selection and optimiser settings.

    Distinct positives are downsampled to at most ``max_positives`` using a seeded hash. All unlabelled texts are used.

    A feature is selected if it occurs in more than one positive, is at least ``min_lift`` times as frequent in toxic
    texts as in clean ones, and has a log-likelihood ratio of at least ``min_evidence``. Each pass over the texts tests
    about ``candidates_per_pass`` features, which bounds task memory and does not affect the model.
    """

    max_positives: int = 20_000
    candidates_per_pass: int = 2**20
    min_lift: float = 3.0
    min_evidence: float = 3.0
    shard_rows: int = 50_000
    iterations: int = 300
    learning_rate: float = 0.2
    penalty: float = 3e-5
    seed: int = SEED


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all feature hashes in text order, plus the feature count and word count of each text."""
    words = Words(pc.utf8_lower(texts), _SEPARATORS)
    keys = np.column_stack([words.hashes(), words.first_bytes()[:, None] & _STEM_MASKS])
    present = words.lengths[:, None] >= np.append(1, _STEM_BYTES)
    n_features = 1 + np.searchsorted(_STEM_BYTES, words.lengths, side="right")
    return (
        mix64(keys[present]),
        np.diff(sizes_to_offsets(n_features)[sizes_to_offsets(words.per_text)]),
        words.per_text,
    )


def _feature_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes and the distinct count per text."""
    feature_sets, partial_keys = [], None
    for _, window, is_text_end in text_windows(texts):
        keys, sizes = sorted_unique_per_row(*_hash_features(window)[:2])
        if partial_keys is not None:
            keys, sizes = sorted_unique_per_row(
                np.concatenate([partial_keys, keys]), sizes + len(partial_keys)
            )
        partial_keys = None if is_text_end else keys
        if is_text_end:
            feature_sets.append((keys, sizes))
    return tuple(map(np.concatenate, zip(*feature_sets)))


def _distinct_features(texts: pa.Array) -> np.ndarray:
    return _feature_sets(texts)[0]


@dataclass(frozen=True)
class SparseRows:
    """A row-major sparse matrix: flat ``columns`` and ``values`` arrays, with each row's entry count in ``sizes``.

    Means across rows are weighted by ``row_weights``, if provided.
    """

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    row_weights: np.ndarray | None = None

    @classmethod
    def of_texts(cls, texts: pa.Array, features: pd.Index) -> "SparseRows":
        """Build a matrix of log-scaled term frequencies.

        Counts are scaled down for long texts, which are more likely to contain any feature by chance.
        """
        n_words = np.zeros(len(texts), int)
        window_counts = []
        stride = max(len(features), 1)
        for first_row, window, _ in text_windows(texts):
            keys, feature_counts, word_counts = _hash_features(window)
            columns = features.get_indexer(keys)
            matched = np.flatnonzero(columns >= 0)
            row_indices = (
                first_row
                + np.searchsorted(
                    sizes_to_offsets(feature_counts), matched, side="right"
                )
                - 1
            )
            window_counts.append(
                np.unique_counts(row_indices * stride + columns[matched])
            )
            n_words[first_row : first_row + len(window)] += word_counts
        flat_indices, inverse_indices = np.unique_inverse(
            np.concatenate([part.values for part in window_counts])
        )
        counts = np.bincount(
            inverse_indices, np.concatenate([part.counts for part in window_counts])
        )
        rows, columns = np.divmod(flat_indices, stride)
        values = np.log2(
            1 + counts / np.sqrt(np.maximum(n_words[rows] / _TYPICAL_WORD_COUNT, 1))
        )
        return cls(
            np.bincount(rows, minlength=len(texts)),
            columns.astype(np.int32),
            values.astype(np.float32),
        )

    @classmethod
    def of_table(cls, table: pa.Table) -> "SparseRows":
        table = table.sort_by("draw")
        entries = (
            pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
        )
        return cls(
            pc.list_value_length(table["columns"]).to_numpy(),
            *entries,
            table["weight"].to_numpy(),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's margin (logit). The last weight is the intercept."""
        return (
            np.bincount(
                parent_indices(self.sizes),
                weights[self.columns] * self.values,
                len(self.sizes),
            )
            + weights[-1]
        )

    def mean(self, row_values: np.ndarray) -> float:
        return np.average(row_values, weights=self.row_weights)

    def mean_gradient(self, grads: np.ndarray, width: int) -> np.ndarray:
        """Return the gradient of the mean loss, given each row's loss derivative with respect to its margin."""
        grads = grads * (
            1 / len(grads)
            if self.row_weights is None
            else self.row_weights / self.row_weights.sum()
        )
        return np.append(
            np.bincount(
                self.columns, np.repeat(grads, self.sizes) * self.values, width
            ),
            grads.sum(),
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_non_negative(
    positives: SparseRows,
    unlabelled: SparseRows,
    width: int,
    prior: float,
    settings: TrainingSettings,
) -> np.ndarray:
    """Minimise the non-negative risk under the sigmoid loss with Adam. Returns ``width`` weights and the intercept."""
    weights = np.append(np.zeros(width), math.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, settings.iterations + 1):
        positive_probs = _sigmoid(positives.margins(weights))
        unlabelled_probs = _sigmoid(unlabelled.margins(weights))
        recall_gradient = prior * positives.mean_gradient(
            positive_probs * (1 - positive_probs), width
        )
        clean_gradient = (
            unlabelled.mean_gradient(unlabelled_probs * (1 - unlabelled_probs), width)
            - recall_gradient
        )
        clean_risk = unlabelled.mean(unlabelled_probs) - prior * positives.mean(
            positive_probs
        )
        gradient = (
            clean_gradient - recall_gradient if clean_risk >= 0 else -clean_gradient
        )
        gradient[:-1] += settings.penalty * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.iterations)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    features: pd.Index
    weights: np.ndarray

    def _broadcast(self, documents: DataFrame) -> Broadcast:
        _check_broadcast_size(len(self.features), "features")
        return documents.sparkSession.sparkContext.broadcast(self)

    def _scored(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in text_slices(batches):
            yield batch, _sigmoid(
                SparseRows.of_texts(batch["text"], self.features).margins(self.weights)
            )

    def score(self, documents: DataFrame, name: str = "toxicity") -> DataFrame:
        """Add the probability that ``text`` is toxic as column ``name``. Rows are scored independently (no shuffle).

        Null and empty texts get the same score as a text with no model features. All rows, including duplicates, are
        preserved, as are all columns except an existing ``name`` column. Empty input gives empty output. Very long
        texts are processed in windows, which does not affect the result.
        """
        model_bc = self._broadcast(documents)

        def add_score(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("p", pa.array(scores))
                for batch, scores in model_bc.value._scored(batches)
            )

        input_df = documents.drop(name)
        df = with_positional_names(input_df)
        return map_batches(
            df, add_score, StructType([*df.schema]).add("p", "double")
        ).toDF(*input_df.columns, name)

    def keep_clean(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        model_bc = self._broadcast(documents)

        def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                batch.filter(scores < threshold)
                for batch, scores in model_bc.value._scored(batches)
            )

        df = with_positional_names(documents)
        return map_batches(df, filter_batches, df.schema).toDF(*documents.columns)


def _drawn(
    documents: DataFrame, settings: TrainingSettings, *extra_columns: str
) -> DataFrame:
    """Select ``text``, its seeded hash ``draw`` (equal for identical texts) and any extra columns."""
    return documents.selectExpr(
        "text", f"xxhash64(text, {settings.seed}) as draw", *extra_columns
    )


def _binomial_log_likelihood(hits: np.ndarray, trials: float) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, _WEIGHT_UNIT) / trials)
        for count in (hits, trials - hits)
    )


def _weighted_counts(
    texts: DataFrame, candidates_bc: Broadcast
) -> tuple[np.ndarray, float]:
    """Return the weighted document frequency of each candidate feature and the total weight of all texts.

    Integer and fractional parts are summed separately, since a single fixed-point sum would overflow at 2 ** 33 texts.
    """
    size = len(candidates_bc.value) + 2

    def sum_weights(batches: Batches) -> np.ndarray:
        # Layout: one slot per candidate, then the total, then one slot for all non-candidate features.
        integer_parts, fractional_parts = np.zeros((2, size), np.int64)
        for batch in text_slices(batches):
            keys, sizes = _feature_sets(batch["text"])
            indices = candidates_bc.value.get_indexer(keys)
            for sums, weights in (
                (integer_parts, batch["whole"].to_numpy()),
                (fractional_parts, batch["fraction"].to_numpy()),
            ):
                if weights.any():
                    np.add.at(sums, indices, np.repeat(weights, sizes))
                    sums[-2] += weights.sum()
        carry, fractional_parts = np.divmod(fractional_parts, round(1 / _WEIGHT_UNIT))
        return np.concatenate([integer_parts + carry, fractional_parts])

    parts = texts.selectExpr(
        "text",
        "floor(weight) as whole",
        f"floor((weight - whole) / {_WEIGHT_UNIT}) as fraction",
    )
    integer_parts, fractional_parts = sum_vectors(parts, sum_weights, 2 * size).reshape(
        2, size
    )
    sums = integer_parts + fractional_parts * _WEIGHT_UNIT
    return sums[:-2], sums[-2]


def _check_broadcast_size(n_entries: int, label: str) -> None:
    if n_entries > MAX_BROADCAST_ENTRIES:
        raise ValueError(
            f"{n_entries} {label} are too many to broadcast; lower max_positives or raise min_evidence"
        )


def _select_informative_keys(
    keys: np.ndarray,
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: TrainingSettings,
) -> np.ndarray:
    """Return the candidate keys that pass the frequency, lift and log-likelihood ratio (LLR) thresholds.

    Each key's document frequency in the positives is compared with its frequency in all unlabelled texts.
    """
    keys_bc = positives.sparkSession.sparkContext.broadcast(pd.Index(keys))
    (n_positive, n_unlabelled), totals = zip(
        *(_weighted_counts(texts, keys_bc) for texts in (positives, unlabelled))
    )
    keys_bc.destroy()
    unpooled_log_likelihood = sum(
        map(_binomial_log_likelihood, (n_positive, n_unlabelled), totals)
    )
    llr = unpooled_log_likelihood - _binomial_log_likelihood(
        n_positive + n_unlabelled, sum(totals)
    )
    toxic_freq = n_positive / totals[0]
    clean_freq = (n_unlabelled / totals[1] - prior * toxic_freq) / (1 - prior)
    return keys[
        (n_positive > 1)
        & (toxic_freq >= settings.min_lift * clean_freq)
        & (llr >= settings.min_evidence)
    ]


def _select_features(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: TrainingSettings,
    scratch: Scratch,
) -> pd.Index:
    candidates = scratch.store(
        count_keys(positives, _distinct_features).where("n > 1").select("key"),
        "candidates",
    )
    n_passes = math.ceil(candidates.count() / settings.candidates_per_pass)
    selected_keys = [np.zeros(0, np.uint64)]
    for pass_index in range(n_passes):
        keys = (
            candidates.where(f"pmod(key, {n_passes}) = {pass_index}")
            .toArrow()["key"]
            .to_numpy()
            .view(np.uint64)
        )
        selected_keys.append(
            _select_informative_keys(keys, positives, unlabelled, prior, settings)
        )
        _check_broadcast_size(sum(map(len, selected_keys)), "features")
    return pd.Index(np.sort(np.concatenate(selected_keys)))


def _priority_sample(texts: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` of the distinct texts with probability proportional to weight (priority sampling).

    Sampled rows are reweighted to correct for unequal inclusion probabilities. A pre-filter limits the sort to about
    ``2 * size`` rows.
    """
    ranked = texts.selectExpr("*", "(draw / pow(2, 64) + 0.5) / weight as rank")
    sample_rate = 2 * size / aggregate_scalar(texts, "sum(weight)")
    candidates = (
        ranked.where(ranked["rank"] < sample_rate) if sample_rate < 1 else ranked
    )
    max_rank = aggregate_scalar(
        candidates.select("rank").orderBy("rank").limit(size), "coalesce(max(rank), 1)"
    )
    weight_expr = f"least(greatest(weight, 1 / {max_rank}D), 1) as weight"
    return candidates.where(candidates["rank"] <= max_rank).selectExpr(
        "text", "draw", weight_expr
    )


def _sample_positives(drawn: DataFrame, size: int, scratch: Scratch) -> DataFrame:
    """Deduplicate and weight the positives, then write a sample of up to ``size`` to scratch storage."""
    texts = scratch.store(first_per_key(drawn, "draw", "draw"), "positives")
    weighted = with_weights(texts, compute_duplicate_weights(sketch(texts), scratch))
    return scratch.store(
        _priority_sample(weighted, size) if texts.count() > size else weighted,
        "confirmed",
    )


def _duplicate_weight_corrections(
    drawn: DataFrame, dup_weights: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return duplicated texts with negative weights that offset the overcount from giving every row a weight of 1.

    This avoids shuffling texts that have no duplicates.
    """
    texts = first_per_key(
        split_by_bloom_filter(drawn, dup_weights, "draw")[0], "draw", "draw"
    )
    corrections = with_weights(texts, dup_weights).selectExpr(
        "text", "draw", "weight - copies as weight"
    )
    return scratch.store(corrections.where("weight < 0"), "discounts")


def _extract_feature_rows(texts: DataFrame, features_bc: Broadcast) -> DataFrame:
    def extract(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            matrix = SparseRows.of_texts(batch["text"], features_bc.value)
            columns, values = (
                list_array(part, sizes_to_offsets(matrix.sizes))
                for part in (matrix.columns, matrix.values)
            )
            yield batch.select(["draw", "weight"]).append_column(
                "columns", columns
            ).append_column("values", values)

    return map_batches(texts, extract, _FEATURE_ROW_SCHEMA)


def _fit_averaged_weights(
    positives_bc: Broadcast,
    shards: DataFrame,
    width: int,
    prior: float,
    settings: TrainingSettings,
) -> np.ndarray:
    """Fit one classifier per shard and average the coefficients, weighted by each shard's total sample weight."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        unlabelled = SparseRows.of_table(shard)
        weights = fit_non_negative(
            positives_bc.value, unlabelled, width, prior, settings
        )
        shard_weight = np.full(width + 1, unlabelled.row_weights.sum())
        return pa.table(
            {"column": np.arange(width + 1), "weight": weights, "texts": shard_weight}
        )

    fitted = map_groups(
        shards, ["shard"], fit_shard, "column long, weight double, texts double"
    )
    means = aggregate_by(
        fitted, ["column"], "sum(weight * texts) / sum(texts) as weight"
    )
    return means.toArrow().sort_by("column")["weight"].to_numpy()


def estimate_prior(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> float:
    """Return the fraction of labelled documents that are toxic, or 0 if none are labelled.

    ``labels`` maps ``doc_id`` to a ``toxic`` label of 0 or 1. Exact duplicates count once, as toxic if any of them is,
    and near-duplicates share one weight.
    """
    with Scratch(documents.sparkSession) as scratch:
        labels = (
            labels.where("toxic is not null").select("doc_id", "toxic").hint("merge")
        )
        labelled = scratch.store(
            sketch(_drawn(documents, settings, "doc_id")).join(labels, "doc_id"),
            "judged",
        )
        texts = with_weights(
            aggregate_by(labelled, ["draw"], "max(toxic) as toxic"),
            compute_duplicate_weights(labelled, scratch),
        )
        units_expr = f"cast(ceil(weight / {_WEIGHT_UNIT}) as decimal(20, 0))"
        return aggregate_scalar(
            texts, f"coalesce(double(sum(toxic * {units_expr})) / sum({units_expr}), 0)"
        )


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a toxicity model on confirmed toxic texts and unlabelled texts.

    ``prior`` is the fraction of unlabelled texts that are toxic, after accounting for duplicates.

    The distinct unlabelled texts are hash-partitioned into shards of about ``shard_rows`` rows. One classifier is
    trained per shard against the positives, and their coefficients are averaged. Only ``text`` is read, so ids have no
    effect. If either DataFrame is empty, or the prior is 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1")
    spark = positives.sparkSession
    with Scratch(spark) as scratch:
        positives = _sample_positives(
            _drawn(positives, settings), settings.max_positives, scratch
        )
        if prior in (0, 1) or positives.isEmpty() or unlabelled.isEmpty():
            with np.errstate(divide="ignore"):
                return ToxicityModel(
                    pd.Index([], np.uint64), np.log([prior]) - np.log([1 - prior])
                )
        hashed = _drawn(unlabelled, settings)
        dup_weights = compute_duplicate_weights(sketch(hashed), scratch)
        all_rows = hashed.selectExpr("*", "1D as weight")
        weighted = all_rows.unionByName(
            _duplicate_weight_corrections(hashed, dup_weights, scratch)
        )
        features = _select_features(positives, weighted, prior, settings, scratch)
        features_bc = spark.sparkContext.broadcast(features)
        positive_rows = scratch.store(
            _extract_feature_rows(positives, features_bc), "confirmed-rows"
        )
        _check_broadcast_size(
            aggregate_scalar(positive_rows, "sum(size(columns))"),
            "entries of confirmed texts",
        )
        positives_bc = spark.sparkContext.broadcast(
            SparseRows.of_table(positive_rows.toArrow())
        )
        rows = first_per_key(
            _extract_feature_rows(all_rows, features_bc).drop("weight"), "draw", "draw"
        )
        rows = scratch.store(with_weights(rows, dup_weights), "rows")
        shards = rows.selectExpr(
            "*", f"pmod(draw, {math.ceil(rows.count() / settings.shard_rows)}) as shard"
        )
        return ToxicityModel(
            features,
            _fit_averaged_weights(positives_bc, shards, len(features), prior, settings),
        )
