"""Tests for the toxicity classifier. The "toxic" words are made-up nonsense words."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from donorkeep.llm import queries, toxicity
from donorkeep.llm.toxicity import SparseRows, TrainingSettings, fit_non_negative
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import make_dataframe


def _generate_text(rng: random.Random, is_toxic: bool) -> str:
    """Generate random text. Toxic text contains a fixed word or a stem with a nearly unique suffix."""
    words = generate_text(rng, rng.randrange(20, 300)).split()
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["Grok!", f"zörbl{rng.randrange(10**6)}"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    corpus = with_edge_case_rows(_generate_text(rng, i % 10 == 0) for i in range(3000))
    positives_df = documents(spark, [*corpus[:1500:10], (None, None)])
    return toxicity.train(
        positives_df,
        documents(spark, corpus),
        0.1,
        TrainingSettings(max_positives=100, shard_rows=800),
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    rng = random.Random(2)
    holdout_df = documents(
        spark, [(doc_id, _generate_text(rng, doc_id < 100)) for doc_id in range(500)]
    )
    clean_df = model.keep_clean(holdout_df)
    assert clean_df.columns == holdout_df.columns
    assert (
        clean_df.where("doc_id < 100").count() <= 2
        and clean_df.where("doc_id >= 100").count() >= 398
    )


def test_scores_full_text_and_edge_case_rows(spark, model):
    rows = with_edge_case_rows(
        [generate_text(random.Random(3), 100_000) + " grok zörbl1" * 1000]
    )
    scored_rows = model.score(documents(spark, rows), "score").collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(rows)
    assert all(
        0 <= row.score <= 1 and (row.score >= toxicity.THRESHOLD) == (row.doc_id == 0)
        for row in scored_rows
    )


def test_positive_sampling_is_independent_of_duplicates_and_partitioning(spark):
    rng = random.Random(4)
    corpus = [(doc_id, _generate_text(rng, doc_id % 10 == 0)) for doc_id in range(800)]
    positives = corpus[::10]
    settings = TrainingSettings(max_positives=50)
    duplicated_df = documents(
        spark, positives[::-1] + positives[:1] * 2000
    ).repartition(5)
    baseline_model, duplicates_model = (
        toxicity.train(positives_df, documents(spark, corpus), 0.1, settings)
        for positives_df in (documents(spark, positives), duplicated_df)
    )
    assert len(baseline_model.features) > 0 and duplicates_model.features.equals(
        baseline_model.features
    )
    assert duplicates_model.weights == pytest.approx(baseline_model.weights)


def _generate_long_text(rng: random.Random) -> str:
    """Generate text with thousands of words unique to it and only one of the two toxic words."""
    return " ".join(f"{rng.getrandbits(40):010x}" for _ in range(2000)) + " grok" * 30


def _add_typos(rng: random.Random, text: str) -> str:
    return " ".join(
        f"typo{rng.randrange(10**6)}" if rng.random() < 0.005 else word
        for word in text.split()
    )


def _train_toxicity_model(
    spark, rows: list[tuple[str, bool]]
) -> toxicity.ToxicityModel:
    texts, labels = zip(*rows)
    labels_df = make_dataframe(
        spark, enumerate(map(int, labels)), "doc_id long, toxic int"
    )
    return queries.train_toxicity_model(documents(spark, enumerate(texts)), labels_df)


def test_duplicates_of_long_toxic_text_do_not_mask_other_toxic_words(spark):
    rng = random.Random(5)
    corpus = [(_generate_text(rng, n % 10 == 0), n % 10 == 0) for n in range(1200)]
    long_text = _generate_long_text(rng)
    few_dups_model, many_dups_model = (
        _train_toxicity_model(spark, corpus + [(long_text, True)] * copies)
        for copies in (8, 300)
    )
    near_dups_model = _train_toxicity_model(
        spark, corpus + [(_add_typos(rng, long_text), True) for _ in range(300)]
    )
    holdout_df = documents(
        spark,
        [(n, generate_text(rng, 80) + f" zörbl{n}" * 3 * (n < 50)) for n in range(100)],
    )
    for trained_model in (many_dups_model, near_dups_model):
        assert sorted(
            row.doc_id for row in trained_model.keep_clean(holdout_df).collect()
        ) == list(range(50, 100))
    assert many_dups_model.features.equals(
        few_dups_model.features
    ) and many_dups_model.weights == pytest.approx(few_dups_model.weights)


def test_keeps_all_informative_features_regardless_of_pass_count(spark):
    rng = random.Random(6)
    words = _generate_long_text(rng).split()
    positives = [" ".join(rng.sample(words, len(words))) for _ in range(5)]
    corpus = [*positives, *(generate_text(rng, 50) for _ in range(95))]
    training_dfs = [documents(spark, enumerate(texts)) for texts in (positives, corpus)]
    features = toxicity.train(*training_dfs, 0.05).features
    assert len(features) == len(set(words)) + len(
        {word[:size] for word in words for size in (4, 5, 6, 7)}
    )
    assert toxicity.train(
        *training_dfs, 0.05, TrainingSettings(candidates_per_pass=6000)
    ).features.equals(features)


def test_near_duplicates_do_not_dominate_positive_sample(spark):
    rng = random.Random(7)
    corpus = [_generate_text(rng, i % 10 == 0) for i in range(800)]
    text = generate_text(rng, 200) + " grok"
    near_duplicates = [f"{text} {i}" for i in range(3000)]
    training_dfs = [
        documents(spark, enumerate(texts + near_duplicates))
        for texts in (corpus[::10], corpus)
    ]
    model = toxicity.train(*training_dfs, 0.1, TrainingSettings(max_positives=50))
    assert model.keep_clean(
        documents(spark, [(0, generate_text(rng, 80) + " zörbl1" * 3)])
    ).isEmpty()


def test_prior_estimate_counts_duplicates_once(spark):
    rng = random.Random(8)
    exact_dup_text = generate_text(rng, 300)
    near_dup_text = generate_text(rng, 300)
    texts = (
        [exact_dup_text] * 50
        + [f"{near_dup_text} {i}" for i in range(50)]
        + [generate_text(rng, 300) for _ in range(9)]
    )
    labels_df = make_dataframe(
        spark, enumerate([0] + [1] * 99 + [0] * 8 + [None]), "doc_id long, toxic int"
    )
    assert toxicity.estimate_prior(
        documents(spark, enumerate(texts)), labels_df
    ) == pytest.approx(0.2, abs=0.01)


def test_risk_stays_non_negative_when_overfitting_positives():
    positives = SparseRows(np.ones(20, int), np.arange(20), np.ones(20))
    unlabelled = SparseRows(np.zeros(200, int), np.zeros(0, int), np.zeros(0))
    weights = fit_non_negative(positives, unlabelled, 20, 0.2, TrainingSettings())
    positive_mean, unlabelled_mean = (
        np.mean(1 / (1 + np.exp(-rows.margins(weights))))
        for rows in (positives, unlabelled)
    )
    assert unlabelled_mean - 0.2 * positive_mean > -0.01


@pytest.mark.parametrize(
    ("confirmed", "prior"), [([], 0.25), ([(1, "grok")], 0), ([(1, "grok")], 1)]
)
def test_scores_fall_back_to_prior_without_training_signal(spark, confirmed, prior):
    docs_df = documents(spark, [(1, "grok"), (2, None)])
    model = toxicity.train(documents(spark, confirmed), docs_df, prior)
    assert [row.toxicity for row in model.score(docs_df).collect()] == pytest.approx(
        [prior, prior]
    )


def test_weighted_counts_stay_exact_above_eight_billion(spark):
    rows = [
        ("grok one", 2.0**34),
        ("two", 3.0 * 2**34),
        ("grok", 0.25 - 2.0**33),
        ("grok", 0.875),
    ]
    candidates = spark.sparkContext.broadcast(
        pd.Index(toxicity._hash_features(pa.array(["grok"]))[0][:1])
    )
    feature_counts, total = toxicity._weighted_counts(
        make_dataframe(spark, rows, "text string, weight double"), candidates
    )
    assert (list(feature_counts), total) == ([2**33 + 1.125], 7 * 2**33 + 1.125)


def test_rejects_model_too_large_to_broadcast(spark, model, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_ENTRIES", 1)
    with pytest.raises(ValueError, match="too many to broadcast"):
        model.score(documents(spark, []))


def test_fit_matches_dense_reference_with_numerical_gradients():
    rng = np.random.default_rng(1)
    prior = 0.3
    settings = TrainingSettings(iterations=40)
    positives, unlabelled = (
        rng.poisson(rate, (num_rows, 6)).astype(float)
        for rate, num_rows in ((1.5, 15), (0.2, 60))
    )
    sample_weights = rng.random(len(unlabelled))

    def compute_risks(weights: np.ndarray) -> np.ndarray:
        """Return the false-negative risk and the estimated false-positive risk."""
        positive_probs, unlabelled_probs = (
            1 / (1 + np.exp(-rows @ weights[:-1] - weights[-1]))
            for rows in (positives, unlabelled)
        )
        return np.array(
            [
                prior * (1 - positive_probs.mean()),
                sample_weights @ unlabelled_probs / sample_weights.sum()
                - prior * positive_probs.mean(),
            ]
        )

    weights, first_moment, second_moment, num_corrections = (
        np.append(np.zeros(6), np.log(prior / (1 - prior))),
        0,
        0,
        0,
    )
    for step in range(1, 41):
        false_neg_grad, false_pos_grad = np.array(
            [compute_risks(weights + 1e-20j * unit).imag / 1e-20 for unit in np.eye(7)]
        ).T
        num_corrections += (is_negative := compute_risks(weights)[1] < 0)
        gradient = (
            -false_pos_grad if is_negative else false_neg_grad + false_pos_grad
        ) + settings.penalty * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - settings.learning_rate * (41 - step) / 40 * direction

    def to_sparse(rows: np.ndarray, *row_weights: np.ndarray) -> SparseRows:
        return SparseRows(
            np.count_nonzero(rows, axis=1),
            np.nonzero(rows)[1],
            rows[rows > 0],
            *row_weights,
        )

    assert 0 < num_corrections < 40
    assert fit_non_negative(
        to_sparse(positives), to_sparse(unlabelled, sample_weights), 6, prior, settings
    ) == pytest.approx(weights)
    assert to_sparse(unlabelled).margins(weights) == pytest.approx(
        unlabelled @ weights[:-1] + weights[-1]
    )
