import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from donorkeep.llm import language_model
from donorkeep.llm.arrays import mix64
from donorkeep.llm.language_model import MaxEntSettings
from tests.llm.corpus import documents, generate_text, with_edge_case_rows, split_words

# The broadcast vocabulary is small enough that most tokens are treated as rare and get their counts from a join.
SMALL_MODEL_SETTINGS = MaxEntSettings(
    width=4, hash_bits=12, steps=3, broadcast_tokens=20
)


def _generate_patterned_text(rng: random.Random) -> str:
    """Generate text where "red" is always followed by "rose", and "from" by "to" two words later."""
    return " ".join(
        rng.choice(["Red rose", f"from {generate_text(rng, 1, 60)} to", "sky"])
        for _ in range(40)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return with_edge_case_rows(_generate_patterned_text(rng) for _ in range(150))


@pytest.fixture(scope="module")
def model(spark, rows):
    return language_model.train(documents(spark, rows), SMALL_MODEL_SETTINGS)


def _score_texts(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
    ]


def test_counts_and_base_scores_match_brute_force(spark, rows, model):
    counts = Counter(token for _, text in rows for token in [*split_words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    eval_rows = [*rows, (-5, "never SEEN before w1 RED")]
    expected = Counter()
    for doc_id, text in eval_rows:
        tokens = [*split_words(text), None]
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        expected[
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            round(base_score, 5),
        ] += 1
    scored_rows = model.score(documents(spark, eval_rows)).collect()
    assert model.train_tokens == counts.total()
    assert (
        Counter((*row[:3], round(row.base_score, 5)) for row in scored_rows) == expected
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_next_token_probabilities_sum_to_one(spark, rows, model):
    vocabulary = [*{word for _, text in rows for word in split_words(text)}, "unseen"]
    texts = [f"sky red {word}" for word in vocabulary] + ["sky red"]
    docs_df = documents(spark, enumerate(texts))
    tokens, sizes = language_model.hash_tokens(docs_df.toArrow()["text"])
    hierarchy = model.factorisation.value
    ranks = hierarchy.index.get_indexer(tokens)
    histories = hierarchy.histories(tokens, sizes)
    gains = hierarchy.context_gains(model.weights.value, ranks, histories)[2::4]
    counts = dict(model.counts.collect())
    unigram_probs = [
        (counts.get(key, 0) + 0.1) / model.smoothed_total
        for key in tokens.view("i8")[2::4].tolist()
    ]
    assert 10**gains @ unigram_probs == pytest.approx(1, abs=1e-5)


def test_learns_ngram_and_skip_gram_features(spark, model):
    bigram, reversed_bigram, skip_gram, reversed_skip_gram = _score_texts(
        spark, model, ["red rose", "rose red", "from new to", "to new from"]
    )
    assert bigram > reversed_bigram + 1
    assert skip_gram > reversed_skip_gram + 0.5


@pytest.mark.parametrize("broadcast_tokens", [20, 1000])
def test_context_distinguishes_long_tail_tokens(spark, broadcast_tokens):
    context_text = " ".join(f"cue{i}" for i in range(12))
    texts = [context_text, *(f"cue{i} tail{i}" for i in range(12))] * 100
    settings = replace(SMALL_MODEL_SETTINGS, broadcast_tokens=broadcast_tokens)
    model = language_model.train(documents(spark, enumerate(texts)), settings)
    scores = _score_texts(
        spark,
        model,
        [f"cue{i} tail{(i + shift) % 12}" for shift in (0, 1) for i in range(12)],
    )
    assert sum(scores[:12]) > sum(scores[12:]) + 12 * 0.5


def test_context_token_outside_broadcast_vocabulary_predicts_next_token(spark):
    filler = " ".join(f"common{i}" for i in range(5))
    texts = [
        *[filler] * 3,
        *(f"cue{i} {('left', 'right')[i % 2]}" for i in range(12)),
    ] * 100
    model = language_model.train(
        documents(spark, enumerate(texts)),
        replace(SMALL_MODEL_SETTINGS, broadcast_tokens=8),
    )
    index = model.factorisation.value.index
    assert (
        index.get_indexer(language_model.hash_tokens(pa.array(["cue0"]))[0])[0]
        >= index.first_rare
        == 8
    )
    correct_0, incorrect_0, correct_1, incorrect_1 = _score_texts(
        spark, model, ["cue0 left", "cue0 right", "cue1 right", "cue1 left"]
    )
    assert correct_0 > incorrect_0 + 0.5 and correct_1 > incorrect_1 + 0.5


def _compute_reference_log_probabilities(model, text: str, counts: dict) -> list[float]:
    """Return each token's log10 probability by chaining softmaxes. Rare tokens split their leaf's mass by count."""
    hierarchy = model.factorisation.value
    hash_bits = model.settings.hash_bits
    tokens, sizes = language_model.hash_tokens(pa.array([text]))
    leaf_by_token = dict(
        zip(counts, hierarchy.index.get_indexer(np.array(list(counts)).view(np.uint64)))
    )
    log_probs = []
    for key, history in zip(
        tokens.view(np.int64).tolist(), hierarchy.histories(tokens, sizes).T
    ):
        rank = leaf_by_token.get(key, hierarchy.index.unknown)
        leaf_counts = [
            counts[other_key] + 0.1
            for other_key in counts
            if leaf_by_token[other_key] == rank
        ]
        probability = (counts[key] + 0.1) / sum(leaf_counts) if key in counts else 1
        for _, softmaxes, outcomes in hierarchy._levels(np.array([rank])):
            for softmax, outcome in zip(softmaxes, outcomes):
                rows = ((history ^ mix64(softmaxes + 1)) >> (64 - hash_bits)).astype(
                    int
                )
                weights = model.weights.value[
                    rows + (softmax >= model.settings.width) * 2**hash_bits
                ]
                odds = hierarchy._priors[softmax] * np.exp(
                    weights.sum(axis=0, dtype=float) * model.settings.weight_unit
                )
                probability *= odds[outcome] / odds.sum()
        log_probs.append(math.log10(probability))
    return log_probs


def test_scores_match_reference_softmax_product(spark, rows, model):
    texts = [rows[0][1], "never SEEN before w1 RED w59 x", ""]
    counts = dict(model.counts.collect())
    expected = [
        sum(_compute_reference_log_probabilities(model, text, counts)) for text in texts
    ]
    assert _score_texts(spark, model, texts) == pytest.approx(expected, abs=1e-4)


def test_out_of_vocabulary_tokens_get_same_probability(spark, model):
    texts = [f"sky from unseen{i}" for i in range(50)]
    counts = dict(model.counts.collect())
    eos_scores = [
        _compute_reference_log_probabilities(model, text, counts)[-1] for text in texts
    ]
    scores_without_eos = list(
        np.subtract(_score_texts(spark, model, texts), eos_scores)
    )
    assert scores_without_eos == pytest.approx(scores_without_eos[:1] * 50, abs=1e-6)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, model):
    rng = random.Random(2)
    held_out = model.score(
        documents(spark, enumerate(_generate_patterned_text(rng) for _ in range(20)))
    ).collect()
    assert all(row.score > row.base_score + 10 for row in held_out)


def test_weights_are_independent_of_row_order_and_partitioning(spark, rows, model):
    retrained_model = language_model.train(
        documents(spark, rows[::-1]).repartition(3), SMALL_MODEL_SETTINGS
    )
    assert (retrained_model.weights.value == model.weights.value).all()


def test_empty_training_set_maps_all_tokens_to_unknown(spark):
    model = language_model.train(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert model.score(documents(spark, [])).count() == 0
    assert _score_texts(spark, model, ["a b", None]) == pytest.approx([0, 0], abs=1e-6)


@pytest.mark.parametrize(
    "settings",
    [MaxEntSettings(), MaxEntSettings(((1,), (2,), (3,)), steps=9, learning_rate=0.7)],
)
def test_quantized_weights_sum_without_overflow_and_keep_three_decimals(settings):
    weights = np.linspace(-1, 1, 9999) * settings.steps * settings.learning_rate
    logits = sum(settings.in_units(weights) for _ in settings.features)
    assert logits.dtype == np.int16
    np.testing.assert_allclose(
        logits * settings.weight_unit / len(settings.features),
        weights,
        rtol=0,
        atol=5e-4,
    )
