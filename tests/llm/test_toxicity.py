"""Tests for the toxicity classifier's gradients, training and scoring. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm import recurrent
from ebbwatch.llm.lexicon import Inputs
from ebbwatch.llm.toxicity import (
    THRESHOLD,
    Classifier,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_classifier,
)
from ebbwatch.llm.words import split_words
from ebbwatch.sources.scratch import literal_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)

INSULTS = ["zorgle", "zorgling", "zorglish", "wexwort"]


def insulting(seed: int, count: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    tokens = words(seed, count)
    for _ in range(2 + count // 60):
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(insults))
    return " ".join(tokens)


def make_labels(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def classifier(spark) -> Classifier:
    texts = [
        (insulting if seed % 5 == 0 else prose)(seed, 10 + seed) for seed in range(300)
    ] + EDGE_CASE_TEXTS
    labels = [(seed, int(seed % 5 == 0 and seed < 300)) for seed in range(len(texts))]
    return train_classifier(
        make_documents(spark, texts),
        make_labels(spark, [*labels, (0, 0), (1, None), (None, 1), (999, 1)]),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(
        {"words": np.zeros(4), "characters": np.zeros(5)}, 2, 3, rng
    )
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = Inputs(
        np.array([0, 1, 3, 3]), np.array([0, 0, 1, 3, 3]), np.array([1, 2, 2, 4, 4])
    )
    windows = np.array([[0, 1, 2], [3, 1, 0], [2, -1, 0], [1, -1, -1]])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        log_odds = recurrent.forward(
            weights, recurrent.embed(weights, inputs), windows
        ).log_odds
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for name, gradient in recurrent.compute_gradients(
        weights, inputs, windows, labels
    ).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            weights[name][index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            ), name
            weights[name][index] -= 1e-7


def reference_score(classifier: Classifier, text: str) -> float:
    """Return the maximum window score, running the network one word at a time. The text must need no normalization."""
    weights = classifier.weights
    window_size = classifier.window

    def embed_word(word: str) -> np.ndarray:
        padded = f" {word} ".encode()
        ngrams = [
            padded[i : i + length]
            for length in (3, 4, 5, 6)
            for i in range(len(padded) - length + 1)
        ]
        ngram_ids = classifier.characters.rows(
            np.array([int.from_bytes(ngram, "little") for ngram in ngrams], np.uint64)
        )
        (word_id,) = classifier.words.rows(split_words(pa.array([word])).hashes())
        return np.concatenate(
            [
                weights["words"][word_id],
                weights["characters"][ngram_ids[ngram_ids > 0]].sum(0),
            ]
        )

    def run_gru(embeddings: list[np.ndarray], direction: int) -> list[np.ndarray]:
        states = [np.zeros(weights["recurrent"].shape[2])]
        for embedding in embeddings:
            input_proj = (
                weights["input"][direction] @ embedding
                + weights["gate_bias"][direction, :, 0]
            ).reshape(3, -1)
            hidden_proj = (weights["recurrent"][direction] @ states[-1]).reshape(3, -1)
            update, reset = 1 / (1 + np.exp(-input_proj[1:] - hidden_proj[1:]))
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[0] + reset * hidden_proj[0])
            )
        return states[1:]

    embeddings = [embed_word(word) for word in text.split()]
    max_log_odds = -np.inf
    last_start = max(len(embeddings) - window_size, 0)
    for window in (
        embeddings[start : start + window_size]
        for start in [*range(0, last_start, classifier.stride), last_start]
    ):
        outputs = np.hstack([run_gru(window, 0), run_gru(window[::-1], 1)[::-1]])
        pooled = np.average(
            outputs, axis=0, weights=np.exp(outputs @ weights["attention"])
        )
        max_log_odds = max(
            max_log_odds, pooled @ weights["output"] + weights["bias"][0]
        )
    return 1 / (1 + np.exp(-max_log_odds))


def test_score_matches_reference_max_window_score(classifier):
    texts = [
        prose(3000, 96),
        prose(3001, 97),
        prose(3002, 400),
        f"{prose(3003, 300)} zorgle",
    ]
    expected = [reference_score(classifier, text) for text in texts]
    assert classifier.scores(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_generalizes_to_unseen_texts_and_inflections(classifier):
    clean, toxic = (
        [make_text(seed, seed % 200) for seed in range(1005, 1105)]
        for make_text in (prose, insulting)
    )
    inflected = [
        insulting(seed, 50, ["ZORGLINGS", "wexworts"]) for seed in range(2000, 2020)
    ]
    assert (
        classifier.scores(pa.array(clean)).max()
        < THRESHOLD
        <= classifier.scores(pa.array(toxic + inflected)).min()
    )


def test_detects_toxic_passage_at_any_position_in_long_text(classifier):
    tokens = words(7, 5000)
    positions = [0, 70, 95, 2500, 4990, 5000]
    assert (
        classifier.scores(
            pa.array([" ".join(tokens[:i] + INSULTS + tokens[i:]) for i in positions])
        ).min()
        >= THRESHOLD
    )


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(8, 200_000)} {insulting(8, 5)}",
        insulting(9, 30),
        insulting(9, 30),
    ]
    df = with_conflicting_columns(make_documents(spark, texts), "score")
    scores = [
        row["score"] for row in collect_sorted_by_id(score_toxicity(df, classifier))
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-1] == pytest.approx(scores[-2])
    assert (
        collect_sorted_by_id(drop_toxic(df, classifier))
        == collect_sorted_by_id(df)[: len(EDGE_CASE_TEXTS)]
    )
    assert drop_toxic(make_documents(spark, []), classifier).collect() == []


def test_toxic_near_duplicates_do_not_bias_their_benign_words(spark):
    duplicated_text = insulting(1, 400)
    texts = [
        (insulting if seed % 5 == 0 else prose)(seed, 100) for seed in range(10, 210)
    ]
    texts += [duplicated_text, f"{duplicated_text} again"] * 40 + [
        f"{i} {duplicated_text}" for i in range(20)
    ]
    model = train_classifier(
        make_documents(spark, texts),
        make_labels(
            spark, [(i, int(i % 5 == 0 or i >= 200)) for i in range(len(texts))]
        ),
    )
    assert (
        model.scores(pa.array([prose(1, 400)]))[0]
        < THRESHOLD
        <= model.scores(pa.array([duplicated_text]))[0]
    )


def test_save_and_load_preserves_scores(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path / "model"))
    texts = pa.array([prose(1, 300), insulting(2, 300)])
    assert (
        Classifier.load(spark, str(tmp_path / "model")).scores(texts).tolist()
        == classifier.scores(texts).tolist()
    )


@pytest.mark.parametrize(("verdicts", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_trains_on_empty_or_single_class_labels(spark, verdicts, score):
    model = train_classifier(
        make_documents(spark, ["some words"]), make_labels(spark, verdicts)
    )
    assert model.scores(pa.array(["other words"])).tolist() == [score]


def test_trains_on_null_and_empty_texts(spark):
    model = train_classifier(
        make_documents(spark, [None, ""]),
        make_labels(spark, [(0, 0), (1, 1)]),
        TrainingConfig(steps_per_round=2),
    )
    assert 0 <= model.scores(pa.array(["some words"]))[0] <= 1
