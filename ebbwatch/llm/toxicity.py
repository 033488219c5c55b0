"""Train a toxicity classifier on labelled documents and score corpora with it.

Each text is split into overlapping windows that cover every word. Its score is the maximum window score, so a
toxic passage is detected regardless of document length. Labels are per document, so training alternates
between selecting each document's highest-scoring window and fitting on those windows (multiple-instance learning).

The network is trained in a single process on a bounded sample. It is then broadcast (about 3 MB, regardless of
corpus size), and Spark scores every row without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from ebbwatch.llm import recurrent
from ebbwatch.llm.batches import iter_text_slices, make_text_udf, sanitize_text
from ebbwatch.llm.frames import unique_column_name
from ebbwatch.llm.lexicon import Inputs, Spelled, Vocabulary, fit_vocabularies
from ebbwatch.llm.recurrent import PADDING
from ebbwatch.llm.words import expand_ranges, split_words, hash_ngrams
from ebbwatch.sources.scratch import materialize

THRESHOLD = 0.3

_WINDOW_BATCH_SIZE = 256
_MINHASH_SIGNATURE_SIZE = 8


class TrainingConfig(NamedTuple):
    """Training sample limits, network architecture and optimizer hyperparameters.

    At most `examples_per_class` documents and `bytes_per_class` bytes of text are collected per class.
    """

    examples_per_class: int = 2000
    bytes_per_class: int = 4 << 20
    window: int = 96
    stride: int = 72
    frequent_features: int = 512
    telling_features: int = 4096
    dimensions: int = 8
    units: int = 16
    rounds: int = 3
    steps_per_round: int = 60
    batch: int = 48
    rate: float = 0.02
    embedding_rate: float = 0.0003
    seed: int = 42


class Classifier(NamedTuple):
    """A trained network with its vocabularies, window size and stride."""

    words: Vocabulary
    characters: Vocabulary
    weights: recurrent.Weights
    window: int
    stride: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows."""
        tokenized = Spelled.of(texts)
        windows, window_offsets = _build_windows(tokenized, self.window, self.stride)
        log_odds = _predict_log_odds(
            self.weights, Inputs.of(tokenized, self.words, self.characters), windows
        )
        max_log_odds = np.maximum.reduceat(log_odds, window_offsets).astype(np.float64)
        return np.where(
            np.diff(tokenized.first) > 0, recurrent.sigmoid(max_log_odds), 0
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as a small Parquet table of arrays. The path must not exist."""
        arrays = {f"weights/{name}": values for name, values in self.weights.items()}
        for component in ("words", "characters"):
            arrays |= {
                f"{component}/{name}": values
                for name, values in getattr(self, component)._asdict().items()
            }
        arrays["windows/shape"] = np.array([self.window, self.stride])
        rows = [
            {
                "name": name,
                "type": values.dtype.str,
                "shape": values.shape,
                "bytes": values.tobytes(),
            }
            for name, values in arrays.items()
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by `save`."""
        components: dict[str, dict[str, np.ndarray]] = {}
        for row in spark.read.parquet(path).collect():
            component, name = row["name"].split("/")
            components.setdefault(component, {})[name] = np.frombuffer(
                row["bytes"], row["type"]
            ).reshape(row["shape"])
        vocabularies = Vocabulary(**components["words"]), Vocabulary(
            **components["characters"]
        )
        return cls(
            *vocabularies,
            components["weights"],
            *components["windows"]["shape"].tolist(),
        )


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Documents are sampled by a hash of the id, so the sample does not depend on partitioning. Other label values
    and null ids are ignored, and a document with both labels counts as toxic. With no toxic examples every text
    scores 0; with only toxic examples every text containing a word scores 1.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = materialize(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    prevalence, doc_labels = doc_labels.agg(avg("toxic")).first()[
        0
    ], doc_labels.withColumn("draw", xxhash64("doc_id"))
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(config.examples_per_class)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    sample = texts.join(broadcast(clean.union(toxic)), "doc_id")
    sample = sample.groupBy("toxic", "text").agg(F.min("draw").alias("draw"))
    text_bytes = octet_length("text")
    # Sort very long texts last so that a few of them cannot exhaust their class's byte budget.
    class_window = Window.partitionBy("toxic").orderBy(
        text_bytes > config.bytes_per_class // 100, "draw"
    )
    sample = sample.withColumn("bytes", F.sum(text_bytes).over(class_window)).filter(
        col("bytes") <= config.bytes_per_class
    )
    table = sample.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    return fit(
        table["text"].combine_chunks(), table["toxic"].to_numpy(), prevalence, config
    )


def score_toxicity(
    documents: DataFrame, classifier: Classifier, output_column: str = "score"
) -> DataFrame:
    """Add the toxicity probability of each `text` as `output_column`, replacing any existing column of that name.

    Scores depend only on the text, so duplicate rows get the same score. Null texts and texts without words
    score 0, and long texts are not truncated. Other columns are preserved, and empty input gives empty output.
    """
    words, characters, *network = classifier
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (tuple(words), tuple(characters), network)
    )

    def score_batch(texts: pa.Array) -> np.ndarray:
        *vocabularies, network_fields = broadcast_model.value
        return Classifier(*map(Vocabulary._make, vocabularies), *network_fields).scores(
            texts
        )

    return documents.withColumn(
        output_column, make_text_udf(score_batch, "double")("text")
    )


def drop_toxic(
    documents: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score strictly below the threshold, preserving the schema. See `score_toxicity`."""
    score_column = unique_column_name(documents, "score")
    return (
        score_toxicity(documents, classifier, score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    prevalence: float,
    config: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train on in-memory texts. `prevalence` is the toxic fraction of the population they were sampled from."""
    is_unique = np.fromiter(_flag_unique_texts(texts, labels), bool, len(texts))
    tokenized, labels = Spelled.of(texts.filter(is_unique)), labels[is_unique]
    words, characters = fit_vocabularies(
        tokenized, labels, config.frequent_features, config.telling_features
    )
    rng = np.random.default_rng(config.seed)
    # Scale down character features: each word has many character n-grams, and their embeddings are summed.
    evidence = {"words": words.evidence, "characters": characters.evidence / 4}
    weights = recurrent.init_weights(evidence, config.dimensions, config.units, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, class_indices)):
        _fit_weights(
            weights,
            Inputs.of(tokenized, words, characters),
            tokenized,
            class_indices,
            config,
            rng,
        )
        # Correct for the class prior, since the network was trained on balanced batches.
        weights["bias"] += np.log(prevalence / (1 - prevalence))
    else:
        weights["bias"][:] = np.inf if labels.any() else -np.inf
    return Classifier(words, characters, weights, config.window, config.stride)


def _fit_weights(
    weights: recurrent.Weights,
    inputs: Inputs,
    tokenized: Spelled,
    class_indices: list[np.ndarray],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Optimize the weights in place on class-balanced mini-batches."""
    learning_rates = dict.fromkeys(weights, config.rate) | dict.fromkeys(
        ("words", "characters"), config.embedding_rate
    )
    optimizer = recurrent.Adam(weights, learning_rates)
    labels = np.repeat([0, 1], config.batch // 2)
    windows, window_offsets = _build_windows(tokenized, config.window, config.stride)
    for round_index in range(config.rounds):
        if round_index:
            window_scores = _predict_log_odds(weights, inputs, windows)
        else:
            # The untrained network cannot rank windows yet, so use the evidence scores in its initial embeddings.
            window_scores = (
                recurrent.embed(weights, inputs)[:, :: config.dimensions]
                .sum(1)[windows]
                .sum(0)
            )
        top_windows = windows[
            :,
            window_offsets
            + [
                scores.argmax()
                for scores in np.split(window_scores, window_offsets[1:])
            ],
        ]
        top_inputs, top_windows = _compact_vocabulary(inputs, top_windows)
        for _ in range(config.steps_per_round):
            batch_indices = np.concatenate(
                [rng.choice(indices, config.batch // 2) for indices in class_indices]
            )
            optimizer.step(
                recurrent.compute_gradients(
                    weights,
                    *_compact_vocabulary(top_inputs, top_windows[:, batch_indices]),
                    labels,
                )
            )


def _flag_unique_texts(texts: pa.Array, labels: np.ndarray) -> Iterator[bool]:
    """Yield True for each text that is not a near-duplicate of an earlier text in its class.

    Duplicates would make all of their words look discriminative.
    """
    seen_hashes: tuple[set[int], set[int]] = set(), set()
    for chunk in iter_text_slices(texts):
        words = split_words(texts[chunk])
        shingles = hash_ngrams(words.hashes(), 3)
        for start, count, label in zip(
            words.first[:-1], words.counts, labels[chunk], strict=True
        ):
            signature = np.sort(shingles[start : start + max(count - 2, 0)])[
                :_MINHASH_SIGNATURE_SIZE
            ].tolist()
            yield 2 * len(
                seen_hashes[label].intersection(signature)
            ) <= _MINHASH_SIGNATURE_SIZE
            seen_hashes[label].update(signature)


def _build_windows(
    tokenized: Spelled, length: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (step, window) matrix of word ids and the index of each text's first window.

    A text's last window is aligned to the end of the text. Texts shorter than `length` are padded.
    """
    max_starts = np.maximum(np.diff(tokenized.first) - length, 0)
    window_counts = -(-max_starts // stride) + 1
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = tokenized.first[text_indices] + np.minimum(
        expand_ranges(np.zeros_like(window_counts), window_counts) * stride,
        max_starts[text_indices],
    )
    positions = starts + np.arange(length)[:, None]
    word_ids = np.append(tokenized.words, PADDING)[
        np.where(positions < tokenized.first[text_indices + 1], positions, -1)
    ]
    return word_ids, np.cumsum(window_counts) - window_counts


def _predict_log_odds(
    weights: recurrent.Weights, inputs: Inputs, windows: np.ndarray
) -> np.ndarray:
    embeddings = recurrent.embed(weights, inputs)
    batches = np.split(
        windows, range(_WINDOW_BATCH_SIZE, windows.shape[1], _WINDOW_BATCH_SIZE), 1
    )
    return np.concatenate(
        [recurrent.forward(weights, embeddings, batch).log_odds for batch in batches]
    )


def _compact_vocabulary(
    inputs: Inputs, windows: np.ndarray
) -> tuple[Inputs, np.ndarray]:
    """Restrict the inputs to the words used in `windows` and reindex the windows to match."""
    used_ids = np.unique(np.append(windows, PADDING))
    return inputs.only(used_ids[1:]), np.searchsorted(used_ids, windows) - 1
