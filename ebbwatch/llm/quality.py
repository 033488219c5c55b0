"""Filter documents whose character or common-word distribution diverges from that of their language.

Prose in a given language has a stable distribution of letters, digits, punctuation and common words. Keyword
lists, all-caps text and symbol noise do not. Each document's two histograms are compared with its language's
reference distribution by Jensen-Shannon distance, unless the document is too short for a reliable histogram.

Reference distributions are estimated from the corpus itself. Texts are never shuffled and are scanned twice: once to
find candidate common words, and once to count them exactly. All later steps use the materialized histograms.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
)

from ebbwatch.llm import text_profiles
from ebbwatch.llm.batches import iter_text_slices, sanitize_text
from ebbwatch.llm.frames import with_struct_fields
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import materialize

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Typical frequencies in prose of any script. The remainder is lowercase letters, other letters and spaces.
PROSE_CLASS_FREQUENCIES = {
    "upper case": 0.025,
    "digit": 0.01,
    "punctuation": 0.04,
    "symbol": 0.004,
    "other": 0.001,
}
CHARACTERS_PER_WORD = 6


class QualityThresholds(NamedTuple):
    """Thresholds for the base rules, the two distances and reference estimation.

    A distance may exceed its threshold by the sampling noise expected at the document's length. A word is common if its
    relative frequency is at least `common_share`, so a language has at most 1 / `common_share` common words.

    Each language is smoothed with a prior of `prior_words` words of typical prose, none of them common. This barely
    affects high-resource languages, and keeps junk from dominating the reference of low-resource ones. The character
    distance threshold is relaxed by up to `prior_distance`, depending on the prior's weight in the reference.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.16
    max_word_distance: float = 0.22
    min_judged_characters: int = 250
    min_judged_words: int = 30
    common_share: float = 0.002
    prior_words: int = 2000
    prior_distance: float = 0.3
    max_languages: int = 2000


class ReferenceDistribution(NamedTuple):
    """A language's distributions over character classes and over common words, binned by log2 of frequency rank.

    `bins` maps each counted word to its bin. The last bin holds all words that are not common.
    """

    classes: np.ndarray
    words: np.ndarray
    bins: np.ndarray
    guessed_share: float


def assess_quality(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the counts, distances and `kept` flag for each (`doc_id`, `lang`, `text`) row.

    `base_failed` flags texts with too few words, or too many words in repeated 5-grams; a null text has no words.
    `character_distance` and `word_distance` range from 0 to 1. If the text is too short, they are null and do not
    cause rejection. Every language gets a reference, even if it has little data or no common words. A null `lang`
    is treated as a separate language, and duplicate rows get identical results. Long texts are processed in full,
    other columns are dropped, and empty input gives empty output.

    References count each group of duplicates once, so that no single text can skew its language. They are estimated
    from all documents that pass the base rules, then re-estimated without the outliers from that first estimate.
    """
    texts = documents.select(
        "doc_id",
        sanitize_text("lang").alias("lang"),
        sanitize_text("text").alias("text"),
    )
    profiles = materialize(
        _compute_profiles(texts, _find_candidate_words(texts, thresholds))
    )
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    profiles = profiles.withColumn(
        "base_failed", (col("n_words") < thresholds.min_words) | too_repetitive
    )
    corpus_totals, deduplicated = run_concurrently(
        documents.sparkSession,
        partial(_totals, profiles),
        partial(_deduplicate_profiles, profiles),
    )
    initial_references = _build_references(
        corpus_totals, _totals(deduplicated), thresholds
    )
    references = _build_references(
        corpus_totals,
        _totals(
            _with_distances(deduplicated, initial_references, thresholds).filter(
                "NOT diverges"
            )
        ),
        thresholds,
    )
    result_exprs = [
        "base_failed",
        "NOT (base_failed OR diverges) AS kept",
        "character_distance",
        "word_distance",
    ]
    return _with_distances(profiles, references, thresholds).selectExpr(
        "doc_id", *COUNT_COLUMNS, *result_exprs
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each normalized row of `counts` and `reference`."""
    probabilities = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    divergence = (
        _entropy((probabilities + reference) / 2)
        - (_entropy(probabilities) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(-1)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """Return (language, row indices) pairs for the batch."""
    encoded = batch["lang"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    return zip(encoded.dictionary.to_pylist(), row_indices, strict=False)


def _iter_language_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language, row_indices in _group_by_language(batch):
            language_batch = batch.take(row_indices)
            yield from (
                (language, language_batch[chunk])
                for chunk in iter_text_slices(language_batch["text"])
            )


def _find_candidate_words(
    texts: DataFrame, thresholds: QualityThresholds
) -> dict[str, list[str]]:
    """Return a short list of candidate words per language, guaranteed to include every common word.

    Each chunk emits only the words whose local frequency is at least half of `common_share`. A word's omitted counts
    then total less than half of `common_share` overall, so a common word's emitted counts reach at least the other half.
    """
    min_frequency = thresholds.common_share / 2

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, chunk in _iter_language_chunks(batches):
            words, counts = zip(
                *text_profiles.count_frequent_words(chunk["text"], min_frequency),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "lang": [language] * len(words),
                    "word": pa.array(words, pa.string()),
                    "n": counts,
                }
            )

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_partition_words, "lang string, word string, n bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    totals = word_counts.filter("word IS NULL").selectExpr("lang", "n AS total")
    candidates = word_counts.join(totals, "lang").filter(
        col("n") >= min_frequency * col("total")
    )
    word_lists = (
        candidates.groupBy("lang")
        .agg(sort_array(collect_list("word")))
        .take(thresholds.max_languages + 1)
    )
    if len(word_lists) > thresholds.max_languages:
        raise ValueError(
            f"The corpus has more than max_languages = {thresholds.max_languages} languages."
        )
    return dict(word_lists)


def _compute_profiles(texts: DataFrame, candidates: dict[str, list[str]]) -> DataFrame:
    broadcast_candidates = texts.sparkSession.sparkContext.broadcast(candidates)

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, chunk in _iter_language_chunks(batches):
            stats = text_profiles.compute_text_stats(chunk["text"])
            word_counts = text_profiles.word_histograms(
                chunk["text"], broadcast_candidates.value.get(language, [])
            )
            histograms = {"classes": list(stats["classes"]), "words": list(word_counts)}
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang": chunk["lang"]} | stats | histograms
            )

    scalar_columns = dict.fromkeys([*COUNT_COLUMNS, "family"], lit(None).cast("bigint"))
    array_columns = dict.fromkeys(["classes", "words"], lit(None).cast("array<bigint>"))
    return texts.mapInArrow(
        profile_partition,
        texts.drop("text").withColumns(scalar_columns | array_columns).schema,
    )


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Return the histograms of one document per duplicate group (`family`), among those passing the base rules."""
    duplicate_groups = profiles.filter("NOT base_failed").groupBy("lang", "family")
    return materialize(
        duplicate_groups.agg(F.max(struct("classes", "words")).alias("one")).select(
            "lang", "one.*"
        )
    )


def _build_references(
    corpus_totals: dict[str, list],
    trusted_totals: dict[str, list],
    thresholds: QualityThresholds,
) -> dict[str, tuple]:
    """Compute each language's `ReferenceDistribution` fields from the totals of all documents and of trusted ones."""
    references = {}
    base_frequencies = np.array(
        [
            PROSE_CLASS_FREQUENCIES.get(name, 0)
            for name in text_profiles.CHARACTER_CLASSES
        ]
    )
    for language, (all_class_counts, all_word_counts) in corpus_totals.items():
        class_counts, word_counts = trusted_totals.get(
            language, (0 * all_class_counts, 0 * all_word_counts)
        )
        script_counts = (base_frequencies == 0) * (all_class_counts + 1)
        prior_counts = (
            (
                base_frequencies
                + (1 - base_frequencies.sum()) * script_counts / script_counts.sum()
            )
            * CHARACTERS_PER_WORD
            * thresholds.prior_words
        )
        n_chars = class_counts.sum() + prior_counts.sum()

        frequencies = np.minimum(
            *(
                counts[:-1] / (counts.sum() + thresholds.prior_words)
                for counts in (word_counts, all_word_counts)
            )
        )
        common_indices = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies >= thresholds.common_share)
        ]
        bins = np.full(len(word_counts), len(common_indices).bit_length())
        bins[common_indices] = np.log2(np.arange(len(common_indices)) + 1)
        bin_frequencies = (
            np.bincount(bins, word_counts) / word_counts.sum()
            if len(common_indices)
            else np.ones(1)
        )
        references[language] = (
            (class_counts + prior_counts) / n_chars,
            bin_frequencies,
            bins,
            prior_counts.sum() / n_chars,
        )
    return references


def _totals(profiles: DataFrame) -> dict[str, list[np.ndarray]]:
    """Sum the character class counts and the word counts per language."""
    exploded = profiles.select("lang", posexplode(concat("classes", "words")))
    sums = exploded.groupBy("lang", "pos").agg(F.sum("col").alias("n"))
    rows = (
        sums.groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "n")))["n"])
        .collect()
    )
    return {
        language: np.split(np.array(counts), [len(text_profiles.CHARACTER_CLASSES)])
        for language, counts in rows
    }


def _with_distances(
    profiles: DataFrame, references: dict[str, tuple], thresholds: QualityThresholds
) -> DataFrame:
    broadcast_references = profiles.sparkSession.sparkContext.broadcast(references)

    @arrow_udf(
        "struct<character_distance: double, word_distance: double, diverges: boolean>"
    )
    def distance_udf(rows: pa.Array) -> pa.Array:
        return _compute_distances(
            pa.RecordBatch.from_struct_array(rows),
            broadcast_references.value,
            thresholds,
        )

    return with_struct_fields(
        profiles, distance_udf.asNondeterministic()(struct("lang", "classes", "words"))
    )


def _compute_distances(
    batch: pa.RecordBatch, references: dict[str, tuple], thresholds: QualityThresholds
) -> pa.Array:
    distances = np.full((2, len(batch)), np.nan)
    diverges = np.zeros(len(batch), bool)
    for language, row_indices in _group_by_language(batch):
        reference = ReferenceDistribution(*references[language])
        class_counts, word_counts = (
            batch[name]
            .take(row_indices)
            .flatten()
            .to_numpy()
            .reshape(len(row_indices), -1)
            for name in ("classes", "words")
        )
        bin_counts = word_counts @ np.eye(len(reference.words))[reference.bins]
        character_threshold = np.hypot(
            thresholds.max_character_distance,
            reference.guessed_share * thresholds.prior_distance,
        )
        for distance, counts, expected, max_distance, min_sample_size in (
            (
                distances[0],
                class_counts,
                reference.classes,
                character_threshold,
                thresholds.min_judged_characters,
            ),
            (
                distances[1],
                bin_counts,
                reference.words,
                thresholds.max_word_distance,
                thresholds.min_judged_words,
            ),
        ):
            sample_size = counts.sum(1)
            distance[row_indices] = np.where(
                sample_size >= min_sample_size,
                jensen_shannon_distance(counts, expected),
                np.nan,
            )
            diverges[row_indices] |= distance[
                row_indices
            ] ** 2 > max_distance**2 + _sampling_noise_bound(
                len(expected), sample_size
            )
    columns = [
        *(pa.array(values, mask=np.isnan(values)) for values in distances),
        pa.array(diverges),
    ]
    return pa.StructArray.from_arrays(
        columns, ["character_distance", "word_distance", "diverges"]
    )


def _sampling_noise_bound(n_bins: int, sample_size: np.ndarray) -> np.ndarray:
    """Return the divergence that sampling noise rarely exceeds: the chi-squared mean plus four standard deviations."""
    return (n_bins - 1 + 4 * np.sqrt(2 * (n_bins - 1))) / (
        8 * np.log(2) * np.maximum(sample_size, 1)
    )
