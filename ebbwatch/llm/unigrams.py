"""An exact unigram model of a corpus, used as the baseline for other language models.

A text is tokenized into ASCII-lowercased words followed by one end-of-text token. The vocabulary is stored as a
table, so it can be any size. Its most frequent words are broadcast, up to a size limit, and looked up map-side.
Only occurrences of the remaining words are shuffled and joined, which avoids skewed join keys.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from ebbwatch.llm.batches import iter_text_slices, make_text_udf, sanitize_text
from ebbwatch.llm.frames import materialize_and_clean_shuffle

_CHUNK_BYTES = 8 << 20
_ENTRY_BYTES = 12
_LOOKUP_RESULT_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, gain: double, others: array<string>>"
)


class Vocabulary(NamedTuple):
    """Total and distinct token counts, and per-token frequencies. The end-of-text token is the empty string."""

    tokens: int
    distinct: int
    frequent: pa.Table
    rare: DataFrame


def count_tokens(
    documents: DataFrame, max_broadcast_bytes: int = 8 << 20
) -> Vocabulary:
    """Count all tokens in `text`. Duplicate rows count each time, and a null text has only the end-of-text token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], _CHUNK_BYTES):
                yield pa.record_batch(
                    _tokenize(batch["text"][chunk]).values.value_counts().flatten(),
                    ["word", "n"],
                )

    partial_counts = documents.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "word string, n bigint"
    )
    counts = materialize_and_clean_shuffle(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )

    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct frequencies.
    histogram = (
        counts.groupBy("n")
        .agg(count("*"), F.sum(octet_length("word") + _ENTRY_BYTES))
        .collect()
    )
    num_tokens = num_distinct = total_bytes = max_rare_frequency = 0
    for frequency, num_words, entry_bytes in sorted(histogram, reverse=True):
        num_tokens = num_tokens + frequency * num_words
        num_distinct = num_distinct + num_words
        total_bytes = total_bytes + entry_bytes
        if total_bytes > max_broadcast_bytes:
            max_rare_frequency = max(max_rare_frequency, frequency)
    is_rare = col("n") <= max_rare_frequency
    return Vocabulary(
        num_tokens,
        num_distinct,
        counts.filter(~is_rare).toArrow().combine_chunks(),
        counts.filter(is_rare),
    )


def score_unigrams(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep_columns: Sequence[Column | str] = ("doc_id",),
    smoothing: float = 0.1,
) -> DataFrame:
    """Return each row's `keep_columns`, `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score`.

    `base_score` is the log10 probability of the text, with `smoothing` added to the count of every known token and
    of a single unknown token. A null or empty text has only the end-of-text token, and long texts are not truncated.
    Duplicate rows are preserved regardless of their ids, and empty input gives empty output. Other columns are
    dropped to avoid shuffling the text.
    """
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        vocabulary.frequent
    )
    lookup_udf = make_text_udf(
        lambda texts: _look_up(texts, broadcast_counts.value, smoothing),
        _LOOKUP_RESULT_SCHEMA,
        _CHUNK_BYTES,
    )
    partial_scores = materialize_and_clean_shuffle(
        documents.select(
            struct(*keep_columns).alias("kept"), lookup_udf("text").alias("found")
        ).select("kept", "found.*", monotonically_increasing_id().alias("row"))
    )
    rare_scores = (
        partial_scores.select("row", explode("others").alias("word"))
        .join(vocabulary.rare, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(1 + col("n") / smoothing)).alias("rare_gain"),
        )
    )
    unknown_log_prob = math.log10(
        smoothing / (vocabulary.tokens + smoothing * (vocabulary.distinct + 1))
    )
    return partial_scores.join(rare_scores, "row", "left").selectExpr(
        "kept.*",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        f"n_tokens * {unknown_log_prob!r}D + gain + coalesce(rare_gain, 0) AS base_score",
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercased words. An appended space produces the empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _look_up(texts: pa.Array, frequent_counts: pa.Table, smoothing: float) -> pa.Array:
    """Sum each text's log10 gain of frequent tokens over the unknown token, and list unmatched tokens in `others`."""
    tokens = _tokenize(texts)
    vocab_indices = (
        pc.index_in(tokens.values, value_set=frequent_counts["word"])
        .fill_null(-1)
        .to_numpy()
    )
    gains = np.append(np.log10(1 + frequent_counts["n"].to_numpy() / smoothing), 0)
    offsets = tokens.offsets.to_numpy()
    unmatched = np.flatnonzero(vocab_indices < 0)
    unmatched_offsets = np.searchsorted(unmatched, offsets)
    columns = {
        "n_tokens": np.diff(offsets).astype(np.int64),
        "n_known": np.diff(offsets - unmatched_offsets),
        "gain": np.add.reduceat(gains[vocab_indices], offsets[:-1]),
        "others": pa.ListArray.from_arrays(
            unmatched_offsets, tokens.values.take(unmatched)
        ),
    }
    return pa.record_batch(columns).to_struct_array()
