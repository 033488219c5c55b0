"""Bloom filter cascade for exact membership tests over a known universe of keys.

The first filter contains the listed keys. The second contains the first filter's false positives in the universe,
the third contains the listed keys that pass the second, and so on until a filter has no false positives.
A key is listed if it passes an odd number of filters (Larisch et al., "CRLite", IEEE S&P 2017).
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, bit_or, col, lit

from ebbwatch.llm.words import hash_ranges, concat_texts, mix64
from ebbwatch.sources.scratch import materialize

# (hash seed, number of probes per key, bit array stored as 64-bit words)
BloomFilter = tuple[int, int, np.ndarray]

_FEWEST_PROBES, _MOST_PROBES = 6, 40


def build_cascade(listed_df: DataFrame, universe_df: DataFrame) -> list[BloomFilter]:
    """Build a cascade that distinguishes the keys in `listed_df` from all other keys in `universe_df`.

    Both inputs need a `key` column. Duplicate keys are allowed and null keys are ignored. Spark sets the bits
    and finds each level's false positives; only the filters are collected to the driver. The first filter uses
    at most 8 bytes per listed key and is sized to produce about as many false positives as there are listed
    keys, so the work after the single scan of the universe does not grow with the universe's size.
    """
    listed_df = materialize(listed_df.select("key").dropna().distinct())
    universe_df = universe_df.select("key").dropna()
    if not (num_keys := listed_df.count()):
        return []
    spark = listed_df.sparkSession
    universe_size = max(universe_df.count(), 1)
    cascade = [
        _build_filter(
            listed_df, num_keys, math.ceil(math.log2(universe_size / num_keys)), seed=0
        )
    ]
    positives_df = universe_df.filter(_passes_filter(spark, cascade[0])).withColumn(
        "listed", lit(False)
    )
    keys_df = positives_df.unionByName(listed_df.withColumn("listed", lit(True)))
    keys_df = materialize(keys_df.groupBy("key").agg(F.max("listed").alias("listed")))
    while True:
        is_false_positive = col("listed") == (len(cascade) % 2 == 0)
        if not (num_keys := keys_df.filter(is_false_positive).count()):
            return cascade
        cascade.append(
            _build_filter(
                keys_df.filter(is_false_positive),
                num_keys,
                _FEWEST_PROBES,
                seed=len(cascade),
            )
        )
        keys_df = materialize(keys_df.filter(_passes_filter(spark, cascade[-1])))


def make_first_match_udf(
    spark: SparkSession, cascade: list[BloomFilter]
) -> Callable[[Column], Column]:
    """Broadcast the cascade and create a UDF that returns the first listed key in an array, or null."""
    broadcast_cascade = spark.sparkContext.broadcast(cascade)

    @arrow_udf("string")
    def find_first_match(key_arrays: pa.Array) -> pa.Array:
        keys = key_arrays.flatten()
        match_indices = np.flatnonzero(cascade_contains(broadcast_cascade.value, keys))
        row_indices = np.repeat(
            np.arange(len(key_arrays)),
            key_arrays.value_lengths().fill_null(0).to_numpy(),
        )
        matched_rows, first_matches = np.unique(
            row_indices[match_indices], return_index=True
        )
        take_indices = np.full(len(key_arrays), -1)
        take_indices[matched_rows] = match_indices[first_matches]
        return keys.take(pa.array(take_indices, mask=take_indices < 0))

    return find_first_match.asNondeterministic()


def cascade_contains(cascade: list[BloomFilter], keys: pa.Array) -> np.ndarray:
    """Return whether each key is listed, i.e. passes an odd number of consecutive filters from the first."""
    data, offsets = concat_texts(keys)
    candidates = np.arange(len(keys))
    is_listed = np.zeros(len(keys), bool)
    for seed, num_probes, words in cascade:
        hashes = hash_ranges(
            data, offsets[candidates], offsets[candidates + 1] - 1, seed
        )
        for probe in range(num_probes):
            word_indices, bit_masks = _probe_positions(hashes, probe, len(words))
            is_set = (words[word_indices] & bit_masks) > 0
            candidates = candidates[is_set]
            hashes = hashes[is_set]
        is_listed[candidates] ^= True
    return is_listed


def _passes_filter(spark: SparkSession, bloom_filter: BloomFilter) -> Column:
    return make_first_match_udf(spark, [bloom_filter])(array("key")).isNotNull()


def _build_filter(
    keys_df: DataFrame, num_keys: int, num_probes: int, seed: int
) -> BloomFilter:
    """Build a Bloom filter with a false positive rate of 2 ** -num_probes, after clamping `num_probes`."""
    num_probes = min(max(num_probes, _FEWEST_PROBES), _MOST_PROBES)
    length = math.ceil(num_keys * num_probes / math.log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(length, np.uint64)
        for batch in batches:
            data, offsets = concat_texts(batch["key"])
            hashes = hash_ranges(data, offsets[:-1], offsets[1:] - 1, seed)
            for probe in range(num_probes):
                np.bitwise_or.at(words, *_probe_positions(hashes, probe, length))
        nonzero_indices = np.flatnonzero(words)
        yield pa.record_batch(
            {"word": nonzero_indices, "bits": words[nonzero_indices].view(np.int64)}
        )

    partials_df = keys_df.select("key").mapInArrow(set_bits, "word bigint, bits bigint")
    table = partials_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(length, np.int64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy()
    return seed, num_probes, words.view(np.uint64)


def _probe_positions(
    hashes: np.ndarray, probe: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each hash for one probe."""
    mixed = mix64(hashes + np.uint64(probe))
    return ((mixed >> 6) % np.uint64(length)).view(np.int64), np.uint64(1) << (
        mixed & 63
    )
