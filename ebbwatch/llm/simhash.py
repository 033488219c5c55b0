"""Near-duplicate document clustering with SimHash fingerprints (Charikar, STOC 2002).

Clustering shuffles only ids and fingerprints. Documents with identical fingerprints collapse into one trie
leaf before the pair search, so exact duplicates add nothing to its cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from ebbwatch.llm.batches import make_text_udf
from ebbwatch.llm.components import find_connected_components
from ebbwatch.llm.frames import prepare_for_skew_join, unique_column_name
from ebbwatch.llm.hamming_trie import FINGERPRINT_BITS, find_near_duplicate_edges
from ebbwatch.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 8192


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the text's 64-bit SimHash, reinterpreted as a BIGINT.

    Words are split on ASCII whitespace and only ASCII letters are lower-cased. A bit is set when it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than `shingle_words`
    is treated as a single shingle. A null text, or one with no words, has fingerprint zero.
    """

    def simhash_text(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ),
            strict=False,
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        votes = np.zeros(FINGERPRINT_BITS, np.int64)
        while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            votes += 2 * bits.sum(0, dtype=np.int32) - len(bits)
        return np.packbits(votes > 0).tobytes()

    def simhash_batch(texts: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(simhash_text, texts.cast(pa.large_binary()).to_pylist())),
            ">i8",
        ).astype(np.int64)

    return make_text_udf(simhash_batch, "bigint")(text)


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest
    `doc_id` in the document's connected component. Null and empty texts have fingerprint zero and are clustered
    like any other. Duplicate rows are preserved, and null ids are ignored when choosing `component_id`. Long
    texts are not truncated, other columns are dropped, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(documents, col("doc_id"), shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    component_ids = clusters.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_clusters = clusters.join(
        prepare_for_skew_join(component_ids, "root"), "root"
    )
    return fingerprints.join(labeled_clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns: the one with the smallest `doc_id`, nulls last.

    Different texts with the same id, or a null id, are separate documents, and ties are broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept. Null and empty texts fall in the same
    cluster, long texts are not truncated, and empty input gives empty output.
    """
    doc_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    clusters = _cluster_fingerprints(
        _compute_fingerprints(documents, doc_key, shingle_words), max_distance
    )
    key_col = unique_column_name(documents, "identity")
    representatives = clusters.groupBy("root").agg(F.min("first_id").alias(key_col))
    # Materialised fields are nullable. Matching that type exactly avoids a cast in the join, and so an extra shuffle.
    deduplicated = documents.withColumn(
        key_col, doc_key.cast(representatives.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(representatives, key_col, "left_semi").drop(key_col)


def _compute_fingerprints(
    documents: DataFrame, doc_key: Column, shingle_words: int
) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return materialize(documents.select(doc_key.alias("doc_id"), fingerprint_col))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its smallest `doc_id` as `first_id` and its cluster's `root` fingerprint."""
    leaves = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_connected_components(
        find_near_duplicate_edges(leaves, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return leaves.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
