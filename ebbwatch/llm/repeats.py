"""Exact substring deduplication of long passages in a corpus, using a sparse suffix array.

The result is equivalent to comparing all pairs of `min_words`-word windows (Lee et al., "Deduplicating
Training Data Makes Language Models Better", ACL 2022), but shuffles a fraction of the data:

1. Keep only the suffixes that start at minimisers (about one in twenty), initially as just their seed hash.
2. Drop suffixes whose seed is unique, since they cannot match. Join the rest back to their words.
3. Sort those suffixes in Spark. Each task compares adjacent suffixes and extends matches in both directions.
4. Salt very frequent seeds across several buckets, then reconcile the buckets' matches with an aggregation.

Words are split on ASCII whitespace and compared by 64-bit hash, so matching is case-sensitive and ignores spacing.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.llm import suffixes
from ebbwatch.llm.batches import (
    iter_text_slices,
    make_text_udf,
    rebatch_by_key,
    sanitize_text,
)
from ebbwatch.llm.frames import (
    SPANS_TYPE,
    prepare_for_skew_join,
    materialize_and_clean_shuffle,
    unique_column_name,
    with_edited_text,
    with_struct_fields,
)
from ebbwatch.llm.words import (
    WORD_PATTERN,
    to_character_spans,
    merge_spans,
    split_words,
    remove_spans,
)

# `version` is a hash of the text, used to distinguish documents that share an id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_SUFFIX_BATCH_SIZE = 4096
_RESULT_SCHEMA = f"""struct<n_words: bigint, n_repeated_words: bigint, n_removed_words: bigint,
    repeated_spans: {SPANS_TYPE}, removed_spans: {SPANS_TYPE}, remainder: string>"""


class RepeatConfig(NamedTuple):
    """Deduplication settings. `min_words` is the minimum passage length; the others affect only performance."""

    min_words: int = 50
    seed_words: int = 12
    bucket_suffixes: int = 1000


def remove_repeats(
    documents: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove repeated passages from each document's `text`, keeping only the first occurrence.

    The first occurrence is the leftmost one in the document with the smallest integer `doc_id`. Repeats within
    a single document also count. Adds or replaces these columns: `n_words`; `n_repeated_words` and
    `repeated_spans` for all occurrences; `n_removed_words` and `removed_spans` for those after the first. Spans
    are code point offsets into the original text.

    Null and short texts are unchanged. Rows with a null id are unchanged and excluded from matching. Duplicate
    rows count as one document, not as repeats of it. Different texts with the same id are separate documents,
    ordered by text hash. Long texts are not truncated, other columns are preserved, and empty input gives empty output.
    """
    if not 0 < config.seed_words <= config.min_words:
        raise ValueError("A seed needs at least one word, and at most min_words.")
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).dropna()
    texts = texts.withColumn("version", F.hash("text"))
    matches = materialize_and_clean_shuffle(
        _match(
            _build_suffixes(texts, _find_shared_anchors(texts, config)),
            config.min_words,
        )
    )
    version_col, spans_col, result_col = (
        unique_column_name(documents, name) for name in ("version", "spans", "outcome")
    )
    doc_spans = _reconcile_matches(matches).groupBy(
        "doc_id", col("version").alias(version_col)
    )
    doc_spans = doc_spans.agg(
        collect_list(struct("start", "end", "later")).alias(spans_col)
    )
    df = documents.withColumn(version_col, F.hash(sanitize_text("text"))).join(
        doc_spans, ["doc_id", version_col], "left"
    )
    df = df.withColumn(
        result_col, make_text_udf(_remove_spans, _RESULT_SCHEMA)("text", spans_col)
    )
    df = with_edited_text(df, col(result_col)["remainder"])
    return with_struct_fields(df, col(result_col).dropFields("remainder")).drop(
        version_col, spans_col, result_col
    )


def _find_shared_anchors(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    """Collect each document's minimisers whose seed occurs more than once, and assign each to a bucket."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in iter_text_slices(batch["text"])):
                minimizers = suffixes.find_minimizers(
                    split_words(chunk["text"]), config.min_words, config.seed_words
                )
                text_indices = minimizers.pop("text")
                yield pa.record_batch(
                    {name: chunk[name].take(text_indices) for name in _DOCUMENT_KEYS}
                    | minimizers
                )

    anchors = materialize_and_clean_shuffle(
        texts.mapInArrow(
            extract_anchors,
            "doc_id bigint, version int, seed bigint, position int, before int, after int",
        )
    )
    seeds = anchors.groupBy("seed").count().where("count > 1")
    seeds = seeds.select(
        "seed", ceil(col("count") / config.bucket_suffixes).alias("buckets")
    )
    bucket = xxhash64("seed", pmod(xxhash64("doc_id", "position"), "buckets"))
    anchor = struct(
        bucket.alias("bucket"),
        (col("buckets") > 1).alias("split"),
        "position",
        "before",
        "after",
    )
    shared_anchors = anchors.join(prepare_for_skew_join(seeds, "seed"), "seed")
    return materialize_and_clean_shuffle(
        shared_anchors.groupBy(*_DOCUMENT_KEYS).agg(
            collect_set(anchor).alias("anchors")
        )
    )


def _build_suffixes(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return one row per anchor with its windows' words: the `suffix` starting at it and the reversed `prefix`."""
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    # Deduplicate first to avoid skew: all copies of a row would hash to the same buckets.
    joined = (
        texts.dropDuplicates(_DOCUMENT_KEYS)
        .join(anchors, _DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, "anchors", words)
    )
    return joined.select(*_DOCUMENT_KEYS, "words", inline("anchors")).selectExpr(
        *_DOCUMENT_KEYS,
        "position",
        "bucket",
        "split",
        "array_join(slice(words, position + 1, after), ' ') AS suffix",
        "array_join(reverse(slice(words, position - before + 1, before)), ' ') AS prefix",
    )


def _match(unsorted: DataFrame, window: int) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _SUFFIX_BATCH_SIZE]
            for batch in batches
            for i in range(0, len(batch), _SUFFIX_BATCH_SIZE)
        )
        for bucket_batch in rebatch_by_key(chunks, "bucket"):
            yield pa.concat_batches(
                suffixes.match_adjacent_suffixes(bucket_batch, window)
            )

    suffix_array = unsorted.repartition("bucket").sortWithinPartitions(
        "bucket", "suffix"
    )
    return suffix_array.mapInArrow(
        match_partition, from_arrow_schema(suffixes.MATCH_SCHEMA)
    )


def _reconcile_matches(matches: DataFrame) -> DataFrame:
    """Union the spans resolved within a bucket with the windows duplicated across a salted seed's buckets."""
    digest_cols = ["digest_high", "digest_low"]
    location = struct(*_DOCUMENT_KEYS, "start")
    unresolved = matches.where("digest_high IS NOT NULL")
    duplicate_digests = (
        unresolved.groupBy(*digest_cols).count().where("count > 1").select(*digest_cols)
    )
    duplicates = materialize_and_clean_shuffle(
        unresolved.join(
            prepare_for_skew_join(duplicate_digests, "digest_high"), digest_cols
        )
    )
    earliest = prepare_for_skew_join(
        duplicates.groupBy(*digest_cols).agg(F.min(location).alias("first")),
        "digest_high",
    )
    cross_bucket = duplicates.join(earliest, digest_cols).select(
        *_DOCUMENT_KEYS, "start", "end", (location > col("first")).alias("later")
    )
    return (
        matches.where("digest_high IS NULL")
        .drop(*digest_cols)
        .unionByName(cross_bucket)
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> list[tuple]:
    words, results = split_words(texts), []
    for row, (n_words, spans) in enumerate(
        zip(words.counts.tolist(), found.to_pylist(), strict=True)
    ):
        repeated = merge_spans(
            (span["start"], span["end"])
            for span in spans or ()
            if span["end"] <= n_words
        )
        removed = merge_spans(
            (span["start"], span["end"])
            for span in spans or ()
            if span["end"] <= n_words and span["later"]
        )
        word_counts = [
            sum(end - start for start, end in merged) for merged in (repeated, removed)
        ]
        repeated, removed = to_character_spans(
            words, row, repeated
        ), to_character_spans(words, row, removed)
        results.append(
            (
                n_words,
                *word_counts,
                repeated,
                removed,
                remove_spans(texts[row].as_py(), removed) if removed else None,
            )
        )
    return results
