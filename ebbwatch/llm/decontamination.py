"""Detect and remove evaluation benchmark passages in training documents.

The benchmark's word n-grams (windows) are hashed into a broadcast set. Every document window is looked up
in that set, and each hit is verified word for word, so hash collisions do not affect the result. If the
benchmark fits in one broadcast, the documents are read once with no shuffle. A larger benchmark is split
into size-checked shards, each of which takes one scan.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows
are its runs of `window` words; a shorter item is one window, and a null or wordless item has none.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    octet_length,
    sha2,
    struct,
)

from ebbwatch.llm.batches import make_text_udf, sanitize_text
from ebbwatch.llm.frames import (
    SPANS_TYPE,
    build_shard_filters,
    unique_column_name,
    with_edited_text,
    with_struct_fields,
)
from ebbwatch.llm.words import (
    NON_ALPHANUMERIC,
    NON_ALPHANUMERIC_TO_SPACE,
    TokenizedTexts,
    to_character_spans,
    iter_ngram_hashes,
    merge_spans,
    split_words,
    remove_spans,
)
from ebbwatch.sources.scratch import materialize

_FINDINGS_SCHEMA = f"""struct<n_words: bigint, n_hit: bigint, items: array<string>, word_spans: {SPANS_TYPE}, spans: {SPANS_TYPE},
    contaminated: boolean, remainder: string>"""


class ContaminationConfig(NamedTuple):
    """Contamination threshold and broadcast size limit.

    A document is contaminated when at least one in `one_in` of its words lies inside a benchmark window.
    `max_broadcast_bytes` limits the benchmark text per broadcast; the broadcast set is about six times larger.
    """

    window: int = 13
    one_in: int = 20
    max_broadcast_bytes: int = 32 << 20


class WindowSet(NamedTuple):
    """Sorted hashes of a benchmark's windows, each with its item index and byte range in `data`.

    `occupied` is a bitmap of hash prefixes that rejects nearly all non-matching hashes in one lookup.
    """

    lengths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    data: bytes
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, item_ids: list[str | None], texts: pa.Array, window: int
    ) -> "WindowSet":
        """Build the window set for the given benchmark items."""
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        item_indices = words.owners()
        sizes = np.minimum(words.counts, window)[item_indices]
        start_words = np.flatnonzero(words.room() >= sizes)
        sizes, hashes = sizes[start_words], np.zeros(len(start_words), np.uint64)
        for length, ngram_hashes in enumerate(
            islice(iter_ngram_hashes(words.hashes()), window), 1
        ):
            hashes[sizes == length] = ngram_hashes[start_words[sizes == length]]
        order = np.argsort(hashes)
        start_words, sizes, hashes = start_words[order], sizes[order], hashes[order]
        occupied = np.zeros(1 << min(26, len(hashes).bit_length() + 6), bool)
        occupied[_hash_to_slots(hashes, occupied)] = True
        locations = (
            array.astype(np.uint32)
            for array in (
                words.starts[start_words],
                words.ends[start_words + sizes - 1],
                item_indices[start_words],
            )
        )
        return cls(
            np.unique(sizes).tolist(),
            occupied,
            hashes,
            *locations,
            words.data,
            item_ids,
        )

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, frozenset[str | None]]]:
        """Yield (first word index, length, matching item ids) for each verified window match."""
        words_remaining = words.room()
        items_by_passage = {}
        for length, ngram_hashes in enumerate(
            islice(iter_ngram_hashes(words.hashes()), max(self.lengths, default=0)), 1
        ):
            if length not in self.lengths:
                continue
            candidates = np.flatnonzero(
                self.occupied[_hash_to_slots(ngram_hashes, self.occupied)]
            )
            low, high = (
                np.searchsorted(self.hashes, ngram_hashes[candidates], side)
                for side in ("left", "right")
            )
            for word_index, *bounds in np.stack([candidates, low, high], 1)[
                (low < high) & (words_remaining[candidates] >= length)
            ].tolist():
                passage = _normalize_passage(
                    words.data[
                        words.starts[word_index] : words.ends[word_index + length - 1]
                    ]
                )
                if passage not in items_by_passage:
                    items_by_passage[passage] = self._items_with(
                        passage, range(*bounds)
                    )
                if items_by_passage[passage]:
                    yield word_index, length, items_by_passage[passage]

    def _items_with(self, passage: bytes, entries: range) -> frozenset[str | None]:
        matches = (
            entry
            for entry in entries
            if _normalize_passage(self.data[self.starts[entry] : self.ends[entry]])
            == passage
        )
        return frozenset(self.item_ids[self.owners[entry]] for entry in matches)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark's (`item_id`, `text`) rows.

    `n_words` is the word count and `n_hit` the number of words inside a matching window. `items` lists the
    distinct non-null ids of the matching items as sorted strings. `spans` holds the matched passages as code
    point offsets, and `contaminated` flags documents that reach the threshold. Existing columns with these
    names are replaced.

    Each row is evaluated on its own text, so duplicate rows get identical results. A null text has no words,
    and an empty benchmark matches nothing. Very long texts are scanned in full, other columns are preserved,
    and empty input produces empty output.
    """
    df, findings, temp_cols = _with_findings(documents, benchmark, config, cut=False)
    return with_struct_fields(df, findings.dropFields("word_spans", "remainder")).drop(
        *temp_cols
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans", "both"] = "documents",
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove benchmark contamination from the documents, keeping the same columns.

    "documents" drops contaminated documents, "spans" removes matched passages from every document, and "both"
    drops contaminated documents and removes matched passages from the rest. Rows without a match are unchanged,
    including null texts. Very long texts, duplicate rows and empty input are handled as in `find_contamination`.
    """
    if remove not in ("documents", "spans", "both"):
        raise ValueError(f"Cannot remove {remove!r}")
    df, findings, temp_cols = _with_findings(
        documents, benchmark, config, cut=remove != "documents"
    )
    if remove != "spans":
        df = df.filter(~findings["contaminated"])
    return with_edited_text(df, findings["remainder"]).drop(*temp_cols)


def _with_findings(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig, cut: bool
) -> tuple[DataFrame, Column, list[str]]:
    """Add a findings column and return the DataFrame, that column and the temporary column names."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    size = octet_length(concat_ws(" ", "item_id", "text"))
    *prior_udfs, final_udf = (
        _make_scan_udf(
            _broadcast_windows(items.filter(shard_filter), config.window),
            config.one_in,
            cut,
        )
        for shard_filter in build_shard_filters(
            items, struct("item_id", "text"), size, config.max_broadcast_bytes
        )
    )
    temp_cols = digest_col, prior_col, findings_col = [
        unique_column_name(documents, name)
        for name in ("digest", "earlier", "findings")
    ]
    if prior_udfs:
        documents = documents.withColumn(digest_col, sha2(sanitize_text("text"), 256))
        scans = (
            documents.select(digest_col, scan_udf("text").alias(findings_col))
            for scan_udf in prior_udfs
        )
        hits = reduce(
            DataFrame.union,
            (
                materialize(scan_df.filter(col(findings_col)["n_hit"] > 0))
                for scan_df in scans
            ),
        )
        prior_findings = collect_set(
            struct(f"{findings_col}.word_spans", f"{findings_col}.items")
        ).alias(prior_col)
        documents = documents.join(
            hits.groupBy(digest_col).agg(prior_findings), digest_col, "left"
        )
    return (
        documents.withColumn(
            findings_col, final_udf("text", *[prior_col] * bool(prior_udfs))
        ),
        col(findings_col),
        temp_cols,
    )


def _broadcast_windows(items: DataFrame, window: int) -> Broadcast:
    table = items.toArrow()
    windows = WindowSet.of(
        table["item_id"].to_pylist(), table["text"].combine_chunks(), window
    )
    return items.sparkSession.sparkContext.broadcast(tuple(windows))


def _make_scan_udf(windows: Broadcast, one_in: int, cut: bool) -> Callable[..., Column]:
    """Build a UDF that scans a text column and optionally merges in the findings from other shards."""

    def scan(texts: pa.Array, prior_findings: pa.Array | None = None) -> list[tuple]:
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        row_indices = words.owners()
        spans = defaultdict(list)
        items = defaultdict(set)
        for word_index, length, matched_ids in WindowSet(*windows.value).occurrences(
            words
        ):
            start = int(word_index - words.first[row_indices[word_index]])
            spans[row_indices[word_index]].append((start, start + length))
            items[row_indices[word_index]].add(matched_ids)
        for row, shard_findings in enumerate(
            [] if prior_findings is None else prior_findings.to_pylist()
        ):
            for finding in shard_findings or ():
                spans[row] += [
                    (span["start"], span["end"]) for span in finding["word_spans"]
                ]
                items[row].add(frozenset(finding["items"]))

        results = [
            (n_words, 0, [], [], [], False, None) for n_words in words.counts.tolist()
        ]
        for row in spans:
            n_words, word_spans = results[row][0], merge_spans(spans[row])
            n_hit = sum(end - start for start, end in word_spans)
            char_spans = to_character_spans(words, row, word_spans)
            remainder = remove_spans(texts[row].as_py(), char_spans) if cut else None
            item_ids = sorted(frozenset().union(*items[row]) - {None})
            results[row] = (
                n_words,
                n_hit,
                item_ids,
                word_spans,
                char_spans,
                one_in * n_hit >= n_words,
                remainder,
            )
        return results

    return make_text_udf(scan, _FINDINGS_SCHEMA)


def _hash_to_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(table).bit_length())).view(np.int64)


def _normalize_passage(passage: bytes) -> bytes:
    return b" ".join(passage.translate(NON_ALPHANUMERIC_TO_SPACE).split())
