"""Detect and collapse periodic runs: spans in which the same word sequence repeats back to back.

Degenerate model output, noisy transcripts and scraped tickers can repeat a word, a sentence or entire pages.
Runs of any period are found from the Lyndon arrays of the full text under two opposite word orderings.
Rows are processed independently, so no shuffle is needed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbwatch.llm.batches import iter_text_slices, make_text_udf
from ebbwatch.llm.frames import unique_column_name, with_edited_text, with_struct_fields
from ebbwatch.llm.lyndon import find_maximal_runs
from ebbwatch.llm.words import TokenizedTexts, merge_spans, split_words

_RESULT_SCHEMA = """struct<n_words: bigint, n_dropped_words: bigint,
    runs: array<struct<start: bigint, length: bigint, period: bigint>>, remainder: string>"""

# The grouping step accesses its lists at random; at this chunk size they fit in the CPU cache.
_GROUPING_CHUNK_BYTES = 64 << 10


class RunThresholds(NamedTuple):
    """Minimum size of a reported run: at least `min_words` words and at least `min_periods` full periods."""

    min_words: int = 6
    min_periods: int = 4


def find_runs(
    documents: DataFrame, loops: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add `n_words`, the `runs` in each `text`, and `n_dropped_words`, the number of words collapsing would remove.

    Each run is maximal and has a zero-based `start` word index, a `length` in words and its smallest `period`.
    Runs may overlap or nest, and are sorted by start and then period. Words are split on ASCII whitespace and
    compared exactly.

    Null and empty texts have no runs. Long texts are searched in full, using about 300 bytes of memory per word.
    Duplicate rows get identical results, and empty input gives empty output. Existing columns with these three
    names are overwritten; all others are preserved.
    """
    return _with_runs(documents, loops, cut=False)


def collapse_runs(
    documents: DataFrame, loops: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add the `find_runs` columns and remove from `text` every word after the first period of a run.

    Each word is removed along with its preceding whitespace. The rest of the text is unchanged, and null stays null.
    Run offsets refer to the original text. `n_chars`, if present, is updated to match the new text.
    """
    return _with_runs(documents, loops, cut=True)


def _with_runs(documents: DataFrame, loops: RunThresholds, cut: bool) -> DataFrame:
    if loops.min_periods < 2:
        raise ValueError("A run holds its period at least twice.")
    result_col = unique_column_name(documents, "outcome")
    df = documents.withColumn(
        result_col,
        make_text_udf(partial(_detect_runs, loops=loops, cut=cut), _RESULT_SCHEMA)(
            "text"
        ),
    )
    df = with_edited_text(df, col(result_col)["remainder"])
    return with_struct_fields(df, col(result_col).dropFields("remainder")).drop(
        result_col
    )


def _detect_runs(texts: pa.Array, loops: RunThresholds, cut: bool) -> list[tuple]:
    results = []
    for chunk in iter_text_slices(texts, _GROUPING_CHUNK_BYTES):
        words = split_words(texts[chunk])
        chunk_runs = find_maximal_runs(words.numbers(), words.first, *loops)
        bounds = np.searchsorted(chunk_runs[:, 0], words.first).tolist()
        for text_index, (word_offset, n_words) in enumerate(
            zip(words.first.tolist(), words.counts.tolist(), strict=False)
        ):
            text_runs = chunk_runs[bounds[text_index] : bounds[text_index + 1]].tolist()
            dropped_spans = merge_spans(
                (start + period, start + length) for start, period, length in text_runs
            )
            runs = [
                (start - word_offset, length, period)
                for start, period, length in text_runs
            ]
            collapsed_text = (
                _remove_words(words, text_index, dropped_spans)
                if cut and dropped_spans
                else None
            )
            results.append(
                (
                    n_words,
                    sum(end - start for start, end in dropped_spans),
                    runs,
                    collapsed_text,
                )
            )
    return results


def _remove_words(
    words: TokenizedTexts, text_index: int, dropped_spans: list[tuple[int, int]]
) -> str:
    cut_offsets = words.ends[np.ravel(dropped_spans) - 1].tolist()
    bounds = [
        words.text_starts[text_index],
        *cut_offsets,
        words.text_starts[text_index + 1] - 1,
    ]
    return b"".join(
        words.data[start:end]
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ).decode()
