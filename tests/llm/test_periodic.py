"""Test Lyndon arrays, run detection and run collapsing against a brute-force period search. All texts are synthetic."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import queries
from ebbwatch.llm.lyndon import compute_lyndon_array, find_maximal_runs
from ebbwatch.llm.periodic import RunThresholds, collapse_runs, find_runs
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)

LETTERS = st.lists(st.integers(0, 2), max_size=5)
# Recursively repeat and concatenate sequences to produce nested and overlapping runs.
REPETITIVE_SEQUENCES = st.recursive(
    LETTERS,
    lambda children: st.builds(
        lambda unit, repeats, suffix: (unit * repeats + suffix)[:150],
        children,
        st.integers(1, 5),
        children,
    ),
)


def collect_runs(
    sequences: list[list[int]], *thresholds: int
) -> list[tuple[int, int, int]]:
    offsets = np.cumsum([0, *map(len, sequences)])
    runs = find_maximal_runs(
        np.array(sum(sequences, []), np.int32), offsets, *thresholds
    )
    return [(start, length, period) for start, period, length in runs.tolist()]


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(deadline=None, max_examples=500)
@given(REPETITIVE_SEQUENCES | st.lists(st.integers(-3, 3), max_size=40))
def test_lyndon_array_matches_reference(letters):
    assert compute_lyndon_array(
        np.array(letters, np.int64)
    ).tolist() == plain.lyndon_lengths(letters)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(REPETITIVE_SEQUENCES, max_size=3),
    st.sampled_from([(6, 4), (2, 2), (9, 3)]),
)
def test_finds_all_runs_without_crossing_sequence_boundaries(sequences, thresholds):
    offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    runs_per_sequence = [
        plain.find_periodic_runs(sequence, *thresholds) for sequence in sequences
    ]
    expected = [
        (offset + start, *rest)
        for offset, runs in zip(offsets, runs_per_sequence)
        for start, *rest in runs
    ]
    assert collect_runs(sequences, *thresholds) == expected


@pytest.mark.parametrize(
    "letters", [fibonacci_word(1500), [i.bit_count() % 2 for i in range(2048)]]
)
def test_finds_runs_in_square_rich_words(letters):
    assert collect_runs([letters], 2, 2) == plain.find_periodic_runs(letters, 2, 2)
    assert collect_runs([letters], 6, 4) == []


@pytest.mark.parametrize(
    ("letters", "expected"),
    [
        ([0] * 200_000, [(0, 200_000, 1)]),
        (list(range(50_000)) * 4, [(0, 200_000, 50_000)]),
        (([0, 1] * 50_000 + [0]) * 2, [(0, 100_001, 2), (100_001, 100_001, 2)]),
        (fibonacci_word(200_000), []),
    ],
    ids=["one word", "long period", "many long squares", "fibonacci"],
)
def test_processes_long_sequences_in_near_linear_time(letters, expected):
    start_time = time.process_time()
    assert collect_runs([letters], 6, 4) == expected
    assert time.process_time() - start_time < 10


def test_collapse_runs_preserves_first_period_and_surrounding_whitespace(spark):
    texts = [
        " So\té b é  b é b\né b é\n\nend ",
        "a a a a a",
        "A a a a a a",
        prose(1, 400),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts * 2, [*range(len(texts))] * 2),
        "runs",
        "outcome",
        "edited",
        "result",
    )
    collapsed = collect_sorted_by_id(collapse_runs(docs_df))
    assert collapsed[::2] == collapsed[1::2]
    expected = [" So\té b\n\nend ", *texts[1:-2], "same ", texts[-1]]
    assert [(row["text"], row["n_chars"]) for row in collapsed[::2]] == [
        (text, len(text or "")) for text in expected
    ]
    assert collapsed[0] == collapsed[0] | {
        "n_words": 11,
        "n_dropped_words": 7,
        "runs": [{"start": 1, "length": 9, "period": 2}],
        "outcome": "mine",
    }
    detected = collect_sorted_by_id(find_runs(docs_df))[::2]
    assert [(row["text"], row["runs"]) for row in detected] == [
        (text, row["runs"]) for text, row in zip(texts, collapsed[::2])
    ]


def test_report_breaks_ties_by_start_and_does_not_truncate_long_texts(spark):
    tied_text = "x y " * 6 + "z " * 6
    nested_text = ("a " * 7 + "b ") * 5
    texts = [
        tied_text,
        nested_text,
        prose(2, 3000) + " again and" * 4,
        *EDGE_CASE_TEXTS,
    ]
    report = [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(
            queries.build_periodic_run_report(make_documents(spark, texts))
        )
    ]
    assert report == [
        plain.run_report(plain.split_on_whitespace(text)) for text in texts
    ]
    assert [row[:5] for row in report[:3]] == [
        (2, 0, 12, 2, 6000),
        (6, 0, 7, 1, 7000),
        (1, 3000, 8, 2, 4000),
    ]


def test_empty_table_and_invalid_thresholds(spark):
    assert collapse_runs(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="twice"):
        find_runs(make_documents(spark, []), RunThresholds(min_periods=1))
