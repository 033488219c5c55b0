"""Test detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import time
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ebbwatch.llm.deobfuscation import OBFUSCATION_PREFILTER, deobfuscate
from ebbwatch.llm.pii import (
    _scan,
    find_obfuscated_identifiers,
    find_pii,
    find_identifiers,
    redact,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)

OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo(AT)example.org"),
    ("email", "jo dot lee at mail.example dot org"),
    ("email", "jo.lee at example.org"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jo\u200b@ехаmple\u200d.org"),
    ("email", "ﬁo＠example.ﬁ"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "192 dot zero dot two dot 17"),
    ("card", "four one one one 1111 ١١١١ 𝟏𝟏𝟏𝟏"),
    ("phone", "plus one two zero two five five five zero one nine Nine"),
    ("phone", "plus 1 202 555 0199"),
    ("phone", "+1 (two zero two) 555‑0199"),
]
PII_FRAGMENTS = [
    "a",
    "1",
    "0",
    "25",
    "256",
    ".",
    "@",
    "-",
    " ",
    "+",
    "(",
    "4111111111111111",
    "2025550199",
    "x.y",
    "1.2.3",
]
OBFUSCATION_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    " (dot) ",
    "one",
    " two ",
    "plus ",
    "\u200b",
    "ﬁ",
    "１",
    "о",
    "é",
    "_at_",
    " @ ",
]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_plain_identifiers_match_reference_patterns(text):
    assert sorted(find_identifiers(text)) == sorted(plain.find_pii_spans(text))


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.sampled_from(PII_FRAGMENTS + OBFUSCATION_FRAGMENTS), max_size=10).map(
        "".join
    )
)
@example("plus 1.2.3")
def test_deobfuscated_offsets_map_to_source_and_prefilter_has_no_false_negatives(text):
    normalized = deobfuscate(text)
    spans = [normalized.source_span(i, i + 1) for i in range(len(normalized.text))]
    assert spans == sorted(spans) and all(
        0 <= start < end <= len(text) for start, end in spans
    )
    assert all(
        text[start:end] == "x"
        for character, (start, end) in zip(normalized.text, spans)
        if character == "x"
    )
    assert (
        not normalized.steps
        or pc.match_substring_regex(pa.array([text]), OBFUSCATION_PREFILTER)[0].as_py()
    )


def test_prefiltered_scan_matches_unfiltered_scan():
    fragments = [
        *OBFUSCATION_FRAGMENTS,
        "PLUS ",
        "1 202 555 0199",
        "jo.lee",
        "example.org",
        "4111 1111",
        "192",
        " ",
        ".",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    for text, (_, findings) in zip(texts, _scan(pa.array(texts)), strict=True):
        assert {finding[:3] for finding in findings} == {
            *find_identifiers(text),
            *find_obfuscated_identifiers(text),
        }


def test_redacts_each_obfuscation_without_other_prefilter_matches(spark):
    redacted = collect_sorted_by_id(
        redact(
            make_documents(
                spark, [f"call {obfuscated} now" for _, obfuscated in OBFUSCATED_PII]
            )
        )
    )
    assert [row["text"] for row in redacted] == [
        f"call <{kind.upper()}> now" for kind, _ in OBFUSCATED_PII
    ]


def test_bare_at_matches_only_within_email_local_part_length_limit():
    longest_valid, too_long = (f"j.{'o' * size} at example.org" for size in (62, 63))
    assert [
        list(find_obfuscated_identifiers(text)) for text in (longest_valid, too_long)
    ] == [[("email", 0, len(longest_valid))], []]


@pytest.mark.parametrize(("kind", "disguised"), OBFUSCATED_PII)
def test_obfuscated_span_matches_source_offsets(kind, disguised):
    prefix = "Ｎｏ\u200bte ﬂy é 😀: "
    assert list(find_obfuscated_identifiers(f"{prefix}{disguised}, thanks")) == [
        (kind, len(prefix), len(prefix + disguised))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "see us at example.org",
        "one or two at three",
        "a dot at noon. Then",
        "host7 at 192.0.2.999",
        "someone two",
    ],
)
def test_ordinary_prose_is_not_flagged_as_obfuscated_pii(text):
    assert list(find_obfuscated_identifiers(text)) == []


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "1 ", "+1 ", "a@", "one ", " ", "a at ", "a dot ", "(", "0", "ｏ"],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = unit * 100_000 + " jo [at] example.org"
    start_time = time.process_time()
    assert list(find_obfuscated_identifiers(text))[0][2] == len(text)
    assert time.process_time() - start_time < 10


def test_finds_and_redacts_pii_in_dataframe(spark):
    texts = [
        "é jo@example.org or lee [at] example.org, 192.0.2.1@example.org +1 202 555 0199",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts * 2, [*range(len(texts))] * 2),
        "personal_data",
        "edited",
    )
    findings = [
        [tuple(finding.values()) for finding in row["personal_data"]]
        for row in collect_sorted_by_id(find_pii(docs_df))
    ]
    expected_findings = [
        ("email", 2, 16, False),
        ("email", 20, 40, True),
        ("email", 42, 63, False),
        ("ip", 42, 51, False),
    ]
    assert findings == [[*expected_findings, ("phone", 64, 79, False)]] * 2 + [
        []
    ] * 2 * len(EDGE_CASE_TEXTS)

    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected_texts = ["é <EMAIL> or <EMAIL>, <EMAIL> <PHONE>", *EDGE_CASE_TEXTS]
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(redacted_df)[::2]
    ] == [(text, len(text or "")) for text in expected_texts]


def test_empty_table(spark):
    assert (
        redact(make_documents(spark, [])).collect()
        == find_pii(make_documents(spark, [])).collect()
        == []
    )
