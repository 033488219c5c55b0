"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs on both the raw text and the deobfuscated text. Spans found in the deobfuscated text are
mapped back to offsets in the original. Rows are processed independently, without a shuffle, in time linear
in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ebbwatch.llm.batches import make_text_udf
from ebbwatch.llm.deobfuscation import OBFUSCATION_PREFILTER, deobfuscate
from ebbwatch.llm.frames import with_edited_text

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ALPHABETIC_TLD = re.compile(r"\.[A-Za-z]{2,}\Z")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_PLAIN_PREFILTER = "[0-9@]"


class PiiFinding(NamedTuple):
    """A PII match at code points [`start`, `end`). `disguised` is true if it is found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(documents: DataFrame) -> DataFrame:
    """Add or overwrite `personal_data` with the findings in each `text`, sorted by start and then kind.

    Plain findings of the same kind never overlap, but different kinds may. An obfuscated finding is included
    unless it duplicates a plain one. Null and empty texts have no findings, and duplicate rows get identical results.
    Long texts are scanned in full, other columns are preserved, and empty input gives empty output.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    find_udf = make_text_udf(
        lambda texts: [findings for _, findings in _scan(texts)], return_type
    )
    return documents.withColumn("personal_data", find_udf("text"))


def redact(documents: DataFrame) -> DataFrame:
    """Replace each finding in `text` with a tag such as `<EMAIL>`, keeping the same columns.

    Overlapping findings share the first one's tag. Rows without findings, including null texts, are unchanged.
    Long texts, duplicate rows and empty input are handled as in `find_pii`.
    """
    redact_udf = make_text_udf(
        lambda texts: [
            _replace_with_tags(*result) if result[1] else None
            for result in _scan(texts)
        ],
        "string",
    )
    return with_edited_text(documents, redact_udf("text"))


def find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost matches of each kind that pass validation. Invalid matches are not retried on shorter spans."""
    last_end = 0
    # Anchor on the @ to avoid quadratic rescanning of long runs of letters.
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < match.start():
            last_end = match.end()
            yield "email", start, last_end
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            yield "phone", *match.span()


def find_obfuscated_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield matches in the deobfuscated text as spans of the original. Emails must end in an alphabetic TLD."""
    deobfuscated = deobfuscate(text)
    for kind, start, end in (
        find_identifiers(deobfuscated.text) if deobfuscated.steps else ()
    ):
        if kind != "email" or _ALPHABETIC_TLD.search(deobfuscated.text, start, end):
            yield kind, *deobfuscated.source_span(start, end)


def _scan(texts: pa.Array) -> Iterator[tuple[str | None, list[PiiFinding]]]:
    """Yield each text with its findings. Texts that match neither Arrow prefilter are not decoded and yield None."""
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (_PLAIN_PREFILTER, OBFUSCATION_PREFILTER)
    )
    for value, maybe_plain, maybe_obfuscated in zip(
        texts, *prefilter_masks, strict=True
    ):
        text = value.as_py() if maybe_plain or maybe_obfuscated else None
        plain_spans = set(find_identifiers(text)) if maybe_plain else set()
        obfuscated_spans = (
            set(find_obfuscated_identifiers(text)) if maybe_obfuscated else set()
        )
        findings = [
            PiiFinding(*span, span not in plain_spans)
            for span in plain_spans | obfuscated_spans
        ]
        yield text, sorted(
            findings,
            key=lambda finding: (
                finding.start,
                PII_TYPES.index(finding.kind),
                finding.end,
            ),
        )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _replace_with_tags(text: str, findings: list[PiiFinding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
