"""Deobfuscate identifiers in text while tracking offsets into the original.

Three transducers run in order: homoglyphs become ASCII, spelled-out digits become digits, and obfuscated
"at" and "dot" become punctuation. Each emits edits, which are recorded per step so that a span of the
output can be mapped back to code point offsets in the input.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

# An edit is (start, end, replacement).
Edit = tuple[int, int, str]

# Cyrillic and Greek letters, dashes and full stops that look like ASCII but have no Unicode decomposition to it.
_HOMOGLYPHS = (
    dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy", strict=True))
    | dict(zip("АВСЕНІЈКМОРЅТХ", "ABCEHIJKMOPSTX", strict=True))
    | dict(zip("αικορυν", "aikopuv", strict=True))
    | dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ", strict=True))
    | dict.fromkeys("‐‑‒–−", "-")
    | dict.fromkeys("。｡", ".")
)
_DIGIT_NAMES = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
]

# Accented Latin letters are excluded because they are normal spelling, not obfuscation.
_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7f\xc0-\u017f]")
_DIGIT_NAME_ALTERNATION = "|".join(_DIGIT_NAMES)
_DIGIT_NAME = re.compile(_DIGIT_NAME_ALTERNATION, re.I | re.A)
_DIGIT_TOKEN = rf"(?:{_DIGIT_NAME_ALTERNATION}|[0-9]++)\b"
_PLUS_WORD = "plus "
_DIGIT_SEPARATOR = r"(?:[ ]?[(\[{]dot[)\]}][ ]?| dot |[ ().-]{1,3})"
_SPELLED_DIGIT_SEQUENCE = re.compile(
    rf"\b(?P<plus>{_PLUS_WORD})?{_DIGIT_TOKEN}(?:{_DIGIT_SEPARATOR}{_DIGIT_TOKEN}){{2,}}+",
    re.I | re.A,
)
_BRACKETED_TEMPLATE = r"[ ]{0,2}[(\[{<] ?(?:%s) ?[)\]}>][ ]{0,2}"
_OBFUSCATED_AT = _BRACKETED_TEMPLATE % "at|@" + "|_at_| @ "
_OBFUSCATED_DOT = _BRACKETED_TEMPLATE % r"dot|\." + "|_dot_| dot "
_OBFUSCATED_SEPARATOR = re.compile(
    rf"(?<=\w)(?:(?P<dot>{_OBFUSCATED_DOT})|{_OBFUSCATED_AT}|(?P<word> at ))(?=\w)",
    re.I | re.A,
)
_OBFUSCATED_DOMAIN = re.compile(
    rf"[a-z0-9-]++(?:\.[a-z0-9-]++)*+(?:{_OBFUSCATED_DOT})", re.I | re.A
)
_PLAIN_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++(?![@/])", re.I | re.A)
_LOCAL_PART_END = re.compile(r"[a-z](?:[._][a-z0-9]+|[0-9]+)\Z", re.I | re.A)
_MAX_LOCAL_PART_LENGTH = 64

# RE2 syntax. The transducers can only change a text that matches this pattern.
OBFUSCATION_PREFILTER = (
    rf"[^\x00-\x7f\xc0-\x{{17f}}]"
    rf"|(?i:\b(?:{_DIGIT_NAME_ALTERNATION})\b|\b{_PLUS_WORD}[0-9]|{_OBFUSCATED_AT}|{_OBFUSCATED_DOT}| at [a-z0-9-]+\.[a-z0-9-])"
)


class DeobfuscatedText(NamedTuple):
    """Deobfuscated text and its edit history. Each step lists its edits as (start, end, source start, source end)."""

    text: str
    steps: list[list[tuple[int, int, int, int]]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span back to the smallest span of the original text that produced it."""
        for edits in reversed(self.steps):
            if index := bisect_right(edits, start, key=itemgetter(0)):
                _, edit_end, source_start, source_end = edits[index - 1]
                start = (
                    source_start if start < edit_end else source_end + start - edit_end
                )
            if index := bisect_left(edits, end, key=itemgetter(0)):
                _, edit_end, _, source_end = edits[index - 1]
                end = source_end + max(end - edit_end, 0)
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    """Run the text through all transducers."""
    steps = []
    for transducer in (fold_look_alikes, read_spelled_digits, restore_at_and_dot):
        parts, edits, read_pos, write_pos = [], [], 0, 0
        for start, end, replacement in transducer(text):
            parts += [text[read_pos:start], replacement]
            output_start = write_pos + start - read_pos
            read_pos = end
            write_pos = output_start + len(replacement)
            edits.append((output_start, write_pos, start, end))
        if edits:
            text = "".join([*parts, text[read_pos:]])
            steps.append(edits)
    return DeobfuscatedText(text, steps)


def fold_look_alikes(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, full-width and styled forms and Unicode digits to ASCII, and drop format characters."""
    for match in _UNUSUAL_CHAR.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            yield *match.span(), ""
        elif character.isdecimal():
            yield *match.span(), str(int(character))
        elif (
            normalized := _HOMOGLYPHS.get(character)
            or unicodedata.normalize("NFKC", character)
        ).isascii():
            yield *match.span(), normalized


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """In sequences of three or more numbers, convert spelled-out digits to digits and a leading "plus" to "+"."""
    for sequence in _SPELLED_DIGIT_SEQUENCE.finditer(text):
        if sequence["plus"]:
            yield *sequence.span("plus"), "+"
        for match in _DIGIT_NAME.finditer(text, *sequence.span()):
            yield *match.span(), str(_DIGIT_NAMES.index(match[0].lower()))


def restore_at_and_dot(text: str) -> Iterator[Edit]:
    """Replace `[at]`, `(dot)`, ` dot ` and similar variants with "@" or ".".

    A bare "at" is usually ordinary prose. It is replaced only before a domain with an obfuscated dot, or between
    a domain and a token that looks like an email local part rather than a word. The local part search covers
    the preceding 64 characters, the maximum length of a local part (RFC 5321).
    """
    for match in _OBFUSCATED_SEPARATOR.finditer(text):
        start, end = match.span()
        if (
            not match["word"]
            or _OBFUSCATED_DOMAIN.match(text, end)
            or (
                _PLAIN_DOMAIN.match(text, end)
                and _LOCAL_PART_END.search(
                    text, max(start - _MAX_LOCAL_PART_LENGTH, 0), start
                )
            )
        ):
            yield start, end, "." if match["dot"] else "@"
