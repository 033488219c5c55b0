"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"

_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*+([0-9A-Fa-f]{1,15})[^\n]*+\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,15}")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
# The HTML standard requires the encoding declaration to appear within this many bytes of the start.
_CHARSET_SNIFF_BYTES = 1024


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, headers in their original order and case, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split headers from body at the first blank line, unfolding headers and escaping invalid UTF-8 in them."""
        header_block, *body = _BLANK_LINE_PATTERN.split(data, maxsplit=1)
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", header_block.decode(errors="backslashreplace")
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(
            first_line.strip(), [field for field in fields if field[0]], b"".join(body)
        )

    def get(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        return next(
            (value for field, value in self.fields if field.lower() == name.lower()),
            None,
        )

    def declared_length(self) -> int | None:
        """The Content-Length, if it is a number."""
        return (
            int(length)
            if _CONTENT_LENGTH_PATTERN.fullmatch(
                length := self.get("Content-Length") or ""
            )
            else None
        )


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers without a value and adding Content-Length."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers if value),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + RECORD_END + block + RECORD_END


def digest(data: bytes) -> str:
    """Compute the conventional WARC labelled digest: base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(labelled_digest: str | None, data: bytes) -> bool:
    """Check whether a hex or base32 digest differs from the data's. False if missing or of an unknown algorithm."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(response: Message, max_bytes: int) -> bytes:
    """Decode the transfer and content encodings of a response body. Raises ValueError if decoding fails."""
    body = response.body
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if "chunked" in (
        response.get("Transfer-Encoding") or ""
    ).lower() and _CHUNK_SIZE_PATTERN.match(body):
        chunks, position = [], 0
        while (size_match := _CHUNK_SIZE_PATTERN.match(body, position)) and (
            chunk_size := int(size_match[1], 16)
        ):
            position = size_match.end() + chunk_size
            chunks.append(body[size_match.end() : position])
        body = b"".join(chunks)
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError("unknown content encoding")
    has_header = body.startswith((b"\x1f\x8b", b"\x78"))
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS + 32 if has_header else -zlib.MAX_WBITS
    )
    try:
        body = decompressor.decompress(body, max_bytes)
    except zlib.error as error:
        raise ValueError("damaged compression") from error
    if not decompressor.eof:
        raise ValueError("compressed body is cut short or too large")
    return body


def decode_text(body: bytes, content_type: str) -> str:
    """Decode the body using its BOM, Content-Type charset or inline declaration, in that order, or else UTF-8."""
    if body.startswith((b"\xff\xfe", b"\xfe\xff")):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, 0, _CHARSET_SNIFF_BYTES)
    try:
        return body.decode(
            (
                charset_match[1].decode()
                if charset_match and body[:3] != b"\xef\xbb\xbf"
                else "utf-8-sig"
            ),
            "replace",
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8-sig", "replace")
