"""Streaming WARC reader that splits an archive into records and reports the bytes it skips.

At most one record is held in memory at a time. After corrupt data, reading resumes at the next gzip member or record.
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO, NamedTuple

from ebbwatch.llm.web_records import RECORD_END, Message

_READ_BYTES = 1 << 16
_DECOMPRESS_CHUNK_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"WARC/[0-9]\.[0-9]{1,2}\r?\n")
_HEADER_END = re.compile(rb"\n\r?\n")
_RECORD_END = re.compile(rb"\r?\n\r?\n|\s{0,4}(?=WARC/|\Z)")
# Upper bound on the match length of the three patterns above.
_LOOKAHEAD_BYTES = 16


class SkippedBytes(NamedTuple):
    """The size of a byte range that produced no record, and the reason it was skipped."""

    size: int
    reason: str


def read_records(
    file: BinaryIO, max_record_bytes: int, gzipped: bool = False
) -> Iterator[bytes | SkippedBytes]:
    """Yield the records and skipped byte ranges of a seekable file. Gzip is also detected from its magic bytes.

    If a record's terminator is not found at its declared length, the record ends where the next one begins.
    """
    gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC or gzipped
    file.seek(0)
    chunks = (
        _decompress_gzip(file)
        if gzipped
        else iter(partial(file.read, _READ_BYTES), b"")
    )
    for is_corrupt, group in groupby(
        chunks, lambda chunk: isinstance(chunk, SkippedBytes)
    ):
        if is_corrupt:
            yield SkippedBytes(
                sum(chunk.size for chunk in group), "damaged compression"
            )
        else:
            yield from _parse_records(_StreamBuffer(group), max_record_bytes)


class _StreamBuffer:
    """Buffer of bytes that have been read from a stream but not yet consumed."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self.data = chunks, bytearray()

    def reach(self, size: int) -> bool:
        """Fill the buffer to at least `size` bytes. Returns False if the stream ends first."""
        while len(self.data) < size and (chunk := next(self._chunks, None)) is not None:
            self.data += chunk
        return len(self.data) >= size

    def find(self, pattern: re.Pattern, start: int, limit: int) -> re.Match | None:
        """Return the first match between `start` and `limit`, reading more data as needed."""
        while not (match := pattern.search(self.data, start, limit)):
            start = max(start, len(self.data) - _LOOKAHEAD_BYTES)
            if len(self.data) >= limit or not self.reach(len(self.data) + 1):
                break
        return match

    def take(self, size: int) -> bytes:
        """Consume and return up to `size` bytes from the start of the buffer."""
        consumed = bytes(self.data[:size])
        del self.data[:size]
        return consumed

    def skip_to(self, pattern: re.Pattern) -> tuple[int, bool]:
        """Discard bytes up to the next match or EOF. Returns their count and whether they were all whitespace."""
        size, is_blank = 0, True
        while True:
            match = self.find(pattern, 0, _READ_BYTES)
            is_last = match or not self.reach(_READ_BYTES + 1)
            skipped = self.take(
                match.start()
                if match
                else _READ_BYTES - (0 if is_last else _LOOKAHEAD_BYTES)
            )
            size = size + len(skipped)
            is_blank = is_blank and not skipped.strip()
            if is_last:
                return size, is_blank


def _parse_records(
    buffer: _StreamBuffer, max_bytes: int
) -> Iterator[bytes | SkippedBytes]:
    while True:
        skipped_size, is_blank = buffer.skip_to(_RECORD_START)
        if not is_blank:
            yield SkippedBytes(skipped_size, "not a WARC record")
        if not buffer.data:
            return
        header_match = buffer.find(_HEADER_END, 0, max_bytes)
        content_length = (
            header_match
            and Message.parse(
                bytes(buffer.data[: header_match.end()])
            ).declared_length()
        )
        if (
            content_length is not None
            and (end := header_match.end() + content_length) <= max_bytes
        ):
            buffer.reach(end + _LOOKAHEAD_BYTES)
            if len(buffer.data) >= end and _RECORD_END.match(buffer.data, end):
                yield buffer.take(end) + RECORD_END
                buffer.take(_RECORD_END.match(buffer.data).end())
                continue
        if next_record := buffer.find(_RECORD_START, 1, max_bytes):
            yield buffer.take(next_record.start())
        elif not buffer.reach(max_bytes + 1):
            yield buffer.take(max_bytes)
        else:
            yield SkippedBytes(
                len(buffer.take(1)) + buffer.skip_to(_RECORD_START)[0],
                "record too long",
            )


def _decompress_gzip(file: BinaryIO) -> Iterator[bytes | SkippedBytes]:
    member_start, pending = 0, b""
    while pending or (pending := file.read(_READ_BYTES)):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        try:
            while not decompressor.eof:
                if not (pending := pending or file.read(_READ_BYTES)):
                    raise EOFError
                if decompressed := decompressor.decompress(
                    pending, _DECOMPRESS_CHUNK_BYTES
                ):
                    yield decompressed
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
            member_start = file.tell() - len(pending)
        except (EOFError, zlib.error):
            file.seek(member_start + 1)
            buffer = _StreamBuffer(iter(partial(file.read, _READ_BYTES), b""))
            skipped_size = 1 + buffer.skip_to(re.compile(_GZIP_MAGIC))[0]
            yield SkippedBytes(skipped_size, "damaged compression")
            member_start, pending = file.seek(member_start + skipped_size), b""
