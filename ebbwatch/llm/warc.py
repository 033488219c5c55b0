"""Read and write WARC files, and derive metadata and plain-text records from their responses.

Each record is a row with its raw bytes in the `record` column. A derived record references its response in
WARC-Refers-To and inherits its date and target URI. Ids are computed deterministically from the response, so task
retries write the same records. No step requires a shuffle.
"""

import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.llm import web_records
from ebbwatch.llm.archive_streams import SkippedBytes, read_records
from ebbwatch.llm.batches import (
    CHUNK_BYTES,
    rows_to_batch,
    iter_batch_rows,
    iter_text_slices,
)
from ebbwatch.llm.html_lines import parse_page
from ebbwatch.llm.web_records import RECORD_END, Message

_ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "record": pa.binary(),
        "skipped": pa.string(),
    }
)
_DESCRIPTION_COLUMNS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_payload_digest",
    "block_digest",
    "problem",
)
_DERIVATIVE_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _DESCRIPTION_COLUMNS), ("record", pa.binary())]
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read plain or gzipped WARC files under a path into `file`, `record_no` (zero-based) and `record` columns.

    Each skipped byte range (unparseable bytes, a corrupt gzip member, or a record over `max_record_bytes`) also
    produces a row, with a null record and the reason in `skipped`. Reading resumes after it.

    Tasks stream their files one record at a time, so file size is unlimited. On file systems that Arrow does not
    support, Spark loads each file into memory instead, which limits it to 2 GiB.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    can_stream = all(
        urlsplit(uri).scheme in _ARROW_SCHEMES for uri in files.inputFiles()[:1]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, source in (
            row for batch in batches for row in iter_batch_rows(batch)
        ):
            with (
                _open_input_file(source) if can_stream else pa.BufferReader(source)
            ) as file:
                for record_no, entry in enumerate(
                    read_records(file, max_record_bytes, file_path.endswith(".gz"))
                ):
                    if isinstance(entry, SkippedBytes):
                        rows.append(
                            (
                                file_path,
                                record_no,
                                None,
                                f"{entry.reason} ({entry.size} bytes)",
                            )
                        )
                    else:
                        rows.append((file_path, record_no, entry, None))
                    if (
                        buffered_bytes := buffered_bytes + len(file_path) + len(entry)
                    ) > CHUNK_BYTES:
                        yield rows_to_batch(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield rows_to_batch(rows, _RECORD_SCHEMA)

    sources = files.select("path", "_metadata.file_path" if can_stream else "content")
    return sources.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 20_000,
) -> None:
    """Write non-null records as WARC files to a new directory, which Spark commits atomically."""
    unterminated = substr("record", lit(1), length("record") - len(RECORD_END)).cast(
        "string"
    )
    lines = records.where(col("record").isNotNull()).select(unterminated)
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression, RECORD_END.decode()
    )


def build_derivatives(
    records: DataFrame, max_inflated_bytes: int = 256 << 20
) -> DataFrame:
    """Build a `metadata` record for every response, and a `conversion` record for every HTML or text response.

    The metadata is JSON containing the response's WARC and HTTP headers, its digests and, for HTML, the title and
    links; it references the conversion in WARC-Concurrent-To. The conversion is the visible text, one line per block.
    Each row holds the `record` and its type, id, `refers_to`, target URI, digest and the response's payload digest.

    Other record types are skipped, and duplicate responses produce duplicate output. A response that is truncated,
    fails digest validation or cannot be decoded is flagged in `problem` and processed on a best-effort basis.
    A null or invalid record produces one row with only `problem` set. Long responses are converted in full, unless
    the body decompresses to more than `max_inflated_bytes`, which is also reported in `problem`. Other
    columns are dropped, and empty input gives empty output.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["record"]):
                raw_records = batch["record"][chunk].to_pylist()
                yield rows_to_batch(
                    [
                        row
                        for record in raw_records
                        for row in _derive_records(record, max_inflated_bytes)
                    ],
                    _DERIVATIVE_SCHEMA,
                )

    return records.select("record").mapInArrow(
        derive_partition, from_arrow_schema(_DERIVATIVE_SCHEMA)
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return file_system.open_input_file(path)


def _derive_records(record: bytes | None, max_inflated_bytes: int) -> Iterator[tuple]:
    source = Message.parse(record or b"")
    if (
        not source.first_line.startswith("WARC/")
        or (content_length := source.declared_length()) is None
    ):
        yield *[None] * 6, "not a WARC record", None
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return

    block = source.body[:content_length]
    is_http = block.startswith(b"HTTP/")
    response = Message.parse(block) if is_http else Message("", [], block)
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    checks = {
        "cut short": len(block) < content_length,
        "longer than declared": bool(source.body[content_length:].strip()),
        "wrong block digest": web_records.is_digest_mismatch(block_digest, block),
        "wrong payload digest": web_records.is_digest_mismatch(
            payload_digest, response.body
        ),
    }
    problems = [name for name, failed in checks.items() if failed]
    payload_digest = payload_digest or web_records.digest(response.body)
    try:
        text, html_metadata = _extract_content(
            response,
            (response if is_http else source).get("Content-Type") or "",
            max_inflated_bytes,
        )
    except ValueError as error:
        text, html_metadata, problems = None, None, [*problems, str(error)]

    metadata = {
        "WARC-Headers": source.fields,
        "HTTP-Status-Line": response.first_line,
        "HTTP-Headers": response.fields,
        "Block-Digest": block_digest or web_records.digest(block),
        "Payload-Digest": payload_digest,
        "Payload-Length": len(response.body),
        "HTML": html_metadata,
        "Problems": problems,
    }
    derivatives = (
        [] if text is None else [("conversion", "text/plain; charset=utf-8", text)]
    )
    derivatives.append(
        ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False))
    )
    source_id, target_uri, date = (
        source.get(name) for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    concurrent_id = None
    for record_type, content_type, content in derivatives:
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id or web_records.digest(record)}#{record_type}').urn}>"
        content_digest = web_records.digest(content := content.encode(errors="replace"))
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_id,
            "WARC-Block-Digest": content_digest,
            "WARC-Refers-To-Payload-Digest": payload_digest,
            "Content-Type": content_type,
        }
        description = (
            record_type,
            record_id,
            source_id,
            target_uri,
            payload_digest,
            content_digest,
            "; ".join(problems) or None,
        )
        yield *description, web_records.format_record(headers.items(), content)
        concurrent_id = record_id


def _extract_content(
    response: Message, content_type: str, max_inflated_bytes: int
) -> tuple[str | None, dict | None]:
    """Return a response's plain text and its HTML title and links, with None for whichever does not apply."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, None
    text = web_records.decode_text(
        web_records.decode_body(response, max_inflated_bytes), content_type
    )
    if media_type == "text/plain":
        return text, None
    page = parse_page(text)
    return "\n".join(page.lines), {"Title": page.title, "Links": page.links}
