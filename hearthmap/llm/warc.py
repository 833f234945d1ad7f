"""Indexed WARC 1.1 (ISO 28500) web archives that support reading any subset of records by byte range.

An archive folder holds ``*.warc.gz`` files with one gzip member per record, and a Parquet ``index``. Payloads are
deduplicated: one page stores the payload in a ``response`` record, and duplicates get ``revisit`` records referring to it.
"""

import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from hearthmap.llm.documents import (
    doc_key,
    repartition_small_corpus,
    text_or_empty,
    join_doc_results,
)
from hearthmap.llm.record_files import (
    LOCATION_SCHEMA,
    new_file,
    create_output_folder,
    read_records,
)
from hearthmap.llm.tasks import map_batches, slice_ranges
from hearthmap.operators.joins import lookup_join
from hearthmap.sources.files import HadoopFileSystem
from hearthmap.sources.scratch import materialise

_METADATA_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, {LOCATION_SCHEMA}"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class WarcArchive:
    """Reader for a folder written by ``write_archive``."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> DataFrame:
        """One row per record: the ``records`` columns except the payload, plus ``file``, ``offset`` and ``length``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self, where: Column | str = "true") -> DataFrame:
        """Read only the records whose index rows match ``where``.

        ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (hex SHA-256) and
        ``payload`` are all parsed from the WARC files. A revisit has a null payload, but reports the size and digest of
        the payload it refers to. Raises an error if a payload does not match its digest.
        """
        return self._read(
            self.index.filter(where).select("file", "offset", "length"),
            _parse_metadata_batch,
            _METADATA_SCHEMA,
        )

    def pages(self, where: Column | str = "true") -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` for the selected pages, resolving revisits to their responses."""
        selected = self.index.filter(where)
        location = struct("file", "offset", "length")
        revisits = selected.filter("record_type = 'revisit'").select(
            "page_id", "url", "payload_digest"
        )
        targets = (
            self.index.filter("record_type = 'response'")
            .join(revisits.select("payload_digest").distinct(), "payload_digest")
            .groupBy("payload_digest")
            .agg(F.min(location).alias("at"))
        )
        resolved_revisits = lookup_join(
            revisits, materialise(targets, "targets"), "payload_digest", "left"
        )
        responses = selected.filter("record_type = 'response'").select(
            "page_id", "url", "file", "offset", "length"
        )
        locations = materialise(
            responses.union(resolved_revisits.select("page_id", "url", "at.*")),
            "wanted",
        )
        payloads = self._read(
            locations, _parse_payload_batch, "page_id bigint, url string"
        )
        return payloads.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def _read(
        self, locations: DataFrame, parse_batch, metadata_schema: str
    ) -> DataFrame:
        uri = HadoopFileSystem(self.spark, self.folder).uri(self.folder)
        return read_records(
            locations, uri, parse_batch, f"{metadata_schema}, payload binary"
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> WarcArchive:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    The payload is the full UTF-8 HTML, or empty if it is null. Among pages with an identical payload of at least
    ``min_revisit_bytes``, rows with the lowest id become responses and the rest become revisits. A row with a null id
    is a response only if every row with that payload has a null id. A null URL is written as ``about:invalid`` and read
    back as null. Spaces and control characters in URLs are percent-encoded in the records but left unchanged in the
    index. Other columns are ignored, and empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    uri = create_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    key = doc_key("page_id", "html")
    pages_with_refs = join_doc_results(
        repartition_small_corpus(pages),
        _find_revisits(pages, key, min_revisit_bytes),
        key=key,
    ).select(
        "row.page_id",
        "row.url",
        col("row.html").cast("binary").alias("payload"),
        "refers_to",
        "refers_to_url",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with new_file(uri, file_name) as stream:
            offset = stream.write(
                zlib.compress(
                    _build_warcinfo_record(file_name, date), wbits=_GZIP_WBITS
                )
            )
            for batch in chain([first_batch], batches):
                entries = []
                for span in slice_ranges(batch["payload"]):
                    for page in batch[span].to_pylist():
                        record, entry = _build_page_record(date, **page)
                        length = stream.write(
                            zlib.compress(record, compression_level, _GZIP_WBITS)
                        )
                        entries.append(
                            entry
                            | {"file": file_name, "offset": offset, "length": length}
                        )
                        offset += length
                yield _rows_to_columns(entries)

    map_batches(pages_with_refs, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return WarcArchive(spark, folder)


def _find_revisits(pages: DataFrame, key: Column, min_bytes: int) -> DataFrame:
    """Return each duplicate page's ``doc`` key with the original's id and URL. Shuffles digests, not payloads."""
    digests = pages.filter(octet_length("html") >= min_bytes)
    digests = digests.select(
        key.alias("doc"), "url", unhex(sha2("html", 256)).alias("digest")
    )
    digests = materialise(digests, "digests")
    lowest_id_page = F.min(when(isnotnull("doc.id"), struct("doc.id", "url")))
    originals = digests.groupBy("digest").agg(
        lowest_id_page.alias("original"), count("*").alias("copies")
    )
    return (
        lookup_join(
            digests.drop("url"),
            materialise(originals.filter("copies > 1"), "originals"),
            "digest",
            "left",
        )
        .filter("original IS NOT NULL AND NOT doc.id <=> original.id")
        .selectExpr("doc", "original.id AS refers_to", "original.url AS refers_to_url")
        .distinct()
    )


def _serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def _record_id(*parts: object) -> str:
    """Return a deterministic record id, so a revisit can derive the id of a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _target(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
    )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
    }
    block = b"software: hearthmap\r\nformat: WARC File Format 1.1\r\n"
    return _serialise_record(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    refers_to_url: str | None,
) -> tuple[bytes, dict]:
    """Return a page's serialised WARC record and its index entry."""
    digest = sha256(payload).hexdigest()
    record_type = "response" if refers_to is None else "revisit"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, refers_to_url, digest),
            "WARC-Refers-To-Target-URI": _target(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    entry = {
        "page_id": page_id,
        "url": url,
        "record_type": record_type,
        "refers_to": refers_to,
    }
    return _serialise_record(headers, block), entry | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _parse_record(member: memoryview) -> dict:
    headers, body = _split_headers_and_body(zlib.decompress(member, _GZIP_WBITS))
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if is_response and sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": (
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": None if is_response else int(headers["Refers-To-Page-ID"]),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _parse_metadata_batch(_: pa.RecordBatch, members: list[memoryview]) -> dict:
    return _rows_to_columns([_parse_record(member) for member in members])


def _parse_payload_batch(rows: pa.RecordBatch, members: list[memoryview]) -> dict:
    return {
        "page_id": rows["page_id"],
        "url": rows["url"],
        "payload": [_parse_record(member)["payload"] for member in members],
    }


def _rows_to_columns(rows: list[dict]) -> dict:
    return {name: [row[name] for row in rows] for name in rows[0]}
