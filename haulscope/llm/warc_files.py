"""Low-level WARC 1.1 (ISO 28500) serialization and parsing, used by tasks for archive I/O."""

import gzip
import hashlib
import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote

from pyarrow import fs

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, declared_digest string, start_line string, "
    "headers map<string, string>, payload binary, payload_bytes long, payload_digest string"
)

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1024 * 1024


def serialize_capture(page: dict[str, Any], date: str, gzip_level: int) -> bytes:
    """Serialize a page's response (or revisit), request and metadata as one gzip member each."""
    uri = _encode_uri(page["url"])
    payload = page["payload"]
    original = page["original"]
    response_id = _record_id("response", page["capture"])

    def serialize_record(
        record_type: str, role: str, subtype: str, block: bytes, *fields: str
    ) -> bytes:
        lines = (
            "WARC/1.1",
            f"WARC-Type: {record_type}",
            f"WARC-Record-ID: {_record_id(role, page['capture'])}",
            f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}",
            *fields,
            f"Content-Type: application/{subtype}",
            f"Content-Length: {len(block)}",
        )
        return zlib.compress(
            _encode_headers(*lines) + block + b"\r\n\r\n", gzip_level, wbits=31
        )

    response_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(payload)}",
    )
    record_type, block = "response", response_headers + payload
    fields = [f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    if original:
        record_type, block = "revisit", response_headers
        fields += [
            f"WARC-Profile: {_IDENTICAL_PAYLOAD}",
            f"WARC-Refers-To: {_record_id('response', original['capture'])}",
            f"WARC-Refers-To-Target-URI: {_encode_uri(original['url'])}",
            f"WARC-Refers-To-Date: {date}",
        ]
    concurrent_to = f"WARC-Concurrent-To: {response_id}"
    resource = uri.partition("#")[0]
    host = resource.partition("://")[2].partition("/")[0].partition("?")[0]
    request = _encode_headers(f"GET {resource} HTTP/1.1", f"Host: {host}")
    metadata = (
        b"" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n".encode()
    )
    return (
        serialize_record(
            record_type, "response", "http; msgtype=response", block, *fields
        )
        + serialize_record(
            "request", "request", "http; msgtype=request", request, concurrent_to
        )
        + serialize_record(
            "metadata", "metadata", "warc-fields", metadata, concurrent_to
        )
    )


def write_files(
    captures: Iterable[bytes], folder: str, prefix: str, file_bytes: int
) -> Iterator[dict[str, Any]]:
    """Write captures to numbered files, rolling over at ``file_bytes``, and yield per-file stats.

    Each file is written under a hidden temporary name and renamed once complete.
    """
    filesystem, path = _resolve_filesystem(folder)
    captures = iter(captures)
    for file_index, first_capture in enumerate(captures):
        name = f"{prefix}-{file_index:04d}.warc.gz"
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        count = 0
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            for count, capture in enumerate(chain([first_capture], captures), start=1):
                stream.write(capture)
                if (size := stream.tell()) >= file_bytes:
                    break
        filesystem.move(temp_path, f"{path}/{name}")
        yield {"file": f"{folder}/{name}", "captures": count, "bytes": size}


def read_file(location: str) -> Iterator[dict[str, Any]]:
    """Stream the records of a plain or gzipped archive, holding one in memory at a time."""
    filesystem, path = _resolve_filesystem(location)
    with io.BufferedReader(
        filesystem.open_input_stream(path, None), _BUFFER_BYTES
    ) as reader:
        stream = gzip.open(reader) if reader.peek(2).startswith(_GZIP_MAGIC) else reader
        try:
            for fields, block in _split_records(stream):
                yield {"file": location, **_parse_record(fields, block)}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"The archive {location} is damaged: {error}") from error


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_fields(b"".join(lines))
        length = int(fields.get("content-length", ""))
        if length < 0 or len(block := stream.read(length)) != length:
            raise ValueError("a record is shorter than it says")
        yield fields, block


def _parse_record(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    content_type = fields.get("content-type", "").lower()
    start_line, headers, payload = None, {}, block
    if content_type.startswith("application/http"):
        first_line, _, _ = block.partition(b"\n")
        head, _, payload = block.partition(
            b"\r\n\r\n" if first_line.endswith(b"\r") else b"\n\n"
        )
        start_line = first_line.decode(errors="replace").strip()
        headers = _parse_fields(head[len(first_line) :])
    elif content_type.startswith("application/warc-fields"):
        headers = _parse_fields(block)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "concurrent_to": fields.get("warc-concurrent-to", "")
        .replace(", ", " ")
        .split(),
        "refers_to": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "start_line": start_line,
        "headers": headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": _digest(payload),
    }


def _parse_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, unfolding lines and comma-joining repeats."""
    fields, name = {}, None
    for line in header_bytes.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _encode_headers(*lines: str) -> bytes:
    return "\r\n".join([*lines, "", ""]).encode()


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(role: str, capture_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{role}:{capture_hash}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop location, which is not percent-encoded."""
    scheme, colon, rest = location.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(scheme + colon + quote(rest, safe="/:@"))
