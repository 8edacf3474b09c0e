"""Derived WARC records: metadata and plain text of archived web responses.

Each response gives a ``metadata`` record with its source headers and digests and, if
it is text, a ``conversion`` record with its plain text.  Both name the response in
WARC-Refers-To and carry ids derived from its id, so that a repeated run gives the
same records.  ``warc_members`` turns records into gzip members of standard WARC files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.words import slices

HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)")
BREAKS = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|div|dd|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
TAGS = re.compile(r"</?[a-zA-Z!?][^>]*>")
# Single spaces already are what a run becomes.
SPACES = re.compile(r"[^\S\n]{2,}|[^\S \n]")
ENTITIES = re.compile(r"&[^\s&;]{1,32};?")
LINES = re.compile(r" ?\n[ \n]*")


@lru_cache(10_000)
def character(entity: str) -> str:
    return html.unescape(entity)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    text = TAGS.sub("", BREAKS.sub("\n", HIDDEN.sub("", page)))
    return LINES.sub("\n", SPACES.sub(" ", ENTITIES.sub(lambda m: character(m[0]), text))).strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(source_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}')}>"


def inflated(body: bytes) -> bytes | None:
    """The content of all gzip or zlib members, or of raw deflate data; None if it is neither."""
    parts = []
    while body:
        stream = zlib.decompressobj(47)
        try:
            parts.append(stream.decompress(body))
        except zlib.error:
            break
        body = stream.unused_data
    if parts or not body:
        return b"".join(parts)
    stream = zlib.decompressobj(-15)
    try:
        content = stream.decompress(body)
    except zlib.error:
        return None
    return content if stream.eof else None


def decoded(body: bytes, encodings: str) -> bytes | None:
    """The body without its content encodings, None if it can't be decoded."""
    for name in reversed([e.strip() for e in encodings.split(",")]):
        if name in ("", "identity") or not body:
            continue
        content = None
        if name in ("gzip", "x-gzip", "deflate"):
            content = inflated(body)
        elif name in ("br", "zstd"):
            try:
                content = pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(name, name)).read()
            except OSError:
                pass
        # Many servers announce an encoding they don't apply: then the body is plain text.
        if content is None and re.search(rb"[\x00-\x08\x0e-\x1a]", body[:1000]):
            return None
        body = body if content is None else content
    return body


def parsed_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes, bool]:
    """Status line, header fields and body of an HTTP response, and whether the body could be decoded."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [(n.strip(), v.strip()) for n, colon, v in (x.partition(":") for x in lines) if colon]
    named = {n.lower(): v.lower() for n, v in fields}
    if "chunked" in named.get("transfer-encoding", ""):
        body = joined_chunks(body)
    content = decoded(body, named.get("content-encoding", ""))
    return status, fields, body if content is None else content, content is not None


def joined_chunks(body: bytes) -> bytes:
    """The body of a chunked message; as it is where it isn't really chunked."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and re.fullmatch(rb"[0-9a-fA-F]+", size := body[at:end].split(b";")[0].strip()):
        if not int(size, 16):
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts) if parts else body


def derived_records(source_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """(type, WARC headers, block) of the records derived from one response."""
    status, fields, body, readable = parsed_response(block or b"")
    about = {"WARC-Refers-To": source_id, "WARC-Target-URI": uri, "WARC-Date": date}
    kind = next((v for n, v in fields if n.lower() == "content-type"), "")
    described = [
        ("source-record-id", source_id or ""),
        ("source-block-digest", digest(block or b"")),
        ("source-payload-digest", digest(body)),
        ("http-status", status),
        *((f"http-header-{n.lower()}", v) for n, v in fields),
    ]
    name = f"{source_id or ''} {uri or ''}"
    text_id = derived_id(name, "conversion")
    textual = readable and re.match(r"(?i)text/|application/xhtml", kind)
    if textual:
        described.append(("conversion-record-id", text_id))
    out = [("metadata", derived_id(name, "metadata"), "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in described).encode())]
    if textual:
        charset = re.search(r"(?i)charset=[\"']?([\w-]+)", kind)
        try:
            page = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = body.decode("utf-8", "replace")
        text = plain_text(page) if "html" in kind.lower() else page
        out.append(("conversion", text_id, "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    for record_type, record_id, content_type, data in out:
        headers = {"WARC-Type": record_type, "WARC-Record-ID": record_id, **about}
        headers |= {"WARC-Block-Digest": digest(data), "Content-Type": content_type, "Content-Length": str(len(data))}
        yield record_type, {n: v for n, v in headers.items() if v is not None}, data


def derivatives(responses: DataFrame, key_column: str = "page_id") -> DataFrame:
    """(key, record_type, record_id, refers_to, headers, block) derived from archived responses.

    ``responses`` has the columns record_id, target_uri, date (WARC header values) and
    block (the HTTP response as received); further columns are ignored.  A null block
    counts as empty and gives a metadata record only, as does content that isn't text
    or can't be decoded.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "block"):
            rows = []
            for key, *source in zip(*(batch.column(c).to_pylist() for c in ("key", "record_id", "target_uri", "date", "block"))):
                for kind, headers, data in derived_records(*source):
                    rows.append((key, kind, headers["WARC-Record-ID"], headers.get("WARC-Refers-To"), list(headers.items()), data))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["key", "record_type", "record_id", "refers_to", "headers", "block"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
    chosen = responses.select(F.col(key_column).cast("bigint").alias("key"), "record_id", "target_uri", "date", F.col("block").cast("binary").alias("block"))
    schema = "key bigint, record_type string, record_id string, refers_to string, headers map<string, string>, block binary"
    return chosen.mapInArrow(build, schema).withColumnRenamed("key", key_column)


def serialised(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    head = "WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


def warc_members(records: DataFrame) -> DataFrame:
    """(member): every record of ``derivatives`` as bytes; members written one after another are a WARC file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "block"):
            members = [serialised(dict(h), b) for h, b in zip(batch.column("headers").to_pylist(), batch.column("block").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    return records.select("headers", "block").mapInArrow(write, "member binary")
