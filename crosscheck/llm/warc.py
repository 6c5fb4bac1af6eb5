"""Metadata and plain-text records derived from WARC response records.

Each response gives a ``metadata`` record (its WARC and HTTP headers, title and
links as JSON) and, if it holds text, a ``conversion`` record with that text.
Both name the response in WARC-Refers-To and keep its target and date. Record
ids follow from the response's id, so a task that runs twice writes the same
records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crosscheck.llm.html_text import INLINE, pieces

TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
LINK = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)

RECORD = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string,"
    " content_type string, block_digest string, headers map<string,string>, content string"
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (repeated ones joined by commas) and payload of an HTTP response."""
    if not block.startswith(b"HTTP/"):
        return "", {}, block
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for name, _, value in (line.partition(":") for line in lines if line):
        headers[name.strip()] = ", ".join(filter(None, (headers.get(name.strip()), value.strip())))
    return status, headers, payload


def decode(payload: bytes, content_type: str) -> str:
    """Text in the declared character set, or UTF-8; bytes that don't fit become U+FFFD."""
    named = CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """All visible text of a page, a line per block."""
    lines, in_head = [], False
    for text, closing, name, _ in pieces(page):
        lines.append("" if in_head else text)
        if name == "head" or name == "body":
            in_head = name == "head" and not closing
        if name not in INLINE:
            lines.append("\n")
    text = html.unescape("".join(lines))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def derive(headers: dict[str, str], block: bytes) -> list[tuple]:
    """The records that follow from one response, as tuples in the order of ``RECORD``."""
    source = headers.get("WARC-Record-ID")
    status, http, payload = split_http(block)
    kind = next((v for k, v in http.items() if k.lower() == "content-type"), headers.get("WARC-Identified-Payload-Type", ""))
    is_html, found = "html" in kind.lower(), digest(payload)
    text = decode(payload, kind) if is_html or kind.lower().startswith("text/") else None
    title = TITLE.search(text) if is_html else None
    about = {
        "warc-headers": headers,
        "http-status": status,
        "http-headers": http,
        "payload-length": len(payload),
        "payload-digest": found,
        "payload-digest-matches": headers["WARC-Payload-Digest"] == found if "WARC-Payload-Digest" in headers else None,
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "links": [html.unescape("".join(x)) for x in LINK.findall(text)] if is_html else [],
    }
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if text is not None:
        made.append(("conversion", "text/plain", plain_text(text) if is_html else text))
    out = []
    for warc_type, content_type, content in made:
        data = content.encode()
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {warc_type}').urn}>",
            "WARC-Refers-To": source,
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Date": headers.get("WARC-Date"),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
            "WARC-Block-Digest": digest(data),
        }
        fields = {k: v for k, v in fields.items() if v is not None}
        named = (fields.get(k) for k in ("WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date", "Content-Type", "WARC-Block-Digest"))
        out.append((warc_type, *named, fields, content))
    return out


def derive_records(responses: DataFrame, key: str | None = None) -> DataFrame:
    """Metadata and conversion records of every response, with the response's ``key`` column if one is named.

    ``responses`` has ``headers`` (its WARC fields by name) and ``block`` (the
    HTTP response as bytes); NULL in either reads as empty. A response that
    isn't text has a metadata record only. Repeated responses give repeated records.
    """
    keys = [key] if key else []
    kept = "".join(f"`{key}` {dict(responses.dtypes)[key]}, " for key in keys)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*keys, *(field.split()[0] for field in RECORD.split(", "))]
        kinds = [pa.map_(pa.string(), pa.string()) if name == "headers" else pa.string() for name in names[len(keys) :]]
        for batch in batches:
            *own, headers, blocks = batch.columns
            made = [derive(dict(h or ()), b or b"") for h, b in zip(headers.to_pylist(), blocks.to_pylist())]
            rows = [i for i, records in enumerate(made) for _ in records]
            columns = list(zip(*(record for records in made for record in records))) or [()] * len(kinds)
            records = [pa.array([list(v.items()) for v in c] if pa.types.is_map(k) else c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows, pa.int64())) for c in own), *records], names)

    return responses.select(*keys, "headers", "block").mapInArrow(convert, kept + RECORD)


def serialize(headers: dict[str, str], content: str) -> bytes:
    """A record as it stands in a WARC file."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{fields}\r\n{content}\r\n\r\n".encode()
