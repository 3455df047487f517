"""Derive metadata and plain-text records from WARC responses.

Each archived response gives two records that refer to it: a metadata record with the source's
headers, digests and links, and a conversion record with the page as plain text. Record ids follow
from the source's id, so a repeated task writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from urllib.parse import urljoin

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.staging import limit_batches

COLUMNS = "source_id string, warc_type string, record_id string, refers_to string, target_uri string, block_digest string, record binary, problem string"

#: Elements whose content is no text of the page.
_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|$)", re.S | re.I)
#: Elements that begin and end on lines of their own.
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
_ANCHOR = re.compile(r"<a\s[^>]*>", re.I)
_HREF = re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r"""(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, fields and body of a WARC record or an HTTP message; folded fields are joined."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    return first, [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines) if colon], body


def record(kind: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A complete WARC record with its digest and length."""
    lines = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", sha1(block)), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def decoded_body(fields: dict[str, str], body: bytes) -> bytes:
    """The body without its transfer and content encodings."""
    if "chunked" in fields.get("transfer-encoding", "").lower():
        parts, rest = [], body
        while rest:
            size, _, rest = rest.partition(b"\r\n")
            n = int(size.split(b";")[0] or b"0", 16)
            if not n:
                break
            parts.append(rest[:n])
            rest = rest[n + 2:]
        body = b"".join(parts)
    for encoding in reversed(fields.get("content-encoding", "").lower().split(",")):
        encoding = encoding.strip()
        if encoding in ("gzip", "x-gzip", "deflate"):
            body = inflated(body)
        elif encoding == "zstd":
            body = zstandard.ZstdDecompressor().stream_reader(body, read_across_frames=True).read()
        elif encoding not in ("", "identity"):
            raise ValueError(f"unknown content encoding {encoding}")
    return body


def inflated(body: bytes) -> bytes:
    """All members of a gzip or zlib body, or a bare deflate stream; what follows the last member is dropped."""
    parts = []
    while body:
        unpack = zlib.decompressobj(47)
        try:
            parts.append(unpack.decompress(body))
        except zlib.error:
            if parts:
                break
            return zlib.decompressobj(-15).decompress(body)
        body = unpack.unused_data
    return b"".join(parts)


def _replaced(tags: re.Pattern, text: str, by: str) -> str:
    """Replace tags. None ends behind the last ``>``: looking for an end there would take ages."""
    end = text.rfind(">") + 1
    return tags.sub(by, text[:end]) + text[end:]


def links(page: str) -> list[str]:
    """The targets of the page's anchors, in order."""
    found = []
    for anchor in _ANCHOR.finditer(page, 0, page.rfind(">") + 1):
        if (name := _HREF.search(page, *anchor.span())) and (value := _VALUE.match(page, name.end())):
            found.append(html.unescape(value[1] or value[2] or value[3] or ""))
    return found


def plain_text(page: str) -> str:
    """The visible text, one line for each block."""
    text = _replaced(_TAG, _replaced(_BLOCK, _HIDDEN.sub(" ", page), "\n"), "")
    lines = (_BLANKS.sub(" ", x).strip() for x in html.unescape(text).split("\n"))
    return "\n".join(x for x in lines if x)


def derive(source: bytes) -> list[tuple]:
    """The rows made of one record: two for a response, none for other types."""
    version, named, block = split_headers(source)
    fields = {name.lower(): value for name, value in named}
    if not version.startswith("WARC/") or "warc-record-id" not in fields:
        raise ValueError("no WARC record with an id")
    if fields.get("warc-type") != "response":
        return []
    block = block[:int(fields.get("content-length", len(block)))]
    status, http, body = split_headers(block)
    by_name = {name.lower(): value for name, value in http}
    source_id, uri = fields["warc-record-id"], fields.get("warc-target-uri", "")
    digest, body = fields.get("warc-payload-digest") or sha1(body), decoded_body(by_name, body)
    kind = by_name.get("content-type", "text/html").lower()
    charset = _CHARSET.search(kind.encode()) or _CHARSET.search(body[:2048])
    try:
        page = body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")

    markup = "html" in kind or "xml" in kind
    targets = dict.fromkeys(links(_HIDDEN.sub(" ", page))) if markup else {}
    facts = [("source-status", status), *((f"source-header-{name.lower()}", value) for name, value in http),
             ("source-block-digest", fields.get("warc-block-digest") or sha1(block)), ("source-payload-digest", digest), *(("outlink", _absolute(uri, x)) for x in targets)]
    text = plain_text(page) if markup else page if kind.startswith("text/") else ""
    made = {"metadata": ("application/warc-fields", "".join(f"{a}: {_BLANKS.sub(' ', b)}\r\n" for a, b in facts).encode()),
            "conversion": ("text/plain; charset=utf-8", text.encode("utf-8", "replace"))}
    shared = [(name, value) for name, value in named if name.lower() in ("warc-target-uri", "warc-date", "warc-ip-address", "warc-warcinfo-id")]
    rows = []
    for warc_type, (content_type, content) in made.items():
        own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {warc_type}').urn}>"
        whole = record(warc_type, [("WARC-Record-ID", own), ("WARC-Refers-To", source_id), *shared, ("Content-Type", content_type)], content)
        rows.append((source_id, warc_type, own, source_id, uri, sha1(content), whole, None))
    return rows


def _absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link.replace("\n", ""))
    except ValueError:
        return link.replace("\n", "")


def derived_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """The metadata and the conversion record of every response in ``responses`` (one WARC record per row).

    Columns: ``source_id``, ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``block_digest`` and ``record``, the complete bytes. Records of other types give no row. A null or
    unreadable record gives one row with nothing but ``problem``. Repeated rows give repeated records.
    Other columns are ignored.
    """
    limit_batches(responses.sparkSession)

    def rows_of(source):
        try:
            if source is None:
                raise ValueError("no record")
            return derive(source)
        except (ValueError, zlib.error, zstandard.ZstdError) as error:
            return [(*[None] * 7, str(error))]

    def work(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [row for x in batch.column(0).slice(at, 256) for row in rows_of(x.as_py())]
                columns = zip(*rows) if rows else [[]] * 8
                names = [c.split()[0] for c in COLUMNS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "record" else pa.string()) for n, c in zip(names, columns)], names)

    return responses.select(F.col(record_col).cast("binary")).mapInArrow(work, COLUMNS)
