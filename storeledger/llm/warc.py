"""Derived web-archive records: metadata and plain-text conversions linked to the responses they come from."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Comments, and elements whose content a reader does not see.
OPENING = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
CLOSING = re.compile(r"-->|</(script|style|noscript|template)\s*>", re.I)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|body|head|pre|blockquote|hr)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!][^>]*>")
TITLE, END_OF_TITLE = re.compile(r"<title[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
LINK, TARGET = re.compile(r"<a\b[^>]*>", re.I), re.compile(r"\bhref\s*=\s*", re.I)
TARGET_VALUE = re.compile(r"""(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
BLANK = re.compile(r"[ \t\r\f\v\xa0]+")

RECORDS = (
    "source_id string, record_type string, record_id string, refers_to string, target_uri string, "
    "content_type string, source_digest string, block_digest string, content_length long, record binary"
)


def visible(page: str) -> str:
    """A page without comments, scripts and the like; what is never closed stays.

    Openings and closings are each found once, in order, so a page of many
    unclosed elements takes no longer than another.
    """
    closings = defaultdict(list)
    for found in CLOSING.finditer(page):
        closings[(found[1] or "").lower()].append(found.span())
    parts, done, bracket = [], 0, 0
    for found in OPENING.finditer(page):
        if found.start() < done:
            continue
        inside = found.end()
        if found[1]:
            if bracket < inside:
                bracket = page.find(">", inside) + 1
                if not bracket:
                    break
            inside = bracket
        ends = closings[(found[1] or "").lower()]
        place = bisect_left(ends, (inside,))
        if place < len(ends):
            parts += [page[done : found.start()], " "]
            done = ends[place][1]
    return "".join([*parts, page[done:]])


def tagged(page: str) -> str:
    """A page up to its last ``>``: every tag that begins there ends there, so none is sought in vain."""
    return page[: page.rfind(">") + 1]


def plain_text(page: str) -> str:
    """The visible text of a page, a line for each block, without blank lines."""
    text = visible(page)
    for pattern, instead in ((BREAKS, "\n"), (TAG, "")):
        head = tagged(text)
        text = pattern.sub(instead, head) + text[len(head) :]
    text = html.unescape(text)
    return "\n".join(line for line in (BLANK.sub(" ", x).strip() for x in text.split("\n")) if line)


def title(page: str) -> str | None:
    """The content of a page's title element, if it has one."""
    start = TITLE.search(tagged(page))
    end = start and END_OF_TITLE.search(page, start.end())
    return page[start.end() : end.start()] if end else None


def outlinks(page: str) -> list[str]:
    """Link targets of a page as written, each once, in order."""
    page, targets, done = visible(page), {}, 0
    for tag in LINK.finditer(tagged(page)):
        for name in TARGET.finditer(page, max(tag.start(), done), tag.end()):
            value = TARGET_VALUE.match(page, name.end())
            if value:
                targets[html.unescape(value[1] or value[2] or value[3] or "")] = None
                done = value.end()
                break
    return list(targets)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(value: str) -> str:
    """A header value may not hold line breaks."""
    return " ".join(value.split())


def write_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {one_line(value)}" for name, value in headers if value)]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def derive_records(responses: DataFrame, created: str) -> DataFrame:
    """Build a metadata and a conversion record for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``headers`` (a
    map of the response's HTTP headers) and ``payload`` (decoded HTML).
    ``created`` is the date of the derived records.  Both records refer to the
    response by its id, URI and date and carry the digest of its payload; the
    metadata record lists title, links and source headers, the conversion
    record holds the visible text.

    Nulls count as absent: a null payload is an empty page, a null id or URI
    leaves its header out.  Repeated rows give repeated records.  Record ids
    follow from the response, so a repeated run gives the same ones.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                for source in batch.slice(first, 500).to_pylist():
                    page, source_id, uri = source["payload"] or "", source["record_id"] or "", source["target_uri"] or ""
                    source_digest = digest(page.encode())
                    name = title(page)
                    fields = [] if name is None else [("title", one_line(html.unescape(name)))]
                    fields += [(f"source-header-{name}", one_line(value or "")) for name, value in source["headers"] or []]
                    fields += [("outlink", one_line(link)) for link in outlinks(page)]
                    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
                    for kind, content_type, block in (
                        ("metadata", "application/warc-fields", metadata),
                        ("conversion", "text/plain; charset=utf-8", plain_text(page).encode()),
                    ):
                        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id} {uri} {source_digest}')}>"
                        block_digest = digest(block)
                        headers = [
                            ("WARC-Type", kind),
                            ("WARC-Record-ID", record_id),
                            ("WARC-Date", created),
                            ("WARC-Target-URI", uri),
                            ("WARC-Refers-To", source_id),
                            ("WARC-Refers-To-Target-URI", uri),
                            ("WARC-Refers-To-Date", source["date"] or ""),
                            ("WARC-Source-Payload-Digest", source_digest),
                            ("WARC-Block-Digest", block_digest),
                            ("Content-Type", content_type),
                        ]
                        record = write_record(headers, block)
                        rows.append((source["record_id"], kind, record_id, source["record_id"], source["target_uri"], content_type, source_digest, block_digest, len(block), record))
                names = [field.split()[0] for field in RECORDS.split(", ")]
                types = [pa.string()] * 8 + [pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return responses.select("record_id", "target_uri", "date", "headers", "payload").mapInArrow(derive, RECORDS)


def page_records(spark: SparkSession, tables_dir: str, created: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Derived records of every page.  The pages table keeps neither fetch dates nor HTTP headers."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    name = F.md5(F.concat_ws(" ", F.lit("page"), F.col("page_id").cast("string"), "url").cast("binary"))
    parts = [F.substring(name, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    responses = pages.select(
        F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"),
        F.lit(None).cast("map<string,string>").alias("headers"),
        F.col("html").alias("payload"),
    )
    return derive_records(responses, created)
