"""Web archives with revisit records in place of repeated payloads.

``write_archives`` compares pages by the digest of their payload: only headers
(id, digest, length) are shuffled for that.  Of equal payloads of at least
``smallest`` bytes the page with the largest id is written as a response; the
others become revisit records that refer to it and carry no payload.
``read_archives`` parses the records back as a stream, one record at a time
whatever an archive's size, and ``resolve_revisits`` links revisits to their
response.  Archives are gzip-compressed WARC 1.1 files, written and read by
Spark's own file sources, so they can lie in any store that Spark reaches.

Defined cases: a null payload is empty; a null id is written as an empty one
and never refers or is referred to; a null address is left out; line breaks in
an address are percent-encoded; pages that share id and payload are all
responses if theirs is the largest id; further columns are ignored; an empty
table gives an empty archive.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = "\r\n\r\n"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"
)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def revisits(pages: DataFrame, smallest: int = 1000) -> DataFrame:
    """(page_id, original, original_url) of every page whose payload another
    page stands for.  ``pages`` has page_id, url and payload."""
    headers = pages.select(
        "page_id", "url", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")
    ).filter((F.col("bytes") >= smallest) & F.col("page_id").isNotNull())
    originals = (
        headers.groupBy("digest", "bytes")
        .agg(F.max("page_id").alias("original"), F.max_by("url", "page_id").alias("original_url"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return (
        headers.drop("url").join(originals, ["digest", "bytes"]).filter("page_id <> original")
        .select("page_id", "original", "original_url").distinct()
    )


def records(pages: DataFrame, smallest: int = 1000, written_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per page, as text without its closing line breaks."""
    linked = pages.join(revisits(pages, smallest), "page_id", "left")
    revisit = F.col("original").isNotNull()
    block = F.concat(F.lit(HTTP_HEADER), F.when(revisit, "").otherwise(F.col("payload")))
    address = lambda c: F.replace(F.replace(F.col(c), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    urn = lambda c: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("page_id")),
        _field("WARC-Date", F.lit(written_at)),
        _field("WARC-Target-URI", address("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        _field("WARC-Refers-To", F.when(revisit, urn("original"))),
        _field("WARC-Refers-To-Target-URI", F.when(revisit, address("original_url"))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return linked.select(F.concat(header, block).alias("value"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    smallest: int = 1000,
    records_per_file: int = 50_000,
) -> None:
    """Write one record per page into new archives under ``path``."""
    named = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload")
    )
    (
        records(named, smallest)
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


class _Joined:
    """The archive that ``pieces`` were cut from at every RECORD_END, as a stream."""

    def __init__(self, pieces):
        self.pieces, self.held, self.at = iter(pieces), b"", 0

    def _more(self) -> bool:
        piece = next(self.pieces, None)
        if piece is None:
            return False
        self.held, self.at = piece + RECORD_END.encode(), 0
        return True

    def readline(self) -> bytes:
        found = b""
        while not found.endswith(b"\n") and (self.at < len(self.held) or self._more()):
            end = self.held.find(b"\n", self.at) + 1 or len(self.held)
            found += self.held[self.at : end]
            self.at = end
        return found

    def read(self, size: int) -> bytes:
        parts = []
        while size > 0 and (self.at < len(self.held) or self._more()):
            parts.append(self.held[self.at : self.at + size])
            self.at += len(parts[-1])
            size -= len(parts[-1])
        return b"".join(parts)


def parse_records(pieces):
    """(header fields, payload bytes) of every record of archives that were cut
    at every RECORD_END.  Payloads may hold that mark: lengths count, so one
    record at most is held at a time."""
    archive = _Joined(pieces)
    while line := archive.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        yield fields, block.partition(b"\r\n\r\n")[2]


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives under ``path``.

    Returns page_id, url, record_type, refers_to, payload_digest and
    payload_bytes (both of the full payload) and payload (null for revisits,
    whose text is that of the page they refer to).
    """
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]

    def batch(out):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    def parse(batches):
        out, held = [], 0
        for fields, payload in parse_records(piece.as_py() for part in batches for piece in part.column(0)):
            kind = fields["warc-type"]
            own = kind != "revisit"
            digest = hashlib.sha1(payload).hexdigest() if own else fields["warc-payload-digest"].removeprefix("sha1:")
            out.append((
                _page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _page(fields.get("warc-refers-to")),
                digest, len(payload) if own else None, payload.decode() if own else None,
            ))
            held += len(payload)
            if held > 4 << 20 or len(out) >= 10_000:
                yield batch(out)
                out, held = [], 0
        if out:
            yield batch(out)

    # Compressed files are never split, so a task gets the pieces of whole archives in their order.
    pieces = spark.read.option("lineSep", RECORD_END).option("pathGlobFilter", "*.gz").text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD_SCHEMA)


def resolve_revisits(found: DataFrame) -> DataFrame:
    """Give revisit records the payload length of the response they refer to."""
    responses = found.filter("record_type = 'response' and page_id is not null").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    ).distinct()
    return (
        found.join(responses, "refers_to", "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "full_bytes"))
        .select(*found.columns)
    )
