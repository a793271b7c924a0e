"""Web archives: written by Spark, read back by verified record boundaries.

A page may hold the text that starts a record, so the start alone proves
nothing.  Tasks list every candidate start with the offset at which its own
length says the next record begins; following these links from the start of the
file by pointer jumping keeps the real records and drops what lies in payloads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.blocks import found, record

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
SMALL = 100
FILE_RECORDS = 50_000
LINKS = ("file string, at long, next long, record_type string, page_id long, refers_to long, uri string, "
         "payload_bytes long, payload_digest string")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``) to gzipped archives in ``folder``.

    Of pages with equal payloads of at least :data:`SMALL` bytes, the one with the smallest id is
    stored and the others refer to it.  Null html is an empty payload.  A page without id is stored
    in full; rows with equal ids and payloads are stored alike.  Control characters in urls become
    blanks.  A file holds at most :data:`FILE_RECORDS` records, as one task reads it.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).alias("size"))
    large = pages.where(F.col("size") >= SMALL).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = large.join(first, "digest").where("page_id > refers_to").distinct()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(GAP))
    again = F.col("refers_to").isNotNull()
    body = F.when(again, http).otherwise(F.concat(http, "html"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(GAP))
    (pages.join(revisits, ["page_id", "digest"], "left").select(F.concat(header, body).alias("value"))
     .write.option("lineSep", GAP).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


class _Candidate:
    """A possible record while its block streams by."""

    def __init__(self, file: str, at: int, header: bytes):
        fields = dict(x.split(b": ", 1) for x in header.split(b"\r\n") if b": " in x)
        self.length = int(fields[b"Content-Length"])
        self.next = at + len(MAGIC) + len(header) + len(GAP) + self.length + len(GAP)
        self.left, self.head, self.sha, self.size = self.length, b"", hashlib.sha256(), 0
        self.stored = fields.get(b"WARC-Payload-Digest", b"").rpartition(b":")[2].decode("ascii", "replace")
        number = lambda name: int(x[10:-1]) if (x := fields.get(name, b"")).startswith(b"<urn:page:") else None
        self.row = [file, at, self.next, fields.get(b"WARC-Type", b"").decode("utf-8", "replace"),
                    number(b"WARC-Record-ID"), number(b"WARC-Refers-To"),
                    fields.get(b"WARC-Target-URI", b"").decode("utf-8", "replace")]
        self.body = False

    def feed(self, data: bytes) -> bool:
        """Take the next bytes of the file; true once the block is complete."""
        data = data[: self.left]
        self.left -= len(data)
        if not self.body:
            self.head, gap, data = (self.head + data).partition(GAP.encode())
            self.body = bool(gap)
        if self.body:
            self.sha.update(data)
            self.size += len(data)
        return not self.left

    def result(self) -> list:
        if self.row[3] == "revisit":
            told = self.head.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0]
            return [*self.row, int(told) if told.isdigit() else None, self.stored]
        return [*self.row, self.size, self.sha.hexdigest()]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every candidate record of each file; a file's parts come in order, in one task."""
    magic, file, at, due, current = MAGIC.encode(), None, 0, 0, None
    for batch in batches:
        out = []
        for name, part in zip(batch["file"].to_pylist(), batch["value"], strict=True):
            data = part.as_py()
            if name != file:
                file, at, due, current = name, len(data), 0, None
                continue
            if current and (current.feed(magic) or current.feed(data)):
                out.append(current.result())
                current = None
            header, gap, rest = data.partition(GAP.encode())
            if gap:
                try:
                    candidate = _Candidate(file, at, header)
                except (KeyError, ValueError):
                    candidate = None  # text in a payload that only begins like a record
                if candidate and candidate.length >= 0:
                    if at != due:
                        # No record that ended so far leads here: the offsets do, its bytes needn't be read.
                        out.append([*candidate.row, None, None])
                    else:
                        due = candidate.next
                        if candidate.feed(rest):
                            out.append(candidate.result())
                        else:
                            current = candidate
            at += len(magic) + len(data)
        yield record(LINKS, list(zip(*out, strict=True)) or [[]] * 9)


def _reachable(table: pa.Table) -> pa.Table:
    """The records that the chain from the file's first byte visits, by pointer jumping."""
    table = table.sort_by("at")
    at = table["at"].to_numpy()
    jump = np.append(found(at, table["next"].to_numpy()), -1)
    jump[jump < 0] = len(at)
    seen = np.zeros(len(at) + 1, bool)
    seen[0] = at[0] == 0
    while True:
        more = seen.copy()
        more[jump[seen]] = True
        if (more == seen).all():
            return table.filter(pa.array(seen[:-1]))
        seen, jump = more, jump[jump]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: file, offset, type, ids, uri, and the payload's
    size and SHA-256, computed from the stored bytes (for revisits, as the record states them).

    Text in a payload that looks like a record isn't one, whatever length it claims.  A file that
    doesn't begin with a record, or a chain that breaks off, yields nothing from there on.
    """
    parts = (spark.read.option("lineSep", MAGIC).text(folder)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")))
    return parts.mapInArrow(_links, LINKS).groupBy("file").applyInArrow(_reachable, LINKS)
