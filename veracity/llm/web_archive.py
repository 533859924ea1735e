"""Writes web pages as WARC archives and reads them back into an ordered history of captures.

Archives are written by Spark's text writer: a record's end is its line separator. Pages with equal
payloads are stored once, in a response record; the others are revisit records that refer to it.

Reading an archive gives a run of captures sorted by URL key and time. Captures are then dealt into
ranges of URL keys, where each task merges its pieces of all runs with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
CAPTURE_SCHEMA = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
                  "payload_bytes long, payload_digest string, archive string, record_offset long, record_bytes long")
ORDER = ("url_key", "captured_at", "page_id")


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digest = F.sha1(payload.cast("binary"))
    fives = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 40, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, captured_at: str, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Writes gzipped archives to a new folder.

    The page with the smallest id of those with equal payloads is the response. A null payload
    counts as empty, a null URL too. Line breaks in URLs are escaped. ``captured_at`` is an ISO
    time in UTC, for all pages.
    """
    named = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("payload"))
    digests = named.select("page_id", payload_digest(F.col("payload")).alias("digest"))
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first < last").drop("last"))
    revisits = digests.join(firsts, "digest").where("page_id > first").select("page_id", "first")
    joined = named.join(revisits.distinct(), "page_id", "left")
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    is_revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), payload_digest(F.col("payload")),
        F.when(is_revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit(END), block)
    joined.select(record).write.option("lineSep", END).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """A URL with its host's labels in reverse, so that pages of a site sort together."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Headers, block, offset and size of each record of an unpacked archive."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at:body - 4].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        end = body + int(headers["Content-Length"])
        yield headers, archive[body:end], at, end - at
        at = end + len(END)


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, each archive's sorted by URL key, time and page.

    Size and digest of a response come from its payload, those of a revisit from its headers.
    """
    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for headers, block, offset, size in read_records(zlib.decompress(content.as_py(), 47)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    n_bytes, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if headers["WARC-Type"] == "revisit":
                        n_bytes = int(head.rpartition(b"Content-Length: ")[2])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"],
                                 _page_id(headers["WARC-Record-ID"]), headers["WARC-Type"],
                                 _page_id(headers.get("WARC-Refers-To")), n_bytes, digest, path, offset, size))
                yield _table(sorted(rows, key=_order))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(read, CAPTURE_SCHEMA)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64() if field.endswith(" long") else pa.string() for field in CAPTURE_SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")])


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: inner nodes hold the run that lost there, so each row
    costs one comparison for each level."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    at = [0] * size
    last = ((1,),)

    def key(run: int) -> tuple:
        done = run >= len(runs) or at[run] >= len(runs[run])
        return last if done else ((0,), _order(runs[run][at[run]]), run)

    winners = [*[0] * size, *range(size)]
    losers = [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if key(a) <= key(b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while key(winner) != last:
        yield runs[winner][at[winner]]
        at[winner] += 1
        node = (winner + size) // 2
        while node:
            if key(losers[node]) < key(winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_history(captured: DataFrame, partitions: int) -> DataFrame:
    """All captures ordered by URL key, time and page, through all partitions in a row."""
    def merge(batches):
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(row[7], []).append(row)
        # A shuffle may deliver pieces of a run in another order.
        merged = list(merge_runs([run if all(map(lambda a, b: _order(a) <= _order(b), run, run[1:]))
                                  else sorted(run, key=_order) for run in runs.values()]))
        for first in range(0, len(merged), 10_000):
            yield _table(merged[first:first + 10_000])

    return captured.repartitionByRange(partitions, *ORDER).mapInArrow(merge, CAPTURE_SCHEMA)
