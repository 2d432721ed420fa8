"""Web archives: write pages as WARC records, read them back, index their captures.

Spark's text writer produces the archives: a record is one string, and the blank
lines that close it are the writer's line separator. Reading yields one sorted run
of index entries per archive, which is stored. Runs are merged by URL key and time:
entries are dealt out by key range, and each range merges its pieces of all runs with a
loser tree, so the index comes out in one global order without sorting it again. There
are as many ranges as the number of entries asks for, so none outgrows a task's memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.sizing import small_side, stored

HEX5_DIGITS = "0123456789abcdefghijklmnopqrstuv"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
ENTRY = ("url_key string, time string, record string, url string, record_type string, "
         "payload_bytes bigint, payload_digest string, refers_to string, "
         "archive string, position bigint")
URN = "urn:record:"
ARCHIVE_RECORDS = 10_000      # an archive is read back whole, so its size has a bound
RANGE_ENTRIES = 100_000       # index entries that one task merges, on average


def payload_digest(payload: Column) -> Column:
    """Bare base32 SHA-1, as archives label payloads: 20 bits are five hex or four base32 digits."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.lower(F.concat(*parts)), HEX5_DIGITS, BASE32)


def write_archives(pages: DataFrame, path: str, key: str, url: str, payload: str, time: str,
                   min_revisit_bytes: int = 0) -> None:
    """Write one record per page into gzip-compressed WARC files below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest ``key`` is a response; the others are revisits that refer to it and store
    no payload. Smaller payloads are always stored. ``key`` names records and should be
    unique; of rows that share one, each is written as its own record of that name. Rows
    without a key are left out. A null payload is empty, a null URL or time
    leaves its header out.
    """
    pages = (pages.where(F.col(key).isNotNull())
             .select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(time).alias("time"),
                     F.coalesce(F.col(payload), F.lit("")).alias("payload"))
             .withColumn("digest", payload_digest(F.col("payload"))))
    copies = (pages.where(F.octet_length("payload") >= min_revisit_bytes)
              .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select(F.col("digest").alias("same"), "first"))
    pages = (pages.join(small_side(copies), (F.col("digest") == F.col("same"))
                        & (F.octet_length("payload") >= min_revisit_bytes), "left")
             .withColumn("revisit", F.coalesce(F.col("id") != F.col("first"), F.lit(False))))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("payload").cast("string")),
                    F.lit("\r\n"))
    block = F.when(F.col("revisit"), F.col("http")).otherwise(F.concat("http", "payload"))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(F.col("revisit"), "WARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/"
               "warc/1.1/revisit/identical-payload-digest\r\n")
        .otherwise("WARC-Type: response\r\n"),
        line("WARC-Record-ID", F.concat(F.lit(f"<{URN}"), F.col("id").cast("string"), F.lit(">"))),
        line("WARC-Date", F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", address),
        line("WARC-Refers-To", F.when(F.col("revisit"), F.concat(
            F.lit(f"<{URN}"), F.col("first").cast("string"), F.lit(">")))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"),
        F.col("block"))
    (pages.withColumn("http", http).withColumn("block", block).select(record.alias("value"))
          .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
          .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (raw := stream.readline()) not in (b"\r\n", b""):
        name, _, value = raw.decode("utf-8").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Position, WARC headers, HTTP headers and payload of every record of one archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)))
    position = 0
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {position}")
        headers = _headers(stream)
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the WARC record at byte {position} is cut short")
        http = io.BytesIO(block)
        http.readline()
        http_headers = _headers(http)
        yield position, headers, http_headers, http.read()
        position = stream.tell()


def url_key(url: str) -> str:
    """Host labels in reverse, then the rest: captures of one site sort together."""
    _, found, rest = url.partition("://")
    if not found:
        return url
    cut = min((i for c in "/?#" if (i := rest.find(c)) >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


class LoserTree:
    """Merge sorted lists. Inner nodes keep the loser of each match, so that every output
    replays only the path from its list to the root."""

    def __init__(self, lists: list[list]):
        self.lists = [x for x in lists if x]
        self.at = [0] * len(self.lists)
        self.losers = [-1] * len(self.lists)
        self.winner = self._play(1) if self.lists else -1

    def _less(self, a: int, b: int) -> bool:
        if self.at[a] == len(self.lists[a]) or self.at[b] == len(self.lists[b]):
            return self.at[a] < len(self.lists[a])
        return self.lists[a][self.at[a]] <= self.lists[b][self.at[b]]

    def _play(self, node: int) -> int:
        if node >= len(self.lists):
            return node - len(self.lists)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        win, lose = (a, b) if self._less(a, b) else (b, a)
        self.losers[node] = lose
        return win

    def __iter__(self) -> Iterator:
        win = self.winner
        while win >= 0 and self.at[win] < len(self.lists[win]):
            yield self.lists[win][self.at[win]]
            self.at[win] += 1
            node = (win + len(self.lists)) // 2
            while node:
                if self._less(self.losers[node], win):
                    self.losers[node], win = win, self.losers[node]
                node //= 2


def _entry_batches(rows: Iterator[tuple], names: list[str], kinds: pa.Schema,
                   size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k.type) for c, k in zip(zip(*held), kinds)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k.type) for c, k in zip(zip(*held), kinds)], names)


KINDS = pa.schema([(n, pa.int64() if n in ("payload_bytes", "position") else pa.string())
                   for n in (x.split()[0] for x in ENTRY.split(", "))])


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives below ``path``, one sorted run per archive.

    The digest and size of a stored payload are computed from its bytes, and a
    payload that does not match its record's digest fails the job. Revisits take
    both from their headers.
    """

    def entries(name: str, archive: bytes) -> Iterator[tuple]:
        for position, warc, http, payload in records(archive):
            claimed = warc["warc-payload-digest"].removeprefix("sha1:")
            revisit = warc["warc-type"] == "revisit"
            if not revisit:
                found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if found != claimed:
                    raise ValueError(f"{name}: payload at byte {position} is damaged")
            url = warc.get("warc-target-uri")
            refers = warc.get("warc-refers-to", "")[1 + len(URN):-1] or None
            yield (url_key(url or ""), warc.get("warc-date", ""),
                   warc["warc-record-id"][1 + len(URN):-1], url, warc["warc-type"],
                   int(http["content-length"]) if revisit else len(payload), claimed, refers,
                   name, position)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = sorted(entries(name, content.as_py()), key=lambda r: r[:3])
                yield from _entry_batches(iter(rows), KINDS.names, KINDS)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
            .select("path", "content").mapInArrow(run, ENTRY))


def merge_runs(runs: DataFrame) -> DataFrame:
    """All index entries in order of URL key, time and record: the captures of each URL in turn.

    Many captures of one URL spread over ranges by time and record. An empty index stays empty.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[list[tuple]] = []
        for batch in batches:
            for row in zip(*(batch[n].to_pylist() for n in KINDS.names)):
                key = (row[:3], row)
                if not pieces or key[0] < pieces[-1][-1][0]:
                    pieces.append([])       # the next run begins where the order breaks
                pieces[-1].append(key)
        yield from _entry_batches((row for _, row in LoserTree(pieces)), KINDS.names, KINDS)

    runs = stored(runs, "capture-runs")
    ranges = runs.count() // RANGE_ENTRIES + 1
    return runs.repartitionByRange(ranges, "url_key", "time", "record").mapInArrow(merge, ENTRY)
