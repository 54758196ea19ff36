"""WARC archives of page captures and their merged index.

Spark's text writer stores the archives: a record ends with the separator that WARC asks for,
so the files are ordinary gzip-compressed WARC files and retried tasks leave no half records.
Reading an archive gives its index entries as a sorted run; the runs are merged into capture
histories ordered by URL key and time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.frames import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_PER_ARCHIVE = 5_000
_END = "\r\n\r\n"

INDEX_SCHEMA = (
    "run string, place long, url_key string, captured_at string, url string, record_id string, "
    "record_type string, refers_to string, payload_digest string, payload_bytes long, record_offset long"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 of ``data`` in upper-case base32, five hexadecimal digits giving four letters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_revisits(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``captures`` with payload, payload_digest, payload_bytes and refers_to.

    Of captures with equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    capture_id keeps the payload and the others refer to it.  Groups are found on digests and
    counted before they are joined, so a payload shared by many captures stays spread out.
    """
    keyed = captures.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumns(
        {
            "payload_digest": base32_sha1(F.col("payload").cast("binary")),
            "payload_bytes": F.octet_length("payload").cast("long"),
        }
    )
    groups = (
        keyed.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("capture_id").alias("__first"), F.count(F.lit(1)).alias("__copies"))
        .where("__copies > 1")
    )
    other = F.col("__first").isNotNull() & ~F.col("capture_id").eqNullSafe(F.col("__first"))
    return (
        keyed.join(groups, "payload_digest", "left")
        .withColumn("refers_to", F.when(other, F.col("__first")))
        .drop("__first", "__copies")
    )


def _record(url: Column) -> Column:
    """One WARC record as text, without the separator that follows it."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(_END),
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    name = F.coalesce(F.col("capture_id").cast("string"), F.lit(""))
    reference = F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("refers_to").cast("string"), F.lit(">\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:capture:"),
        name,
        F.lit(">\r\nWARC-Date: "),
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", " "),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.lit("\r\n"),
        F.coalesce(reference, F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(_END),
        block,
    )


def write_archives(captures: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write captures (capture_id, url, captured_at, payload) as WARC files under ``path``.

    A null payload is written as an empty one and a null URL as an empty target.  Repeated
    rows are written once each.
    """
    (
        plan_revisits(captures, min_bytes)
        .select(_record(F.col("url")).alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        .text(path)
    )


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the right, then the rest (``org,example)/a?b``)."""
    rest = url.split("://", 1)[-1].split("#", 1)[0]
    cut = min((i for i in map(rest.find, "/?") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + (rest[cut:] or "/")


def _id(value: str | None) -> str | None:
    return value[len("<urn:capture:") : -1] or None if value else None


def parse_archive(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record; lengths come from the headers alone."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        start = end + 4
        stop = start + int(headers["Content-Length"])
        yield at, headers, data[start:stop]
        at = stop + 4


def _index_run(run: str, data: bytes) -> list[tuple]:
    entries = []
    for offset, headers, block in parse_archive(data):
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = headers["WARC-Type"]
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            size = len(payload)
        else:
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            size = int(http.rpartition(b"Content-Length: ")[2])
        url = headers.get("WARC-Target-URI", "")
        ids = _id(headers["WARC-Record-ID"]), kind, _id(headers.get("WARC-Refers-To"))
        entries.append((url_key(url), headers["WARC-Date"], url, *ids, digest, size, offset))
    entries.sort(key=lambda e: (e[0], e[1], e[3] or ""))
    return [(run, place, *entry) for place, entry in enumerate(entries)]


def _index_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            run = path.as_py().rpartition("/")[2]
            rows = _index_run(run, gzip.decompress(content.as_py()))
            if rows:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names), preserve_index=False)


def read_index_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of the archives under ``path``: one run, sorted by URL key, per archive."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(_index_runs, INDEX_SCHEMA)


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of the match played there.

    After the winner is taken, only the matches on its path to the root are played again.
    """

    def __init__(self, runs: list[list[tuple]]):
        self.runs = runs
        self.next = [0] * len(runs)
        self.losers = [-1] * len(runs)
        for leaf in range(len(runs)):
            self._play(leaf)

    def _beats(self, a: int, b: int) -> bool:
        if self.next[a] >= len(self.runs[a]):
            return False
        if self.next[b] >= len(self.runs[b]):
            return True
        return self.runs[a][self.next[a]] <= self.runs[b][self.next[b]]

    def _play(self, leaf: int) -> None:
        node, winner = (leaf + len(self.runs)) // 2, leaf
        while node > 0:
            if self.losers[node] < 0:  # first one here while the tree is built
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.next[self.losers[0]] < len(self.runs[self.losers[0]]):
            winner = self.losers[0]
            yield self.runs[winner][self.next[winner]]
            self.next[winner] += 1
            self._play(winner)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    got = [b for b in batches if b.num_rows]
    if not got:
        return
    rows = pa.Table.from_batches(got).combine_chunks()
    keys = rows.select(["url_key", "captured_at", "record_id"]).to_pydict()
    runs: dict[str, list[tuple]] = {}
    for i, run in enumerate(rows.column("run").to_pylist()):
        key = keys["url_key"][i], keys["captured_at"][i], keys["record_id"][i] or "", i
        runs.setdefault(run, []).append(key)
    order = [key[-1] for key in LoserTree(list(runs.values()))]
    yield from rows.take(pa.array(order, pa.int64())).to_batches(max_chunksize=10_000)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Index runs merged into capture histories, ordered by URL key and time over all partitions.

    Range boundaries include time and record id, so captures of one URL can span partitions.
    Each partition holds its range's slice of every run and merges the slices.
    """
    ranges = runs.repartitionByRange("url_key", "captured_at", "record_id")
    return ranges.sortWithinPartitions("run", "place").mapInArrow(_merge_range, runs.schema)


def archive_and_index(captures: DataFrame, path: str) -> DataFrame:
    """Write the captures as archives under ``path``, read them back and merge their indexes."""
    write_archives(captures, path)
    return merge_runs(stored(read_index_runs(captures.sparkSession, path), "capture-index"))
