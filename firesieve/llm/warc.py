"""Web pages as WARC archives with a two-level capture index.

Archives hold one gzip member per record, so a record can be read by its byte
range.  The index lists every capture under its reversed-host URL key: sorted
lines, packed into compressed blocks.  Beside each index file lies a sparse
directory with the first key of every block.  A lookup searches the list of
index files, then one directory, by bisection, and reads only the blocks and
records it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import store
from firesieve.session import scratch_path
from firesieve.sources.tables import read_table

BLOCK_LINES = 1000
READ_SPAN = 8 * 1024 * 1024
RECORD_ID = "urn:x-capture:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "url_key string, capture_id long, archive string, position long, size long"
SHARDS = "first_key string, last_key string, index_file string, directory_file string"
BLOCKS = "index_file string, position long, size long, url_key string"
RECORDS = ("capture_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload string")


@dataclass(frozen=True)
class CaptureIndex:
    """The index files in key order: as many rows as index files, whatever the number of captures."""

    shards: tuple[tuple[str, str, str, str], ...]


def url_key(url: Column) -> Column:
    """``https://News.Example.org/a?b`` as ``org,example,news)/a?b``; null and hostless URLs keep their text."""
    url = F.coalesce(url, F.lit(""))
    whole = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, whole, 1)), r"\.")), ",")
    return F.when(url.rlike(whole), F.concat(host, F.lit(")"), F.regexp_extract(url, whole, 2))).otherwise(url)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def task_file(folder: str, name: str, suffix: str) -> str:
    """A file name of this task attempt alone, so a repeated task never touches a finished file."""
    task = TaskContext.get()
    return f"{folder}/{name}-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(capture_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                  date: str) -> bytes:
    """One gzip member with a response, or a revisit that holds only the HTTP header."""
    name = lambda i: f"<{RECORD_ID}{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(capture_id)}",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        header.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        header += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {name(refers_to)}"]
    return gzip.compress("\r\n".join(header).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def decode_record(member: bytes) -> tuple:
    """A gzip member as ``(id, url, payload bytes, digest, type, refers to, payload)``; a revisit has no payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    number = lambda x: int(x[len(RECORD_ID) + 1:-1]) if x and x[len(RECORD_ID) + 1:-1] else None
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
            number(fields.get("WARC-Refers-To")), None if revisit else payload.decode("utf-8", "surrogatepass"))


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)``; return the captures with their byte ranges.

    Of equal payloads with at least ``revisit_from`` bytes, the one with the
    largest id is stored; the others become revisits of it.  Rows that repeat
    that id are stored too.  A null payload is empty.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("html"),
                         url_key(F.col("url")).alias("url_key"), F.sha1(F.encode(body, "utf-8")).alias("digest"))
    repeated = (pages.where(F.octet_length("html") >= revisit_from).groupBy("digest")
                .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "url_key", "kept",
        (F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))).alias("revisit"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, at = task_file(folder, "pages", ".warc.gz"), None, 0
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                if out is None:
                    where, name = open_store(path)
                    where.create_dir(name.rpartition("/")[0], recursive=True)
                    out = where.open_output_stream(name, compression=None)
                own = lambda x: None if pd.isna(x) else int(x)
                member = encode_record(own(r.page_id), r.url, r.html.encode("utf-8", "surrogatepass"), own(r.kept),
                                       bool(r.revisit), date)
                out.write(member)
                rows.append((r.url_key, own(r.page_id), path, at, len(member)))
                at += len(member)
            frame = pd.DataFrame(rows, columns=[x.split()[0] for x in CAPTURES.split(", ")])
            yield frame.astype({"capture_id": "Int64"})
        if out is not None:
            out.close()

    return store(pages.mapInPandas(write, CAPTURES), "captures")


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort the captures by key into compressed blocks; one index file and one directory per range of keys."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, directory = task_file(folder, "index", ".cdx.gz"), task_file(folder, "index", ".dir")
        blocks, lines, out, at, last = [], [], None, 0, ""

        def flush() -> None:
            nonlocal out, at
            if out is None:
                where, name = open_store(index)
                where.create_dir(name.rpartition("/")[0], recursive=True)
                out = where.open_output_stream(name, compression=None)
            packed = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 6, mtime=0)
            out.write(packed)
            blocks.append((lines[0][0], at, len(packed)))
            at += len(packed)
            lines.clear()

        for batch in batches:
            for r in batch.itertuples(index=False):
                lines.append((r.url_key, r.archive, int(r.position), int(r.size)))
                last = r.url_key
                if len(lines) == block_lines:
                    flush()
        if lines:
            flush()
        if out is not None:
            out.close()
            where, name = open_store(directory)
            with where.open_output_stream(name, compression=None) as f:
                f.write(json.dumps(blocks).encode())
            yield pd.DataFrame([(blocks[0][0], last, index, directory)], columns=[x.split()[0] for x in SHARDS.split(", ")])

    ordered = captures.repartitionByRange("url_key", "archive", "position").sortWithinPartitions(
        "url_key", "archive", "position")
    shards = ordered.mapInPandas(write, SHARDS).collect()
    # Python compares strings by code point and Spark by UTF-8 bytes: the same order.
    return CaptureIndex(tuple(sorted(map(tuple, shards))))


def find_blocks(keys: DataFrame, index: CaptureIndex) -> DataFrame:
    """For distinct ``url_key`` rows, the index blocks that may hold them; a common key may fill many blocks."""
    shards = index.shards
    first, last = [s[0] for s in shards], [s[1] for s in shards]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, blocks, starts = None, [], []
        for batch in batches:
            rows = []
            for key in batch["url_key"]:
                for s in range(bisect_left(last, key), bisect_right(first, key)):
                    if held != s:
                        where, name = open_store(shards[s][3])
                        with where.open_input_stream(name, compression=None) as f:
                            blocks = json.loads(f.read())
                        held, starts = s, [b[0] for b in blocks]
                    begin = max(0, bisect_left(starts, key) - 1)
                    rows += [(shards[s][2], b[1], b[2], key) for b in blocks[begin:bisect_right(starts, key)]]
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in BLOCKS.split(", ")])

    return keys.repartitionByRange("url_key").sortWithinPartitions("url_key").mapInPandas(search, BLOCKS)


def read_captures(blocks: DataFrame) -> DataFrame:
    """Unpack each needed block once and keep the lines of the wanted keys."""
    found = "url_key string, archive string, position long, size long"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, lines = None, {}
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                if held != (r.index_file, r.position):
                    where, name = open_store(r.index_file)
                    with where.open_input_file(name) as f:
                        packed = f.read_at(int(r.size), int(r.position))
                    held, lines = (r.index_file, r.position), {}
                    for line in map(json.loads, gzip.decompress(packed).decode().split("\n")):
                        lines.setdefault(line[0], []).append(line)
                rows += lines.get(r.url_key, ())
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in found.split(", ")])

    return blocks.repartition("index_file", "position").sortWithinPartitions("index_file", "position").mapInPandas(read, found)


def read_records(captures: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records at the given byte ranges, neighbours in one task and in order."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, source = None, None
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                if held != r.archive:
                    if source is not None:
                        source.close()
                    where, name = open_store(r.archive)
                    held, source = r.archive, where.open_input_file(name)
                record = decode_record(source.read_at(int(r.size), int(r.position)))
                rows.append(record if payloads else (*record[:-1], None))
            frame = pd.DataFrame(rows, columns=[x.split()[0] for x in RECORDS.split(", ")])
            yield frame.astype({"capture_id": "Int64", "refers_to": "Int64"})
        if source is not None:
            source.close()

    near = captures.select("archive", "position", "size").repartition("archive", F.floor(F.col("position") / READ_SPAN))
    return near.sortWithinPartitions("archive", "position").mapInPandas(read, RECORDS)


def look_up(urls: DataFrame, index: CaptureIndex, payloads: bool = True) -> DataFrame:
    """All captures of the given ``url`` rows, read from the archives; unknown URLs give no row."""
    keys = urls.select(url_key(F.col("url")).alias("url_key")).distinct()
    return read_records(read_captures(find_blocks(keys, index)), payloads)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, index them, and read all captures back by their URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    folder = scratch_path(spark, "warc")
    index = build_index(write_archives(pages, folder), folder)
    return look_up(pages, index, payloads=False).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
