"""Web captures in WARC archives with a two-level index.

``write_archives`` stores one record per page, each its own gzip member, so that any record can be
read alone. Pages with the same payload share it: the one with the smallest key is stored in full,
the others as short revisit records that refer to it.

The index sorts captures by reversed-host URL key. Runs of entries are packed into compressed blocks,
and each index part has a directory with the first key of every block. A lookup searches three sorted
lists, each small: the parts' first keys (one per part), one part's directory, one block. Then it reads
only that block and the record's own bytes.

Files are opened through the file system that the folder's URI names, on every executor. A task writes
files of its own names and they count only once the table that lists them is committed, so repeated
or lost tasks leave no trace in the result. NULL payloads are empty, NULL URLs have an empty key.

A record is known by its page's key and its payload's digest, so pages that share a key keep payloads of
their own, and a lookup returns every capture of a URL and key. Pages with a NULL key come after all
others: they refer to a copy that has a key, and are stored in full where none has.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from millrace.session import scratch_folder

ARCHIVE_BYTES = 256 << 20
BLOCK_ENTRIES = 1024
OPEN_ARCHIVES = 32
# Stands for a NULL key and sorts after all keys.
NO_KEY = (1 << 63) - 1
CAPTURES = StructType([StructField("sort_key", StringType()), StructField("page", LongType()),
                       StructField("archive", StringType()), StructField("start", LongType()), StructField("size", LongType())])


def url_key(url: str) -> F.Column:
    """A URL as (reversed host, then path and query), so that pages of one site sort together."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/:?]*)", 1)), r"^www\.", "")
    rest = F.regexp_replace(bare, r"^[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest))


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's URI or local path, and the path on it."""
    return fs.FileSystem.from_uri(folder if ":" in folder.split("/")[0] else f"file://{folder}")


def sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int, digest: str) -> str:
    return f"<urn:page:{page}:{digest}>"


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, when: str) -> bytes:
    """One WARC record: a response, or a revisit that names the record with the same payload."""
    digest = sha1_digest(payload)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page, digest),
              "WARC-Date": when, "WARC-Payload-Digest": f"sha1:{digest}"}
    if url:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields["WARC-Refers-To"] = record_id(refers_to, digest)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:]), payload


def with_first_copy(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """(page, url, html, refers_to): for a repeated payload the smallest key that has it, else NULL."""
    payload = F.coalesce(html, F.lit(""))
    page, digest = F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("page"), F.sha2(payload.cast("binary"), 256).alias("digest")
    digests = pages.select(page, digest)
    firsts = digests.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeats = (digests.join(firsts, "digest").where(F.col("page") != F.col("refers_to"))
               .select("page", "digest", "refers_to").distinct())
    rows = pages.select(page, digest, F.col(url).alias("url"), payload.alias("html"))
    return rows.join(repeats, ["page", "digest"], "left").select("page", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page's record and return the table of captures: URL key, page, archive, start and size."""
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(f"{root}/archives", recursive=True)
        name, out, start = "", None, 0
        for batch in batches:
            rows = []
            for page, link, text, refers_to, sort_key in zip(*batch.columns):
                if out is None or start > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, start = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/archives/{name}", compression=None)
                member = gzip.compress(record(page.as_py(), link.as_py(), text.as_py().encode("utf-8"), refers_to.as_py(), when), 6)
                out.write(member)
                rows.append((sort_key.as_py(), page.as_py(), name, start, len(member)))
                start += len(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5,
                                                [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])], CAPTURES.names)
        if out:
            out.close()

    rows = with_first_copy(pages, key, url, html).withColumn("sort_key", url_key("url"))
    rows.mapInArrow(run, CAPTURES).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.schema(CAPTURES).parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, int, str]]:
    """Sort captures into index parts of compressed blocks; returns each part's first key and file name."""
    schema = "first_key string, first_page bigint, part string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(f"{root}/index", recursive=True)
        name, directory, entries, start = uuid.uuid4().hex, [], [], 0

        def flush() -> None:
            nonlocal start
            block = zlib.compress(json.dumps(entries).encode("utf-8"))
            out.write(block)
            directory.append([entries[0][0], entries[0][1], start, len(block)])
            start += len(block)
            entries.clear()

        out = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or files.open_output_stream(f"{root}/index/{name}.blocks", compression=None)
                entries.append(row)
                if len(entries) == BLOCK_ENTRIES:
                    flush()
        if entries:
            flush()
        if out:
            out.close()
            with files.open_output_stream(f"{root}/index/{name}.directory", compression=None) as file:
                file.write(json.dumps(directory).encode("utf-8"))
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([directory[0][1]], pa.int64()),
                                              pa.array([name])], ["first_key", "first_page", "part"])

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (captures.repartitionByRange(parts, "sort_key", "page").sortWithinPartitions("sort_key", "page")
     .mapInArrow(run, schema).write.parquet(f"{folder}/parts"))
    # One row per index part: its number is the partition count, whatever the number of pages.
    return sorted(tuple(row) for row in captures.sparkSession.read.schema(schema).parquet(f"{folder}/parts").collect())


class Archive:
    """Finds and reads single records; keeps the last directory, the last block and some files open."""

    def __init__(self, folder: str, parts: list[tuple[str, int, str]]):
        self.files, self.root = open_folder(folder)
        self.parts = parts
        self.part, self.directory, self.block_at, self.block = None, [], None, []
        self.open: dict[str, pa.NativeFile] = {}

    def find(self, sort_key: str, page: int) -> Iterator[list]:
        """The index entries of a URL and key, by binary search among parts, blocks and entries."""
        wanted = [sort_key, page]
        for at in range(max(bisect_left(self.parts, (sort_key, page)) - 1, 0), len(self.parts)):
            if list(self.parts[at][:2]) > wanted:
                return
            self.open_part(self.parts[at][2])
            for block in range(max(bisect_left(self.directory, wanted) - 1, 0), len(self.directory)):
                if self.directory[block][:2] > wanted:
                    return
                entries = self.open_block(block)
                for entry in entries[bisect_left(entries, wanted):]:
                    if entry[:2] != wanted:
                        return
                    yield entry

    def open_part(self, part: str) -> None:
        if part != self.part:
            with self.files.open_input_file(f"{self.root}/index/{part}.directory") as file:
                self.part, self.directory, self.block_at = part, json.loads(file.read()), None

    def open_block(self, at: int) -> list[list]:
        if at != self.block_at:
            _, _, start, size = self.directory[at]
            with self.files.open_input_file(f"{self.root}/index/{self.part}.blocks") as file:
                file.seek(start)
                self.block_at, self.block = at, json.loads(zlib.decompress(file.read(size)))
        return self.block

    def read(self, entry: list) -> tuple[dict[str, str], dict[str, str], bytes]:
        """One record, by a range read of its archive."""
        _, _, archive, start, size = entry
        if archive not in self.open:
            if len(self.open) >= OPEN_ARCHIVES:
                self.open.pop(next(iter(self.open))).close()
            self.open[archive] = self.files.open_input_file(f"{self.root}/archives/{archive}")
        file = self.open[archive]
        file.seek(start)
        return parse_record(gzip.decompress(file.read(size)))


def read_captures(wanted: DataFrame, folder: str, parts: list[tuple[str, int, str]], key: str = "page_id",
                  url: str = "url") -> DataFrame:
    """Look up captures by URL and key, and read them back: payload size, digest, record type and reference.

    Requests are sorted like the index, so a task walks through neighbouring blocks. One row is returned per
    capture, also where pages share URL and key; pages that the index does not hold are left out. A response's digest is taken from the payload as read.
    """
    schema = StructType([StructField(key, LongType()), StructField("payload_bytes", LongType()),
                         StructField("payload_digest", StringType()), StructField("record_type", StringType()),
                         StructField("refers_to", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, last = Archive(folder, parts), None
        for batch in batches:
            rows = []
            for request in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if request == last:
                    continue
                last = request
                page = None if request[1] == NO_KEY else request[1]
                for entry in archive.find(*request):
                    fields, http, payload = archive.read(entry)
                    if fields["WARC-Type"] == "response":
                        rows.append((page, len(payload), sha1_digest(payload), "response", None))
                    else:
                        rows.append((page, int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     "revisit", int(fields["WARC-Refers-To"].split(":")[2])))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], schema.names)

    count = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    requests = wanted.select(url_key(url).alias("sort_key"), F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("page"))
    return (requests.repartitionByRange(count, "sort_key", "page").sortWithinPartitions("sort_key", "page")
            .mapInArrow(run, schema))


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive all pages in a new folder below the checkpoint folder, index them and read every one back."""
    folder = scratch_folder(pages.sparkSession, "warc")
    parts = write_index(write_archives(pages, folder, key, url, html), folder)
    return read_captures(pages, folder, parts, key, url)
