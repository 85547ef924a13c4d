"""Write pages as WARC archives and read them back record by record.

Every record is one gzip member. Of records with equal payloads the page with the
smallest id is stored as a response; the others are revisits that refer to it and hold
HTTP headers only. The reader decompresses a file piece by piece, takes each record's
length from its Content-Length and checks payload digests, so it holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlspan.llm.setup import numbered

#: A task starts a new file once the current one has this many bytes.
FILE_BYTES = 256 << 20
_READ_BYTES = 1 << 16

FILES = "file string, records long, bytes long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, digest_ok boolean"
)


def _file_system(folder: str):
    """(pyarrow file system, path in it) of a Hadoop-style folder name."""
    import os

    import pyarrow.fs as pafs

    scheme, colon, rest = folder.partition(":")
    if not colon or scheme == "file":
        return pafs.LocalFileSystem(), os.path.abspath("/" + rest.lstrip("/") if colon else folder)
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes | None, length: int, payload_digest: str, refers_to: int | None, date: str
) -> bytes:
    """One record as a gzip member; a record without payload is a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        # A line break in an address must not end the header.
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if payload is None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    block += payload or b""
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:] if x)}


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of a WARC file in order.

    Raises ValueError where a record is cut short or isn't framed as its headers say.
    """
    rest = b""
    while True:
        unpack, data, need = zlib.decompressobj(31), bytearray(), None
        while not unpack.eof:
            chunk = rest or file.read(_READ_BYTES)
            rest = b""
            if not chunk:
                if data or need is not None:
                    raise ValueError("a record is cut short")
                return
            data += unpack.decompress(chunk)
            if need is None and (end := data.find(b"\r\n\r\n")) >= 0:
                headers = _headers(bytes(data[:end]))
                start, need = end + 4, int(headers["content-length"])
        rest = unpack.unused_data
        if need is None or len(data) != start + need + 4 or data[-4:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        yield headers, bytes(data[start : start + need])


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each page row below ``folder``; returns the stored list of files.

    Null html is empty. Rows without an id come last when a response is chosen, and of rows that
    repeat id and payload one is the response. Read ``pages`` from stored tables: rows are
    numbered as they are read.
    """
    rows = numbered(pages).select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"), F.col("_row").alias("row"),
    ).withColumn("sha1", F.sha1("payload"))
    order = F.struct(F.col("page_id").isNull().alias("late"), "page_id", "row")
    first = rows.select("sha1", order.alias("o")).groupBy("sha1").agg(F.min("o").alias("first"))
    same = F.col("row") == F.col("first.row")
    chosen = rows.join(first, "sha1").select(
        "page_id", "url", F.when(same, F.col("payload")).alias("payload"), F.octet_length("payload").cast("long").alias("length"),
        "sha1", F.when(~same, F.col("first.page_id")).alias("refers_to"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        part, done, out = TaskContext.get().partitionId(), [], None
        try:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "length", "sha1", "refers_to"))):
                    if out is None:
                        # Names are fixed, so a repeated task writes the same files again.
                        name = f"pages-{part:06d}-{len(done):04d}.warc.gz"
                        out, records = system.open_output_stream(f"{root}/{name}", compression=None), 0
                    raw = base64.b32encode(bytes.fromhex(row[4])).decode()
                    out.write(record_bytes(*row[:4], raw, row[5], date))
                    records += 1
                    if out.tell() >= FILE_BYTES:
                        done.append((name, records, out.tell()))
                        out = out.close()
            if out is not None:
                done.append((name, records, out.tell()))
        finally:
            if out is not None:
                out.close()
        columns = list(zip(*done)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["file", "records", "bytes"]
        )

    files = f"{folder}/_files"
    chosen.mapInArrow(write, FILES).write.parquet(files)
    return pages.sparkSession.read.schema(FILES).parquet(files)


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives, one file after another in each task.

    ``payload`` is null for revisits; their length and digest are those of the page they refer to.
    """

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits and digits != "None" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.bool_()]
        names = [x.split()[0] for x in RECORDS.split(", ")]

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for name in batch.column("file").to_pylist():
                held, size = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None) as file:
                    for head, block in read_records(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        whole, said = head["warc-type"] == "response", head["warc-payload-digest"].removeprefix("sha1:")
                        held.append((
                            number(head.get("warc-record-id")), head.get("warc-target-uri"), head["warc-type"],
                            number(head.get("warc-refers-to")), int(_headers(http)["content-length"]), said,
                            payload if whole else None, digest(payload) == said if whole else None,
                        ))
                        size += len(block)
                        if size > 8 << 20:
                            yield batch_of(held)
                            held, size = [], 0
                if held:
                    yield batch_of(held)

    tasks = max(1, files.count())
    return files.select("file").repartition(min(tasks, 100_000), "file").mapInArrow(read, RECORDS)
