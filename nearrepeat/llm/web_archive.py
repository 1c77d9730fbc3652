"""Web archives packaged as ZIP files: written from pages, and read record by record in place.

An archive holds stored (not compressed) members: ``archive/data.warc.gz`` with
one gzip member per WARC record, and ``indexes/index.cdxj`` with each record's
offset and length. The reader takes the ZIP directory from the file's end, finds
the stored members and reads only the byte ranges it needs.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.llm.textarrays import slices
from nearrepeat.operators.components import stored

ARCHIVE_BYTES = 16 << 20
LEAST_SHARED_BYTES = 100
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD = "urn:nearrepeat:page:"
RECORDS = ("record_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
           "payload_length long, payload binary")
END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"


def record(kind: str, page: int, uri: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{RECORD}{page}>", "WARC-Date": date,
            "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
            "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if kind == "revisit":
        head |= {"WARC-Refers-To": f"<{RECORD}{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of one record."""
    head, _, rest = (gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    bare = lambda k: fields[k].strip("<>") if k in fields else None
    return {"record_type": fields["WARC-Type"], "record_id": bare("WARC-Record-ID"), "refers_to": bare("WARC-Refers-To"),
            "target_uri": fields.get("WARC-Target-URI"), "payload_digest": fields.get("WARC-Payload-Digest"),
            "payload_length": int(length[1]) if length else None,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's data, by the central directory (ZIP64 too)."""
    tail_at = max(0, size - 65_600)  # the end record, a comment of up to 65,535 bytes and the ZIP64 locator
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rindex(END)
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20:end - 16] == LOCATOR64 and end >= 20:
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        end64 = file.read(56)
        if end64[:4] != END64:
            raise ValueError("broken ZIP64 directory")
        count, length, start = struct.unpack_from("<QQQ", end64, 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("broken ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<HH", extra)
            if tag == 1:  # 64-bit values, for those fields only that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        if method == 0:
            file.seek(offset)
            local = file.read(30)
            if local[:4] != LOCAL:
                raise ValueError(f"no member at the place given for {name}")
            found[name] = offset + 30 + sum(struct.unpack_from("<HH", local, 26)), packed
        at += 46 + name_size + extra_size + comment_size
    return found


def opened(path: str) -> tuple[BinaryIO, int]:
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner), system.get_file_info(inner).size


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) as archives under ``folder``/archives; returns their paths.

    Of pages with the same payload of at least 100 bytes, the one with the smallest
    id is written whole and the others refer to it. A null html or url is empty;
    other columns are ignored. ``folder`` is a URI that all executors can write.
    """
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    own = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    own = own.withColumn("digest", F.sha2("html", 256))
    firsts = own.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs twice writes other files; only those of the run that counts are listed.
        task = TaskContext.get()
        stem, n = f"{folder}/archives/{task.partitionId()}-{task.taskAttemptId()}", 0
        data, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            system, path = fs.FileSystem.from_uri(f"{stem}-{n}.wacz")
            system.create_dir(path.rpartition("/")[0])
            with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                archive.writestr(DATA, data.getbuffer())
                archive.writestr(INDEX, "".join(index))
            return pa.record_batch({"path": [f"{stem}-{n}.wacz"]})

        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                again = row["first"] is not None and row["first"] != row["page_id"]
                packed = gzip.compress(record(
                    "revisit" if again else "response", row["page_id"], row["url"], row["html"].encode(), row["digest"], row["first"], date), mtime=0)
                entry = {"offset": str(data.tell()), "length": str(len(packed)), "filename": "data.warc.gz", "url": row["url"]}
                index.append(f"{RECORD}{row['page_id']} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n")
                data.write(packed)
                if data.tell() > ARCHIVE_BYTES:
                    yield close()
                    data, index, n = io.BytesIO(), [], n + 1
        if index:
            yield close()

    return stored(spark, own.join(firsts, "digest", "left").mapInArrow(write, "path string"), f"{folder}/list")


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives in column ``path``, each read by its byte range.

    First the indexes are read, then the records, dealt evenly to tasks however
    large an archive is. Members must be stored; data without an index entry isn't read.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                file, size = opened(path)
                with file:
                    found = members(file, size)
                    ranges = []
                    for name, (at, length) in found.items():
                        if name.startswith("indexes/") and name.endswith(".cdxj"):
                            file.seek(at)
                            for line in file.read(length).decode().splitlines():
                                entry = json.loads(line[line.index("{"):])
                                base = found["archive/" + entry["filename"]][0]
                                ranges.append((base + int(entry["offset"]), int(entry["length"])))
                yield pa.record_batch({"path": pa.array([path] * len(ranges), pa.string()),
                                       "first": pa.array([r[0] for r in ranges], pa.int64()),
                                       "length": pa.array([r[1] for r in ranges], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [f.split() for f in RECORDS.split(", ")]
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(k, pa.string())) for n, k in fields])
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("path", "first", "length"))))
        for path, ranges in groupby(rows, key=lambda r: r[0]):
            file, _ = opened(path)
            with file:
                out, size = [], 0
                for _, at, length in ranges:
                    file.seek(at)
                    out.append(parsed(file.read(length)))
                    size += length
                    if size > 1 << 20:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, size = [], 0
                yield pa.RecordBatch.from_pylist(out, schema)

    ranges = paths.select("path").repartition("path").mapInArrow(locate, "path string, first long, length long")
    dealt = ranges.repartition("path", F.expr("first div 4194304")).sortWithinPartitions("path", "first")
    return dealt.mapInArrow(read, RECORDS)
