"""Web archives in ZIP packages: writing pages as WARC records, and reading records by range.

A package is a ZIP file that stores (does not compress) an archive member, in which every
record is a gzip member of its own, and an index member with a JSON line per record.  A
reader finds both through the ZIP directory, then reads any record with one range read
and without extracting anything.  Packages may be larger than 4 GB, and lie on any
storage that Arrow's file systems open.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import cut, run_folder, table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
END_OF_DIRECTORY, ZIP64_LOCATOR, ZIP64_END = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06"
ZIP64_FIELD = 1
FULL = 0xFFFFFFFF
# Bytes of a package whose records one task reads together.
READ_BYTES = 16 << 20
PLACES = "package string, offset bigint, length bigint"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page with the same one."""
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"]:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"])
    if page["refers_to"] is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def write_package(target: io.IOBase, pages: Iterator[dict], limit: int = PACKAGE_BYTES) -> int:
    """Write pages to one package until it holds ``limit`` bytes or they end; returns how many."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines, offset = [], 0
    with zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                data = gzip.compress(record(page, date), compresslevel=3, mtime=0)
                archive.write(data)
                lines.append(json.dumps({"offset": offset, "length": len(data), "url": page["url"]}))
                offset += len(data)
                if offset >= limit:
                    break
        package.writestr(INDEX, "\n".join(lines))
    return len(lines)


def _directory(file: pa.NativeFile) -> Iterator[tuple[str, int, int, int]]:
    """``(name, compression method, size, offset of the local header)`` of every member of a package."""
    total = file.size()
    tail_at = max(total - 22 - 0xFFFF, 0)
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(END_OF_DIRECTORY)
    if end < 0:
        raise ValueError("not a ZIP file: it has no directory")
    count, size, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if tail[end - 20:end - 16] == ZIP64_LOCATOR:
        (at,) = struct.unpack("<Q", tail[end - 12:end - 4])
        more = file.read_at(56, at)
        if more[:4] != ZIP64_END:
            raise ValueError("broken ZIP file: its 64-bit directory is not where it should be")
        count, size, start = struct.unpack("<QQQ", more[32:56])
    entries, at = file.read_at(size, start), 0
    for _ in range(count):
        method, = struct.unpack("<H", entries[at + 10:at + 12])
        sizes = list(struct.unpack("<II", entries[at + 20:at + 28]))  # compressed, full
        name_length, extra_length, comment_length = struct.unpack("<HHH", entries[at + 28:at + 34])
        offset, = struct.unpack("<I", entries[at + 42:at + 46])
        name = entries[at + 46:at + 46 + name_length].decode("utf-8", "replace")
        extra = entries[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == ZIP64_FIELD:  # holds, in this order, those of the three that did not fit
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
                full, packed = (next(wide) if s == FULL else s for s in reversed(sizes))
                sizes = [packed, full]
                offset = next(wide) if offset == FULL else offset
            extra = extra[4 + length:]
        yield name, method, sizes[0], offset
        at += 46 + name_length + extra_length + comment_length


def _data_offset(file: pa.NativeFile, header: int) -> int:
    """Where a member's data begins, after its local header."""
    name_length, extra_length = struct.unpack("<HH", file.read_at(4, header + 26))
    return header + 30 + name_length + extra_length


def record_places(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Offset in the package and length of every record that its indexes list."""
    members = {name: (method, size, at) for name, method, size, at in _directory(file)}
    archives = [name for name in members if name.startswith("archive/")]
    for name, (method, size, at) in members.items():
        if not name.startswith("indexes/"):
            continue
        data = file.read_at(size, _data_offset(file, at))
        if method == zipfile.ZIP_DEFLATED:
            data = zlib.decompress(data, -15)
        starts: dict[str, int] = {}
        for line in filter(None, data.decode().split("\n")):
            entry = json.loads(line[line.index("{"):])
            archive = f"archive/{entry['filename']}" if "filename" in entry else archives[0]
            if archive not in starts:
                if members[archive][0] != zipfile.ZIP_STORED:
                    raise ValueError(f"{archive} is compressed as a whole, so its records cannot be read by range")
                starts[archive] = _data_offset(file, members[archive][2])
            yield starts[archive] + int(entry["offset"]), int(entry["length"])


def parsed(data: bytes) -> dict:
    """The fields of one gzipped record; ``payload`` is None for a revisit."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
    number = lambda name: fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
    page = lambda name: int(number(name)) if number(name) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": length,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": payload if fields["WARC-Type"] == "response" else None}


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def _opened(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def _uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``(page_id, url, payload)`` rows as packages under ``folder``; returns their URIs as ``package``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is stored and the others refer to it.  A null payload is stored as an empty one.
    Ids may repeat or be null: a page refers to another only for the payload that both have.
    A task that runs again writes new files, and only those of the run that counted are returned.
    """
    target = _uri(folder)
    payload = F.coalesce("payload", F.lit(b""))
    pages = pages.select("page_id", "url", "payload", F.sha1(payload).alias("sha1"), F.length(payload).alias("bytes"))
    marks = cut(pages.select("page_id", "sha1", "bytes"))
    first = marks.where(F.col("bytes") >= min_revisit_bytes).groupBy("sha1", "bytes").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = marks.join(first, ["sha1", "bytes"]).where("refers_to is not null and not page_id <=> refers_to").select(
        F.col("page_id").alias("copy_id"), F.col("sha1").alias("copy_sha1"), F.col("bytes").alias("copy_bytes"),
        "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(target)
        system.create_dir(path, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        for row in rows:  # the first page of the next package
            name = f"{uuid.uuid4().hex}.wacz"
            with system.open_output_stream(f"{path}/{name}") as stream:
                write_package(stream, (page for part in ((row,), rows) for page in part))
            yield pa.RecordBatch.from_pydict({"package": [f"{target}/{name}"]})

    same = F.expr("page_id <=> copy_id and sha1 = copy_sha1 and bytes = copy_bytes")
    joined = pages.join(revisits, same, "left").select("page_id", "url", "payload", "refers_to")
    return cut(joined.mapInArrow(write, "package string"))


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in column ``package``: a row with the fields of ``RECORDS``.

    The records of one package are spread over tasks, so its size does not matter.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column(0).to_pylist():
                with _opened(package) as file:
                    places = list(record_places(file))
                if places:
                    offsets, lengths = zip(*places)
                    yield pa.RecordBatch.from_pydict({"package": [package] * len(places), "offset": offsets, "length": lengths})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, file = None, None
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for place in batch.slice(start, 500).to_pylist():
                    if place["package"] != package:
                        package, file = place["package"], _opened(place["package"])
                    rows.append(parsed(file.read_at(place["length"], place["offset"])))
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    places = cut(packages.select("package").mapInArrow(locate, PLACES))
    chunk = F.floor(F.col("offset") / READ_BYTES)
    # The rows here are small and the records they point to are not, so the bytes decide how many tasks read.
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = 2 * max(size // READ_BYTES, packages.sparkSession.sparkContext.defaultParallelism)
    return places.repartition(tasks, "package", chunk).sortWithinPartitions("package", "offset").mapInArrow(
        read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of ``pages`` and return what the archives hold, without the payloads."""
    pages = table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    packages = write_archives(pages, run_folder(spark, "archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
