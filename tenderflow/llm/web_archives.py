"""Web archives in ZIP packages: writing pages as WARC records, and reading them back.

A package holds a stored (uncompressed) member of WARC records, each a gzip
member of its own, and a stored index with the byte range of every record. A
reader finds both through the ZIP directory and fetches single records by
range; nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm.tables import spread_join
from tenderflow.llm.words import chunks
from tenderflow.session import fresh_folder

PACKAGE_BYTES = 16 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PAGE_URN = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: dict, date: str) -> bytes:
    """A response record, or a revisit without payload if ``refers_to`` is set."""
    payload = (page["html"] or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = page["refers_to"] is not None
    block = head.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((page["url"] or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<{PAGE_URN}{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def package(pages: list[dict], date: str) -> bytes:
    """A ZIP package of the pages' records and their index, with a line break as comment."""
    records, index = io.BytesIO(), []
    for page in pages:
        pack = zlib.compressobj(1, wbits=31)
        data = pack.compress(warc_record(page, date)) + pack.flush()
        index.append(json.dumps({"offset": records.tell(), "length": len(data)}))
        records.write(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as target:
        target.writestr(RECORDS, records.getvalue())
        target.writestr(INDEX, "\n".join(index))
        target.comment = b"\n"
    return out.getvalue()


def directory(file: BinaryIO) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of every stored member, from the central directory.

    Reads only the directory and the members' headers, ZIP64 fields included.
    """
    size = file.seek(0, io.SEEK_END)
    start = max(0, size - 65_557)
    file.seek(start)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset):
        file.seek(start + end - 20)
        signature, _, place, _ = struct.unpack("<4sIQI", file.read(20))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory locator is missing")
        file.seek(place)
        count, length, offset = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(offset)
    entries, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, packed, full, name, extra, comment, header = struct.unpack_from("<10xH8xIIHHH8xI", entries, at)
        title = entries[at + 46 : at + 46 + name].decode()
        field, last = at + 46 + name, at + 46 + name + extra
        while field + 4 <= last:
            kind, width = struct.unpack_from("<HH", entries, field)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", entries, field + 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            field += 4 + width
        at = last + comment
        if method == 0:
            file.seek(header + 26)
            members[title] = (header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
    return members


def read_record(file: BinaryIO, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of the record in one byte range."""
    file.seek(offset)
    record = zlib.decompress(file.read(length), wbits=31)
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields |= {f"HTTP {k}": v for k, v in (x.split(": ", 1) for x in http.decode().split("\r\n")[1:])}
    return fields, payload


def read_package(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records of a package, one range at a time."""
    members = directory(file)
    base, _ = members[RECORDS]
    file.seek(members[INDEX][0])
    for line in file.read(members[INDEX][1]).splitlines():
        entry = json.loads(line)
        yield read_record(file, base + entry["offset"], entry["length"])


def write_packages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write pages as ZIP packages into a new shared folder and return the folder.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Of pages
    with equal payloads the one with the largest id becomes a response and the
    others revisit it; rows that repeat this id are responses as well. A null
    ``html`` is an empty payload. Spark's text writer stores one package per
    file and ends it with a line break, which is the package's comment.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "html", PACKAGE_BYTES):
                data = package(part.to_pylist(), date)
                yield pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], ["package"])

    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    last = rows.groupBy("digest").agg(F.max("page_id").alias("last"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    rows = spread_join(rows, last, ["digest"]).select("page_id", "url", "html", refers_to.alias("refers_to"))
    folder = fresh_folder(pages.sparkSession, "web-archives")
    packages = rows.mapInArrow(run, "package binary").select(F.col("package").cast("string"))
    packages.write.option("maxRecordsPerFile", 1).text(folder)
    return folder


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all packages in a folder.

    ``page_id``, ``record_type``, ``refers_to``, ``payload`` (null in a revisit),
    and ``payload_bytes`` and ``payload_digest`` of the full payload. Fails on a
    response whose payload does not have the digest that its header states.
    """

    def number(urn: str | None) -> int | None:
        value = (urn or "").removeprefix(f"<{PAGE_URN}").removesuffix(">")
        return int(value) if value not in ("", "None") else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, payload in read_package(pa.BufferReader(content.as_buffer())):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = fields["WARC-Type"] == "response"
                    if response and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                    rows.append(
                        {
                            "page_id": number(fields["WARC-Record-ID"]),
                            "record_type": fields["WARC-Type"],
                            "refers_to": number(fields.get("WARC-Refers-To")),
                            "payload": payload if response else None,
                            "payload_bytes": len(payload) if response else int(fields["HTTP Content-Length"]),
                            "payload_digest": digest,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
        ]
    )
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(
        run,
        "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string",
    )
