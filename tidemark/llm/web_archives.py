"""Conversion of legacy ARC archives to WARC, and reading of WARC archives.

An ARC file opens with a block that names its version and with it the fields of every record's header line.  The
converter reads each record by its declared length and gives it what WARC asks for: an identifier, a timestamp, a type
and digests.  Of records with one payload, the first is written whole and later ones as revisits of it.

Files are read and written by Spark, so they may lie wherever Spark reaches.  A task holds one archive at a time, and archives
are customarily cut at 100 MB.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
SOURCE_ID = b"x-source-id"
END = "\r\n\r\n"
PIECES = 16


class ArcRecord(NamedTuple):
    number: int
    fields: dict[str, str]
    http: bytes
    payload: bytes


def inflate(data: bytes) -> bytes:
    """``data`` without compression; gzip archives may have one member for each record."""
    if data[:2] != b"\x1f\x8b":
        return data
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data) + member.flush())
        data = member.unused_data
    return b"".join(out)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers and payload; a block without HTTP headers is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head, payload


def header(head: bytes, name: bytes) -> bytes | None:
    """Value of a header line, whatever the case of its name."""
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name:
            return value.strip()
    return None


def parse_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file of version 1 or 2; the first is the file's own description."""
    data, at, number, names = inflate(data), 0, 0, ARC_FIELDS[b"1"]
    while True:
        while data[at:at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(data):
            return
        end = data.index(b"\n", at)
        line = data[at:end].rstrip(b"\r")
        if number == 0:
            version = data[end + 1:end + 3].strip()
            if not line.startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ValueError("not an ARC file of version 1 or 2")
        values = line.decode("utf-8", "replace").rsplit(" ", (5 if number == 0 else len(names)) - 1)
        fields = dict(zip(ARC_FIELDS[b"1"] if number == 0 else names, values))
        length = int(fields["length"])
        block = data[end + 1:end + 1 + length]
        if len(block) < length:
            raise ValueError(f"record {number} is cut short: {len(block)} of {length} bytes")
        if number == 0:
            names = ARC_FIELDS[version]
        yield ArcRecord(number, fields, *split_http(block))
        at, number = end + 1 + length, number + 1


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(archive: str, number: int) -> str:
    """An identifier that a repeated conversion gives again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}>"


def timestamp(date: str) -> str:
    """The 14 digits of an ARC date as a WARC one; missing digits become the start of the period."""
    d = date[:14] + "00000101000000"[len(date[:14]):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


_SEEN = "archive string, number int, source_id long, id string, url string, date string, digest string, size long"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is needed to find equal payloads."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows = []
            for r in parse_arc(content.as_py()):
                if r.number:
                    source = header(r.http, SOURCE_ID)
                    rows.append((path, r.number, int(source) if source else None, record_id(path, r.number), r.fields["url"],
                                 timestamp(r.fields["date"]), digest(r.payload), len(r.payload)))
            types = (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 8, types)], [f.split()[0] for f in _SEEN.split(", ")])


def warc_record(archive: str, r: ArcRecord, original: dict | None) -> bytes:
    """One WARC record without the blank lines that end it."""
    kind = "warcinfo" if not r.number else "revisit" if original else "response" if r.http else "resource"
    block = r.http + b"\r\n\r\n" if original and r.http else b"" if original else r.http + b"\r\n\r\n" + r.payload if r.http else r.payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(archive, r.number)}", f"WARC-Date: {timestamp(r.fields['date'])}",
             f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Length: {len(block)}"]
    if r.number:
        source = header(r.http, SOURCE_ID)
        lines += [f"WARC-Target-URI: {r.fields['url']}", f"WARC-IP-Address: {r.fields['ip']}", f"WARC-Payload-Digest: sha1:{digest(r.payload)}",
                  f"Content-Type: {'application/http; msgtype=response' if r.http else r.fields['mime']}", f"X-Payload-Length: {len(r.payload)}"]
        lines += [f"X-Source-Id: {source.decode()}"] if source else []
    if original:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {original['id']}",
                  f"WARC-Refers-To-Target-URI: {original['url']}", f"WARC-Refers-To-Date: {original['date']}"]
        lines += [f"X-Refers-To-Source-Id: {original['source_id']}"] if original["source_id"] is not None else []
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def _convert(piece_bytes: int) -> Callable:
    """WARC records, put together in pieces of about ``piece_bytes``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, revisits in zip(batch["path"].to_pylist(), batch["content"], batch["revisits"].to_pylist()):
                originals = {r["number"]: r["first"] for r in revisits or ()}
                held, size = [], 0
                for r in parse_arc(content.as_py()):
                    record = warc_record(path, r, originals.get(r.number))
                    if held and size + len(record) > piece_bytes:
                        yield pa.record_batch([pa.array([END.encode().join(held)], pa.binary())], ["records"])
                        held, size = [], 0
                    held.append(record)
                    size += len(record)
                if held:
                    yield pa.record_batch([pa.array([END.encode().join(held)], pa.binary())], ["records"])
    return convert


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, least_revisit: int = 0, file_bytes: int = 128 << 20) -> None:
    """Write the ARC files of a folder as gzip-compressed WARC files in the new folder ``warc_path``.

    Payloads of ``least_revisit`` bytes or more are written once.  The record written whole is that with the smallest
    ``X-Source-Id`` among its HTTP headers, then the earliest.  Empty payloads count as equal.  A record that is cut short or
    a file of another format is an error.  A WARC file has at most about ``file_bytes`` before compression, or one
    larger record in place of each sixteenth of that.  Repeated rows and copies of a page are records of their own, and a folder
    with empty archives gives descriptions only.
    """
    archives = spark.read.format("binaryFile").load(arc_path).select("path", "content")
    seen = archives.mapInArrow(_describe, _SEEN)
    order = F.struct(F.col("source_id").isNull(), "source_id", "date", "archive", "number")
    first = (seen.where(F.col("size") >= least_revisit).groupBy("digest")
             .agg(F.min_by(F.struct("id", "url", "date", "source_id"), order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = (seen.where(F.col("size") >= least_revisit).join(first, "digest").where("id <> first.id").groupBy("archive")
                .agg(F.collect_list(F.struct("number", "first")).alias("revisits")))
    (archives.join(revisits, archives["path"] == revisits["archive"], "left").select("path", "content", "revisits")
     .mapInArrow(_convert(file_bytes // PIECES), "records binary").select(F.col("records").cast("string").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", PIECES).text(warc_path))


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields, in lower case, and block of each record."""
    data, at = inflate(data), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += 4


_READ = ("record_id string, record_type string, url string, date string, payload_digest string, payload_bytes long, source_id long, "
         "refers_to string, refers_to_source_id long")


def _read(with_payload: bool) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = lambda value: int(value) if value else None
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_warc(content.as_py()):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    payload, stated = split_http(block)[1], fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    if fields["warc-type"] != "revisit" and stated != digest(payload):
                        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"], stated,
                                 whole(fields.get("x-payload-length")), whole(fields.get("x-source-id")), fields.get("warc-refers-to"),
                                 whole(fields.get("x-refers-to-source-id")), payload))
                types = (*[pa.string()] * 5, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 10, types)]
                names = [*(f.split()[0] for f in _READ.split(", ")), "payload"]
                yield pa.record_batch(columns if with_payload else columns[:-1], names if with_payload else names[:-1])
    return read


def read_archives(spark: SparkSession, warc_path: str, with_payload: bool = False) -> DataFrame:
    """Records of the WARC files in a folder, each checked against its digest.  Revisits have no payload of their own."""
    return spark.read.format("binaryFile").load(warc_path).select("content").mapInArrow(
        _read(with_payload), _READ + (", payload binary" if with_payload else ""))
