"""Conversion of legacy ARC web archives to WARC, and a reader of WARC archives.

An ARC file opens with a version block that names the fields of the record
header lines to come; each header line ends with the length of the document
after it. The converter follows those declared fields and lengths and makes up
what WARC needs besides: record ids, ISO timestamps, record types and payload
digests. Captures with equal payloads become one response and revisits of it.

Archives are read and written by Spark, so they can lie in any store it knows.
Files may be gzipped as a whole or record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators.joins import sized_broadcast
from aerocase.session import work_location

# Header fields of ARC version 1 and 2, should a file lack its version block.
FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "archive string, number int, record_id string, uri string, captured string, http string, digest string"
PARSED = "record_id string, type string, uri string, captured string, refers_to string, http string, digest string, stated_digest string, payload_bytes bigint"
BATCH_BYTES = 4 << 20


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head with its closing blank line, and payload; a block that isn't HTTP is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def read_arc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, document) of each record of one ARC file.

    A last document cut short is given as far as it goes; a header line without
    a length ends the file.
    """
    names = FIELDS[b"1"].lower().split()
    while line := stream.readline():
        if not (line := line.strip()):
            continue
        if line.startswith(b"filedesc://"):
            version, _, fields = stream.read(int(line.rsplit(b" ", 1)[1])).partition(b"\n")
            names = (fields.split(b"\n")[0].strip() or FIELDS.get(version[:1], FIELDS[b"1"])).lower().split()
            continue
        values = line.rsplit(b" ", len(names) - 1)  # an address may hold blanks
        if len(values) < len(names) or not values[-1].isdigit():
            return
        yield {n.decode(): v.decode("utf-8", "replace") for n, v in zip(names, values, strict=True)}, stream.read(int(values[-1]))


def _record_id(archive: str, number: int, head: dict[str, str]) -> str:
    name = f"{archive.rsplit('/', 1)[-1]} {number} {head['url']} {head['archive-date']}"
    return f"urn:uuid:{uuid.UUID(bytes=hashlib.sha1(name.encode()).digest()[:16], version=5)}"


def _rows(schema: str, rows: Iterator[tuple], size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    held, total = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in held], kinds[k]) for i, (_, k) in enumerate(fields)], names=[n for n, _ in fields])

    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH_BYTES:
            yield batch()
            held, total = [], 0
    if held:
        yield batch()


def _files(batches) -> Iterator[list]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield [c[i].as_py() for c in batch.columns]


def _list_records(batches):
    def rows():
        for archive, content in _files(batches):
            for number, (head, document) in enumerate(read_arc(_opened(content))):
                http, payload = _split_http(document)
                yield archive, number, _record_id(archive, number, head), head["url"], head["archive-date"], http.decode("latin-1"), payload_digest(payload)

    return _rows(RECORDS, rows(), lambda r: 200 + len(r[5]))


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    """A WARC record without the two line ends that close it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _iso(date: str) -> str:
    """An ARC date, of which the end may be missing, as WARC writes it."""
    d = date + "00000101000000"[len(date) :] if len(date) < 14 else date
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _write_records(batches):
    def rows():
        for archive, content, revisits in _files(batches):
            first = {r["number"]: r for r in revisits or []}
            info = f"software: aerocase\r\ndescription: converted from {archive.rsplit('/', 1)[-1]}\r\n".encode()
            yield (warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{_record_id(archive, -1, {'url': '', 'archive-date': ''})}>", "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"}, info),)
            for number, (head, document) in enumerate(read_arc(_opened(content))):
                http, payload = _split_http(document)
                of = first.get(number)
                fields = {
                    "WARC-Type": "revisit" if of else "response" if http else "resource",
                    "WARC-Record-ID": f"<{_record_id(archive, number, head)}>",
                    "WARC-Date": _iso(head["archive-date"]),
                    "WARC-Target-URI": head["url"],
                    "WARC-IP-Address": head.get("ip-address", ""),
                    "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                    "WARC-Refers-To": f"<{of['refers_to']}>" if of else "",
                    "WARC-Profile": REVISIT_PROFILE if of else "",
                    "Content-Type": "application/http; msgtype=response" if http else head.get("content-type", ""),
                }
                yield (warc_record(fields, http if of else document),)

    return _rows("record binary", rows(), lambda r: len(r[0]))


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select(F.col("path").alias("archive"), "content")


def write_records(records: DataFrame, folder: str, separator: str) -> None:
    """One binary column as gzipped archives, one for each partition, with ``separator`` after each record."""
    records.select(F.col(records.columns[0]).cast("string")).write.option("lineSep", separator).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def convert_arcs(spark: SparkSession, arcs: str, warcs: str, rank: Column | None = None) -> None:
    """Write the ARC files of folder ``arcs`` as WARC files to the new folder ``warcs``.

    Of captures with equal payloads the one with the smallest ``rank`` is the
    response: an expression over uri, captured, http, archive and number, by
    default the earliest capture. Ties go to the smaller record id. A folder
    without archives gives one without records.
    """
    listing = work_location(spark, "arc-records")
    _archives(spark, arcs).mapInArrow(_list_records, RECORDS).write.parquet(listing)
    order = F.struct((rank if rank is not None else F.struct("captured", "archive", "number")).alias("rank"), "record_id")
    records = spark.read.parquet(listing)
    first = records.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", F.col("first.record_id").alias("refers_to"))
    revisits = (
        records.join(sized_broadcast(first), "digest")
        .where(F.col("record_id") != F.col("refers_to"))
        .groupBy("archive")
        .agg(F.collect_list(F.struct("number", "refers_to")).alias("revisits"))
    )
    converted = _archives(spark, arcs).join(sized_broadcast(revisits), "archive", "left")
    write_records(converted.mapInArrow(_write_records, "record binary"), warcs, "\r\n\r\n")


def read_warc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of each record of one WARC file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warcs(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record but warcinfo, with digest and length of the payload that it holds."""

    def parse(batches):
        def rows():
            for _, content in _files(batches):
                for f, block in read_warc(_opened(content)):
                    if f["warc-type"] != "warcinfo":
                        http, payload = _split_http(block)
                        ids = [f.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to")]
                        stated = f.get("warc-payload-digest", "").rpartition(":")[2] or None
                        yield ids[0], f["warc-type"], f.get("warc-target-uri"), f.get("warc-date"), ids[1], http.decode("latin-1"), payload_digest(payload), stated, len(payload)

        return _rows(PARSED, rows(), lambda r: 300 + len(r[5]))

    return _archives(spark, folder).mapInArrow(parse, PARSED)
