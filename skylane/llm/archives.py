"""Converts ARC archives, the format before WARC, to WARC and reads both.

An ARC file begins with a version block that names the fields of its header lines; version 1
and 2 differ in them. A record is such a line and as many bytes as it declares. Records become
WARC responses with an identifier, a timestamp and digests made from what the ARC has; a payload
that several records share is stored once, in the one with the largest id, and the others
become revisits that refer to it.

Files are read whole, each by one task, in streams that hold a record at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: HTTP header with a record's own number.
ID_HEADER = "X-Record-Id"
END = "\r\n\r\n"
RECORD = "file string, number long, id long, url string, payload_bytes long, digest string"
WARC = "record string, record_type string, url string, date string, id long, payload_bytes long, digest string, refers string"


def opened(content: bytes) -> BinaryIO:
    """The bytes of a file that may be compressed, in one or many parts."""
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def exactly(file: BinaryIO, n: int, what: str) -> bytes:
    body = file.read(n)
    if len(body) < n:
        raise ValueError(f"{what} declares {n} bytes, but {len(body)} are left")
    return body


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by their names in the version block, and the bytes of each record."""
    file, names = opened(content), None
    for line in file:
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").split()
        body = exactly(file, int(values[-1]), "an ARC record")
        if names is None:
            if not values[0].startswith("filedesc:"):
                raise ValueError("an ARC file begins with a filedesc record")
            version, fields = body.decode("utf-8", "replace").splitlines()[:2]
            if version.split()[0] not in ("1", "2"):
                raise ValueError(f"unknown ARC version {version!r}")
            names = fields.split()
        elif len(values) != len(names):
            raise ValueError(f"{len(values)} header fields instead of {len(names)}")
        else:
            yield dict(zip(names, values)), body


def split_http(body: bytes) -> tuple[bytes, bytes, dict[str, str]]:
    """Head and payload of an HTTP response, and the head's fields; other bodies have no head."""
    if not body.startswith(b"HTTP/"):
        return b"", body, {}
    head, end, payload = body.partition(END.encode())
    pairs = (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])
    return head + end, payload, {k.strip().lower(): v.strip() for k, _, v in pairs}


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_urn(file: str, number: int) -> str:
    """The same identifier each time a record is converted, however often a task runs."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{number}')}>"


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return ("\r\n".join(lines) + END).encode() + block


def _rows(schema: str, rows: Callable) -> Callable:
    """A mapInArrow function that yields what ``rows`` makes of each input row."""
    names = [x.split()[0] for x in schema.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held, size = [], 0
                for out in rows(**row):
                    held.append(out)
                    size += 200 + sum(len(x) for x in out if isinstance(x, bytes))
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return run


def files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "content")


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """file, ``number`` in it, ``id`` (of ID_HEADER, or null), url and the payload's size and digest."""
    def rows(file, content):
        for number, (fields, body) in enumerate(arc_records(content)):
            _, payload, head = split_http(body)
            own = head.get(ID_HEADER.lower())
            yield file, number, own and int(own), fields["URL"], len(payload), sha1(payload)

    return files(spark, folder).mapInArrow(_rows(RECORD, rows), RECORD)


def arc_to_warc(spark: SparkSession, arc: str, warc: str) -> None:
    """Converts all ARC files of a folder into one WARC file each in a new folder."""
    found = read_arc(spark, arc).select("digest", "file", "number", F.struct("id", "file", "number").alias("at"))
    first = found.groupBy("digest").agg(F.max("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (found.join(first, "digest").where("at <> first").groupBy("file")
                .agg(F.collect_list(F.struct("number", F.col("first.file").alias("to"), F.col("first.number").alias("at"))).alias("revisits")))

    def rows(file, content, revisits):
        repeats = {x["number"]: record_urn(x["to"], x["at"]) for x in revisits or ()}
        name = file.rpartition("/")[2]
        yield warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": record_urn(file, -1), "WARC-Date": "1970-01-01T00:00:00Z",
                           "Content-Type": "application/warc-fields"}, f"description: converted from {name}\r\n".encode()),
        for number, (fields, body) in enumerate(arc_records(content)):
            head, payload, _ = split_http(body)
            date = fields["Archive-date"].ljust(14, "0")
            out = {
                "WARC-Type": "revisit" if number in repeats else "response" if head else "resource",
                "WARC-Record-ID": record_urn(file, number), "WARC-Target-URI": fields["URL"],
                "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                "WARC-IP-Address": fields["IP-address"], "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
                "Content-Type": "application/http; msgtype=response" if head else fields["Content-type"]}
            if number in repeats:
                out |= {"WARC-Refers-To": repeats[number], "WARC-Truncated": "length",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                body = head
            yield warc_record(out | {"WARC-Block-Digest": f"sha1:{sha1(body)}"}, body),

    records = files(spark, arc).join(revisits, "file", "left").mapInArrow(_rows("record binary", rows), "record binary")
    # The text writer adds the two line ends that close a record and leaves its bytes as they are.
    records.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(warc)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records with a target URI. Digests of what is stored are checked; size and digest
    of a revisit's payload are those that its headers state."""
    def rows(file, content):
        stream = opened(content)
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{file}: no record begins with {line[:40]!r}")
            fields = {}
            while (line := stream.readline()).strip():
                key, _, value = line.decode("utf-8", "replace").partition(":")
                fields[key.strip()] = value.strip()
            block = exactly(stream, int(fields["Content-Length"]), "a WARC record")
            if "WARC-Target-URI" not in fields:
                continue
            head, payload, http = split_http(block)
            digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
            if sha1(block) != fields["WARC-Block-Digest"].removeprefix("sha1:") or not revisit and sha1(payload) != digest:
                raise ValueError(f"{file}: {fields['WARC-Record-ID']} does not match its digest")
            own = http.get(ID_HEADER.lower())
            yield (fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"], own and int(own),
                   int(http["content-length"]) if revisit else len(payload), digest, fields.get("WARC-Refers-To"))

    return files(spark, folder).mapInArrow(_rows(WARC, rows), WARC)
