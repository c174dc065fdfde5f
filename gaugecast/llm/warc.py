"""Web archives: pages written as WARC files and read back record by record.

Every record is a gzip member of its own.  Equal payloads are stored once: the
page with the smallest id keeps the response, the others become revisit records
that name it.  The reader goes through a file once, inflating it piece by piece,
frames records by their content length, and checks each record's digests.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.shared_files import new_files, open_folder

READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def header_block(first: str, fields: dict[str, str]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit keeps the response's HTTP headers and leaves out the payload."""
    revisit = refers_to is not None
    http = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        **({"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(header_block("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def inflated_members(source) -> Iterator[bytes]:
    """The content of each gzip member of a stream, in order."""
    unpacker, content, data = zlib.decompressobj(31), [], source.read(READ_BYTES)
    while data:
        content.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(content)
            unpacker, content = zlib.decompressobj(31), []
        data = data or source.read(READ_BYTES)
    if content:
        raise ValueError("the archive ends within a record")


def headers_of(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def read_record(member: bytes) -> dict:
    """A record's fields and payload; raises if its length or a digest is wrong."""
    fields, rest = headers_of(member)
    length = int(fields["Content-Length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} has a wrong content length")
    http, payload = headers_of(block)
    revisit = fields["WARC-Type"] == "revisit"
    for name, data in (("WARC-Block-Digest", block), *([] if revisit else [("WARC-Payload-Digest", payload)])):
        if fields[name] != f"sha1:{sha1_base32(data)}":
            raise ValueError(f"record {fields['WARC-Record-ID']} has a wrong {name}")
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, url, payload, refers_to``: the page whose response holds an equal payload, null for responses.

    Equal payloads are counted by digest before any join, so one that fills a
    third of the table costs a row per task; only repeated ones are joined back,
    and the join may split them.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = pages.where(F.length("payload") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    joined = pages.join(first.where("copies > 1").drop("copies"), "digest", "left")
    return joined.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives: ``archive, records``.

    A null html is an empty payload.  Payloads of ``min_bytes`` or more that
    are equal are stored once.  A page id on several rows with one payload gives
    a response for each.  No rows give no archive.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, records = f"part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        first = next(batches, None)
        if first is None:
            return
        with new_files(folder, name) as (out,):
            while first is not None:
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in first.columns)):
                    out.write(write_record(page_id, url, payload, refers_to))
                records += first.num_rows
                first = next(batches, None)
        if records:
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

    return mark_revisits(pages, min_bytes).mapInArrow(write, "archive string, records long")


def read_archives(spark: SparkSession, folder: str, archives: list[str]) -> DataFrame:
    """The records of the named archives, one task per file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_folder(folder)
        for name in (n for b in batches for n in b["archive"].to_pylist()):
            with filesystem.open_input_stream(f"{path}/{name}", compression=None) as source:
                rows, size = [], 0
                for member in inflated_members(source):
                    rows.append(read_record(member))
                    size += len(member)
                    if size > 16 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)

    names = spark.createDataFrame([(a,) for a in archives], "archive string").repartition(max(len(archives), 1), "archive")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return names.mapInArrow(read, schema)
