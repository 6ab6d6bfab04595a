"""Web pages as WARC archives, and archives rewritten so that any record can be read alone.

Crawlers often leave archives compressed as one gzip stream, which must be inflated from its
start to reach a record. ``split_members`` inflates each such file once, rewrites every record
as a gzip member of its own and notes where it lies in an offset index beside the archives.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Archives are read and inflated in steps of so many bytes; readers get runs of records of about RUN_BYTES.
STEP_BYTES, RUN_BYTES = 1 << 20, 16 << 20
_END = b"\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of a binary column in bare upper-case base 32. Five hexadecimal digits are four of base 32."""
    digest = F.sha1(data)
    digits = F.concat(*[F.lpad(F.conv(digest.substr(5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id`` a whole number, ``url``, ``html``)
    to archives in the folder ``path``, each one gzip stream.

    The payload is the html in UTF-8; null gives an empty one. Of records with equal payloads of
    ``least_bytes`` or more, that with the smallest page_id is a response and the others are
    revisits, which refer to it and leave the payload out. Rows that share that smallest id are
    all responses, as are rows without an id. Line breaks in a url become spaces, and a null url
    is left out. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    first = (known.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"))
    revisits = (known.join(first, ["digest", "bytes"]).where("page_id > refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    rows = (pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
            .join(revisits, ["page_id", "digest"], "left"))
    again = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"))
    length = F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length("payload"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(line("WARC-Refers-To", urn(F.col("refers_to"))), line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", length.cast("string")), F.lit("\r\n"))
    record = F.concat(head, http, F.when(again, "").otherwise(F.col("payload").cast("string")))
    (rows.select(record.alias("record")).write.option("compression", "gzip").option("lineSep", _END.decode()).text(path))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark gives it (``file:/a`` has one slash), and the path in it."""
    scheme, colon, rest = uri.partition(":")
    if colon and not rest.startswith("//"):
        uri = f"{scheme}://{rest}"
    return fs.FileSystem.from_uri(uri)


def _fields(head: bytes) -> dict[str, str]:
    """The fields of a record's or response's head by lower-case name."""
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def inflate_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of a gzip-compressed archive with its fields, as the archive is read once
    from start to end. At most one record and one step of the archive are held at a time."""
    inflater, data, at, need = zlib.decompressobj(31), bytearray(), 0, 0
    fields: dict[str, str] = {}
    while step := stream.read(STEP_BYTES):
        while step:
            data += inflater.decompress(step)
            step = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)
            while True:
                if not need:
                    head = data.find(_END, at)
                    if head < 0:
                        break
                    fields = _fields(data[at:head])
                    need = head - at + len(_END) + int(fields["content-length"]) + len(_END)
                if len(data) - at < need:
                    break
                yield fields, bytes(data[at:at + need])
                at, need = at + need, 0
            del data[:at]
            at = 0
    if data:
        raise ValueError("the archive ends within a record")


def split_members(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive in the folder ``source`` with one gzip member a record, to files in
    ``target``, and return the offset index: ``archive``, ``offset``, ``length``, ``record_id``.

    The index is a Parquet table in ``target``. It names only files of tasks that succeeded: a
    task that runs twice writes a file of its own each time.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                archive = f"{target}/{uuid.uuid4().hex}.warc.gz"
                (reads, read_path), (writes, write_path) = _open(path), _open(archive)
                at, places = 0, []
                with reads.open_input_stream(read_path, compression=None) as old, \
                        writes.open_output_stream(write_path, compression=None) as new:
                    for fields, record in inflate_records(old):
                        deflater = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = deflater.compress(record) + deflater.flush()
                        new.write(member)
                        places.append((archive, at, len(member), fields["warc-record-id"]))
                        at += len(member)
                if places:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*places)], ["archive", "offset", "length", "record_id"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    if "://" not in target and not target.startswith("file:"):
        target = f"file:{target}"
    fs_target, folder = _open(target)
    fs_target.create_dir(folder, recursive=True)
    index = archives.mapInArrow(rewrite, "archive string, offset long, length long, record_id string")
    index.write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def read_records(index: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the records of an offset index, many tasks to an archive.

    Per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for a
    revisit, ``refers_to``. The payload of a response is measured and its digest is checked; a
    revisit states those of the page it refers to. ``payload`` is added on request, null for revisits.
    """
    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return None if digits in ("", "none") else int(digits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, archive = None, None
        for batch in batches:
            rows, size = [], 0
            for place in batch.to_pylist():
                if place["archive"] != archive:
                    archive = place["archive"]
                    system, path = _open(archive)
                    opened = system.open_input_file(path)
                record = zlib.decompress(opened.read_at(place["length"], place["offset"]), 31)
                head, _, block = record.partition(_END)
                fields = _fields(head)
                http, _, payload = block[:-len(_END)].partition(_END)
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                row = {"page_id": number(fields["warc-record-id"]), "record_type": fields["warc-type"], "payload_digest": digest,
                       "refers_to": number(fields.get("warc-refers-to")), "payload_bytes": len(payload), "payload": None}
                if row["record_type"] == "revisit":
                    row["payload_bytes"] = int(_fields(http)["content-length"])
                elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{archive} at {place['offset']}: the payload does not have its digest")
                elif with_payload:
                    row["payload"], size = payload, size + len(payload)
                rows.append(row)
                if size >= RUN_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload)
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload
    run = F.expr(f"offset div {RUN_BYTES}")
    return (index.repartition("archive", run).sortWithinPartitions("archive", "offset")
            .select("archive", "offset", "length").mapInArrow(read, columns))
