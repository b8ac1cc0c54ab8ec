"""WARC archives of web pages: a writer, and a reader that splits archives among tasks.

Every record is a gzip member of its own. Reading tasks take byte ranges: each
looks for gzip magic, accepts a place only if a WARC header can be decoded
there, and reads the records that start inside its range to their end.
Archives are reached through ``pyarrow.fs``, so the folder may be any address
that it knows, as long as all executors share it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved, shared_folder, small_side

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
FILE_BYTES = 1 << 30
MOST_TASKS = 20_000      # beyond, a task reads several ranges
_READ = 1 << 20
_RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary, intact boolean")


def _record(row: dict) -> bytes:
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if row["record_type"] == "response" else b"")
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if row["uri"]:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["uri"]))
    if row["record_type"] == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{row['refers_to']}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id, record_type, uri, refers_to, sha1, payload`` rows; returns the ``path, length`` of each file.

    A file counts only once its task has ended: what a failed or repeated attempt leaves is not in
    the returned table.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, path, size = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(path, compression=None)
                record = _record(row)
                out.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pylist([{"path": path, "length": size}])
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "length": size}])

    return saved(records.select("record_id", "record_type", "uri", "refers_to", "sha1", "payload")
                 .mapInArrow(write, "path string, length long"))


def _parsed(raw: bytes) -> dict:
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    body = rest[:int(fields.get("content-length", 0))]
    http, _, payload = body.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    length = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    full = kind != "revisit"
    return {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind,
            "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": len(payload) if full or not length else int(length[1]),
            "payload": payload if full else None,
            "intact": base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest if full and digest else None}


def records_starting_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded members that hold WARC records and start in ``[start, end)``."""
    at = start
    while at < end:
        file.seek(at)
        window = file.read(min(_READ, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        if found < 0 or at + found >= end:
            at += max(1, len(window) - len(MAGIC) + 1)
            continue
        at += found
        file.seek(at)
        member, raw, used = zlib.decompressobj(31), bytearray(), 0
        try:
            while not member.eof:
                piece = file.read(_READ if raw else 4096)
                if not piece:
                    break
                used += len(piece)
                raw += member.decompress(piece)
                if len(raw) >= 7 and not raw.startswith(b"WARC/1."):
                    break
        except zlib.error:
            raw = bytearray()
        if member.eof and raw.startswith(b"WARC/1."):
            yield bytes(raw)
            at += used - len(member.unused_data)
        else:
            at += 1


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of the archives in ``files`` (``path, length``).

    ``payload`` is null for revisits, whose ``payload_bytes`` is that of the page they repeat;
    ``intact`` says whether a payload matches its digest. Members that hold no whole WARC record are
    passed over.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary()), ("intact", pa.bool_())])
        for batch in batches:
            for split in batch.to_pylist():
                rows, size = [], 0
                with system.open_input_file(split["path"]) as file:
                    for raw in records_starting_in(file, split["start"], min(split["length"], split["start"] + split_bytes)):
                        rows.append(_parsed(raw))
                        size += len(raw)
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    splits = files.where("length > 0").select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    tasks = min(MOST_TASKS, max(1, splits.count()))
    return splits.repartitionByRange(tasks, "path", "start").mapInArrow(read, _RECORD)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One record per page (``page_id, url, html``); a repeated payload is stored once and revisited.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest ``page_id``
    keeps it. A null ``html`` is an empty payload. Of repeated rows with that ``page_id``, one keeps it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha1(payload).alias("sha1"), F.monotonically_increasing_id().alias("row"))
    same = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1", "page_id").agg(
        F.count("*").alias("n"), F.max("row").alias("row"))
    kept = same.groupBy(F.col("sha1").alias("_sha1")).agg(
        F.sum("n").alias("_n"), F.max(F.struct("page_id", "n", "row")).alias("_kept")).where("_n > 1")
    x = rows.join(small_side(saved(kept)), F.col("sha1") == F.col("_sha1"), "left")

    def name(page: Column, row: Column) -> Column:
        return F.concat_ws(":", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("none")), row.cast("string"))

    keeps = F.col("_kept").isNull() | (F.col("page_id").eqNullSafe(F.col("_kept.page_id"))
                                       & ((F.col("_kept.n") == 1) | (F.col("row") == F.col("_kept.row"))))
    return x.select(name(F.col("page_id"), F.col("row")).alias("record_id"),
                    F.when(keeps, "response").otherwise("revisit").alias("record_type"), F.col("url").alias("uri"),
                    F.when(~keeps, name(F.col("_kept.page_id"), F.col("_kept.row"))).alias("refers_to"), "sha1", "payload")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages of a table folder, read the archives back, and list what they hold."""
    folder = shared_folder(spark)
    files = write_archives(page_records(spark.read.parquet(f"{tables_dir}/pages.parquet")), folder)
    page = F.expr("try_cast(split(record_id, ':')[2] AS long)")
    refers = F.expr("try_cast(split(refers_to, ':')[2] AS long)")
    return read_archives(files, folder).select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                               refers.alias("refers_to"), "intact")
