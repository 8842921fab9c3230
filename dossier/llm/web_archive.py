"""Write pages to compressed WARC files and read such files back in parallel byte ranges.

Every record is a gzip member of its own. A page whose payload equals that of another page is
written as a revisit that refers to it, without the payload.

The reader cuts files into byte ranges. A task looks for the gzip magic from the start of its
range, accepts a place only if the member there decodes to a WARC header, and then reads record
after record; it owns the records that start inside its range, also the one that runs over its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.plans.lineage import cut_lineage, scratch_path
from dossier.plans.skew import join_grouped

RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20
MAGIC = b"\x1f\x8b\x08"
RECORD_ID = "urn:page:"
CAPTURED = "2020-01-01T00:00:00Z"

_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        # A line end inside an address would end the header early.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{RECORD_ID}{refers_to}>")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    whole = "\r\n".join(lines).encode("utf-8", "surrogateescape") + b"\r\n\r\n" + body + b"\r\n\r\n"
    return packer.compress(whole) + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html) and list the files (path, size).

    A null html counts as empty. Of equal payloads the row with the largest page_id is the response
    and the others revisit it. Each task writes a file under a name of its own, and only files of
    tasks that succeeded are listed, so what a lost task leaves behind is never read.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.expr("coalesce(cast(html as binary), X'')").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    responses = rows.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1")
    linked = join_grouped(rows, responses, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*batch.columns):
                    size += out.write(_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], names=["path", "size"])

    return cut_lineage(linked.mapInArrow(write, "path string, size bigint").where("size > 0"))


def _decoded_start(data: bytes) -> bytes:
    try:
        return zlib.decompressobj(31).decompress(data, 64)
    except zlib.error:
        return b""


def _members(source: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """The decompressed records that start from `start` up to before `stop`."""
    size = source.size()
    at, stop = start, min(stop, size)
    while at < stop:
        source.seek(at)
        window = source.read(min(READ_BYTES, size - at))
        found = window.find(MAGIC)
        while found >= 0 and at + found < stop:
            # A header may run over the window's end; then look at it from its own start.
            source.seek(at + found)
            if _decoded_start(source.read(4096)).startswith(b"WARC/"):
                break
            found = window.find(MAGIC, found + 1)
        if found >= 0:
            at += found
            break
        at += max(1, len(window) - len(MAGIC) + 1)
    while at < stop:
        source.seek(at)
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            data = source.read(READ_BYTES)
            if not data:
                raise ValueError(f"the record at byte {at} ends early")
            parts.append(member.decompress(data))
        at = source.tell() - len(member.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogateescape").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_ID)) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    length = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return (
        page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], length, digest,
        page("WARC-Refers-To"), None if revisit else payload,
    )


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """All records of the listed files (path, size), read in ranges of `range_bytes`.

    A damaged record raises an error that names its place. Without `payloads` they are checked
    against their digests and then left out.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.where("size > 0").select("path", starts.alias("start"))
    # One range a task: the ranges are few and each stands for much work.
    ranges = ranges.repartition(max(1, ranges.count()), "path", "start")
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = pyarrow.fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with system.open_input_file(name) as source:
                    for record in _members(source, start, start + range_bytes):
                        row = _parse(record)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(row[-1] or b"") if payloads else 0
                        if held > 4 << 20 or len(rows) == 4096:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return ranges.mapInArrow(read, _RECORD_SCHEMA)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in shared storage, read the archives back and describe each record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    files = write_archives(pages, scratch_path(spark, "archives"))
    return read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
