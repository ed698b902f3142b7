"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames.  A bundle ends with the seek table of the Zstandard
seekable format (a skippable frame, so any decompressor reads the bundle as one stream), and an index maps
every record to its frame and its place in it.  One record is read by decompressing one frame.

Pages with equal payloads are stored once: the page with the largest id is the response, the others are
revisit records that refer to it.  Bundles lie in a Parquet dataset next to their index, so Spark writes
them atomically to any store.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.arrays import blocks
from matchframe.operators.indexing import ensure_checkpoint_dir
from matchframe.sources.tables import read_table

FRAME_BYTES = 256 << 10   # records in a frame
BUNDLE_BYTES = 8 << 20    # payloads in a bundle
LEVEL = 3
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base-32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, date: str, payload: bytes, refers_to=None) -> bytes:
    """A response record, or with ``refers_to`` a revisit record: the response's headers without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    body = http + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """Headers (lower-case names), payload and payload length of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = {k.lower(): v for k, v in fields.items()}
    http, _, payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return {"headers": headers, "payload": payload, "payload_bytes": length}


def write_bundle(records: list[bytes]) -> tuple[bytes, list[tuple[int, int, int]]]:
    """A bundle and each record's (frame, offset in the decompressed frame, length)."""
    import zstandard

    packer = zstandard.ZstdCompressor(level=LEVEL)
    frames, table, index, held, size = [], [], [], [], 0

    def flush():
        nonlocal held, size
        if held:
            frames.append(packer.compress(b"".join(held)))
            table.append(struct.pack("<II", len(frames[-1]), size))
            held, size = [], 0

    for record in records:
        if size and size + len(record) > FRAME_BYTES:
            flush()
        index.append((len(frames), size, len(record)))
        held.append(record)
        size += len(record)
    flush()
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE)
    body = b"".join(table) + footer
    return b"".join(frames) + struct.pack("<II", SKIPPABLE, len(body)) + body, index


class Bundle:
    """Random access to a bundle's records by frame, offset and length."""

    def __init__(self, data: bytes):
        count, _, magic = struct.unpack("<IBI", data[-9:])
        if magic != SEEKABLE:
            raise ValueError("not a seekable bundle")
        self.data, at = data, 0
        self.frames = []
        for packed, size in struct.iter_unpack("<II", data[len(data) - 9 - 8 * count:-9]):
            self.frames.append((at, packed, size))
            at += packed
        self.open_frame = (-1, b"")

    def record(self, frame: int, offset: int, length: int) -> bytes:
        import zstandard

        if self.open_frame[0] != frame:
            at, packed, size = self.frames[frame]
            self.open_frame = frame, zstandard.ZstdDecompressor().decompress(self.data[at:at + packed], max_output_size=size)
        return self.open_frame[1][offset:offset + length]


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record in bundles below ``path``.

    ``date`` is the records' WARC-Date.  A null html is an empty payload, and empty payloads are equal to each other.  Rows that
    repeat the largest page_id of their payload are all responses; a row without page_id revisits the page that has one.
    An empty table gives an empty dataset.
    """
    # digests of payloads that occur more than once, counted before the shuffle within each task
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text"))
    repeated = (rows.select("page_id", F.sha1(F.col("text").cast("binary")).alias("same")).groupBy("same")
                .agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = (rows.withColumn("digest", F.sha1(F.col("text").cast("binary")))
              .join(repeated, F.col("digest") == F.col("same"), "left")
              .select("page_id", "url", "text", F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")), F.col("kept_id")).alias("refers_to")))
    id_type = dict(pages.dtypes)["page_id"]

    def run(batches):
        for block in blocks(batches, max_bytes=BUNDLE_BYTES):
            ids, urls, texts, others = (block.column(c).to_pylist() for c in ("page_id", "url", "text", "refers_to"))
            data, index = write_bundle([warc_record(i, u, date, t.encode(), o) for i, u, t, o in zip(ids, urls, texts, others)])
            frame, offset, length = zip(*index)
            entries = pa.StructArray.from_arrays(
                [block.column("page_id"), *[pa.array(x, pa.int32()) for x in (frame, offset, length)]],
                ["page_id", "frame", "offset", "length"])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), entries), pa.array([data], pa.binary())],
                ["records", "bundle"])

    marked.mapInArrow(run, f"records array<struct<page_id:{id_type},frame:int,offset:int,length:int>>, bundle binary").write.parquet(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    stored = spark.read.parquet(path)
    id_type = stored.schema["records"].dataType.elementType["page_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for entries, data in zip(batch.column("records"), batch.column("bundle")):
                bundle, rows = Bundle(data.as_py()), entries.as_py()
                read = [read_record(bundle.record(r["frame"], r["offset"], r["length"])) for r in rows]
                heads = [r["headers"] for r in read]
                yield pa.RecordBatch.from_arrays(
                    [entries.values.field("page_id"), pa.array([r["payload_bytes"] for r in read], pa.int64()),
                     pa.array([h["warc-payload-digest"].removeprefix("sha1:") for h in heads]),
                     pa.array([h["warc-type"] for h in heads]),
                     pa.array([h["warc-refers-to"][len("<urn:page:"):-1] if "warc-refers-to" in h else None for h in heads], pa.string())],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    found = stored.mapInArrow(run, f"page_id {id_type}, payload_bytes bigint, payload_digest string, record_type string, refers_to string")
    return found.withColumn("refers_to", F.col("refers_to").cast(id_type))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC bundles in the session's shared folder and read every record back."""
    path = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4()}"
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path)
