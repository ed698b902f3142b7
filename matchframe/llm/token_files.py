"""Token-id files: a corpus as fixed-width packed ids with random access.

Every id takes the fewest bits that hold the vocabulary.  A segment is a byte string of its own:

    magic "TIDS", then little-endian u32: bits per id, ids per block, number of documents, number of blocks
    u64 first id of each document in the segment, and the number of ids
    u64 byte offset of each block from the end of this header
    blocks of packed ids, each padded to a whole byte

A document is read by unpacking only the blocks that it touches, and a block is unpacked with array
operations.  Segments lie in a Parquet dataset, so Spark writes them atomically to any store; they hold a
few megabytes of text each, in ascending document order.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.arrays import blocks, flat_text, ragged, span_hashes
from matchframe.operators.indexing import ensure_checkpoint_dir
from matchframe.sources.tables import read_table

MAGIC = b"TIDS"
BLOCK_IDS = 1 << 16
SEGMENT_BYTES = 4 << 20   # text in a segment
CACHED_WORDS = 1 << 21    # distinct words whose ids a worker remembers


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, lowest bit first, padded to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits)) & 1, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return (flat.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write_segment(ids: np.ndarray, counts: np.ndarray, vocabulary: int) -> bytes:
    """A segment of documents with ``counts`` ids each; ids lie below ``vocabulary``."""
    bits = max(1, (vocabulary - 1).bit_length())
    packed = [pack(ids[at:at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
    sizes = np.array([len(x) for x in packed], np.int64)
    head = np.array([bits, BLOCK_IDS, len(counts), len(packed)], "<u4").tobytes()
    return b"".join([MAGIC, head, np.r_[0, np.cumsum(counts)].astype("<u8").tobytes(),
                     (np.cumsum(sizes) - sizes).astype("<u8").tobytes(), *packed])


class Segment:
    """Read access to a segment's documents."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token-id segment")
        self.bits, self.block_ids, self.documents, self.n_blocks = map(int, np.frombuffer(data, "<u4", 4, 4))
        self.bounds = np.frombuffer(data, "<u8", self.documents + 1, 20).astype(np.int64)
        at = 20 + 8 * (self.documents + 1)
        self.offsets = np.frombuffer(data, "<u8", self.n_blocks, at).astype(np.int64) + at + 8 * self.n_blocks
        self.data = data

    def block(self, n: int) -> np.ndarray:
        count = min(self.block_ids, int(self.bounds[-1]) - n * self.block_ids)
        end = self.offsets[n + 1] if n + 1 < self.n_blocks else len(self.data)
        return unpack(self.data[self.offsets[n]:end], self.bits, count)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids first .. last - 1 of the segment."""
        if first >= last:
            return np.zeros(0, np.uint32)
        a, b = first // self.block_ids, (last - 1) // self.block_ids
        joined = np.concatenate([self.block(n) for n in range(a, b + 1)])
        return joined[first - a * self.block_ids:last - a * self.block_ids]

    def document(self, n: int) -> np.ndarray:
        return self.ids(int(self.bounds[n]), int(self.bounds[n + 1]))


class WordEncoder:
    """Encodes texts with a byte-level tokenizer from the tokenizers library, each distinct word once.

    Such a tokenizer never joins the end of a word with the white space after it, so a text can be cut there
    and the ids of its pieces put together.  It is cut only before ASCII white space that follows a
    character known not to be white space; everything else stays in one piece.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of the words seen so far
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.array([len(x) for x in found], np.int64)
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        self.flat = np.concatenate([self.flat, np.array([i for x in found for i in x], np.int32)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.starts, self.lengths = (
            np.insert(a, at, b) for a, b in ((self.known, hashes), (self.starts, starts), (self.lengths, lengths)))

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every row, each followed by ``end_id``, and the number of ids per row."""
        rows = len(offsets) - 1
        white = (data == 32) | ((data >= 9) & (data <= 13))
        graphic = (data > 32) & (data < 127)
        # the second byte of a two-byte character from U+00C0 on
        graphic[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        cut = np.zeros(len(data), bool)
        cut[1:] = white[1:] & graphic[:-1]
        cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(cut)
        ends = np.r_[starts[1:], len(data)]
        hashes, sample, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.r_[self.known, np.uint64(0)][at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            self.learn(hashes[new], [raw[a:b].decode("utf-8", "replace")
                                     for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
            at = np.searchsorted(self.known, hashes)
        lengths = self.lengths[at][word]
        flat = self.flat[ragged(self.starts[at][word], lengths)]
        bounds = np.r_[0, np.cumsum(lengths)][np.searchsorted(starts, offsets)] + np.arange(rows + 1)
        out = np.full(len(flat) + rows, end_id, np.int32)
        inside = np.ones(len(out), bool)
        inside[bounds[1:] - 1] = False
        out[inside] = flat
        return out, np.diff(bounds)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The tokenizer, loaded once per worker process."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every text of ``docs`` and write the ids below ``path`` in ascending doc_id order.

    Each document ends with ``end_id``; a null or empty text is that id alone.  Null ids come first; rows with
    equal ids stay next to each other.  An empty table gives an empty dataset.  Texts are dealt out by id range before they are encoded, so the work is even whatever their source.
    """
    def run(batches):
        encoder, before = word_encoder(tokenizer_file), 0
        part = TaskContext.get().partitionId()
        for block in blocks(batches, max_bytes=SEGMENT_BYTES):
            ids, counts = encoder.encode(*flat_text(block.column("text")), end_id)
            segment = write_segment(ids, counts, max(encoder.vocabulary, end_id + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("doc_id")),
                 pa.array([segment], pa.binary())],
                ["part", "before", "n_ids", "doc_ids", "segment"])
            before += len(ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(parts, "doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(run, f"part int, before bigint, n_ids bigint, doc_ids array<{dict(docs.dtypes)['doc_id']}>, segment binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token dataset: doc_id, start (ids of all documents before it), n_tokens and ids_crc32
    (checksum of the document's ids as little-endian unsigned 32-bit integers)."""
    stored = spark.read.parquet(path)

    def run(batches):
        for batch in batches:
            for part, before, docs, data in zip(*(batch.column(c) for c in ("part", "before", "doc_ids", "segment"))):
                segment = Segment(data.as_py())
                raw = segment.ids(0, int(segment.bounds[-1])).astype("<u4").tobytes()
                bounds = segment.bounds
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(sums), pa.int32()), docs.values, pa.array(bounds[:-1] + before.as_py()),
                     pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = dict(stored.dtypes)["doc_ids"][len("array<"):-1]
    rows = stored.select("part", "before", "doc_ids", "segment").mapInArrow(
        run, f"part int, doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
    # ids before each part: one row per written part
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return rows.join(F.broadcast(offsets), F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files in the session's shared folder and read them back.

    The tokenizer lies in ``tokenizer_dir`` (default: TOKENIZER_DIR).  The files stay there for later reads.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{ensure_checkpoint_dir(spark)}/token-ids-{uuid.uuid4()}"
    write_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), path, end_id=2)
    return read_tokens(spark, path)
