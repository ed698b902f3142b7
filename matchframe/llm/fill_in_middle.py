"""Fill-in-the-middle: texts cut at two units and put in another order, so that a model learns to write what lies between.

A unit is a run of ASCII letters or any other single character.  A text is stored as independent Zstandard frames with the units and characters
before each.  A cut decompresses the one frame that it falls into; the frames between cuts are taken over as they are.
The output is again a list of frames, so that checksums and readers stream it, and a very long text never lies in memory twice.
"""

from __future__ import annotations

from bisect import bisect_right
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.arrays import blocks, flat_text
from matchframe.sources.tables import read_table

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN_PERCENT, SPM_PERCENT = 10, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_CHARACTER = np.ones(256, bool)  # first bytes of characters
_CHARACTER[128:192] = False

_pack, _unpack = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every unit; the first byte of all counts as one."""
    letter, starts = _LETTER[data], _CHARACTER[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


class StoredText:
    """A text in frames, with the units and characters before each frame and, last, in all."""

    def __init__(self, text: bytes, frame_bytes: int = FRAME_BYTES):
        self.frames, self.units, self.chars = [], [0], [0]
        at, inside = 0, False  # inside: the frame before ended with a letter
        while at < len(text):
            end = at + frame_bytes
            while end < len(text) and not _CHARACTER[text[end]]:
                end += 1
            raw = text[at:end]
            data = np.frombuffer(raw, np.uint8)
            goes_on = inside and bool(_LETTER[data[0]])
            self.frames.append(_pack.compress(raw))
            self.units.append(self.units[-1] + int(np.count_nonzero(unit_starts(data))) - goes_on)
            self.chars.append(self.chars[-1] + int(np.count_nonzero(_CHARACTER[data])))
            at, inside = end, bool(_LETTER[data[-1]])

    def place(self, unit: int) -> tuple[int, int, int]:
        """Frame and byte at which a unit begins, and the characters before it."""
        if unit >= self.units[-1]:
            return len(self.frames), 0, self.chars[-1]
        n = bisect_right(self.units, unit) - 1
        data = np.frombuffer(_unpack.decompress(self.frames[n]), np.uint8)
        starts = np.flatnonzero(unit_starts(data))
        # a frame may begin inside a unit of the one before
        at = int(starts[unit - self.units[n] + len(starts) - (self.units[n + 1] - self.units[n])])
        return n, at, self.chars[n] + int(np.count_nonzero(_CHARACTER[data[:at]]))


class FrameWriter:
    """Puts bytes and ready frames one after the other; ``frames`` holds (data, bytes of text)."""

    def __init__(self):
        self.frames, self.open = [], []

    def text(self, raw: bytes) -> None:
        if raw:
            self.open.append(raw)
            if sum(map(len, self.open)) >= FRAME_BYTES:
                self.close()

    def frame(self, data: bytes) -> None:
        self.close()
        self.frames.append((data, zstandard.frame_content_size(data)))

    def part(self, stored: StoredText, first: tuple, last: tuple) -> None:
        """The stored text between two places; only frames that are cut are decompressed."""
        (a, from_byte, _), (b, to_byte, _) = first, last
        for n in range(a, min(b + 1, len(stored.frames))):
            start, end = from_byte if n == a else 0, to_byte if n == b else None
            if end == 0:
                break
            if not start and end is None and len(stored.frames) > 1:
                self.frame(stored.frames[n])
            else:
                self.text(_unpack.decompress(stored.frames[n])[start:end])

    def close(self) -> list[tuple[bytes, int]]:
        if self.open:
            raw = b"".join(self.open)
            self.frames.append((_pack.compress(raw), len(raw)))
            self.open = []
        return self.frames


def rearrange(doc_id, text: bytes) -> tuple[int, str, int | None, int | None, list[tuple[bytes, int]]]:
    """Units, form, characters of prefix and middle, and the output's frames.

    The cuts and the form follow from a hash of the id alone.
    """
    stored, out = StoredText(text), FrameWriter()
    n = stored.units[-1]
    digest = sha256(b"1:%s" % (b"" if doc_id is None else str(doc_id).encode())).digest()
    h1, h2, h3, h4 = (int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12))
    start, end = stored.place(0), stored.place(n)
    if not n or h3 % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        out.part(stored, start, end)
        return n, "plain", None, None, out.close()
    low, high = (stored.place(k) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    parts = {PREFIX: (start, low), MIDDLE: (low, high), SUFFIX: (high, end)}
    form = "spm" if h4 % 100 < SPM_PERCENT else "psm"
    for mark in ORDER[form]:
        out.text(mark)
        out.part(stored, *parts[mark])
    return n, form, low[2], high[2] - low[2], out.close()


def stream(frames: list[tuple[bytes, int]], first: int = 0, last: int | None = None):
    """Bytes first .. last - 1 of a framed text, frame by frame; frames outside are skipped unread."""
    at = 0
    for data, size in frames:
        if at + size > first and (last is None or at < last):
            raw = _unpack.decompress(data)
            yield raw[max(0, first - at):size if last is None else max(0, last - at)]
        at += size


def restore(frames: list[tuple[bytes, int]], form: str):
    """The text that an output was made from, in pieces."""
    if form == "plain":
        yield from stream(frames)
        return
    places, tail, at = [], b"", 0
    for raw in stream(frames):
        window = tail + raw
        while len(places) < 3:
            hit = window.find(ORDER[form][len(places)])
            if hit < 0:
                break
            places.append(at - len(tail) + hit)
            tail, at, window = b"", places[-1] + 3, window[hit + 3:]
        at += len(window) - len(tail)
        tail = window[-2:]  # a mark may lie across two frames
    parts = {mark: (a + 3, b) for mark, a, b in zip(ORDER[form], places, [*places[1:], None])}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from stream(frames, *parts[mark])


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) rearranged: doc_id, n (units), form (plain, psm or spm), prefix_chars, middle_chars, frames.

    Concatenated, the decompressed frames are the output.  Null and empty texts stay plain and have no frames; repeated rows give equal outputs;
    a null id is hashed as an empty one.
    """
    def run(batches):
        for block in blocks(batches):
            data, offsets = flat_text(block.column("text"))
            raw = data.tobytes()
            rows = [rearrange(i, raw[a:b]) for i, a, b in zip(block.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())]
            n, form, prefix, middle, frames = zip(*rows)
            flat = [f for row in frames for f in row]
            items = pa.StructArray.from_arrays([pa.array([f[0] for f in flat], pa.binary()), pa.array([f[1] for f in flat], pa.int64())], ["data", "size"])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(row) for row in frames])], pa.int32()), items)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n long, form string, prefix_chars long, middle_chars long, frames array<struct<data: binary, size: long>>")


def output_digests(outputs: DataFrame) -> DataFrame:
    """SHA-256 of each output and of the text restored from it, in place of the frames."""
    def digest(pieces):
        total = sha256()
        for raw in pieces:
            total.update(raw)
        return total.hexdigest()

    def run(batches):
        for batch in batches:
            frames = [[(f["data"], f["size"]) for f in row] for row in batch.column("frames").to_pylist()]
            forms = batch.column("form").to_pylist()
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([digest(stream(f)) for f in frames], pa.string()),
                                              pa.array([digest(restore(f, form)) for f, form in zip(frames, forms)], pa.string())],
                                             [*columns, "output_sha256", "restored_sha256"])

    columns = [c for c in outputs.columns if c != "frames"]
    types = dict(outputs.dtypes)
    return outputs.mapInArrow(run, ", ".join(f"{c} {types[c]}" for c in columns) + ", output_sha256 string, restored_sha256 string")


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents; digests of the outputs and of the texts restored from them."""
    return output_digests(fill_in_middle(read_table(spark, root, "documents")))
