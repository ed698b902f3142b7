"""Text quality from a convolutional network over bytes, trained in numpy.

A text is laid out in cells of 16 bytes.  Every two neighbouring cells form a chunk, so chunks of 32 bytes overlap by half and cover the whole
text.  Each byte is a learned vector; a cell also knows how much of it repeats the bytes a fixed distance before, which no sum over byte values could tell.
Filters look at whole chunks, keep their strongest response in the text (max pooling), and a logistic layer makes them one probability.

Only the strongest chunks get a gradient, so a training step costs little more than scoring.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.arrays import blocks, flat_text
from matchframe.sources.tables import read_table

CELL = 16
DIMENSIONS = 8
FILTERS = 24
REPEAT_DISTANCES = range(1, 29)
SLICE_CELLS = 1 << 13       # cells handled at a time
STEPS = 900
BATCH = 64
SAMPLE = 2500               # labelled texts of each class used for training, at most
LONGEST_SAMPLE = 1 << 19    # bytes of a text used for training, at most
THRESHOLD = 0.3


def cells_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in cells (each text followed by an empty one), how much of each cell repeats (in fours), and the first cell of each text."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // CELL)) + 1
    firsts = np.r_[0, np.cumsum(counts)]
    flat = np.zeros(firsts[-1] * CELL, np.uint8)
    for to, a, b in zip((firsts[:-1] * CELL).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        flat[to:to + b - a] = data[a:b]
    filled, best = flat != 0, np.zeros(firsts[-1], np.uint8)
    same = np.zeros(len(flat), bool)
    for far in REPEAT_DISTANCES:
        same[:far] = False
        np.equal(flat[far:], flat[:-far], out=same[far:])
        same &= filled
        # eight bytes of 0 or 1 are added up by one multiplication
        eights = same.view(np.uint64) * np.uint64(0x0101010101010101) >> np.uint64(56)
        np.maximum(best, (eights[::2] + eights[1::2]).astype(np.uint8), out=best)
    return flat.reshape(-1, CELL), best.astype(np.float32) / 4, firsts


class ByteNetwork:
    """Byte vectors, filters over chunks of two cells with max pooling, and a logistic layer."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        width = CELL * DIMENSIONS + 1
        self.bytes = rng.normal(0, 0.5, (256, DIMENSIONS)).astype(np.float32)
        self.bytes[0] = 0
        self.filters = rng.normal(0, 0.1, (2, width, FILTERS)).astype(np.float32)  # for a chunk's first and second cell
        self.shifts = np.zeros(FILTERS, np.float32)
        self.out = np.where(np.arange(FILTERS) % 2, 0.2, -0.2).astype(np.float32)
        self.bias, self.scale, self.shift = np.float32(0), 1.0, 0.0

    def inputs(self, cells: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return np.concatenate([self.bytes[cells].reshape(len(cells), -1), repeats[:, None]], axis=1)

    def pooled(self, cells: np.ndarray, repeats: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in every text, and the chunk that gave it."""
        texts = len(firsts) - 1
        best = np.full((texts, FILTERS), -np.inf, np.float32)
        place = np.zeros((texts, FILTERS), np.int64)
        both = np.concatenate(list(self.filters), axis=1)
        for at in range(0, len(cells) - 1, SLICE_CELLS):
            end = min(at + SLICE_CELLS, len(cells) - 1)
            sides = self.inputs(cells[at:end + 1], repeats[at:end + 1]) @ both
            response = sides[:-1, :FILTERS] + sides[1:, FILTERS:]
            low, high = np.searchsorted(firsts, at, "right") - 1, np.searchsorted(firsts, end, "left")
            for n in range(low, high):  # a text's last cell is empty and starts no chunk
                a, b = max(firsts[n], at) - at, min(firsts[n + 1] - 1, end) - at
                if b > a:
                    top = response[a:b].argmax(axis=0)
                    value = response[a + top, np.arange(FILTERS)]
                    more = value > best[n]
                    best[n, more], place[n, more] = value[more], (at + a + top)[more]
        return np.maximum(best + self.shifts, 0), place

    def raw(self, cells: np.ndarray, repeats: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return (self.pooled(cells, repeats, firsts)[0] @ self.out + self.bias).astype(np.float64)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(*cells_of(data, offsets)) + self.shift, -50, 50)))

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 3) -> None:
        """Adam over shuffled batches of whole texts."""
        rng = np.random.default_rng(seed)
        laid = [cells_of(*_joined([t])) for t in texts]
        weights = {"bytes": self.bytes, "filters": self.filters, "shifts": self.shifts, "out": self.out}
        mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        order = np.zeros(0, np.int64)
        for step in range(1, STEPS + 1):
            if len(order) < BATCH:
                order = np.r_[order, rng.permutation(len(texts))]
            rows, order = order[:BATCH], order[BATCH:]
            cells, repeats = (np.concatenate([laid[r][k] for r in rows]) for k in (0, 1))
            firsts = np.r_[0, np.cumsum([len(laid[r][1]) for r in rows])]
            peaks, place = self.pooled(cells, repeats, firsts)
            error = (1 / (1 + np.exp(-(peaks @ self.out + self.bias))) - labels[rows]).astype(np.float32) / len(rows)
            back = error[:, None] * self.out * (peaks > 0)
            slopes = {"out": peaks.T @ error + 1e-4 * self.out, "shifts": back.sum(axis=0), "bytes": np.zeros_like(self.bytes),
                      "filters": np.empty_like(self.filters)}
            for side in (0, 1):
                at = (place + side).ravel()
                seen = self.inputs(cells[at], repeats[at]).reshape(*place.shape, -1)
                slopes["filters"][side] = np.einsum("rfd,rf->df", seen, back) + 1e-4 * self.filters[side]
                moved = back[:, :, None] * self.filters[side][:-1].T[None]
                index = cells[at].ravel()
                for d in range(DIMENSIONS):
                    slopes["bytes"][:, d] += np.bincount(index, moved.reshape(-1, DIMENSIONS)[:, d], 256)
            slopes["bytes"][0] = 0
            rate = 0.01 * min(1, 2 * (1 - step / (STEPS + 1)))
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            self.bias -= np.float32(rate * 5 * error.sum())

    def calibrate(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> None:
        """Make scores probabilities in the corpus: a logistic fit of the labels to the raw outputs."""
        raw = self.raw(*cells_of(*_joined(texts)))
        x, theta = np.stack([raw, np.ones_like(raw)], axis=1), np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            slope = x.T @ (weights * (p - labels)) + 1e-2 * (theta - [1, 0])
            curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            theta = theta - np.clip(np.linalg.solve(curve, slope), -1, 1)
        self.scale, self.shift = max(theta[0], 1e-3), theta[1]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)


def train(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit a network to the texts of ``docs`` that ``labels`` (doc_id, quality) marks 1 (good) or 0.

    At most SAMPLE labels of each class are used, chosen by a hash of their id, with their whole texts; every fifth text calibrates.  An id
    with both labels, a null text and one of more than LONGEST_SAMPLE bytes are left out; of texts with one id the least is taken.
    Without any good or any bad text the network keeps its starting weights.
    """
    usable = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most"))
    sizes = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    parts = [usable.where(F.col("quality") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for c in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # at most 2 * SAMPLE rows
    rows = (docs.where(F.octet_length("text") <= LONGEST_SAMPLE).select("doc_id", "text").join(chosen, "doc_id")
            .groupBy("doc_id", "quality").agg(F.min("text").alias("text")).toPandas())
    rows = rows.sort_values("doc_id", kind="stable").sample(frac=1, random_state=1)
    network = ByteNetwork()
    if rows["quality"].nunique() < 2:
        return network
    texts, marks = [t.encode() for t in rows["text"]], rows["quality"].to_numpy()
    weights = np.array([sizes[c] / min(sizes[c], SAMPLE) for c in marks])
    held = np.arange(len(rows)) % 5 == 0
    network.fit([t for t, h in zip(texts, held) if not h], marks[~held])
    network.calibrate([t for t, h in zip(texts, held) if h], marks[held], weights[held])
    return network


def score_texts(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id and score of every row of ``docs``; null texts score as empty ones, repeated rows alike."""
    shared_network = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for block in blocks(batches, max_bytes=1 << 20):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(shared_network.value.scores(*flat_text(block.column("text"))))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a network fitted to the labels outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    network = train(docs, read_table(spark, root, "labels").select("doc_id", "quality").where(fold != 0))
    return score_texts(docs, network).select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
                                             (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
