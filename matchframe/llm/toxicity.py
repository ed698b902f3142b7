"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words are hashed to embedding rows.  Filters of one to three words slide over the text, each keeps its
strongest response anywhere in it (max pooling), and a logistic layer weighs these responses.  Because only
the strongest place of a filter gets a gradient, a training step costs little more than scoring.

Once trained, a filter's response to a word is a table lookup, so whole texts are scored with a few gathers
per word.  Scores depend on the text alone.  Every labelled text is used: four fifths are dealt out to tasks that
each fit a copy of the classifier, and the copies' weights are averaged; the others calibrate the scores and set a
threshold for each language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.arrays import FOLDED, PLAIN_WORD, blocks, flat_text, ragged, span_hashes, word_spans
from matchframe.operators.indexing import shared
from matchframe.sources.tables import read_table

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
FILTERS = 8            # per width
DIMENSIONS = 12
EPOCHS = 5
BATCH = 128
SHARD_TEXTS = 15_000   # labelled texts that one copy is fitted to, about
SLICES = 32            # parts in which the copies' weights are averaged
LEAST_TEXTS = 4        # texts that must hold a word for its log-odds to count
THRESHOLD = 0.3


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding row of every word and the words per text."""
    starts, ends, counts = word_spans(data, offsets, PLAIN_WORD)
    return (span_hashes(data, starts, ends, FOLDED) >> np.uint64(48)).astype(np.int32), counts


class Classifier:
    """Hashed embeddings, filters of several widths with max pooling, and a logistic layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = {w: rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
        for w in WIDTHS:  # start from filters that see the first dimension, which holds each word's log-odds
            self.filters[w][:, 0] = np.abs(self.filters[w][:, 0]) + 0.2
        self.out = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias, self.scale, self.shift = np.float32(-1.0), 1.0, 0.0

    def start_from_odds(self, seen: np.ndarray, total: np.ndarray) -> None:
        """First embedding dimension: smoothed log-odds that a text with the word is toxic, from the toxic and clean texts with each word and in all."""
        total = np.maximum(total, 1)
        odds = np.log((seen[0] + 0.5) / (total[0] + 1)) - np.log((seen[1] + 0.5) / (total[1] + 1)) - np.log((total[1] + 1) / (total[0] + 1))
        # rarer words would only tell the training texts apart
        self.words[:, 0] = np.where(seen[0] + seen[1] >= LEAST_TEXTS, 0.3 * odds, 0)

    def weights(self) -> np.ndarray:
        """All trained numbers in one row."""
        return np.concatenate([self.words.ravel(), *(self.filters[w].ravel() for w in WIDTHS), self.out, [self.bias]]).astype(np.float32)

    def set_weights(self, row: np.ndarray) -> None:
        parts = np.split(row.astype(np.float32), np.cumsum([self.words.size, *(self.filters[w].size for w in WIDTHS), self.out.size]))
        self.words = parts[0].reshape(self.words.shape)
        self.filters = {w: part.reshape(self.filters[w].shape) for w, part in zip(WIDTHS, parts[1:])}
        self.out, self.bias = parts[-2], parts[-1][0]

    def pooled(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Strongest response of every filter in every text; 0 where none is positive."""
        ends = np.cumsum(counts)
        room = np.repeat(ends, counts) - np.arange(len(buckets))
        result = np.zeros((len(counts), len(WIDTHS) * FILTERS), np.float32)
        for n, w in enumerate(WIDTHS):
            rows = np.flatnonzero(counts >= w)
            if not len(rows):
                continue
            tables = self.words @ self.filters[w] if not hasattr(self, "tables") else self.tables[w]
            size = len(buckets) - w + 1
            response = tables[0][buckets[:size]]
            for j in range(1, w):
                response += tables[j][buckets[j:j + size]]
            response[room[:size] < w] = 0  # windows must lie in one text
            first = (ends - counts)[rows]
            # texts too short for the filter lie between the others; their zeros do no harm
            result[rows, n * FILTERS:(n + 1) * FILTERS] = np.maximum(np.maximum.reduceat(response, first, axis=0), 0)
        return result

    def freeze(self) -> "Classifier":
        """Tabulate the filters' responses to every word for scoring."""
        self.tables = {w: (self.words @ self.filters[w]).astype(np.float32) for w in WIDTHS}
        return self

    def scores(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        raw = self.pooled(buckets, counts) @ self.out + self.bias
        return 1 / (1 + np.exp(-(self.scale * raw.astype(np.float64) + self.shift)))

    def fit(self, buckets: np.ndarray, counts: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Adagrad over shuffled batches of whole texts."""
        rng = np.random.default_rng(seed)
        starts = np.cumsum(counts) - counts
        past = {k: np.full(v.shape, 1e-3, np.float32) for k, v in [("words", self.words), ("out", self.out), *self.filters.items()]}
        past_bias = 1e-3
        for _ in range(EPOCHS):
            order = rng.permutation(np.flatnonzero(counts >= max(WIDTHS)))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                ids = buckets[ragged(starts[rows], counts[rows])]
                vectors, ends = self.words[ids], np.cumsum(counts[rows])
                peaks, pooled = {}, np.empty((len(rows), len(WIDTHS), FILTERS), np.float32)
                for n, w in enumerate(WIDTHS):
                    size = len(ids) - w + 1
                    response = vectors[:size] @ self.filters[w][0]
                    for j in range(1, w):
                        response += vectors[j:j + size] @ self.filters[w][j]
                    spans = list(zip((ends - counts[rows]).tolist(), (ends - w + 1).tolist()))
                    peaks[w] = np.array([a + response[a:b].argmax(axis=0) for a, b in spans])
                    pooled[:, n] = np.maximum(response[peaks[w], np.arange(FILTERS)], 0)
                flat = pooled.reshape(len(rows), -1)
                error = (1 / (1 + np.exp(-(flat @ self.out + self.bias))) - labels[rows]).astype(np.float32) / len(rows)
                back = (error[:, None] * self.out * (flat > 0)).reshape(pooled.shape)
                steps = np.zeros_like(vectors)
                for n, w in enumerate(WIDTHS):
                    for j in range(w):
                        place = peaks[w] + j
                        slope = np.einsum("rfd,rf->df", vectors[place], back[:, n])
                        np.add.at(steps, place, back[:, n][:, :, None] * self.filters[w][j].T[None])
                        past[w][j] += slope**2
                        self.filters[w][j] -= 0.05 * slope / np.sqrt(past[w][j])
                slope = flat.T @ error
                past["out"] += slope**2
                self.out -= 0.05 * slope / np.sqrt(past["out"])
                past_bias += error.sum()**2
                self.bias -= np.float32(0.05 * error.sum() / np.sqrt(past_bias))
                moved = np.flatnonzero(np.abs(steps).sum(axis=1))
                rows_of, inverse = np.unique(ids[moved], return_inverse=True)
                slope = np.zeros((len(rows_of), DIMENSIONS), np.float32)
                np.add.at(slope, inverse, steps[moved])
                past["words"][rows_of] += slope**2
                self.words[rows_of] -= 0.02 * slope / np.sqrt(past["words"][rows_of])

    def calibrate(self, raw: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Platt scaling of raw scores by Newton steps, so that scores are probabilities in the corpus."""
        x, theta = np.stack([raw, np.ones_like(raw)], axis=1), np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            slope = x.T @ (weights * (p - labels)) + 1e-3 * (theta - [1, 0])
            curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            theta = theta - np.clip(np.linalg.solve(curve, slope), -2, 2)
        self.scale, self.shift = max(theta[0], 1e-3), theta[1]


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Cutoff with the best F1; THRESHOLD where a language has too few labels of a class."""
    if min(weights[labels == 1].sum(), weights[labels == 0].sum()) < 20:
        return THRESHOLD
    order = np.argsort(-scores)
    hit, all_ = np.cumsum((weights * labels)[order]), np.cumsum(weights[order])
    f1 = 2 * hit / (all_ + (weights * labels).sum())
    return float(scores[order][np.argmax(f1)])


def _buckets_of(batches):
    """mapInArrow function: word buckets of every text, two bytes each."""
    for block in blocks(batches):
        buckets, counts = word_buckets(*flat_text(block.column("text")))
        ends, data = np.cumsum(counts), buckets.astype(np.uint16).tobytes()
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("lang"), pa.array([data[2 * a:2 * b] for a, b in zip((ends - counts).tolist(), ends.tolist())], pa.binary())],
            ["doc_id", "lang", "words"])


def _words(column) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and words per text of a column of ``_buckets_of``."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), np.uint16).astype(np.int32), np.array([len(t) // 2 for t in texts], np.int64)


def _texts_with_words(batches):
    """mapInArrow function: toxic and clean texts with each word; all texts stand under -1."""
    seen = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        buckets, counts = _words(batch.column("words"))
        toxic = batch.column("toxic").to_numpy() == 1
        pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * BUCKETS + buckets)
        for n, mask in enumerate((toxic, ~toxic)):
            seen[n, :-1] += np.bincount(pairs[mask[pairs // BUCKETS]] % BUCKETS, minlength=BUCKETS)
            seen[n, -1] += mask.sum()
    found = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(np.where(found == BUCKETS, -1, found)), pa.array(seen[0, found]), pa.array(seen[1, found])], ["word", "toxic", "clean"])


def train(docs: DataFrame, labels: DataFrame) -> tuple[Classifier, dict]:
    """Fit a classifier to all texts of ``docs`` that ``labels`` (doc_id, toxic) marks; find each language's threshold.

    Every fifth text, by a hash of its id, calibrates.  Rows without text or label are left out.  Without any toxic or any clean text the
    classifier keeps its starting weights.  Words travel as two bytes each, so the texts themselves are not shuffled.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    kind = dict(docs.dtypes)["doc_id"]
    rows = shared(docs.where("text is not null").select("doc_id", "text", "lang").mapInArrow(_buckets_of, f"doc_id {kind}, lang string, words binary")
                  .join(usable.hint("merge"), "doc_id"))  # as many labels as texts: too many to send to every task
    order = F.xxhash64(F.lit(5), "doc_id")
    fitted, held = rows.where(F.pmod(order, F.lit(5)) != 0), rows.where(F.pmod(order, F.lit(5)) == 0)
    model = Classifier()
    found = fitted.select("words", "toxic").mapInArrow(_texts_with_words, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic"), F.sum("clean")).toPandas().to_numpy(np.int64)
    seen = np.zeros((2, BUCKETS + 1), np.int64)
    seen[:, found[:, 0]] = found[:, 1:].T  # -1 is the last place
    if not seen[:, -1].all():
        return model, {}
    model.start_from_odds(seen[:, :-1], seen[:, -1])
    start = docs.sparkSession.sparkContext.broadcast(model)
    shards = max(1, round(int(seen[:, -1].sum()) / SHARD_TEXTS))

    def fit(table):
        table = table.sort_by([("order", "ascending")])
        copy = Classifier()
        copy.set_weights(start.value.weights())
        copy.fit(*_words(table.column("words")), table.column("toxic").to_numpy())
        parts = np.array_split(copy.weights(), SLICES)
        return pa.table({"slice": pa.array(range(SLICES), pa.int32()), "texts": pa.array([table.num_rows] * SLICES, pa.int64()), "weights": pa.array([p.tobytes() for p in parts])})

    def average(table):
        total, texts = 0.0, table.column("texts").to_numpy()
        for n, part in zip(texts, table.column("weights")):
            total = total + n * np.frombuffer(part.as_py(), np.float32).astype(np.float64)
        return pa.table({"slice": table.column("slice")[:1], "weights": [(total / texts.sum()).astype(np.float32).tobytes()]})

    copies = (fitted.select(F.pmod(F.shiftright(order, 8), F.lit(shards)).alias("shard"), order.alias("order"), "words", "toxic").repartition(8 * shards, "shard")
              .groupBy("shard").applyInArrow(fit, "slice int, texts long, weights binary"))
    slices = copies.groupBy("slice").applyInArrow(average, "slice int, weights binary").collect()
    model.set_weights(np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(slices, key=lambda r: r["slice"])]))
    fixed = docs.sparkSession.sparkContext.broadcast(model.freeze())

    def respond(batches):
        for batch in batches:
            raw = fixed.value.pooled(*_words(batch.column("words"))) @ fixed.value.out + fixed.value.bias
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(np.round(raw.astype(np.float64), 2))], ["lang", "toxic", "raw"])

    # responses to two digits, so that their number stays small whatever the corpus
    tally = held.select("lang", "toxic", "words").mapInArrow(respond, "lang string, toxic int, raw double").groupBy("lang", "toxic", "raw").count().toPandas().sort_values(["lang", "raw", "toxic"])
    raw, marks, weights, langs = (tally[c].to_numpy() for c in ("raw", "toxic", "count", "lang"))
    model.calibrate(raw, marks, weights)
    scores = 1 / (1 + np.exp(-(model.scale * raw + model.shift)))
    thresholds = {lang: best_threshold(*(x[langs == lang] for x in (scores, marks, weights))) for lang in pd.unique(langs) if lang is not None}
    return model, thresholds


def score_texts(docs: DataFrame, model: Classifier, thresholds: dict) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang) with its score, its language's threshold and the verdict.

    Null and empty texts get the score of a text without any response; unknown languages use THRESHOLD.
    """
    shared_model = docs.sparkSession.sparkContext.broadcast(model.freeze())

    def run(batches):
        for block in blocks(batches):
            scores = shared_model.value.scores(*word_buckets(*flat_text(block.column("text"))))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("lang"), pa.array(scores)],
                                             ["doc_id", "lang", "score"])

    scored = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, score double")
    limit = F.lit(THRESHOLD)
    if thresholds:  # one entry per language of the labelled texts
        limit = F.coalesce(F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])[F.col("lang")], limit)
    return scored.withColumn("threshold", limit).withColumn("toxic", F.col("score") >= F.col("threshold"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a classifier fitted to the labels outside the held-out quarter."""
    docs = read_table(spark, root, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    model, thresholds = train(docs, labels.where(fold != 2))
    return score_texts(docs, model, thresholds).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.col("threshold").alias("language_threshold"),
        F.col("toxic").alias("flagged"))
