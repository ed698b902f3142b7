"""Score texts with a bitwise language model: logistic mixing of context predictors.

Every byte is predicted bit by bit.  Several contexts (the byte before it, the three before it, the whole
beginning of the word) each look up how often the next bit was 1, leaning on the shorter context where they have
seen little.  A logistic mixer, whose weights are chosen by how well the longest context is known, combines their
log-odds; an adaptive map corrects the mixer's remaining bias.  The bits' probabilities multiply to that of the
text, as in a compressor of that family.

These contexts lie within words.  The corpus is therefore reduced to blocks of distinct words with counts, and both
training and scoring touch each distinct beginning of a block's words once.  The word before is a context for
the whole word: what followed it in training is weighed against the word's own probability.

Counts of contexts, words and word pairs over the whole corpus are summed in hash buckets, and every block gets
back those that it asked for.  What the model knows grows with the corpus and is never in one place.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.arrays import FOLDED, HASH_BYTES, SPACED_WORD, blocks, flat_text, gram_hashes, mixed, powers, ragged, span_hashes, word_spans
from matchframe.operators.indexing import shared
from matchframe.sources.tables import read_table

BLOCK_TEXT = 16 << 20      # text whose distinct words are kept together
REACH = (1, 3)             # bytes that the shorter contexts see
ORDERS = len(REACH) + 1    # these and the word so far
LEAN = (1, 2, 2)           # sightings that the next shorter context's opinion is worth
PAIRS = ORDERS             # kind of the keys of word pairs, after those of the contexts
PAIR_BITS = 12             # bits of a pair's key beyond those that number the corpus: one new pair in 4,096 is taken for another
PRIORS = 2.0 ** np.arange(20)  # sightings that a word's own probability may be worth after another word
GATES = 8                  # mixer weights: four levels of sightings, with and without both bits seen
LEVELS = 24                # steps of the correcting map
CHUNK = 1 << 15            # bytes predicted at a time
BUCKET_KEYS = 1 << 20      # words or contexts that a task sums at a time, about
END = np.uint64(1)         # stands for the end of a text
SPACE, STOP = 32, 255      # bytes that end a word and a text; no byte inside a word is like them


# --- the model -------------------------------------------------------------------------------------------

def context_keys(flat: np.ndarray, lengths: np.ndarray):
    """Keys of every byte, one array per context: the context's hash, with the byte itself in the lowest eight bits.

    ``flat`` holds the words one after the other.
    """
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(flat)) - np.repeat(starts, lengths)
    byte, high = flat.astype(np.uint64), ~np.uint64(255)
    window = np.zeros(len(flat), np.uint64)
    for k in range(1, max(REACH) + 1):  # the k bytes before, as far as they are in the word
        window[k:] |= np.where(place[k:] >= k, byte[:-k], np.uint64(0)) << np.uint64(8 * (k - 1))
        if k in REACH:
            yield mixed(window + np.uint64(k << 32)) & high | byte
    step = np.uint64(0x9E3779B97F4A7C15)
    before = np.r_[np.uint64(0), np.cumsum((byte + np.uint64(1)) * powers(len(flat), step), dtype=np.uint64)[:-1]]
    head = np.repeat(starts, lengths)
    yield mixed((before - before[head]) * powers(len(flat), np.uint64(pow(int(step), -1, 2**64)))[head]) & high | byte


def bit_counts(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """What each key's context has seen at the eight bits of the key's byte (9 x keys).

    Row k < 8: how often bit k was the other one after the same bits before it; row 8: how often the byte came.
    ``keys`` are sorted and distinct, and hold all that followed their contexts.
    """
    out = np.empty((9, len(keys)), np.float32)
    out[8] = same = times
    for k in range(7, -1, -1):
        branch = keys >> np.uint64(8 - k)
        first = np.flatnonzero(np.r_[True, branch[1:] != branch[:-1]])
        total = np.repeat(np.add.reduceat(times, first), np.diff(np.r_[first, len(keys)]))
        out[k], same = total - same, total
    return out


def chunks(lengths: np.ndarray):
    """Slices of whole words of about HASH_BYTES bytes: words, bytes."""
    ends, at = np.cumsum(lengths), 0
    while at < len(lengths):
        base = ends[at] - lengths[at]
        end = max(at + 1, int(np.searchsorted(ends, base + HASH_BYTES, "right")))
        yield slice(at, end), slice(base, ends[end - 1])
        at = end


class Spelling:
    """The words of a block as a tree: words that begin alike share their first bytes, which are predicted once."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray):
        self.starts = np.cumsum(lengths) - lengths
        *shorter, longest = map(np.concatenate, zip(*(context_keys(flat[part], lengths[words]) for words, part in chunks(lengths))))
        keys, self.node = np.unique(longest, return_inverse=True)
        some = np.empty(len(keys), np.int64)
        some[self.node] = np.arange(len(flat))  # a place of every node; its shorter contexts are the same at all of them
        self.bytes = flat[some]
        self.keys, self.which = zip(*(np.unique(x[some], return_inverse=True) for x in shorter), (keys, np.arange(len(keys))))

    def weights(self, times: np.ndarray) -> np.ndarray:
        """How often each node comes when the words come ``times`` times."""
        return np.bincount(self.node, np.repeat(times, np.diff(np.r_[self.starts, len(self.node)])), len(self.bytes))

    def parts(self, counts: list[np.ndarray]):
        """Slices of nodes with the bit_counts of their keys (contexts x 9 x nodes)."""
        for at in range(0, len(self.bytes), CHUNK):
            part = slice(at, at + CHUNK)
            yield part, np.stack([own[:, which[part]] for own, which in zip(counts, self.which)])


class Mixer:
    """Mixer weights per bit and gate, and the correcting map."""

    def __init__(self, weights: np.ndarray | None = None, bits: np.ndarray | None = None):
        if weights is None:
            weights = np.zeros((8, GATES, ORDERS + 1), np.float32)
            weights[:, :, ORDERS - 1] = 1  # to begin with, trust the longest context
        self.weights = weights
        self.map = np.zeros((256, LEVELS, 2), np.float64) if bits is None else bits  # bits seen and ones among them

    def mix(self, k: int, zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds of every context with a constant, the gate, and the mixed log-odds of bit ``k``."""
        total = zeros + ones
        x, p = np.empty((ORDERS + 1, zeros.shape[1]), np.float32), np.float32(0.5)
        for order, lean in enumerate(LEAN):
            x[order] = p = (ones[order] + np.float32(lean) * p) / (total[order] + np.float32(lean))
        x[ORDERS] = 0.5
        np.clip(x, 1e-6, 1 - 1e-6, out=x)
        x = np.log(x / (1 - x))
        x[ORDERS] = 0.3
        gate = np.searchsorted([1, 3, 7], total[-1], "right") + 4 * (np.minimum(zeros[-1], ones[-1]) > 0)
        return x, gate, (self.weights[k] @ x)[gate, np.arange(x.shape[1])]

    @staticmethod
    def bits(data: np.ndarray, seen: np.ndarray, left_out: int = 0):
        """Every bit of the bytes: its number, the bits before it, itself, and how often each context saw 0 and 1.

        ``seen`` holds the bytes' bit_counts by context (ORDERS x 9 x bytes).  The bit itself is left out of the
        counts ``left_out`` times.
        """
        wide, same = data.astype(np.uint32), seen[:, 8]
        for k in range(7, -1, -1):
            bit = (wide >> np.uint32(7 - k)) & np.uint32(1)
            other, own = seen[:, k], np.maximum(same - np.float32(left_out), 0)
            yield k, (wide | np.uint32(256)) >> np.uint32(8 - k), bit, np.where(bit, other, own), np.where(bit, own, other)
            same = same + other

    @staticmethod
    def level(odds: np.ndarray) -> np.ndarray:
        return np.clip(odds + LEVELS / 2, 0, LEVELS - 1).astype(np.int64)

    def learn(self, words: Spelling, weight: np.ndarray, counts: list[np.ndarray]) -> None:
        """One online pass: after each chunk the weights move against its coding error, then the map counts its bits.

        Each bit is left out of its counts once, so that the weights suit unseen texts.
        """
        past = np.full(self.weights.shape, 1e-4, np.float32)
        for part, seen in words.parts(counts):
            times = weight[part].astype(np.float32)
            if not times.any():
                continue
            for k, node, bit, zeros, ones in self.bits(words.bytes[part], seen, left_out=1):
                x, gate, odds = self.mix(k, zeros, ones)
                error = np.zeros((GATES, len(times)), np.float32)
                error[gate, np.arange(len(times))] = (bit - 1 / (1 + np.exp(-np.clip(odds, -20, 20)))) * times
                slope = error @ x.T / times.sum()
                past[k] += slope**2
                self.weights[k] += 0.02 * slope / np.sqrt(past[k])
                cell = node.astype(np.int64) * LEVELS + self.level(odds)
                self.map[..., 0] += np.bincount(cell, times, 256 * LEVELS).reshape(256, LEVELS)
                self.map[..., 1] += np.bincount(cell, times * bit, 256 * LEVELS).reshape(256, LEVELS)

    def log10(self, words: Spelling, counts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of every word."""
        centre = 1 / (1 + np.exp(-(np.arange(LEVELS) + 0.5 - LEVELS / 2)))
        corrected = (self.map[..., 1] + 4 * centre) / (self.map[..., 0] + 4)
        out = np.zeros(len(words.bytes))
        for part, seen in words.parts(counts):
            for k, node, bit, zeros, ones in self.bits(words.bytes[part], seen):
                odds = self.mix(k, zeros, ones)[2]
                p = 0.5 / (1 + np.exp(-np.clip(odds, -20, 20))) + 0.5 * corrected[node, self.level(odds)]
                out[part] += np.log10(np.where(bit, p, 1 - p))
        return np.add.reduceat(out[words.node], words.starts)


# --- the word before -------------------------------------------------------------------------------------

def pair_keys(refs: np.ndarray, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Key of every word of the texts with the word before it; a text's first word follows the end of a text."""
    ends = np.cumsum(lengths)
    words = span_hashes(letters, ends - lengths, ends)[refs]
    return gram_hashes(np.r_[words[-1], words], 2)


def prior_fit(refs: np.ndarray, learn: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log-likelihood of the words to learn from under each of PRIORS, each word left out of the counts once."""
    pairs, count = np.unique((np.roll(refs, 1).astype(np.uint64) << np.uint64(32) | refs)[learn], return_counts=True)
    first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    alone = np.maximum(times[second] - 1, 0.5) / max(times.sum(), 1)
    return np.array([count @ np.log((count - 1 + prior * alone) / (np.maximum(times[first] - 1, count - 1) + prior)) for prior in PRIORS])


# --- the corpus in blocks of distinct words --------------------------------------------------------------

def _packed(values: np.ndarray) -> bytes:
    """Compressed array, bytes of equal weight together."""
    import zstandard

    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Compressed sorted keys: the steps between them are shorter than they are."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "<u8"), dtype=np.uint64)


def _unpacked(data: bytes, kind) -> np.ndarray:
    import zstandard

    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _digested(batches):
    """mapInArrow function: one row per block with its texts as references to its distinct words.

    A word is stored lower-cased with the space that ends it; the end of a text is a word of one byte, STOP.  Frequent
    words have low numbers, which take less room.
    """
    part = TaskContext.get().partitionId()
    for n, block in enumerate(blocks(batches, max_bytes=BLOCK_TEXT)):
        data, offsets = flat_text(block.column("text"))
        starts, ends, counts = word_spans(data, offsets, SPACED_WORD)
        _, sample, word = np.unique(np.r_[END, span_hashes(data, starts, ends, FOLDED)], return_index=True, return_inverse=True)
        common = np.argsort(-np.bincount(word), kind="stable")
        number = np.empty_like(common)
        number[common] = np.arange(len(common))
        sample, word = sample[common], number[word]
        end_word, word = word[0], word[1:]
        texts = np.arange(block.num_rows)
        refs = np.full(len(word) + len(texts), end_word, np.uint32)
        bounds = np.cumsum(counts + 1)
        inside = np.ones(len(refs), bool)
        inside[bounds - 1] = False
        refs[inside] = word
        learn = ~np.asarray(block.column("held_out").to_pylist(), bool)
        learned = np.repeat(learn, counts + 1)
        times = np.bincount(refs[learned], minlength=len(sample))
        lengths = np.r_[0, ends - starts][sample]
        flat = np.full(int(lengths.sum()) + len(lengths), SPACE, np.uint8)
        last = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(flat), bool)
        inside[last] = False
        text = data[ragged(np.r_[0, starts][sample], lengths)]
        flat[inside] = np.where((text >= 65) & (text <= 90), text + 32, text)
        flat[last[end_word]] = STOP
        yield pa.RecordBatch.from_arrays(
            [*[pa.array([x], pa.int64()) for x in ((part << 32) + n, int(times.sum()), len(flat))],
             pa.array([prior_fit(refs, learned, times)], pa.list_(pa.float64())), pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("id")),
             pa.array([(~learn).tolist()], pa.list_(pa.bool_())),
             *[pa.array([x], pa.binary()) for x in (
                 _packed(counts.astype("<u4") + np.uint32(1)), _packed(refs), _packed(times.astype("<u4")),
                 _packed((lengths + 1).astype("<u4")), _packed(flat))]],
            ["block", "learned", "spelt", "priors", "ids", "held", "tokens", "refs", "times", "lengths", "letters"])


def _keys(row: dict, pair_mask: np.uint64):
    """Sorted distinct keys of a block with their counts in it: each context's keys, its word pairs."""
    times, lengths = _unpacked(row["times"], "<u4"), _unpacked(row["lengths"], "<u4").astype(np.int64)
    words = Spelling(_unpacked(row["letters"], "u1"), lengths)
    weight = words.weights(times)
    for keys, which in zip(words.keys, words.which):
        yield keys, np.bincount(which, weight, len(keys)).astype("<u4")
    learned = np.repeat(~np.array(row["held"], bool), _unpacked(row["tokens"], "<u4"))
    keys, which = np.unique(pair_keys(_unpacked(row["refs"], "<u4"), _unpacked(row["letters"], "u1"), lengths) & pair_mask, return_inverse=True)
    yield keys, np.bincount(which, learned, len(keys)).astype("<u4")


def pair_mask(tokens: int) -> np.uint64:
    """The leading bits of a pair's hash that tell the pairs of so many tokens apart."""
    return np.uint64(2**64 - 2**max(0, 64 - PAIR_BITS - tokens.bit_length()))


def _dealer(buckets: int, mask: np.uint64):
    """mapInArrow function: a block's keys and counts by kind and bucket."""
    edges = np.array([b * 2**64 // buckets for b in range(buckets)], np.uint64)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for kind, (keys, times) in enumerate(_keys(row, mask)):
                    bounds = np.searchsorted(keys, edges).tolist() + [len(keys)]
                    spans = [(b, x, y) for b, (x, y) in enumerate(zip(bounds[:-1], bounds[1:])) if x < y]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * len(spans), pa.int32()), pa.array([b for b, _, _ in spans], pa.int32()),
                         pa.array([row["block"]] * len(spans), pa.int64()),
                         *[pa.array([pack(x[a:z]) for _, a, z in spans], pa.binary()) for pack, x in ((_packed_keys, keys), (_packed, times))]],
                        ["kind", "bucket", "block", "keys", "times"])
    return run


def _totalled(table: pa.Table) -> pa.Table:
    """applyInArrow function of a bucket: each block's keys with their counts in the whole corpus.

    The longest context spans the word, so what ended a word there is the word's own count, which is returned in full.
    """
    kind = table.column("kind")[0].as_py()
    sent = [_unpacked_keys(x.as_py()) for x in table.column("keys")]
    times = np.concatenate([_unpacked(x.as_py(), "<u4") for x in table.column("times")])
    keys, which = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(which, times, len(keys)).astype("<i8")
    found = bit_counts(keys, total) if kind < PAIRS else total[None]
    ended = np.isin(keys & np.uint64(255), (SPACE, STOP)) & (kind == ORDERS - 1)
    ends = np.cumsum([len(x) for x in sent]).tolist()
    first = np.zeros(len(sent), np.int64)
    first[0] = (total[ended] > 0).sum()
    spans = [which[a:b] for a, b in zip([0, *ends], ends)]
    return pa.table([*(table.column(c) for c in ("kind", "bucket", "block")),
                     pa.array([_packed(found[:, x].reshape(-1)) for x in spans], pa.binary()),
                     pa.array([_packed(total[x[ended[x]]]) for x in spans], pa.binary()), pa.array(first)],
                    ["kind", "bucket", "block", "totals", "words", "distinct"])


def _received(table: pa.Table, kind: int, column: str = "totals") -> np.ndarray:
    """Counts in the whole corpus of a block's keys of one kind, in the order of the keys; column ``words``: of its words alone."""
    rows = sorted((b, n) for n, (k, b) in enumerate(zip(table.column("kind").to_pylist(), table.column("bucket").to_pylist())) if k == kind)
    value, height = ("<f4", 9) if kind < PAIRS and column == "totals" else ("<i8", 1)
    return np.concatenate([_unpacked(table.column(column)[n].as_py(), value).reshape(height, -1) for _, n in rows], axis=1)


def _tuned(left: pa.Table, right: pa.Table) -> pa.Table:
    """Cogrouped function: a mixer adjusted on one block's words, times the number of words behind it."""
    row, own = left.to_pylist()[0], Mixer()
    letters, lengths, times = (_unpacked(row[c], k) for c, k in (("letters", "u1"), ("lengths", "<u4"), ("times", "<u4")))
    lengths, seen = lengths.astype(np.int64), float(times.sum())
    if seen:
        words = Spelling(letters, lengths)
        own.learn(words, words.weights(times), [_received(right, n) for n in range(ORDERS)])
    values = np.r_[own.weights.reshape(-1).astype(np.float64) * seen, own.map.reshape(-1), seen]
    return pa.table([pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], ["i", "value"])


@contextmanager
def brief_shuffles(spark: SparkSession):
    """Frames made inside drop their shuffle files when their job ends, not when the driver next collects garbage.

    Only for frames that one job reads: a second one would have to shuffle again.
    """
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option, None)
    spark.conf.set(option, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, before)


def train_mixer(store: DataFrame, totals: DataFrame) -> Mixer:
    """Fit the mixer to all words of the store that are not held out: the mean of the blocks' mixers."""
    sums = (store.select("block", "times", "lengths", "letters").groupBy("block")
            .cogroup(totals.where(F.col("kind") < PAIRS).select("kind", "bucket", "block", "totals").groupBy("block"))
            .applyInArrow(_tuned, "i int, value double").groupBy("i").agg(F.sum("value").alias("value")).toPandas())
    model = Mixer()
    values = sums.sort_values("i")["value"].to_numpy()
    if not len(values) or not values[-1]:
        return model
    size = model.weights.size
    return Mixer((values[:size] / values[-1]).reshape(model.weights.shape).astype(np.float32), values[size:-1].reshape(model.map.shape))


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id") -> DataFrame:
    """Score every row of ``docs`` after learning from the rows for which the column ``held_out`` is false.

    Texts are runs of lower-cased words (ASCII letters only) with one end; white space is not modelled.  Returns id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability under
    add-one smoothed word counts), score (log10 probability under the model) and bits_per_byte.  Null and
    empty texts consist of their end alone.  Other columns are not read.
    """
    id_type = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blobs = ["tokens", "refs", "times", "lengths", "letters"]
    store = shared(texts.mapInArrow(_digested, f"block bigint, learned bigint, spelt bigint, priors array<double>, ids array<{id_type}>, held array<boolean>, "
                                    + ", ".join(f"{c} binary" for c in blobs)))
    learned, spelt, *fits = (x or 0 for x in store.agg(F.sum("learned"), F.sum("spelt"), *[F.sum(F.col("priors")[i]) for i in range(len(PRIORS))]).first())
    prior, mask = PRIORS[int(np.argmax(fits))], pair_mask(int(learned))
    with brief_shuffles(docs.sparkSession):
        totals = shared(store.drop("ids", "learned", "spelt", "priors").mapInArrow(
            _dealer(1 + spelt // BUCKET_KEYS, mask), "kind int, bucket int, block bigint, keys binary, times binary")
            .groupBy("kind", "bucket").applyInArrow(_totalled, "kind int, bucket int, block bigint, totals binary, words binary, distinct bigint"))
        model = train_mixer(store, totals)
    distinct = totals.agg(F.sum("distinct")).first()[0] or 0

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        row = {c: left.column(c)[0] for c in left.column_names}
        tokens, refs, lengths, letters = (_unpacked(row[c].as_py(), k) for c, k in
                                          (("tokens", "<u4"), ("refs", "<u4"), ("lengths", "<u4"), ("letters", "u1")))
        lengths, ends = lengths.astype(np.int64), np.cumsum(tokens.astype(np.int64))
        words = Spelling(letters, lengths)
        seen = _received(right, ORDERS - 1, "words")[0][np.unique(words.node[np.cumsum(lengths) - 1], return_inverse=True)[1]]
        spelt_out = model.log10(words, [_received(right, n) for n in range(ORDERS)])
        pairs = _received(right, PAIRS)[0][np.unique(pair_keys(refs, letters, lengths) & mask, return_inverse=True)[1]]
        own = spelt_out[refs] + np.log10(prior)
        together = np.where(pairs > 0, np.log10(np.maximum(pairs, 1) + 10**own), own) - np.log10(seen[np.roll(refs, 1)] + prior)
        values = np.stack([np.log10((seen + 1) / (learned + distinct + 1)), seen > 0, lengths], axis=1)
        starts = np.r_[0, ends[:-1]]
        sums, score = np.add.reduceat(values[refs], starts, axis=0), np.add.reduceat(together, starts)
        return pa.table([row["ids"].values, row["held"].values, pa.array(tokens, pa.int64()), pa.array(sums[:, 1].astype(np.int64)),
                         pa.array(sums[:, 0]), pa.array(score), pa.array(-score / np.log10(2) / sums[:, 2])],
                        ["id", "held_out", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"])

    result = store.drop("times", "learned", "spelt", "priors").groupBy("block").cogroup(totals.drop("distinct").groupBy("block")).applyInArrow(
        scored, f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double")
    return result.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(int(learned)).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out seventh."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7))
    return score_texts(read_table(spark, root, "documents"), fold == 2)
