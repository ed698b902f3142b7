"""Collocations: phrases of two to five words that occur together more often than their parts would by chance.

Phrases are counted exactly, in three passes over the texts: words, pairs of frequent words, then runs of three
to five words whose pairs are all frequent.  A phrase can't be more frequent than its parts, so nothing is lost.
What is frequent is passed on as a bitmap of fixed size; when it fills up, more phrases are counted, never fewer.

A task counts in a burst trie over word ids.  Its top is shallow: it leads by the first two words to hash containers, each shared by a
range of prefixes.  A full container bursts into two, and when the trie outgrows its memory the largest subtrees leave as sorted runs.
Runs are merged per partition of prefixes, where sorted order also gives the counts of the shorter phrases that a run begins with.

Word ids are 64-bit hashes of language and word.  Two words of one language share an id with a chance of one in 10**7 among a million
distinct words; equal ids of two frequent words raise an error.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.arrays import EXACT, blocks, flat_text, mixed, ragged, span_hashes, word_spans
from matchframe.operators.indexing import shared
from matchframe.sources.tables import read_table

LONGEST = 5
LEAST = 100                  # occurrences that make a phrase a candidate
CONTAINER = 1 << 16          # phrases in a container before it bursts
TRIE_BYTES = 160 << 20       # memory of a task's trie
FILTER_BITS = 26             # the bitmap of frequent phrases takes 2**(FILTER_BITS - 3) bytes
PARTITION_WORDS = 2_000_000  # word occurrences per partition of prefixes
TEXT_BLOCK = 4 << 20

# pieces end at . , ; : ! ? and at line breaks; blanks and tabs part the words of a piece
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(10, 14)]] = True
_WORD = ~_PIECE_END
_WORD[[9, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.random.default_rng(11).integers(1, 2**63, LONGEST, dtype=np.uint64) | np.uint64(1)


def phrase_keys(words: np.ndarray) -> np.ndarray:
    """One hash per row of word ids (0 stands for no word)."""
    out = words[:, 0] * _MIX[0]
    for k in range(1, words.shape[1]):
        out = out + words[:, k] * _MIX[k]
    return mixed(out)


def paths(words: np.ndarray) -> np.ndarray:
    """Place of each phrase in the trie, given by its first two words."""
    return phrase_keys(words[:, :2])


class Container:
    """A hash table from phrases to counts, with open addressing."""

    def __init__(self, width: int, slots: int = 1 << 12):
        self.words, self.counts, self.used = np.zeros((slots, width), np.uint64), np.zeros(slots, np.int64), 0

    def add(self, words: np.ndarray, counts: np.ndarray) -> None:
        at = 0
        while at < len(words):
            if 2 * self.used > len(self.counts):
                old = self.content()
                self.__init__(self.words.shape[1], 2 * len(self.counts))
                self._place(*old)
            end = at + len(self.counts) // 4  # so that a table never fills up
            self._place(words[at:end], counts[at:end])
            at = end

    def _place(self, words: np.ndarray, counts: np.ndarray) -> None:
        last = len(self.counts) - 1
        slot = (phrase_keys(words) & np.uint64(last)).astype(np.int64)
        while len(slot):
            free = self.counts[slot] == 0
            self.words[slot[free]] = words[free]  # of several phrases that want a slot, one gets it
            mine = (self.words[slot] == words).all(axis=1)
            np.add.at(self.counts, slot[mine], counts[mine])
            words, counts, slot = words[~mine], counts[~mine], (slot[~mine] + 1) & last
        self.used = int(np.count_nonzero(self.counts))

    def content(self) -> tuple[np.ndarray, np.ndarray]:
        full = np.flatnonzero(self.counts)
        return self.words[full], self.counts[full]


class PhraseTrie:
    """Counts phrases of ``width`` word ids in bounded memory; ``add`` and ``rest`` return the runs that had to leave."""

    def __init__(self, width: int, memory: int = TRIE_BYTES):
        self.width, self.memory = width, memory
        self.bounds, self.containers = np.zeros(1, np.uint64), [Container(width)]  # first path of each container

    def add(self, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        place = np.searchsorted(self.bounds, paths(words), "right") - 1
        order = np.argsort(place.astype(np.uint16), kind="stable")
        ends = np.searchsorted(place[order], np.arange(len(self.bounds)), "right").tolist()
        words, at = words[order], 0
        one = np.ones(len(words), np.int64)
        for n, end in enumerate(ends):
            if end > at:
                self.containers[n].add(words[at:end], one[at:end])
            at = end
        for n in reversed([n for n, c in enumerate(self.containers) if c.used > CONTAINER]):
            self._burst(n)
        return self._spill()

    def _burst(self, n: int) -> None:
        """Split a container at its middle path; one that holds a single path keeps growing."""
        words, counts = self.containers[n].content()
        path = paths(words)
        middle = np.partition(path, len(path) // 2)[len(path) // 2]
        if middle == path.min():
            above = path[path > middle]
            if not len(above):
                return
            middle = above.min()
        low = path < middle
        halves = []
        for part in (low, ~low):
            half = Container(self.width)
            half.add(words[part], counts[part])
            halves.append(half)
        self.containers[n:n + 1] = halves
        self.bounds = np.insert(self.bounds, n + 1, middle)

    def _spill(self) -> list[tuple[np.ndarray, np.ndarray]]:
        size = [len(c.counts) * 8 * (self.width + 1) for c in self.containers]
        runs = []
        if sum(size) > self.memory:
            left = sum(size)
            for n in np.argsort(size)[::-1]:  # largest subtrees first, down to half the memory
                if left <= self.memory // 2:
                    break
                runs.append(sorted_run(*self.containers[n].content()))
                self.containers[n] = Container(self.width)
                left -= size[n]
        return runs

    def rest(self) -> list[tuple[np.ndarray, np.ndarray]]:
        runs = [sorted_run(*c.content()) for c in self.containers if c.used]
        self.__init__(self.width, self.memory)
        return runs


def sorted_run(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases in ascending order of their word ids, equal ones added up."""
    if not len(words):
        return words, counts
    order = np.lexsort(words.T[::-1])
    words, counts = words[order], counts[order]
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]).any(axis=1)])
    return words[first], np.add.reduceat(counts, first)


def text_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of a block, and of each word: start, end, row, and id (of its language and letters)."""
    data, offsets = flat_text(block.column("text"))
    data = _LOWER[data]
    starts, ends, counts = word_spans(data, offsets, _WORD)
    langs = block.column("lang").dictionary_encode()
    codes = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
    rows = np.repeat(np.arange(len(offsets) - 1), counts)
    ids = mixed(span_hashes(data, starts, ends, EXACT) ^ codes[langs.indices.to_numpy()][rows])
    ids[ids == 0] = 1  # 0 stands for no word
    return data, starts, ends, rows, ids


def count_words(batches):
    """mapInArrow function: distinct words of each block of texts, with their language, id and count."""
    for block in blocks(batches, max_bytes=TEXT_BLOCK):
        data, starts, ends, rows, ids = text_words(block)
        if not len(ids):
            continue
        ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
        sizes = (ends - starts)[first]
        text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int64)),
                                                pa.py_buffer(data[ragged(starts[first], sizes)]))
        yield pa.RecordBatch.from_arrays([pc.take(block.column("lang"), pa.array(rows[first])), text.cast(pa.string()),
                                          pa.array(ids.view(np.int64)), pa.array(counts)], ["lang", "word", "id", "f"])


class Filter:
    """The bitmap of frequent phrases; it may let others pass."""

    def __init__(self, cells: DataFrame):
        self.bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        rows = cells.toPandas()  # at most one row per 64 bits
        self.bits[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
        self.bits = self.bits.view(np.uint64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_filter(keys: DataFrame) -> Filter:
    """Bitmap of a column ``key`` of 64-bit hashes, put together by Spark."""
    place = keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("place"))
    return Filter(place.select(F.shiftright("place", 6).alias("cell"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
                  .groupBy("cell").agg(F.bit_or("bit").alias("bits")))


def _runs(docs: DataFrame, words, pairs, parts: int) -> DataFrame:
    """Sorted runs of pairs (``pairs`` is None) or of three to five words, with the partition of their prefixes."""
    width = 2 if pairs is None else LONGEST

    def phrases(block):
        data, starts, ends, rows, ids = text_words(block)
        if len(ids) < 2:
            return np.zeros((0, width), np.uint64)
        breaks = np.r_[0, np.cumsum(_PIECE_END[data])]
        joined = (rows[1:] == rows[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
        known = words.value.passes(ids)
        joined &= known[1:] & known[:-1]
        if pairs is None:
            at = np.flatnonzero(joined)
            return np.stack([ids[at], ids[at + 1]], axis=1)
        at = np.flatnonzero(joined)
        joined[at] = pairs.value.passes(phrase_keys(np.stack([ids[at], ids[at + 1]], axis=1)))
        joined = np.r_[joined, np.zeros(LONGEST, bool)]
        at = np.flatnonzero(joined[:-1] & joined[1:])
        out, goes_on = np.zeros((len(at), width), np.uint64), np.ones(len(at), bool)
        out[:, 0], out[:, 1] = ids[at], ids[at + 1]
        for k in range(2, width):  # the longest run from here; shorter phrases are read off its beginning
            goes_on &= joined[at + k - 1]
            out[goes_on, k] = ids[at[goes_on] + k]
        return out

    def run(batches):
        trie = PhraseTrie(width)
        for block in blocks(batches, max_bytes=TEXT_BLOCK):
            for piece in trie.add(phrases(block)):
                yield dealt(*piece)
        for piece in trie.rest():
            yield dealt(*piece)

    def dealt(phrase, counts):  # a subtree is a range of paths, and so is a partition
        part = (paths(phrase) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        part, phrase, counts = part[order], phrase[order], counts[order]
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        bounds = pa.array(np.r_[first, len(part)], pa.int32())
        columns = [pa.ListArray.from_arrays(bounds, pa.array(phrase[:, k].view(np.int64))) for k in range(width)]
        return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int64)), *columns, pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))],
                                         ["part", *[f"w{k}" for k in range(width)], "f"])

    schema = "part long, " + ", ".join(f"w{k} array<long>" for k in range(width)) + ", f array<int>"
    return docs.mapInArrow(run, schema)


def _frequent(runs: DataFrame, shortest: int, least: int) -> DataFrame:
    """Merge the runs of each partition of prefixes; phrases found ``least`` times or more, as (words, key, f)."""
    width = len(runs.columns) - 2

    def merge(table: pa.Table) -> pa.Table:
        columns = [table.column(f"w{k}").combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint64) for k in range(width)]
        words, counts = sorted_run(np.stack(columns, axis=1), table.column("f").combine_chunks().flatten().to_numpy().astype(np.int64))
        found = []
        for size in range(shortest, width + 1):
            whole = np.flatnonzero(words[:, size - 1])
            part, n = words[whole, :size], counts[whole]
            if not len(part):
                break
            # longer phrases follow the ones they begin with, so equal beginnings stand together
            first = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]).any(axis=1)])
            n = np.add.reduceat(n, first)
            keep = n >= least
            found.append((part[first[keep]], n[keep]))
        sizes = np.concatenate([np.full(len(w), w.shape[1]) for w, _ in found]) if found else np.zeros(0, int)
        flat = np.concatenate([w.ravel() for w, _ in found]) if found else np.zeros(0, np.uint64)
        keys = np.concatenate([phrase_keys(w) for w, _ in found]) if found else flat
        n = np.concatenate([n for _, n in found]) if found else np.zeros(0, np.int64)
        return pa.table([pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(flat.view(np.int64))),
                         pa.array(keys.view(np.int64)), pa.array(n)], ["words", "key", "f"])

    return runs.groupBy("part").applyInArrow(merge, "words array<long>, key long, f long")


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): every phrase of one to five words with ``least`` occurrences in its language (lang, size, phrase, f),
    and the word occurrences of each language (lang, n).

    A null text has no words and a null language is ``und``; repeated rows count each time.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = shared(docs.mapInArrow(count_words, "lang string, word string, id long, f long")
                    .groupBy("lang", "word", "id").agg(F.sum("f").alias("f")))
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    words = counts.where(F.col("f") >= least)
    if not words.groupBy("id").count().where("count > 1").isEmpty():
        raise ValueError("two frequent words share an id")
    n = counts.agg(F.sum("f")).first()[0] or 0
    parts = 1 + n // PARTITION_WORDS
    known = spark.sparkContext.broadcast(frequent_filter(words.select(F.col("id").alias("key"))))
    pairs = shared(_frequent(_runs(docs, known, None, parts), 2, least))
    known_pairs = spark.sparkContext.broadcast(frequent_filter(pairs.select("key")))
    longer = _frequent(_runs(docs, known, known_pairs, parts), 3, least)
    found = pairs.unionByName(longer).select("words", "f")
    spelled = (found.select("words", "f", F.posexplode("words").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
               .groupBy("words", "f").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled")))
    spelled = spelled.where(F.size("spelled") == F.size("words"))
    phrases = spelled.select("lang", F.size("words").alias("size"), F.array_join("spelled.word", " ").alias("phrase"), "f")
    return phrases.unionByName(words.select("lang", F.lit(1).alias("size"), F.col("word").alias("phrase"), "f")), totals


def collocations(docs: DataFrame, least: int = LEAST, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their two parts would together.

    A phrase of a occurrences is cut where floor(1000 * a * n / (l * r)) is least, n being the language's words, l and r the occurrences of the parts.
    One that lies inside a longer phrase with at least ``covered`` % of its occurrences is left out.
    An empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least)
    phrases = shared(phrases)
    longer = phrases.where("size > 1")
    word = F.split("phrase", " ")
    # the phrase without its last or first word; a covering phrase further up also covers one of these
    inside = longer.where("size > 2").select("lang", "f", F.explode(F.array(
        F.array_join(F.slice(word, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(word, F.lit(2), F.col("size") - 1), " "))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("above"))
    kept = longer.join(inside, ["lang", "phrase"], "left").where(f"above is null or 100 * above < {covered} * f")
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), F.col("size"))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(word, F.lit(1), F.col("k")), " "),
                             "right": F.array_join(F.slice(word, F.col("k") + 1, F.col("size") - F.col("k")), " ")})
    parts = phrases.select("lang", "phrase", "f")
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(totals, "lang"))
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "anlr"}
    cuts = cuts.withColumn("score", F.expr(f"cast(1000 as decimal(4, 0)) * ({exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.hash("phrase"), F.lit(64)).alias("share"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # a language may hold most phrases: rank them in shares first
    first = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of every language in the documents."""
    return collocations(read_table(spark, root, "documents"))
