"""Find benchmark passages in a corpus by winnowing.

A text's fingerprints are the hashes of its five-word runs, thinned out: of every six consecutive runs
only the smallest hash is kept.  The choice depends on those six runs alone, so any ten words that a
document shares with a benchmark item leave the same fingerprint on both sides.  Documents and items
are joined on fingerprints, and each hit is extended word by word to both sides; ten matching words
make an occurrence.

Most document fingerprints match nothing.  A bitmap of fixed size over the items' fingerprints drops
them before the shuffle; what passes it by chance is dropped by the join, so the result is exact for a
benchmark of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.arrays import FOLDED, PLAIN_WORD, blocks, flat_text, gram_hashes, mixed, span_hashes, word_spans
from matchframe.operators.indexing import shared
from matchframe.sources.tables import read_table

SPAN = 10                 # words that must match in a row
GRAM = 5                  # words in a fingerprint
WINDOW = SPAN - GRAM + 1  # fingerprints of which one is kept
SIDE = SPAN - GRAM        # words looked at on each side of a fingerprint
BITMAP_BITS = 1 << 23     # one MB, whatever the benchmark's size

_MARKS = "marks array<struct<gram:bigint,size:int,pos:int,around:array<bigint>>>"


def _winnowed(grams: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Positions of the kept fingerprints; ``room`` is the number of words from each position to its row's end."""
    n = len(grams) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least = grams[:n].copy()
    for k in range(1, WINDOW):
        np.minimum(least, grams[k:k + n], out=least)
    least[room[:n] < SPAN] = 0  # a window must lie in one row
    most = np.zeros(len(grams), np.uint64)
    for k in range(WINDOW):
        np.maximum(most[k:k + n], least, out=most[k:k + n])
    return np.flatnonzero((grams == most) & (most > 0))


def _marks(words: np.ndarray, counts: np.ndarray, sizes: list[int], whole_rows: bool, bitmap: np.ndarray | None):
    """Fingerprints (row, gram, size, position, surrounding word hashes) of the rows' words.

    Rows of ten words and more are winnowed.  ``sizes`` are the lengths of shorter items: for
    ``whole_rows`` a shorter row is one mark, otherwise every run of such a length is.
    """
    ends = np.cumsum(counts)
    room = np.repeat(ends, counts) - np.arange(len(words))

    def passing(grams, at):
        if bitmap is None:
            return at
        slot = grams[at] & np.uint64(BITMAP_BITS - 1)
        return at[(bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0]

    grams = gram_hashes(words, GRAM)
    at = passing(grams, _winnowed(grams, room))
    padded = np.concatenate([np.zeros(SIDE, np.uint64), words, np.zeros(SIDE, np.uint64)])
    around = padded[at[:, None] + np.r_[0:SIDE, SIDE + GRAM:SPAN + SIDE]]
    row_start = np.repeat(ends - counts, counts)
    # words of neighbouring rows are no context
    steps = np.arange(1, SIDE + 1)
    around[:, :SIDE][(at - row_start[at])[:, None] < steps[::-1]] = 0
    around[:, SIDE:][(room[at] - GRAM)[:, None] < steps] = 0
    found = [(at, grams[at], np.full(len(at), GRAM), around)]
    for size in sizes:
        short = mixed(gram_hashes(words, size) + np.uint64(size))
        at = np.flatnonzero(room[:len(short)] >= size)
        if whole_rows:
            first = ends - counts
            at = first[counts == size]
        at = passing(short, at)
        found.append((at, short[at], np.full(len(at), size), np.zeros((len(at), 2 * SIDE), np.uint64)))
    at, grams, sizes_of, around = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at, kind="stable")
    at = at[order]
    row = np.searchsorted(ends, at, "right")
    return row, grams[order], sizes_of[order], at - (ends - counts)[row], around[order]


def _marker(sizes: list[int], whole_rows: bool, bitmap: np.ndarray | None):
    """mapInArrow function: each row's key columns with its word count and fingerprints."""
    def run(batches):
        for block in blocks(batches):
            data, offsets = flat_text(block.column("text"))
            starts, ends, counts = word_spans(data, offsets, PLAIN_WORD)
            words = span_hashes(data, starts, ends, FOLDED)
            row, grams, size, pos, around = _marks(words, counts, sizes, whole_rows, bitmap)
            lists = np.searchsorted(row, np.arange(block.num_rows + 1))
            ctx = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1) * 2 * SIDE, pa.int32()),
                                           pa.array(around.reshape(-1).view(np.int64)))
            marks = pa.StructArray.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(size, pa.int32()), pa.array(pos, pa.int32()), ctx],
                ["gram", "size", "pos", "around"])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("text_key"), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(lists, pa.int32()), marks)],
                ["id", "text_key", "n_words", "marks"])
    return run


def _extended(batches):
    """mapInArrow function: hits that reach ten words, with the first and last document word they cover."""
    for batch in batches:
        n = batch.num_rows
        doc, item = (np.asarray(batch.column(c).flatten()).reshape(n, 2 * SIDE) for c in ("around", "item_around"))
        same = (doc == item) & (doc != 0)
        left = np.cumprod(same[:, :SIDE][:, ::-1], axis=1).sum(axis=1)
        right = np.cumprod(same[:, SIDE:], axis=1).sum(axis=1)
        pos, size = np.asarray(batch.column("pos")), np.asarray(batch.column("size"))
        short = np.asarray(batch.column("short"))
        hit = short | (left + right + size >= SPAN)
        first, last = pos - np.where(short, 0, left), pos + size + np.where(short, 0, right)
        out = pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), batch.column("item_id"),
             pa.array(first, pa.int32()), pa.array(last, pa.int32())],
            ["id", "text_key", "item_id", "first", "last"])
        yield out.filter(pa.array(hit))


def _bitmap(grams: DataFrame) -> np.ndarray:
    """Bits of the items' fingerprints, gathered as at most BITMAP_BITS / 64 words of 64 bits."""
    slot = F.col("gram").bitwiseAND(F.lit(BITMAP_BITS - 1))
    rows = (grams.groupBy((slot / 64).cast("int").alias("word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast((gram & {BITMAP_BITS - 1}) % 64 as int)))").alias("bits")).toPandas())
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    out[rows["word"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Benchmark passages in every text of ``docs``.

    Words are lower-cased runs of ASCII letters, digits and characters beyond ASCII.  An item occurs where
    ten consecutive words of it do, or all of its words if it has fewer.  Returns, per row of ``docs``, its
    id, text_key (hash of the text), n_words, n_hit (words inside an occurrence), items (ids of the
    occurring items as sorted strings) and contaminated (n_hit above 0).

    Null and empty texts have no words and no hits; items without words never occur; an item id stored
    twice counts once; an empty benchmark leaves all texts clean.  Other columns of either table are not
    read, so their names cannot clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    schema = f"id {{}}, text_key bigint, n_words bigint, {_MARKS}"
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), text.alias("text"),
                             F.lit(0).cast("long").alias("text_key"))
    marked = shared(items.mapInArrow(_marker(list(range(1, SPAN)), True, None), schema.format("string")))
    grams = marked.select(F.col("id").alias("item_id"), (F.col("n_words") < SPAN).alias("short"),
                          F.explode("marks").alias("m")).select(
        "item_id", "short", "m.gram", F.col("m.around").alias("item_around")).distinct()
    # lengths of the items shorter than ten words: nine values at most
    sizes = sorted(r[0] for r in marked.where(F.col("n_words").between(1, SPAN - 1)).select("n_words").distinct().collect())
    bits = docs.sparkSession.sparkContext.broadcast(_bitmap(grams))

    def marker(batches):
        return _marker(sizes, False, bits.value)(batches)

    found = shared(docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
                   .mapInArrow(marker, schema.format(dict(docs.dtypes)[id_col])))
    matches = (found.select("id", "text_key", F.explode("marks").alias("m")).select("id", "text_key", "m.*")
               .join(grams, "gram").select("id", "text_key", "size", "pos", "around", "item_id", "short", "item_around"))
    hits = matches.mapInArrow(_extended, f"id {dict(found.dtypes)['id']}, text_key bigint, item_id string,"
                                         " first int, last int")
    # overlapping hits count their words once: each span adds what lies beyond the furthest end so far
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    per_text = hits.groupBy("id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"),
                                                  spans.alias("spans"))
    n_hit = F.expr("aggregate(spans, struct(0 as reach, 0L as n), (a, s) -> struct(greatest(a.reach, s.last) as reach,"
                   " a.n + greatest(0, s.last - greatest(a.reach, s.first)) as n)).n")
    f, h = found.drop("marks").alias("f"), per_text.select("id", "text_key", "items", n_hit.alias("n_hit")).alias("h")
    return f.join(h, F.col("f.id").eqNullSafe(F.col("h.id")) & (F.col("f.text_key") == F.col("h.text_key")), "left").select(
        F.col("f.id").alias(id_col), "f.text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    bad = contamination(docs, benchmark).where("contaminated").select(F.col("text_key").alias("leaked_key")).distinct()
    return docs.join(bad, F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("leaked_key"), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: word and item counts and a digest of the item ids."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
