"""Exact Jaccard join of texts on word shingles, by a token-group matrix.

Texts that look alike are put into groups; a group is described by the union of its members' shingles.  A
text with at least 80 % of its shingles in common with a member has as many in common with the union, so only
groups that reach this bound are opened and compared member by member.

The bound is applied twice.  First every text is a group of its own: a text can only have a partner if 80 %
of its shingles occur in other texts, which leaves the copies and few others.  These are compared with texts
that share a least shingle hash, in parts of bounded size.  Linked texts become groups, and so do the texts of
a part that have no link.  Then the bound against the other groups leaves the texts that might link two groups,
and just these are compared across groups.  No link is lost.

Shingles travel as packed 32-bit hashes, dealt by hash to as many buckets as the corpus needs.  A shingle that several
texts of a block share leaves the block once, so a passage in a third of all texts is no hot spot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.arrays import (FOLDED, GRAM_CODE, SPACED_WORD, blocks, flat_text, gram_hashes, mixed, ragged,
                                   span_hashes, word_spans)
from matchframe.operators.components import connected_components
from matchframe.operators.indexing import shared
from matchframe.sources.tables import read_table

WORDS = 5                    # words in a shingle
PERCENT = 80                 # least Jaccard similarity of a link
SKETCH = 3                   # least hashes by which texts find a group
PART_TEXTS = 256             # texts compared with each other in one go
BUCKET_SHINGLES = 2_000_000  # shingles that a task compares at a time
SHARED = np.uint16(65535)    # stands for "several texts of the block"
BITMAP_BITS = 1 << 24        # fixed size of the filter for texts worth a second look


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text and their number per text."""
    starts, ends, counts = word_spans(data, offsets, SPACED_WORD)
    words = span_hashes(data, starts, ends, FOLDED)
    last = np.cumsum(counts)
    grams = gram_hashes(words, WORDS)
    own = np.maximum(counts - WORDS + 1, np.minimum(counts, 1))
    flat = np.empty(int(own.sum()), np.uint64)
    at = np.cumsum(own) - own
    long = counts >= WORDS
    flat[ragged(at[long], own[long])] = grams[ragged((last - counts)[long], own[long])]
    for row in np.flatnonzero((counts > 0) & ~long):  # a shorter text is one shingle
        few = words[last[row] - counts[row]:last[row]]
        flat[at[row]] = mixed((few * GRAM_CODE[:len(few)]).sum(keepdims=True) + np.uint64(len(few)))[0]
    row = np.repeat(np.arange(len(own)), own)
    order = np.argsort(flat, kind="stable")
    order = order[np.argsort(row[order].astype(np.uint16 if len(own) < 65536 else np.int64), kind="stable")]
    flat, row = flat[order], row[order]
    if len(flat):
        keep = np.r_[True, (flat[1:] != flat[:-1]) | (row[1:] != row[:-1])]
        flat, row = flat[keep], row[keep]
    return flat, np.bincount(row, minlength=len(own))


def set_keys(flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every set; equal sets have equal keys."""
    sums = np.r_[np.uint64(0), np.cumsum(mixed(flat), dtype=np.uint64)]
    ends = np.cumsum(counts)
    return mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _sizes(batches):
    """mapInArrow function: set size and set key of every text."""
    for block in blocks(batches):
        flat, counts = shingle_sets(*flat_text(block.column("text")))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(set_keys(flat, counts))],
                                         ["doc_id", "n_shingles", "set_key"])


_DEALT = "bucket int, block bigint, shingles binary, texts binary, owners binary, keys binary, sizes binary, found binary"


def _dealt(flat, counts, keys, owners, buckets: int, block: int) -> pa.RecordBatch:
    """One row per bucket with a block's shingles, and one with its texts and what they share within the block.

    ``owners`` tells which group a text belongs to; without it every text is its own group.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    own = row if owners is None else owners[row]
    order = np.argsort(flat, kind="stable")
    first = np.flatnonzero(np.r_[True, flat[order][1:] != flat[order][:-1]])
    lengths = np.diff(np.r_[first, len(flat)])
    lead = np.repeat(order[first], lengths)
    several = np.logical_or.reduceat(own[order] != own[lead], first)
    many = np.zeros(len(flat), bool)
    many[order] = np.repeat(several, lengths)
    found = np.bincount(row[many], minlength=len(counts)).astype("<u4")
    send = ~many
    send[order[first[several]]] = True
    text = np.where(many, SHARED, row).astype("<u2")[send]
    bucket = ((flat[send] >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.int64)
    by = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[by], np.arange(buckets + 1))
    parts = [flat[send][by].astype("<u4"), text[by]]
    parts.append(None if owners is None else own[send][by].astype("<i8"))
    used = np.flatnonzero(np.diff(bounds))
    columns = [[None if p is None else p[bounds[b]:bounds[b + 1]].tobytes() for b in used] + [None] for p in parts]
    tail = [[None] * len(used) + [x.tobytes()] for x in (keys, counts.astype("<u4"), found)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.r_[used, block % buckets], pa.int32()), pa.array([block] * (len(used) + 1), pa.int64()),
         *[pa.array(c, pa.binary()) for c in columns + tail]],
        ["bucket", "block", "shingles", "texts", "owners", "keys", "sizes", "found"])


def _met(table: pa.Table) -> pa.Table:
    """applyInArrow function of a bucket: for each block, its texts' shingles that another group has too."""
    sent = [x.as_py() for x in table.column("shingles")]
    rows = [i for i, x in enumerate(sent) if x is not None]
    out = {"block": [], "texts": [], "keys": [], "sizes": [], "found": []}
    if rows:
        flat = np.concatenate([np.frombuffer(sent[i], "<u4") for i in rows])
        texts = np.concatenate([np.frombuffer(table.column("texts")[i].as_py(), "<u2") for i in rows])
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.r_[True, flat[order][1:] != flat[order][:-1]])
        lengths = np.diff(np.r_[first, len(flat)])
        if table.column("owners")[rows[0]].is_valid:
            owners = np.concatenate([np.frombuffer(table.column("owners")[i].as_py(), "<i8") for i in rows])
            other = (owners[order] != np.repeat(owners[order[first]], lengths)) | (texts[order] == SHARED)
            several = np.logical_or.reduceat(other, first)
        else:
            several = lengths > 1
        met = np.zeros(len(flat), bool)
        met[order] = np.repeat(several, lengths)
        met &= texts != SHARED
        at = 0
        for i in rows:
            size = len(sent[i]) // 4
            hit = texts[at:at + size][met[at:at + size]]
            at += size
            if len(hit):
                out["block"].append(table.column("block")[i].as_py())
                out["texts"].append(hit.tobytes())
                for c in ("keys", "sizes", "found"):
                    out[c].append(None)
    for i, x in enumerate(sent):
        if x is None:
            out["texts"].append(None)
            for c in ("block", "keys", "sizes", "found"):
                out[c].append(table.column(c)[i].as_py())
    return pa.table([pa.array(out["block"], pa.int64()), *[pa.array(out[c], pa.binary()) for c in ("texts", "keys", "sizes", "found")]],
                    ["block", "texts", "keys", "sizes", "found"])


def _passed(table: pa.Table) -> pa.Table:
    """applyInArrow function of a block: keys of the texts that reach the bound."""
    head = next(i for i, x in enumerate(table.column("keys")) if x.is_valid)
    keys, sizes, found = (np.frombuffer(table.column(c)[head].as_py(), t) for c, t in (("keys", "<i8"), ("sizes", "<u4"), ("found", "<u4")))
    total = found.astype(np.int64)
    for x in table.column("texts"):
        if x.is_valid:
            total += np.bincount(np.frombuffer(x.as_py(), "<u2"), minlength=len(total))
    passed = (100 * total >= PERCENT * sizes.astype(np.int64)) & (sizes > 0)
    return pa.table([pa.array(keys[passed])], ["set_key"])


def _within_bound(dealt: DataFrame) -> DataFrame:
    """Distinct keys of the texts of which enough shingles occur in other groups."""
    met = dealt.groupBy("bucket").applyInArrow(_met, "block bigint, texts binary, keys binary, sizes binary, found binary")
    return met.groupBy("block").applyInArrow(_passed, "set_key bigint").distinct()


def _bit_words(keys: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """Fixed-size bitmap over the column ``bit``."""
    slot = f"(bit & {bits - 1})"
    rows = keys.groupBy(F.expr(f"cast({slot} div 64 as int)").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({slot} % 64 as int)))").alias("bits")).toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[rows["word"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def _compared(table: pa.Table) -> pa.Table:
    """applyInArrow function: links (a, b) that connect all similar sets among the given ones.

    The overlaps of all sets come from products of 0/1 matrices over slices of their shingles; of the links found,
    one per set is enough to hold its component together.
    """
    keys = table.column("set_key").to_numpy()
    keys, once = np.unique(keys, return_index=True)
    raw = [np.frombuffer(table.column("shingles")[int(i)].as_py(), "<u8") for i in once]
    sizes, count = np.array([len(x) for x in raw]), len(raw)
    flat, row = np.concatenate(raw), np.repeat(np.arange(count), sizes)
    _, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    place = np.cumsum(seen > 1) - 1  # shingles of one set overlap with nothing
    both = seen[column] > 1
    row, column = row[both], place[column[both]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap, width = np.zeros((count, count), np.float32), 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        x, y = np.searchsorted(column, [start, start + width])
        matrix = np.zeros((count, width), np.float32)
        matrix[row[x:y], column[x:y] - start] = 1
        overlap += matrix @ matrix.T
    linked = 100 * overlap.astype(np.int64) >= PERCENT * (sizes[:, None] + sizes[None] - overlap.astype(np.int64))
    label = np.arange(count)
    while True:  # smallest set that each can reach
        least = np.minimum(label, np.where(linked, label[None], count).min(axis=1))
        least = least[least]
        if (least == label).all():
            break
        label = least
    far = label != np.arange(count)
    return pa.table([pa.array(keys[far]), pa.array(keys[label[far]])], ["a", "b"])


def _dealer(buckets: int, grouped: bool):
    """mapInArrow function that deals texts (or stored sets with their groups) to the buckets."""
    def run(batches):
        part, n = TaskContext.get().partitionId(), 0
        column = "shingles" if grouped else "text"
        for block in blocks(batches, column, max_bytes=8 << 20):
            for at in range(0, block.num_rows, 60_000):  # texts are numbered with 16 bits
                some = block.slice(at, 60_000)
                if grouped:
                    data, offsets = flat_text(some.column("shingles"))
                    flat, counts = np.frombuffer(data.tobytes(), "<u8"), np.diff(offsets) // 8
                    keys, owners = (np.asarray(some.column(c)).astype("<i8") for c in ("set_key", "group"))
                else:
                    flat, counts = shingle_sets(*flat_text(some.column("text")))
                    keys, owners = set_keys(flat, counts), None
                    # copies within the block count as one text
                    once = np.sort(np.unique(keys, return_index=True)[1])
                    flat, counts, keys = flat[ragged((np.cumsum(counts) - counts)[once], counts[once])], counts[once], keys[once]
                if len(flat):
                    yield _dealt(flat, counts, keys, owners, buckets, (part << 32) + n)
                n += 1
    return run


def _chosen_sets(bits):
    """mapInArrow function: sets and least hashes of the texts whose bit is set."""
    odd = [np.uint64(0x9E3779B97F4A7C15 * (2 * k + 3) % 2**64) for k in range(SKETCH)]

    def run(batches):
        for block in blocks(batches):
            bit = np.asarray(block.column("bit")).astype(np.uint64) & np.uint64(BITMAP_BITS - 1)
            known = bits.value[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
            some = block.filter(pa.array(known.astype(bool)))
            if not some.num_rows:
                continue
            flat, counts = shingle_sets(*flat_text(some.column("text")))
            filled = np.flatnonzero(counts)
            if not len(filled):
                continue
            ends, keys = np.cumsum(counts), set_keys(flat, counts)
            least = np.stack([np.minimum.reduceat(mixed(flat * k), (ends - counts)[filled]) for k in odd], axis=1)
            raw, size = flat.astype("<u8").tobytes(), len(filled)
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id").take(pa.array(filled)), pa.array(keys[filled]),
                 pa.array([raw[8 * (e - c):8 * e] for e, c in zip(ends[filled].tolist(), counts[filled].tolist())], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(size + 1) * SKETCH, pa.int32()), pa.array(least.reshape(-1).view(np.int64)))],
                ["doc_id", "set_key", "shingles", "least"])
    return run


def _cross_links(sets: DataFrame, groups: DataFrame, buckets: int) -> DataFrame:
    """Links between texts of different groups."""
    owned = sets.select("set_key", "shingles").join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    owned = shared(owned)
    passed = _within_bound(owned.mapInArrow(_dealer(buckets, True), _DEALT))
    rest = shared(owned.join(passed, "set_key"))
    exploded = rest.mapInArrow(_unpacked, "set_key bigint, `group` bigint, size int, shingle bigint")
    # rarest shingles first: two linked sets share one among the first fifth of either
    spread = exploded.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("set_key").orderBy("n", "shingle")
    front = (exploded.join(spread, "shingle").withColumn("place", F.row_number().over(order))
             .where(100 * (F.col("place") - 1) <= (100 - PERCENT) * F.col("size")))
    # the smaller group asks the larger one, in blocks of bounded size
    weight = owned.groupBy("group").agg(F.struct(F.count(F.lit(1)), F.col("group")).alias("weight"))
    front = front.select("shingle", "set_key", "group").join(weight, "group")
    matrix = front.select("shingle", F.col("group").alias("other"), F.col("weight").alias("other_weight")).distinct()
    opened = shared(front.join(matrix, "shingle").where("weight < other_weight").select("set_key", "other").distinct())
    members = rest.select("set_key", F.col("group").alias("other")).join(opened.select("other").distinct(), "other", "left_semi")
    parts = (members.groupBy("other").agg(F.expr(f"1 + count(1) div {PART_TEXTS}").alias("member_parts"))
             .join(opened.groupBy("other").agg(F.expr(f"1 + count(1) div {PART_TEXTS}").alias("query_parts")), "other"))

    def spread_out(rows, own, others):
        return rows.join(parts, "other").select("other", "set_key", F.expr(f"pmod(xxhash64(set_key), {own})").alias(own), F.explode(
            F.expr(f"sequence(0L, {others} - 1)")).alias(others)).select("other", "member_parts", "query_parts", "set_key")

    dealt = spread_out(members, "member_parts", "query_parts").unionByName(spread_out(opened, "query_parts", "member_parts"))
    return (dealt.join(rest.select("set_key", "shingles"), "set_key").groupBy("other", "member_parts", "query_parts")
            .applyInArrow(_compared, "a bigint, b bigint"))


def _unpacked(batches):
    """mapInArrow function: one row per shingle of every set."""
    for block in blocks(batches, "shingles"):
        data, offsets = flat_text(block.column("shingles"))
        size = np.diff(offsets) // 8
        repeat = [pa.array(np.repeat(np.asarray(block.column(c)), size)) for c in ("set_key", "group")]
        yield pa.RecordBatch.from_arrays([*repeat, pa.array(np.repeat(size, size), pa.int32()), pa.array(np.frombuffer(data.tobytes(), "<i8"))],
                                         ["set_key", "group", "size", "shingle"])


def similar_texts(docs: DataFrame) -> DataFrame:
    """Shingle count, set key and component of every row of ``docs`` (doc_id, text).

    Texts are linked if their sets of five-word shingles (ASCII letters lower-cased) have a Jaccard
    similarity of 0.8 or more; a component is named by its smallest doc_id.  A text of fewer words is one
    shingle; null texts and texts without words have none and are linked with nothing.  Rows that repeat an id are texts of
    their own.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = dict(docs.dtypes)["doc_id"]
    sizes = shared(texts.mapInArrow(_sizes, f"doc_id {id_type}, n_shingles bigint, set_key bigint"))
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total // BUCKET_SHINGLES
    passed = _within_bound(texts.mapInArrow(_dealer(buckets, False), _DEALT))
    # one text stands for all that have the same set
    first = shared(sizes.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).join(passed, "set_key"))
    bits = spark.sparkContext.broadcast(_bit_words(first.select(F.xxhash64("doc_id").alias("bit"))))
    sets = shared(texts.withColumn("bit", F.xxhash64("doc_id")).mapInArrow(
        _chosen_sets(bits), f"doc_id {id_type}, set_key bigint, shingles binary, least array<bigint>")
        .join(first.select("set_key", F.col("doc_id").alias("first_id")), "set_key")
        .where(F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("doc_id", "first_id").dropDuplicates(["set_key"]))
    # texts with a least hash in common are compared in parts of bounded size
    hashes = sets.select("set_key", F.posexplode("least").alias("k", "least"))
    crowds = hashes.groupBy("k", "least").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    seeds = hashes.join(crowds, ["k", "least"]).select(
        "set_key", "k", "least", F.expr(f"pmod(xxhash64(set_key, k), 1 + n div {PART_TEXTS})").alias("part"))
    links = shared(seeds.join(sets.select("set_key", "shingles"), "set_key").groupBy("k", "least", "part")
                   .applyInArrow(_compared, "a bigint, b bigint").distinct())
    groups = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("group"))
    # texts without a link stay grouped with those of their part, all of which they have been compared with
    loose = seeds.where("k = 0").join(groups, "set_key", "left_anti").select(
        "set_key", F.min("set_key").over(Window.partitionBy("least", "part")).alias("group"))
    groups = groups.unionByName(loose)
    links = links.unionByName(_cross_links(sets, groups, buckets))
    component = connected_components(links).select(F.col("node").alias("set_key"), "component")
    labelled = sizes.join(component, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    names = labelled.groupBy("component").agg(F.min("doc_id").alias("name"))
    return labelled.join(names, "component").select(
        "doc_id", "n_shingles", "set_key", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("name")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for every group of similar texts (that with the smallest doc_id), with all columns.

    Texts without words are similar to nothing and stay.  Rows that agree in every column are kept once.
    """
    row = F.xxhash64(*docs.columns)
    found = similar_texts(docs.select(F.struct("doc_id", row.alias("row_key")).alias("doc_id"), "text"))
    extra = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id.row_key").alias("extra_key")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row.alias("row_key"))
    return keyed.join(extra, F.col("row_key") == F.col("extra_key"), "left_anti").dropDuplicates(["row_key"]).select("row.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents over the whole table."""
    return similar_texts(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
