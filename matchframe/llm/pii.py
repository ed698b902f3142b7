"""Find personal data in texts: fixed patterns first, then identifiers learned from their contexts.

E-mail addresses, IP addresses, payment card and phone numbers in their usual written forms are found by
patterns.  They also seed a bootstrap for identifiers that the patterns miss, such as ``name [at] site [dot]
org`` or a phone number without its country code.  The two words before an instance are its context.
Contexts mostly followed by known instances of a kind lend their confidence to the other candidates found
there, those candidates lend theirs to their further contexts, and after a few rounds the candidates with
enough confidence are reported.

Texts are searched in one pass.  The rounds run on the graph of (context, instance) pairs, which Spark merges
within each task before it shuffles them, so a context that fills a third of the corpus costs a row per task.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.arrays import blocks, flat_text
from matchframe.operators.indexing import shared
from matchframe.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_SEEDS = 5        # summed scores of the distinct instances that a context needs
LEAST_CONFIDENCE = 0.8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# the look-behinds only skip starts that cannot succeed, so digit runs of any length are read once
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# written forms that only a context can confirm, by kind
_LOOSE = (
    (0, re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[({]at[\])}] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[({]dot[\])}]) ?[A-Za-z0-9-]{1,63}){1,4}")),
    (1, re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){5,7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")),
    (2, re.compile(r"(?<![0-9])[0-9]{4}(?:[._/][0-9]{4}){3}(?![0-9])")),
    (3, re.compile(r"(?<![0-9+(])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")),
)
_MARKED = np.zeros(256, bool)  # bytes without which a text has no identifier
_MARKED[[*b"0123456789@([{:"]] = True


def _luhn(digits: str) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(doubled[d] for d in back[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the identifiers in their usual written forms, by kind and start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            done = domain.end()
            found.append((0, start, done))
        at = text.find("@", max(done, at + 1))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates in other written forms that overlap no known identifier."""
    return [(kind, *m.span()) for kind, pattern in _LOOSE for m in pattern.finditer(text)
            if not any(start < m.end() and m.start() < end for _, start, end in taken)]


def _context(text: str, start: int) -> str:
    """The two words before a position, lower-cased (within 80 characters)."""
    return " ".join(text[max(0, start - 80):start].lower().split()[-2:])


def _searched(batches):
    """mapInArrow function: each row's identifiers and candidates with their contexts."""
    for block in blocks(batches):
        data, offsets = flat_text(block.column("text"))
        marks = np.concatenate([[0], np.cumsum(_MARKED[data])])
        rows = np.flatnonzero(marks[offsets[1:]] > marks[offsets[:-1]])
        texts = block.column("text").take(pa.array(rows)).to_pylist()
        spans = [[] for _ in range(block.num_rows)]
        for row, text in zip(rows.tolist(), texts):
            known = base_spans(text)
            spans[row] = [{"kind": k, "start": s, "end": e, "known": known_one, "context": _context(text, s), "instance": text[s:e]}
                          for group, known_one in ((known, True), (loose_spans(text, known), False)) for k, s, e in group]
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()),
                                   ("context", pa.string()), ("instance", pa.string())]))
        yield pa.RecordBatch.from_arrays([block.column("id"), block.column("text_key"), pa.array(spans, kind)],
                                         ["id", "text_key", "spans"])


def confident_pairs(pairs: DataFrame) -> DataFrame:
    """Score the graph of (kind, context, instance, known) pairs; the unknown pairs worth reporting.

    A context's confidence in a kind is the mean score of its distinct instances, if their scores add up to
    LEAST_SEEDS; an unknown instance scores the best confidence of its contexts.
    """
    graph = shared(pairs.withColumn("score", F.col("known").cast("double")))
    for _ in range(ROUNDS):
        weights = graph.groupBy("context").agg(F.count(F.lit(1)).alias("n"), *[
            F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(f"s{k}") for k in range(len(KINDS))])
        confidence = weights.select("context", F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.when(F.col(f"s{k}") >= LEAST_SEEDS, F.col(f"s{k}") / F.col("n")).alias("confidence"))
            for k in range(len(KINDS))])).alias("c")).select("context", "c.*").where(F.col("confidence").isNotNull())
        best = (graph.where(~F.col("known")).join(confidence, ["context", "kind"])
                .groupBy("kind", "instance").agg(F.max("confidence").alias("best")))
        graph = graph.join(best, ["kind", "instance"], "left").select(
            "context", "kind", "instance", "known",
            F.when(F.col("known"), F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
    return graph.where(~F.col("known") & (F.col("score") >= LEAST_CONFIDENCE)).select("kind", "context", "instance")


def personal_data(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Identifiers in every text of ``docs``: id, text_key, base and spans (arrays of kind, start, end).

    ``base`` holds the usual written forms, ``spans`` also those that contexts confirm; kinds are numbered as
    in KINDS, positions are code points with an exclusive end, and both arrays are sorted.  A null or empty
    text has none.  One row per row of ``docs``; other columns are not read, so their names cannot clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    id_type = dict(docs.dtypes)[id_col]
    span = "struct<kind:int,start:int,`end`:int,known:boolean,context:string,instance:string>"
    found = shared(docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
                   .mapInArrow(_searched, f"id {id_type}, text_key bigint, spans array<{span}>"))
    pairs = found.select(F.explode("spans").alias("s")).select(
        "s.kind", "s.context", "s.instance", "s.known").distinct()
    accepted = confident_pairs(pairs)
    learned = (found.where(F.exists("spans", lambda s: ~s["known"]))
               .select("text_key", F.explode("spans").alias("s")).select("text_key", "s.*").where(~F.col("known"))
               .join(accepted, ["kind", "context", "instance"])
               .groupBy("text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("learned")))
    base = F.transform(F.filter("spans", lambda s: s["known"]),
                       lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(learned, "text_key", "left").select(
        F.col("id").alias(id_col), "text_key", F.array_sort(base).alias("base"),
        F.when(F.col("learned").isNull(), F.array_sort(base)).otherwise(
            F.array_sort(F.concat(base, F.col("learned")))).alias("spans"))


def _redacted(batches):
    """mapInArrow function: texts with every span replaced by its kind in angle brackets."""
    for batch in batches:
        texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
        for row, found in enumerate(spans):
            if found:
                done, parts = 0, []
                for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= done:
                        parts += [texts[row][done:s["start"]], f"<{KINDS[s['kind']]}>"]
                    done = max(done, s["end"])
                texts[row] = "".join(parts) + texts[row][done:]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by ``<email>``, ``<ip>``, ``<card>`` or ``<phone>``.

    All rows and columns stay; a null text stays null.
    """
    found = (personal_data(docs.select(F.lit(0).alias("any_id"), "text"), "any_id").where(F.size("spans") > 0)
             .select(F.col("text_key").alias("span_key"), "spans").dropDuplicates(["span_key"]))
    rest = [c for c in docs.columns if c != "text"]
    row = F.struct(*[F.col(c) for c in rest]) if rest else F.struct(F.lit(0).alias("none"))
    keyed = docs.select("text", row.alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    joined = keyed.join(found, F.col("key") == F.col("span_key"), "left").select("row", "text", "spans")
    return joined.mapInArrow(_redacted, f"row {dict(joined.dtypes)['row']}, text string").select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _written(spans: str) -> F.Column:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat(array({names})[s.kind], ':', s.start, ':', s.end)), ',')")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the usual forms and all spans."""
    found = personal_data(read_table(spark, root, "documents"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = {k}))").cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))
