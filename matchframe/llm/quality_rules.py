"""Text quality rules whose cutoffs adapt to each language and source.

Every text gets a few ratios (symbols, repeated lines, words repeated in a
row, word length).  Fixed
cutoffs fit one kind of source and fail another, so the cutoffs are read from the data: each
(language, source) group keeps a mergeable quantile sketch of every ratio, a cutoff lies a multiple of
the spread between the middle and the upper quartile above that quartile (and a little at least, as texts of an even
group hardly differ), and the texts are joined with their group's cutoffs.  Sketches merge before the shuffle, so a source with a third of all rows
costs no task more than its own texts.  All of it is DataFrame expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared
from matchframe.sources.tables import read_table

BLANK = r"[ \t-\r]"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8       # words in a window whose repetition counts
LEAST_WORDS = 20       # shorter texts fail
REPEATED_PERCENT = 30  # texts with a larger share of repeated words fail

# ratio -> least distance of its cutoff above the upper quartile: a group of uniformly clean texts must not lose its upper tail
LEAST_DISTANCE = {"symbol_ratio": 0.05, "dup_line_ratio": 0.3, "stutter_ratio": 0.1, "chars_per_word": 4.0}
SPREADS = 3.0          # distance of a cutoff above the upper quartile, in quartile spreads
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_metrics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with each text's counts and ratios.

    A null text counts as empty: all counts are 0 and all ratios null.  Columns of ``docs`` other than
    ``text`` and ``keep`` are not read, so their names cannot clash.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(*[F.col(c).alias(f"keep_{c}") for c in keep], text.alias("text"),
                        F.array_remove(F.split(text, BLANK + "+"), "").alias("words"))
    # hash of every window of eight words; a window equals another if their hashes do
    hashed = words.withColumn("windows", F.when(F.size("words") > WINDOW_WORDS, F.expr(
        f"transform(sequence(1, size(words) - {WINDOW_WORDS - 1}), i -> xxhash64(slice(words, i, {WINDOW_WORDS})))")))
    # only texts with a repeated window sort theirs: neighbours with equal hashes are repeats
    ordered = hashed.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.expr(
        "array_sort(transform(windows, (h, i) -> struct(h as h, i as i)))")))
    repeats = ordered.withColumn("repeats", F.expr(
        "array_sort(transform(filter(ordered, (x, k) -> (k > 0 and x.h = ordered[greatest(k - 1, 0)].h)"
        " or (k < size(ordered) - 1 and x.h = ordered[least(k + 1, size(ordered) - 1)].h)), x -> x.i))"))
    # each repeated window adds its words up to the start of the next one
    covered = F.expr(
        f"aggregate(transform(repeats, (p, k) -> if(k = size(repeats) - 1, {WINDOW_WORDS},"
        f" least({WINDOW_WORDS}, repeats[least(k + 1, size(repeats) - 1)] - p))), 0L, (s, x) -> s + x)")
    lines = repeats.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    counted = lines.select(
        *[F.col(f"keep_{c}").alias(c) for c in keep],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.expr("size(filter(words, (w, i) -> i > 0 and w = words[greatest(i - 1, 0)]))").alias("n_stutters"))
    some = F.col("n_words") > 0
    return counted.select(
        *keep, *COUNTS,
        F.when(some, F.col("n_symbols") / F.col("word_chars")).alias("symbol_ratio"),
        F.when(some, F.col("n_dup_lines") / F.col("n_lines")).alias("dup_line_ratio"),
        F.when(some, F.col("n_stutters") / F.col("n_words")).alias("stutter_ratio"),
        F.when(some, F.col("word_chars") / F.col("n_words")).alias("chars_per_word"))


def group_cutoffs(metrics: DataFrame) -> DataFrame:
    """One row per (lang, source) with the cutoff of every ratio, from merged KLL quantile sketches."""
    sketches = metrics.groupBy("lang", "source").agg(
        *[F.expr(f"kll_sketch_agg_double({r})").alias(r) for r in LEAST_DISTANCE])

    def cutoff(ratio: str):
        middle, upper = (F.expr(f"kll_sketch_get_quantile_double({ratio}, {q}D)") for q in (0.5, 0.75))
        return (upper + F.greatest(F.lit(SPREADS) * (upper - middle), F.lit(LEAST_DISTANCE[ratio]))).alias(f"max_{ratio}")

    return sketches.select("lang", "source", *[cutoff(r) for r in LEAST_DISTANCE])


def judged(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``metrics`` with ``base_failed`` and ``kept``.

    The fixed rules fail texts of under 20 words and texts mostly made of repeated windows; the rest are
    kept if no ratio exceeds the cutoff of their language and source.  Null languages and sources form
    groups of their own.
    """
    m, c = metrics.alias("m"), cutoffs.alias("c")
    joined = m.join(c, F.col("m.lang").eqNullSafe(F.col("c.lang"))
                    & F.col("m.source").eqNullSafe(F.col("c.source")), "left")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")))
    within = F.lit(True)
    for ratio in LEAST_DISTANCE:
        within = within & F.coalesce(F.col(ratio) <= F.col(f"max_{ratio}"), F.lit(True))
    return joined.select("m.*", failed.alias("base_failed"), (~failed & within).alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every text: doc_id, the five counts, base_failed and kept.

    One row per row of ``docs`` (repeated rows are reported repeatedly); an empty table gives an empty
    report.  The per-text counts are checkpointed, so the texts are read once.
    """
    metrics = shared(text_metrics(docs, ["doc_id", "lang", "source"]))
    return judged(metrics, group_cutoffs(metrics)).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Verdicts depend on text, language and source alone, so rows are matched on a hash of these three.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit("\0")), F.coalesce("source", F.lit("\0")))
    keyed = docs.select("text", "lang", "source", key.alias("text_key"))
    metrics = shared(text_metrics(keyed, ["text_key", "lang", "source"]))
    bad = (judged(metrics, group_cutoffs(metrics)).where(~F.col("kept"))
           .select(F.col("text_key").alias("rejected_key")).distinct())
    return docs.join(bad, key == F.col("rejected_key"), "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(read_table(spark, root, "documents"))
