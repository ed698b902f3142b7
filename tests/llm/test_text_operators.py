"""Text-corpus operators against plain Python versions, on small rows made up here.

The rows include nulls, empty texts, repeated rows and ids, a long text and extra columns whose names clash
with the operators' own.  All e-mail addresses and numbers are invented.
"""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchframe.llm import (context_mixing, decontaminate, jaccard_join, pii, quality_rules, sentence_pieces, token_files,
                            toxicity, url_filters, warc_bundles)
from matchframe.llm.arrays import flat_text

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(text):
    return [w for w in re.split("[ \t-\r]+", (text or "").translate(LOWER)) if w]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(12)]
    near = [t + " one more word" for t in base[:4]]
    odd = [None, "", " \n ", "Short text", "short text", "x " * 3000 + "end"]
    return [*base, *near, *odd, base[0], base[5].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i else None, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    return (spark.createDataFrame(rows, "doc_id long, text string")
            .withColumn("lang", F.lit("en")).withColumn("source", F.lit(None).cast("string"))
            .withColumn("set_key", F.lit("clash")).withColumn("row", F.lit(1)).withColumn("id", F.lit(2)))


@pytest.mark.parametrize("empty", [False, True])
def test_similar_texts_are_grouped_as_by_brute_force(docs, empty):
    docs = docs.where("false") if empty else docs
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    sets = []
    for _, t in rows:
        w = words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    names = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            names[x] = min(i, names.get(x, i))
    want = collections.Counter((i, len(s), names.get(x) if s else i) for (i, _), s, x in zip(rows, sets, label))
    got = jaccard_join.similar_texts(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert collections.Counter(map(tuple, got)) == want


def test_benchmark_passages_are_found_word_for_word(spark, docs, texts):
    passage = " ".join(words(texts[2])[20:35])
    items = spark.createDataFrame([(1, passage), (2, "short"), (3, None), (4, "never there at all")], "item_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontaminate.contamination(docs, items).collect()}
    assert found[2] == (15, ["1"]) and found[14] == (15, ["1"])
    assert found[19] == found[20] == (1, ["2"]) and found[5] == (0, [])
    assert not decontaminate.contamination(docs, items.where("false")).where("contaminated").count()


def test_identifiers_equal_those_of_the_plain_patterns():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("a@.-1 2_+0(é") for _ in range(rng.randint(1, 24)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        found = pii.base_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == emails and [s[1:] for s in found if s[0] == 1] == ips


def test_contexts_reveal_numbers_without_country_code(spark):
    rows = [(i, f"person {i} please call me +1 (702) 555-0{i:03d} today") for i in range(8)]
    rows += [(100, "or call me 702 555-0199 soon"), (101, "part 310 555-0142 in stock"), (102, None),
             (103, "that is 702 555-0199 again")]  # known from its other context
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash"))
    found = {r["doc_id"]: len(r["spans"]) for r in pii.personal_data(docs).collect()}
    assert found[3] == 1 and found[100] == 1 and found[101] == 0 and found[102] == 0 and found[103] == 1
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[100] == "or call me <phone> soon" and clean[102] is None


def test_quality_counts_repeated_windows_and_lines(spark):
    line = " ".join(f"t{i}" for i in range(10))
    rows = [(1, f"{line}\n{line}\nlast line # here"), (2, None), (3, " ".join(f"u{i}" for i in range(40)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    got = {r["doc_id"]: r for r in quality_rules.quality_report(docs).collect()}
    assert (got[1]["n_words"], got[1]["n_symbols"], got[1]["n_dup_lines"], got[1]["n_repeat_words"]) == (24, 1, 1, 20)
    assert got[1]["base_failed"] and got[2]["base_failed"] and got[3]["kept"]


def test_sentence_pieces_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, table = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.PieceTable(path)
    rng = random.Random(2)
    parts = ["a", "b", " ", "▁", "the", "\n", "é", "日", "😀", "ing", "  ", "1", "!!", " "]
    texts = ["", None, *["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]]
    ids, counts = sentence_pieces.encode_rows(table, *flat_text(pa.array(texts)))
    wanted = library.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == wanted
    assert [t.decode() for t in sentence_pieces.decode_rows(table, ids, counts)] == [library.decode(w) for w in wanted]


def test_token_segments_give_back_any_document():
    rng = np.random.default_rng(3)
    for vocabulary in (2, 300, 50257, 70000):
        ids, counts = rng.integers(0, vocabulary, 150_000), np.array([0, 5, 70_000, 79_995])
        segment = token_files.Segment(token_files.write_segment(ids, counts, vocabulary))
        assert (segment.document(2) == ids[5:70_005]).all() and not len(segment.document(0))


def test_special_tokens_in_a_text_are_encoded_as_by_the_library(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    library = Tokenizer(models.BPE({c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.add_special_tokens(["<|endoftext|>"])
    library.save(str(tmp_path / "bytes.json"))
    # made up for the test
    made_up = ["one <|endoftext|> two", "x<|endoftext|>y  z", "\n\n<|endoftext|>", "plain words"]
    ids, counts = token_files.WordEncoder(str(tmp_path / "bytes.json")).encode(*flat_text(pa.array(made_up)), end_id=2)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [[*library.encode(t).ids, 2] for t in made_up]
    assert (ids == 256).sum() == 3


def test_bundles_give_back_single_records():
    records = [warc_bundles.warc_record(i, f"http://site.example/{i}", "2024-01-01T00:00:00Z", b"x" * 90_000 * (i % 3)) for i in range(9)]
    data, index = warc_bundles.write_bundle(records)
    bundle = warc_bundles.Bundle(data)
    assert [bundle.record(*index[i]) for i in (7, 0, 5)] == [records[i] for i in (7, 0, 5)]
    assert warc_bundles.read_record(records[4])["payload_bytes"] == 90_000


def test_captures_meet_the_list_of_their_time(spark):
    entries = spark.createDataFrame([("bad.example", "2024-01-10", "add"), ("bad.example", "2024-03-01", "remove")], "domain string, d string, action string")
    entries = entries.select("domain", F.to_timestamp("d").alias("listed_at"), "action", F.lit("spam").alias("category"))
    rows = [(1, "https://www.bad.example/a", "2024-02-20"), (2, "https://bad.example", "2024-03-01"), (3, "https://bad.example", "2024-01-09"), (4, None, None)]
    captures = spark.createDataFrame(rows, "n int, url string, d string").withColumn("fetched_at", F.to_timestamp("d"))
    assert {r["n"]: r["blocked"] for r in url_filters.judge_captures(captures, entries).collect()} == {1: True, 2: False, 3: False, 4: False}


def test_toxicity_is_learned(spark):
    rng = random.Random(4)
    rows = [(i, " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + ["vilephrase"] * (i % 4 == 0)), "en", int(i % 4 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model, thresholds = toxicity.train(frame, frame.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_texts(frame.where("doc_id >= 400"), model, thresholds).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in scored]) > 0.95


def test_toxicity_counts_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 4000)
    seen = []
    start = toxicity.Classifier.start_from_odds
    monkeypatch.setattr(toxicity.Classifier, "start_from_odds", lambda self, words, total: (seen.append(total.sum()), start(self, words, total))[1])
    frame = spark.range(14_000).selectExpr("id as doc_id", "concat('w', id % 97, ' w', id % 89, ' w', id % 83, if(id % 10 = 0, ' vilephrase', ' w1')) as text", "'en' as lang", "int(id % 10 = 0) as toxic")
    model, thresholds = toxicity.train(frame, frame.select("doc_id", "toxic"))
    fitted = frame.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(5)) != 0).count()
    assert seen == [fitted] and fitted > 11_000
    scored = toxicity.score_texts(frame, model, thresholds)
    assert scored.where((F.col("score") >= 0.3) != (F.col("doc_id") % 10 == 0)).count() < 140


def test_likelihood_counts_words_of_the_whole_corpus(docs):
    held = F.col("doc_id") % 3 == 0
    rows = [(r["doc_id"], [*words(r["text"]), None]) for r in docs.collect()]
    seen = collections.Counter(w for i, ws in rows if i is None or i % 3 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    want = sorted((len(ws), round(sum(np.log10((seen[w] + 1) / (total + distinct + 1)) for w in ws), 4)) for _, ws in rows)
    got = context_mixing.score_texts(docs, held).collect()
    assert sorted((r["n_tokens"], round(r["base_score"], 4)) for r in got) == want
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in got)


def test_contexts_are_counted_apart_over_all_blocks():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdef") for _ in range(rng.randint(1, 6))) + " " for _ in range(300)]
    seen, sent = collections.Counter(), []
    for part in (vocabulary[:200], vocabulary[100:]):
        flat, lengths = np.frombuffer("".join(part).encode(), np.uint8), np.array([len(w) for w in part])
        sent.append(list(context_mixing.context_keys(flat, lengths))[-1])
        seen.update((w[:i], format(ord(w[i]), "08b")[:k]) for w in part for i in range(len(w)) for k in range(9))
    keys, which, times = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    got = context_mixing.bit_counts(keys, times)[:, which[:len(sent[0])]]
    want = []
    for w in vocabulary[:200]:
        for i, letter in enumerate(w):
            bits = format(ord(letter), "08b")
            want.append([*(seen[w[:i], bits[:k]] - seen[w[:i], bits[:k + 1]] for k in range(8)), seen[w[:i], bits]])
    assert got.T.tolist() == want


def test_likelihood_depends_on_the_order_of_words(spark):
    rng = random.Random(3)
    chains = [[f"{a}{n}" for a in ("north", "east", "south", "west")] for n in range(20)]
    texts = [" ".join(w for _ in range(10) for w in rng.choice(chains)) for _ in range(60)]
    usual = " ".join(chains[4] + chains[7])
    rows = [*enumerate(texts), (100, usual), (101, " ".join(reversed(usual.split())))]
    got = {r["doc_id"]: r for r in context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert got[100]["base_score"] == pytest.approx(got[101]["base_score"])
    assert got[100]["score"] > got[101]["score"] + 3


def test_quality_cutoffs_follow_each_source(spark):
    def text(letters, n):  # made-up words of some length, none next to itself
        return " ".join(chr(97 + k % 26) * letters for k in range(n, n + 24))

    rows = [(n, text(14 + n % 2, n), "en", "compounds") for n in range(60)]
    rows += [(100 + n, text(5 + n % 2, n), "en", "plain") for n in range(60)] + [(200, text(14, 0), "en", "plain")]
    report = quality_rules.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    # no fixed cutoff would keep the long words of one source and refuse them in the other
    assert [r["doc_id"] for r in report if not r["kept"]] == [200]
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.quality_report(empty).count() == quality_rules.keep_good_texts(empty).count() == 0
