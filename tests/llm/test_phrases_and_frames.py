"""Collocations, fill-in-the-middle outputs and byte-level quality scores against plain Python versions.

All texts are made up for the tests.
"""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from matchframe.llm import byte_quality, collocations, fill_in_middle

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
CLASHING = "doc_id long, text string, lang string, n int, f int, phrase string, words string, score string"


def frame_of(spark, rows):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, lang, 1, 2, "x", "y", "z") for i, t, lang in rows], CLASHING)


# --- collocations -------------------------------------------------------------------------

def plain_collocations(rows, least, covered, top):
    counts, n, out = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in found.items() if len(q) > len(p)):
                continue
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def phrase_rows():
    rng = random.Random(2)
    words = ["a", "the", "New", "york", "times", "é", "of", "x1", *[f"w{i}" for i in range(30)]]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n"]
    rows = [(i, "".join(rng.choice(words) + rng.choice(marks) for _ in range(80)) + "in New York City today", rng.choice(["en", "de", None]))
            for i in range(60)]
    return rows + [(70, None, "en"), (71, "", "fr"), (72, " ., ", ""), (73, "go " * 4000, "en"), rows[0], rows[0], (None, "New York City", "en")]


@pytest.mark.parametrize("covered", [100, 60])
def test_collocations_equal_a_count_of_all_phrases(spark, phrase_rows, covered):
    got = collocations.collocations(frame_of(spark, phrase_rows), least=8, covered=covered, top=40)
    assert {tuple(r) for r in got.collect()} == plain_collocations(phrase_rows, 8, covered, 40)


def test_no_texts_have_no_collocations(spark, phrase_rows):
    assert collocations.collocations(frame_of(spark, phrase_rows).where("false")).count() == 0


def test_trie_counts_alike_whether_it_bursts_and_spills_or_not(monkeypatch):
    monkeypatch.setattr(collocations, "CONTAINER", 500)
    words = np.random.default_rng(3).zipf(1.3, (40000, 3)).astype(np.uint64)
    words[::7, 2] = 0
    trie, runs = collocations.PhraseTrie(3, memory=1 << 20), []
    for part in np.array_split(words, 9):
        runs += trie.add(part)
    assert runs and len(trie.containers) > 5
    runs += trie.rest()
    found = collections.Counter()
    for phrases, counts in runs:
        assert phrases.tolist() == sorted(phrases.tolist())
        for p, c in zip(map(tuple, phrases.tolist()), counts.tolist()):
            found[p] += c
    assert found == collections.Counter(map(tuple, words.tolist()))


# --- fill in the middle -------------------------------------------------------------------

def plain_infilling(i, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return i, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_restored_texts_equal_those_of_whole_strings(spark):
    rng = random.Random(4)
    parts = ["a" * 70000, "é", "x y ", "<S", "P>", " ", "\n", "日本", "word"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12))), "en") for i in range(150)]
    rows += [(None, "no id", "en"), (200, None, None), (201, "has <M> inside", "en"), rows[3], rows[3]]
    got = fill_in_middle.output_digests(fill_in_middle.fill_in_middle(frame_of(spark, rows)))
    want = [(*p[:5], hashlib.sha256(p[5].encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
            for p, t in ((plain_infilling(i, t), t) for i, t, _ in rows)]
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(want)
    assert not fill_in_middle.output_digests(fill_in_middle.fill_in_middle(frame_of(spark, rows).where("false"))).count()


def test_a_cut_leaves_the_other_frames_as_they_are():
    text = " ".join(f"word{i}" for i in range(60000)).encode()
    stored = fill_in_middle.StoredText(text)
    for doc_id in range(20):
        n, form, _, _, frames = fill_in_middle.rearrange(doc_id, text)
        assert len({f for f, _ in frames} & set(stored.frames)) >= len(stored.frames) - 2
        assert b"".join(fill_in_middle.restore(frames, form)) == text
        assert b"".join(fill_in_middle.stream(frames, 1000, 200000)) == b"".join(fill_in_middle.stream(frames))[1000:200000]


# --- quality scores -----------------------------------------------------------------------

def test_junk_scores_below_prose_wherever_it_stands(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(n))

    def junk():
        return rng.choice(["@@## ".join(prose(12).split()), f"{prose(1)} " * 15])

    rows = [(i, prose(rng.randint(5, 150)) + (junk() + prose(rng.randint(0, 150)) if i % 3 == 0 else ""), "en") for i in range(3000)]
    marks = [(i, int(i % 3 != 0), "clash") for i in range(2700)] + [(1, 0, "clash"), (None, 1, "clash"), (9000, 1, "clash")]
    docs = frame_of(spark, rows + [(4000, None, None), (4001, "", "en"), rows[0], (None, "no id", "en")])
    network = byte_quality.train(docs, spark.createDataFrame(marks, "doc_id long, quality int, text string"))
    scored = byte_quality.score_texts(docs, network).collect()
    scores = dict(map(tuple, scored))
    assert len(scored) == 3004 and all(0 <= s <= 1 for s in scores.values()) and scores[4000] == scores[4001]
    held = [(scores[i], i % 3 != 0) for i in range(2700, 3000)]
    assert np.mean([(s >= 0.5) == good for s, good in held]) > 0.95


def test_scores_need_no_labels_and_no_texts(spark):
    docs = frame_of(spark, [(1, "some text", "en")])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    network = byte_quality.train(docs, labels)
    assert byte_quality.score_texts(docs, network).count() == 1 and byte_quality.score_texts(docs.where("false"), network).count() == 0


def test_long_text_scores_as_in_one_piece(monkeypatch):
    text = np.frombuffer(("some longer text, " * 3000).encode(), np.uint8)
    network = byte_quality.ByteNetwork()
    whole = network.scores(text, np.array([0, 20, len(text)]))
    monkeypatch.setattr(byte_quality, "SLICE_CELLS", 100)
    assert np.allclose(whole, network.scores(text, np.array([0, 20, len(text)])), atol=1e-5)
