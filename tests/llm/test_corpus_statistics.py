"""Spelling variants, source divergence and toxicity against plain Python, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from cartcast.llm.queries import source_divergence, spelling_variants, toxicity_of_documents
from cartcast.llm.source_divergence import audit_sources
from cartcast.llm.spelling_variants import group_variants, word_counts
from cartcast.llm.toxicity import fit_toxicity, score_toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(docs: list[tuple], drop_one_in: int = 0) -> dict[str, int]:
    counts: Counter[str] = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if drop_one_in and checksum % drop_one_in == 0:
                at = checksum % len(word)
                word = word[:at] + word[at + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7}


def plain_groups(counts: dict[str, int]) -> dict[str, tuple]:
    """All words compared by what is left without one letter."""
    near = defaultdict(set)
    holes = defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            holes[w[:i], w[i + 1 :]].add(w)
            if (shorter := w[:i] + w[i + 1 :]) in counts:
                near[w].add(shorter)
                near[shorter].add(w)
    for alike in holes.values():
        for w in alike:
            near[w] |= alike - {w}
    form = {}
    for w, others in ((w, o) for w, o in near.items() if o):
        best = min(others, key=lambda o: (-counts[o], o))
        if counts[best] >= 10 * counts[w]:
            form[w] = best
    found = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        found[w] = (n, len(near[w]), form.get(w), counts.get(form.get(w)), root)
    return found


def groups(df) -> dict[str, tuple]:
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


def test_words_are_counted_with_their_planned_misspellings(spark):
    texts = ["Straßenbahn STRASSENBAHN straßenbahn, éclairages ÉCLAIRAGES", "", None, "Ωmega7letters letters\x00letters " * 30, "a" * 300 + "é ÷×÷×÷×÷×"]
    docs = [(i, t) for i, t in enumerate(texts * 3)] + [(None, "wordswithout words"), (1, texts[0])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for rate in (0, 1, 3):
        assert {r.word: r.n for r in word_counts(df, drop_one_in=rate).collect()} == plain_counts(docs, rate)


def test_variants_equal_plain_comparison(spark):
    rng = random.Random(3)
    words = set()
    for size in (7, 8, 9, 12, 17, 18, 25, 40, 63, 64, 65, 66, 130):
        for _ in range(4):
            word = "".join(rng.choice("abé") for _ in range(size))
            for _ in range(6):
                at, letter = rng.randrange(len(word) + 1), rng.choice("abé")
                word = rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])
                words.add(word)
    # Runs of one letter, where an inserted letter has several places, and chains of ever more frequent forms.
    words |= {"a" * n for n in (7, 8, 9, 63, 64, 65, 66, 500, 501)} | {"mississippi", "misissippi", "missisippi", "mississipppi"}
    counts = {w: 10 ** rng.randrange(5) for w in sorted(words) if len(w) >= 7}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert groups(group_variants(df)) == plain_groups(counts)


def test_no_words_give_no_groups(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert word_counts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_variants_of_a_corpus(spark, sf_small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    counts = {w: n for w, n in plain_counts(docs, 31).items() if n >= 2}
    assert groups(spelling_variants(spark, sf_small)) == plain_groups(counts)


def plain_audit(docs: list[tuple], least: int, top: int) -> set[tuple]:
    found = [(lang or "", source or "", [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for text, lang, source in docs]
    out = set()
    for lang in {d[0] for d in found}:
        mine = [d for d in found if d[0] == lang]
        seen = Counter(t for d in mine for t in set(d[2]))
        kept = [t for t in seen if seen[t] >= least]

        def shares(terms):
            counts = Counter(t for t in terms if seen[t] >= least)
            total = sum(counts.values())
            return counts, {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares([t for d in mine for t in d[2]])[1]
        by_source = {s: shares([t for d in mine if d[1] == s for t in d[2]]) for s in {d[1] for d in mine}}
        for source, (counts, p) in by_source.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s) for s, (_, q) in by_source.items() if s != source]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if counts[t] and p[t] > whole[t]]
            for part, rows, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(rows, key=lambda r: (-r[0], r[1].encode()))[:limit]
                out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_divergence_equals_plain_arithmetic(spark):
    rng = random.Random(5)
    words = ["the", "The", "naïve", "NAÏVE", "x-ray", "日本", "😀", "of", "and", "ﬀ", *(f"w{chr(97 + i)}" for i in range(20))]
    docs = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", None])) for _ in range(80)]
    docs += [(None, "en", "silent"), ("12 34", "en", "digits"), ("rare words only", "xx", "a"), ("other things", "xx", "b"), ("the " * 50_000, "de", "a"), (None, "yy", None)]
    df = spark.createDataFrame([(*d, 7) for d in docs], "text string, lang string, source string, term int")
    for top in (5, 200):
        rows = [tuple(r) for r in audit_sources(df, top=top).select("lang", "source", "part", "item", "value", "rank").collect()]
        assert len(rows) == len(set(rows)) and set(rows) == plain_audit(docs, 3, top)


def test_divergence_of_an_empty_table_and_of_a_corpus(spark, sf_small):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
    docs = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    rows = source_divergence(spark, sf_small).select("lang", "source", "part", "item", "value", "rank").collect()
    assert {tuple(r) for r in rows} == plain_audit(docs, 3, 200)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity_of_documents(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    hits = sum(r.predicted and r.toxic for r in scored)
    assert hits >= 0.85 * sum(r.toxic for r in scored) and hits >= 0.85 * sum(r.predicted for r in scored)


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, None, 1]])
def test_toxicity_without_both_labels_is_the_share_of_toxic_rows(spark, labels):
    labelled = spark.createDataFrame([(i, "some text", y) for i, y in enumerate(labels)], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "text", 0.5)], "doc_id long, text string, density double")
    scores = [r.score for r in score_toxicity(docs, fit_toxicity(labelled, labelled)).collect()]
    assert scores == [1.0 if 1 in labels else 0.0] * 3


def test_toxicity_of_odd_texts(spark):
    # Made-up insults: "zonk" and words that begin with "bleb" mark the toxic texts.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = rng.choices("the cat sat on a mat and you saw it there again".split(), k=25)
        if toxic := i % 4 == 0:
            words[rng.randrange(25)] = rng.choice(["zonk", "ZONK", "blebish", "bleber", "blebling"])
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled, labelled)
    texts = ["you z0nk", "the blebaceous cat sat", "the cat sat", "", None, "\x00\n", "word " * 200_000, "y" * 500_000, "日本語 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(scores) == len(texts) and min(scores[0], scores[1]) > 0.5 > max(scores[i] for i in range(2, len(texts)))
