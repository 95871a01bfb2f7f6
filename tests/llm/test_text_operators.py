"""Corpus operators on small made-up rows, compared with plain Python or an exact round trip."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cartcast.llm import interpolated_lm
from cartcast.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from cartcast.llm.chat_format import format_conversations, learnt_text, read_turns
from cartcast.llm.decontamination import find_leaks
from cartcast.llm.embedding_dedup import near_duplicate_vectors
from cartcast.llm.interpolated_lm import score_texts
from cartcast.llm.language_id import identify_languages, language_profiles
from cartcast.llm.line_dedup import drop_boilerplate
from cartcast.llm.minhash_dedup import near_duplicates
from cartcast.llm.repeated_spans import remove_repeated_spans
from cartcast.llm.url_rules import GlobAutomaton, UrlRule, judge_urls

DOCS = "doc_id long, text string, source string, lang string, n_lines int, `group` string"


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows among plain ones: null, empty, short and long texts, copies, columns whose names operators use."""
    base = made_up_text(1, 120)
    near = base.replace(base.split()[60], "changed")
    texts = [None, "", " \n ", "One", "one", base, base, near, made_up_text(2, 300), base + "\n" + made_up_text(3, 50), made_up_text(4, 20_000), "ab " * 300, "é漢字🙂  x  y\n\n"]
    return spark.createDataFrame([(i, t, None if i % 5 == 4 else "s", "en", 7, None) for i, t in enumerate(texts)], DOCS).cache()


def words_of(text):
    return (text or "").encode().lower().split()


def test_encoding_equals_tiktoken_and_decodes_back(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    exact = tiktoken.Encoding("exact", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in decode_ids(encode_texts(docs, path), path).collect():
        assert row.ids == exact.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()
    at_once = {r.doc_id: r for r in encode_texts(docs, path, offsets=True, decoded=True).collect()}
    assert all(bytes(at_once[r.doc_id].decoded).decode() == (r.text or "") for r in docs.collect())
    starts = {i: r.starts for i, r in at_once.items()}
    assert starts[0] == [] and starts[12][0] == 0 and starts[12] == sorted(starts[12])


def test_conversations_read_back(spark):
    # Made-up turns whose texts and roles hold the template's own markers.
    rows = [(1, 2, "assistant", "<|end|>\n<|start|>"), (1, 1, "user", "<||<|"), (1, 1, "user", None), (1, 3, "assistant", "b<"), (1, 4, None, "x"), (None, None, "us<|er", ""), (1, 4, None, "x")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {r.conv_id: r for r in out.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", ""), ("user", "<||<|"), ("assistant", "<|end|>\n<|start|>"), ("assistant", "b<"), ("", "x"), ("", "x")]
    assert found[1].learnt == "<|end|>\n<|start|>b<" and [tuple(t) for t in found[None].turns] == [("us<|er", "")]


def test_near_duplicates_equal_all_pairs(docs):
    sets = {r.doc_id: {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()) for r in docs.collect() for w in [words_of(r.text)]}
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = min(parent[a], parent[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=2).collect()}
    assert found == {i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}


def test_chains_of_near_duplicates_equal_all_pairs(spark):
    # Made-up families: each text differs from an earlier one of its family by a few words, so links form chains.
    rng, texts = random.Random(3), [made_up_text(20 + f, 60).split() for f in range(4)]
    for i in range(4, 200):
        text = list(texts[rng.randrange(i % 4, i, 4)])
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(60)] = f"new{rng.randrange(1000)}"
        texts.append(text)
    ids = rng.sample(range(1000), 200)
    sets = [{*zip(t, t[1:], strict=False)} for t in texts]
    component = dict(enumerate(ids))
    links = [(a, b) for a in range(200) for b in range(200) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(200):
        for a, b in links:
            component[a] = min(component[a], component[b])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(table, shingle_words=2).collect()}
    assert found == {ids[a]: c for a, c in component.items()} and 4 < len(set(found.values())) < 150


def test_repeated_spans_equal_brute_force(docs):
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    for row in remove_repeated_spans(docs).collect():
        own, gone = data[row.doc_id], np.zeros(len(data[row.doc_id]), bool)
        for i in range(len(own) - 199):
            if seen[own[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(row.kept) == np.frombuffer(own, np.uint8)[~gone].tobytes() and sum(s.length for s in row.spans) == gone.sum()


def test_leaks_are_found_whatever_case_and_punctuation(spark, docs):
    item = made_up_text(9, 30)
    more = spark.createDataFrame([(100, made_up_text(10, 40) + " " + item.upper().replace(" ", ", ") + "! " + made_up_text(11, 40)), (101, made_up_text(12, 90))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (1, item), (2, "too short"), (3, None)], "item_id int, text string")
    found = find_leaks(docs.select("doc_id", "text").unionByName(more), bench).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.similarity) for r in found] == [(100, 1, 40, 1.0)]
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_as_a_whole(spark):
    texts = spark.createDataFrame([(1, "So: who wrote, Faust? Who wrote Faust"), (2, "who wrote it"), (3, "Faust"), (4, None), (5, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "faust"), (3, "?"), (4, None)], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.similarity) for r in find_leaks(texts, bench).collect()}
    assert found == {(1, 1, 1, 3, 1.0), (1, 2, 3, 1, 1.0), (3, 2, 0, 1, 1.0)}


def test_languages_of_held_out_texts(spark, docs):
    # Made-up languages: different letters are frequent.
    say = lambda lang, seed: " ".join("".join(random.Random(seed + i).choices(lang, k=5)) for i in range(60))
    rows = [(i, say(lang, 100 * i), lang) for i in range(40) for lang in ("aaebcd", "xxyzuv")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(table.where("doc_id >= 30"), language_profiles(table.where("doc_id < 30")).cache())
    assert found.count() == 20 and {r.lang_pred for r in found.collect()} == {"aaebcd", "xxyzuv"}
    odd = {r.doc_id: r for r in identify_languages(docs, language_profiles(table)).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2)) and odd[3].lang_pred != "und"


def test_boilerplate_lines_go_by_site(spark):
    rows = [(i, f"menu\nown {i}\nmenu", "a") for i in range(20)] + [(50, "menu\nx", None), (51, None, "a"), (52, "menu\ny", "b")]
    found = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert (found[3].text, found[3].n_lines, found[3].n_dropped) == ("own 3", 3, 2)
    assert (found[50].text, found[52].text, found[51].text, found[51].n_lines) == ("menu\nx", "menu\ny", None, 0)


def test_lines_on_a_twelfth_of_the_pages_are_boilerplate(spark):
    rows = [(i, f"own {i}" + "\nmenu" * (i < 8) + "\nYes." * (i % 25 == 0), "a") for i in range(100)]
    found = drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: text.replace("\nmenu", "") for i, text, _ in rows}


def plain_lines(rows: list[tuple]) -> list[tuple]:
    """Texts without the lines on over a twentieth of their site's pages and in two different texts, by counting."""
    cleaned = []
    for text, site in rows:
        if text is not None and site is not None:
            pages = [set(t.split("\n")) for t, s in rows if s == site and t is not None]
            shared = {line for line in text.split("\n") if sum(line in p for p in pages) > 0.05 * len(pages) and len({frozenset(p) for p in pages if line in p}) >= 2}
            text = "\n".join(line for line in text.split("\n") if line not in shared)
        cleaned.append((text, site))
    return cleaned


def test_sites_of_any_size_follow_one_rule(spark):
    rng = np.random.default_rng(4)
    rows = [("x\ny", "copies")] * 5 + [("menu\nz", "one"), (None, "one"), ("", "two"), ("", "two"), ("menu\na", None)]
    for size in (2, 10, 39, 41, 50, 200, 2000):
        shares = {f"line {k}": share for k, share in enumerate((0.03, 0.045, 0.055, 0.08, 0.5, 1))}
        for i in range(size):
            rows.append(("\n".join([f"own {i}", *(line for line, share in shares.items() if rng.random() < share)]), f"site{size}"))
    found = drop_boilerplate(spark.createDataFrame(rows, "text string, source string")).collect()
    assert Counter((r.text, r.source) for r in found) == Counter(plain_lines(rows))


def test_long_pages_and_clashing_columns(spark):
    page = "menu\n" + "\n".join(f"line {i}" for i in range(50_000))
    rows = [(page, "a", 1, 2, 3), ("menu\nb", "a", 4, 5, 6)]
    found = drop_boilerplate(spark.createDataFrame(rows, "text string, source string, site int, part int, n_lines int")).collect()
    assert sorted((r.site, r.part, r.n_lines, r.n_dropped, len(r.text)) for r in found) == [(1, 2, 50_001, 1, len(page) - 5), (4, 5, 2, 1, 1)]


def test_pages_of_a_large_site_are_dealt_over_several_tasks(spark):
    rows = [(i, f"menu\nown {i}", "a" if i % 3 else None) for i in range(300)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        cleaned = drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.doc_id: r.text for r in cleaned} == {i: f"own {i}" if site else text for i, text, site in rows}
    assert all(len({r.task for r in cleaned if r.source == site}) > 1 for site in ("a", None))


def test_url_rules(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/")] + [UrlRule("block", f"host{i}.org") for i in range(20)]
    urls = {1: "http://A.Example.NET/en/1?x", 2: "http://example.net/de/", 3: "http://a.com/x.net/", 4: None, 5: "no url", 6: "http://example.net?q", 7: "https://w.host19.org/", 8: "http://xnet/"}
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(list(urls.items()), "page_id int, url string"), rules).collect()}
    none = (None, "allow")
    assert found == {1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: none, 4: none, 5: none, 6: none, 7: ("host19.org/", "block"), 8: none}
    data = np.frombuffer(b"ab/cab", np.uint8)
    assert GlobAutomaton(["a?/*", "*b", "**b"]).matches(data, np.array([0, 4]), np.array([6, 2])).tolist() == [[True, False, True], [False, True, True]]


def test_vectors_of_one_label_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 20))
    rows = [(i, [float(x) for x in base[i % 40] + 0.02 * i * rng.normal(size=20) * (i >= 40)], i % 3) for i in range(90)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, [0.0] * 20, 0), (203, None, 0), (204, [float("nan")] * 20, 0), (205, [1.0], 0)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] < 201]
    unit = np.array([r[1] for r in good]) / np.linalg.norm([r[1] for r in good], axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in good])[:, None] == np.array([r[2] for r in good])) & ~np.eye(len(good), dtype=bool)
    assert len(found) == len(rows) and [found[r[0]].n_links for r in good] == links.sum(axis=1).tolist()
    assert found[200].component_id == 0 and all(found[i].n_links == 0 and found[i].kept for i in range(201, 206))


def test_scores_of_texts(docs):
    rows = {r.doc_id: words_of(r.text) + [b""] for r in docs.collect()}
    train = Counter(w for i, ws in rows.items() if i % 4 for w in ws)
    for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect():
        known = [train[w] for w in rows[r.doc_id]]
        base = sum(np.log10((c + 1) / (train.total() + len(train) + 1)) for c in known)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(known), sum(c > 0 for c in known), train.total())
        assert r.base_score == pytest.approx(base) and r.score <= 0


def test_scores_do_not_depend_on_how_texts_are_grouped(spark, monkeypatch):
    rows = [(i, made_up_text(i % 7, 20 + i) + " " + made_up_text(i, 5 * (i % 9))) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") % 4 != 0).collect()}
    monkeypatch.setattr(interpolated_lm, "GROUP_BYTES", 2000)
    assert {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") % 4 != 0).collect()} == pytest.approx(whole)


def test_texts_are_read_once_to_look_counts_up(docs):
    plan = score_texts(docs, F.col("doc_id") % 4 != 0)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "CoGroup" not in plan  # scores come from the counts that were looked up before


def test_empty_tables(docs):
    path, none = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), docs.limit(0)
    for out in (encode_texts(none, path), near_duplicates(none), remove_repeated_spans(none), drop_boilerplate(none), score_texts(none, F.lit(True)), identify_languages(none, language_profiles(none))):
        assert out.count() == 0
