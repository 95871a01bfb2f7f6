"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline
from corpus_pipeline import drop_repeated_lines, keep_known_languages, keep_one_of_near_duplicates


def test_texts_in_unknown_scripts_go(spark):
    rows = [(i, f"the cat and the dog number {i} sat on the mat", "en") for i in range(20)]
    odd = [(30, "Это другой язык", None), (31, "Это другой язык, ok", None), (32, "12 34", None), (33, "the dog sat", None)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {*range(20), 33}


def test_documents_without_an_id_go(spark):
    rows = [(i, f"the cat and the dog number {i} sat on the mat", "en") for i in (1, 2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for stage in (keep_known_languages, keep_one_of_near_duplicates):
        assert sorted(r.doc_id for r in stage(spark, docs, "").collect()) == [1, 2]


def test_stages_keep_all_columns(spark):
    rows = [(f"menu\nthe cat and the dog number {i} sat on the mat", i, "en", "a", 0, 7, "x", 0.5) for i in range(30)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, lang string, source string, n_chars long, n_lines int, lang_pred string, score double")
    for stage, text in ((keep_known_languages, rows[3][0]), (drop_repeated_lines, rows[3][0][5:])):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and out.count() == 30
        assert out.where("doc_id = 3").select("text", "n_lines", "lang_pred", "score").collect() == [(text, 7, "x", 0.5)]


def test_whole_pipeline(spark, sf_small):
    """Every stage takes what the one before has kept; the last one's ids decode to the texts it was given."""
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, sf_small).collect()}
    assert out and all(r.round_trip and r.n_tokens == len(r.ids) for r in out.values())
    docs, kept = spark.read.parquet(f"{sf_small}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).checkpoint()
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] == len(out)
    assert {r.doc_id for r in docs.select("doc_id").collect()} == set(out)


def test_pipeline_of_an_empty_table(spark, sf_small, scratch_dir):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
