"""Language labels: Viterbi against all paths, odd texts, and held-out accuracy."""

from itertools import product

import numpy as np

from climaframe.llm.languages import best_labels, document_languages_job, fit_languages, identify_languages


def test_viterbi_finds_the_best_path_of_every_text():
    rng = np.random.default_rng(6)
    count = np.array([3, 0, 6, 1, 5])
    scores = rng.normal(size=(count.sum(), 3)) * 2
    first = np.cumsum(count) - count
    labels = best_labels(scores, first, count, 1.5)
    value = lambda path, s: sum(s[k, p] for k, p in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for a, n in zip(first, count):
        best = max(product(range(3), repeat=int(n)), key=lambda p: value(p, scores[a:a + n]))
        assert tuple(labels[a:a + n]) == best


def test_spans_scripts_and_texts_without_letters(spark):
    en, ru = "the house and the garden with this thing ", "это дом и сад который там стоит "
    es = "la casa y el jardín que está con nosotros "
    known = spark.createDataFrame([(en * 20, "en"), (ru * 20, "ru"), (es * 20, "es"), (None, "xx"), ("text", None)],
                                  "text string, lang string")
    model = fit_languages(known)
    assert model.names == ["en", "es", "ru"]
    texts = [None, "", "12 !? 🙂", en, ru.upper(), en * 3 + es * 2, "漢字", en * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "ru", "en"] and rows[7].lang_pred == "en"
    assert [rows[i].written for i in range(7)] == [0, 0, 0, 1, 1, 1, 0]
    assert rows[0].score == 0 and 0.5 < rows[5].score < 0.8
    assert [(s.lang, texts[5][s.start:s.end].strip()) for s in rows[5].spans] == [("en", (en * 3).strip()), ("es", (es * 2).strip())]
    assert identify_languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(known.limit(0))).collect()} == {"und"}


def test_held_out_documents_are_recognised(spark, data_root):
    found = document_languages_job(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    hits = found.where("held_out").join(truth, "doc_id").where("lang is not null").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert hits > 0.97
