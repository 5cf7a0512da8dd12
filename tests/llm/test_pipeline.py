"""The corpus pipeline from stored documents to packed sequences."""

from corpus_pipeline import STAGES, drop_unknown_language, run

from climaframe.llm.common import stage, without_rows


def test_stages_keep_columns_and_remove_what_they_should(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs, left = documents, []
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), "pipeline-test")
        assert docs.schema.names == documents.schema.names
        left.append(docs.count())
    assert sorted(left, reverse=True) == left and 600 < left[-1] < left[0] < documents.count()
    assert docs.selectExpr("count(*) = count(distinct lower(text))").first()[0]


def test_texts_in_an_unlearned_script_go(spark):
    docs = spark.createDataFrame([(i, "the house and the garden " * 5, "en") for i in range(30)] + [(99, "漢字" * 20, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in drop_unknown_language(spark, docs, "").collect()} == set(range(30))


def test_texts_without_a_main_language_go(spark):
    words = {"en": "the house and the garden with a river ", "de": "das haus und der garten mit einem fluss ",
             "fr": "la maison et le jardin avec une riviere ", "es": "la casa y el jardin con un rio pequeno "}
    learned = [(i, text * 20, lang) for i, (lang, text) in enumerate(list(words.items()) * 8)]
    odd = [(100, " ".join(text * 10 for text in words.values()), None), (101, "1234 -- ?!", None), (102, words["en"] * 12 + words["de"] * 8, None),
           (102, "漢字" * 40 + " the house", None), (103, None, None)]
    docs = spark.createDataFrame(learned + odd, "doc_id long, text string, lang string")
    kept = [(r.doc_id, r.text) for r in drop_unknown_language(spark, docs, "").collect() if r.doc_id >= 100]
    assert kept == [(102, odd[2][1])]


def test_rows_are_removed_with_and_without_a_full_filter(spark, scratch):
    spark.range(0, 900, 3).withColumnRenamed("id", "key").write.parquet(f"{scratch}/gone")
    gone = spark.read.parquet(f"{scratch}/gone")
    docs = spark.range(1_000).selectExpr("id AS key", "cast(id AS string) AS text").unionByName(
        spark.createDataFrame([(None, "null")], "key long, text string"))
    want = sorted(str(r) for r in docs.join(gone, "key", "left_anti").collect())
    for bits in (64, 1 << 20):
        assert sorted(str(r) for r in without_rows(docs, gone, ["key"], bits).collect()) == want
    assert without_rows(docs, gone.limit(0), ["key"]).count() == 1_001


def test_an_empty_corpus_runs_through(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert run(spark, scratch).count() == 0
