import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_the_columns(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        result = spark.read.parquet(f"{scratch}/{number}")
        if name != "packing":
            assert result.columns == before.columns
            assert 0.7 * docs.count() <= result.count() <= docs.count()
            docs = result
    assert {r.doc_id for r in result.select("doc_id").distinct().collect()} == {
        r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_different_documents_that_share_an_id_both_stay(spark, make_docs):
    one, other, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("sea", "hill", "wood"))
    rows = [(7, one), (7, other), (7, other), (8, one + " end"), (9, third), (3, third), (None, one)]
    kept = corpus_pipeline.drop_near_duplicates(spark, make_docs(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(7, one), (7, other), (3, third), (0, one)])


def test_contaminated_documents_are_told_apart_by_id_and_text(spark, make_docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").first().text
    rows = [(None, f"before {item} after"), (5, item), (5, "a clean text with the same id"), (6, "clean"), (None, None)]
    kept = corpus_pipeline.drop_contaminated(spark, make_docs(rows), folder)
    assert sorted(map(str, (r.text for r in kept.collect()))) == sorted(["a clean text with the same id", "clean", "None"])


def test_other_columns_keep_their_values_and_unknown_languages_go(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {"score": F.lit(7.0), "lang_pred": F.lit("mine"), "usual": F.lit(1), "document": F.lit("x"), "_row2": F.lit(0)})
    # Made up: sentences repeated in two languages that the table does not have.
    others = ["Все люди рождаются свободными и равными. ", "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności. "]
    odd = docs.limit(2).withColumn("doc_id", F.monotonically_increasing_id() * 0 - 5)
    odd = odd.withColumn("text", F.lit(others[0] * 20)).union(odd.withColumn("text", F.lit(others[1] * 20)))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_without_language):
        kept = stage(spark, docs.union(odd), folder)
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.select("score", "lang_pred", "usual", "document").distinct().collect()] == [(7.0, "mine", 1, "x")]
        assert kept.count() > 0.85 * docs.count()
    assert kept.where("doc_id < 0").count() == 0


def test_empty_table_through_all_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
