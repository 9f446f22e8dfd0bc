import os

import corpus_pipeline


def test_stages_pass_on_documents_and_drop_what_they_should(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.columns[: len(docs.columns)] == docs.columns
        if name != "encoding":
            assert found.dtypes == docs.dtypes
        docs = spark.createDataFrame(found.toPandas(), found.schema)
        counts.append(docs.count())
    quality, lines, single, clean, coded = counts[1:]
    assert counts[0] > quality > 0.7 * counts[0]
    assert lines == quality > single > clean == coded > 0.5 * counts[0]


def test_empty_documents_pass_through(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_stages_take_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(None, None, None, None, None), (None, "", None, None, 0), (1, "a b", "x", "s", 3), (1, "a b", "x", "s", 3), (1, "c d e f", None, "s", 7)]
    odd = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[1:]:
        kept = stage(spark, odd, folder)
        assert kept.count() == (3 if name == "near_dedup" else 5)
    assert corpus_pipeline.STAGES[0][1](spark, odd, folder).count() <= 5
