"""The whole pipeline over small documents, and over none."""

import corpus_pipeline


def test_every_stage_keeps_the_columns_of_documents(spark, small_dir, tokenizer_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns, name
        assert 0.4 * before < docs.count() <= before, name
        before = docs.count()
    ids = corpus_pipeline.token_ids(spark, docs, small_dir)
    assert ids.count() == before and ids.filter("n_tokens = 0").count() == 0


def test_an_empty_table_passes_through(spark, small_dir, tokenizer_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
