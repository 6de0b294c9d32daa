import corpus_pipeline


def test_every_stage_keeps_whole_rows(spark, sf0001):
    docs = before = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == before.columns
        after = spark.createDataFrame(after.toPandas(), before.schema)
        assert 0 < after.count() < docs.count(), name
        assert after.exceptAll(docs).count() == 0
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
