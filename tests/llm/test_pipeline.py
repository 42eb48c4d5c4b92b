import pyarrow as pa

import corpus_pipeline


def test_stages_shrink_and_pack_the_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, kept, corpus)
        assert after.columns == docs.columns
        after = spark.createDataFrame(after.collect(), docs.schema)
        assert 0 < after.count() <= kept.count()
        kept = after
    assert kept.count() < docs.count()
    sequences = corpus_pipeline.run(spark, corpus).groupBy("sequence_id").sum("length").collect()
    assert sequences and max(r[1] for r in sequences) <= 2048


def test_stages_hand_few_long_texts_to_python_at_once(spark, documents):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    stage = corpus_pipeline.in_small_batches(lambda spark, docs, folder: docs.coalesce(1).mapInArrow(sizes, "bytes long"))
    docs = documents([(i, "long text " * 20_000) for i in range(100)])
    assert max(r.bytes for r in stage(spark, docs, "").collect()) < 5 << 20
