import os

import corpus_pipeline


def test_stages_pass_documents_on(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs_after = stage(spark, docs, sf_small)
        assert docs_after.dtypes == docs.dtypes, name
        docs = docs_after
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] == counts[3] > 0
    assert docs.where("text rlike '[a-z0-9]@[a-z]'").isEmpty()
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.groupBy("sequence").sum("n_words").where("`sum(n_words)` > 2048").isEmpty()
    assert packed.count() > 0


def test_odd_and_empty_documents(spark, odd_docs, no_docs, sf_small):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, sf_small).count()
