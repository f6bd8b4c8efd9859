from zlib import crc32

import corpus_pipeline


def test_stages_over_the_tables(spark, sf_dir):
    rows = corpus_pipeline.run(spark, sf_dir).collect()
    assert all(len(row["ids"]) == 4 * row["length"] and crc32(row["ids"]) == row["ids_crc32"] for row in rows)
    packed = len({row["doc_id"] for row in rows})
    assert 0.5 < packed / spark.read.parquet(f"{sf_dir}/documents.parquet").count() < 0.95


def test_stages_keep_columns_and_take_odd_rows(spark, sf_dir, odd_documents, no_documents):
    for source in (odd_documents, no_documents):
        docs = source
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf_dir)
            assert docs.dtypes == source.dtypes
        corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect()
