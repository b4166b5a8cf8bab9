"""Every stage of the corpus pipeline on odd documents, and the whole run."""

from __future__ import annotations

import corpus_pipeline

from .conftest import prose, table


def test_stages_keep_columns_and_clean_documents(spark, odd_rows, small_dir):
    clean = [(100 + i, prose(i, 150), "xx") for i in range(40)]
    for docs in (table(spark, odd_rows + clean), table(spark, [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, small_dir)
            assert kept.columns == docs.columns and kept.count() <= docs.count()
            if docs.count():
                assert {r["doc_id"] for r in kept.collect()} >= {c[0] for c in clean}
        assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == docs.count()


def test_whole_run(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert 0 < encoded.count() < documents
    assert encoded.filter("decodes_back").count() == encoded.count()
