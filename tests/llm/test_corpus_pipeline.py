from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").cache()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir).cache()
        assert after.columns == docs.columns and after.dtypes == docs.dtypes, name
        sizes.append(after.count())
        docs = after
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] < sizes[4]


def test_whole_run(spark, odd_dir):
    encoded = corpus_pipeline.run(spark, odd_dir)
    assert encoded.count() > 500 and encoded.where("not restored").count() == 0
