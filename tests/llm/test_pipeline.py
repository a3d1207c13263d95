from __future__ import annotations

import os

import corpus_pipeline
from dailypanel.llm.common import read, stored


def test_stages_keep_the_columns_and_decide(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = read(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert all(0.5 * a < b <= a for a, b in zip(counts, counts[1:])), counts
    items = [r.text for r in read(spark, folder, "benchmark").collect()]
    assert not any(item in r.text for r in docs.collect() for item in items)
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_odd_rows_pass_through(spark):
    assert corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/odd").count() > 0
