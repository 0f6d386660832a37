"""The whole pipeline over a small folder."""

import corpus_pipeline
from tests.compare import data_dir


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
