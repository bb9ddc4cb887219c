"""The pipeline over the small data set: every stage's decisions take effect."""

from pyspark.sql import functions as F

import corpus_pipeline
from spikewatch.sources.tables import read_table


def test_stages_keep_columns_and_decide(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    docs = read_table(spark, sf_dir, "documents")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).cache()
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] >= left[3] == left[4] > 0
    assert docs.where(F.col("text").contains('token = "') & ~F.col("text").contains("[SECRET]")).count() == 0
    out = corpus_pipeline.run(spark, sf_dir)
    assert out.count() == left[4] and out.where("size(ids) = 0").count() == 0
