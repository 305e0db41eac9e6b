import os

from corpus_pipeline import STAGES
from order_insights.llm.shared import stored


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        after = stored(spark, stage(spark, docs, folder), "stage")
        assert after.columns == columns, name
        assert 0.7 * docs.count() <= after.count() <= docs.count(), name
        docs = after
    packed = STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for rows in ([], [(1, None, None, "extra"), (1, None, None, "extra"), (None, "a b", 3, None), (2, "", 0, "extra"), (3, "a b", 3, "extra")]):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, score string")
        for _, stage in STAGES:
            docs = stored(spark, stage(spark, docs, folder), "stage")
        assert (docs.count() == 0) == (not rows)
