"""The whole pipeline over odd documents; the labels are made up for the test."""

import corpus_pipeline
from chemledger.llm.staging import new_folder
from helpers import odd_documents


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = new_folder(spark, "test-corpus")
    docs = odd_documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    for _, step in corpus_pipeline.STAGES[1:4]:
        assert step(spark, docs, folder).columns == docs.columns
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed = {p["doc_id"] for p in pieces}
    assert pieces and not packed & {1, 2, 10}  # copies and near copies of document 0
