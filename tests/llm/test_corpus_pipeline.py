"""All stages of the corpus pipeline over odd rows."""

import corpus_pipeline
from tests.llm.made_up import prose, table


def write_tables(spark, folder, texts):
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    # A made-up benchmark item, one without words and one without a text.
    items = [("b1", prose(77, 30)), ("b2", ""), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_odd_rows_pass_all_stages(spark, tmp_path):
    clean = {i: prose(i, 80) for i in range(12)}
    texts = [*clean.items(), (0, clean[0]), (20, clean[1]), (21, clean[2] + " extra"), (22, f"{prose(22, 60)} {prose(77, 30)}"),
             (23, "same words " * 100), (24, None), (25, ""), (None, prose(26, 80)), (27, f"{prose(27, 80)} mail a.b@example.org")]
    write_tables(spark, str(tmp_path), texts)
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(packed["doc_id"].dropna()) == [*range(12), 27] and packed["doc_id"].isna().sum() == 1
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 1024


def test_stages_keep_columns_and_take_an_empty_table(spark, tmp_path):
    write_tables(spark, str(tmp_path), [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
