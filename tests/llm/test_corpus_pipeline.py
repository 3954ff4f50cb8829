"""The stages of the corpus pipeline, one after the other, on a folder with few documents."""

import corpus_pipeline
from tests.llm.rows import TEXTS, documents


def test_stages_keep_columns_and_take_effect(spark, scratch):
    # The credential is made up for the test.
    texts = [*TEXTS, (50, "secret = abcdefgh12345 in a clean text about boats and harbours"),
             (51, " ".join(f"w{i}" for i in range(100))), (52, " ".join(f"w{i}" for i in range(101)))]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "exact_dedup", "near_duplicates", "secret_scan", "packing"]
    current = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, current, scratch)
        assert result.columns == docs.columns, name
        result.write.parquet(f"{scratch}/{name}")
        current = spark.read.parquet(f"{scratch}/{name}")
    kept = {r["doc_id"]: r["text"] for r in current.collect() if r["doc_id"] is not None}
    assert "abcdefgh" not in kept[50] and "boats" in kept[50]
    assert 51 in kept and 52 not in kept and not {1, 2} <= kept.keys()
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect() if r["doc_id"] is not None} == set(kept)
