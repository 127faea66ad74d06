"""The whole corpus pipeline over a small folder with odd rows."""

import corpus_pipeline
from pyspark.sql import functions as F

from strata.llm import packing


def written(spark, folder, labels):
    # made-up texts: nulls, empty ones, repeated rows, copies, a made-up secret, and a column named like one that a stage works with
    copy = "the quick brown fox jumps over the lazy dog and runs far away from here today"
    rows = [(1, None, "a"), (2, "", "a"), (3, copy, "a"), (4, copy, "b"), (5, copy, None), (6, "Own words of six", "b"), (6, "Own words of six", "b")]
    rows += [(7, "password = hunter2hunter2hunter2 and more words", "c"), (8, " ".join(f"w{i}" for i in range(5000)), "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"toxicity": F.lit("own"), "secrets": F.lit(1)})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    docs = kept = written(spark, str(tmp_path), [])
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        ids.append({r.doc_id for r in kept.collect()})
    assert ids[0] == {1, 2, 3, 4, 5, 6, 7, 8}
    assert len(ids[1] & {3, 4, 5}) == 1 and ids[1] >= {1, 2, 6, 7, 8} and ids[2] == ids[1]
    assert {(r.toxicity, r.secrets) for r in kept.collect()} == {("own", 1)}
    assert kept.where("text like '%hunter2%'").count() == 0


def test_packed_pieces_of_a_whole_run(spark, tmp_path):
    written(spark, str(tmp_path), [(1, 1, 0), (6, 0, None)])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} >= {6, 7, 8}
    for sequence in {r.sequence_id for r in pieces}:
        ends = 0
        for r in sorted((r for r in pieces if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == ends
            ends += r.length
        assert ends <= packing.WINDOW


def test_empty_tables(spark, tmp_path):
    docs = written(spark, f"{tmp_path}/full", [])
    docs.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
