"""The whole corpus pipeline on odd rows and on none. All texts are made up for the test."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, prose

LABELS = "doc_id long, quality int, toxic int"


def folder_of(spark, path, docs, labels):
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_clean_texts_and_foreign_columns(spark, odd, tmp_path):
    rest = ["en", "s1", 0, "clash", "clash", 1]
    # A text with an address, and a copy of document 105.
    more = [(200, prose(50, 60) + " write to anna.petersen@mail.example today", *rest), (201, prose(10, 35), *rest)]
    docs = odd.unionByName(spark.createDataFrame(more, SCHEMA))
    # Names that the stages might use for columns of their own.
    for name in ("row", "_row", "_replaced", "n_replaced", "hash", "number"):
        docs = docs.withColumn(name, F.lit("kept"))
    root = folder_of(spark, tmp_path, docs, [(k, 1, 0) for k in range(100, 130)])
    kept = {}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, root), "stage")
        assert after.columns == docs.columns
        assert after.where("_row = 'kept' and n_replaced = 'kept' and number = 'kept'").count() == after.count()
        docs, kept[name] = after, {row.doc_id: row.text for row in after.collect()}
    clean = {*range(100, 130), 200}
    assert clean | {201} <= set(kept["quality rules"]) and not {0, 1, 2, 3} & set(kept["quality rules"])
    assert clean <= set(kept["near duplicates"]) and 201 not in kept["near duplicates"]
    assert "anna.petersen@mail.example" not in kept["personal data"][200] and "@" in kept["personal data"][200]
    assert set(kept["source mix"]) <= set(kept["personal data"])
    pieces = corpus_pipeline.run(spark, root)
    assert {row.doc_id for row in pieces.select("doc_id").collect()} == set(kept["source mix"])
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_no_documents_give_no_sequences(spark, empty, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path, empty, [])).count() == 0
