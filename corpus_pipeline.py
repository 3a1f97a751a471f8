"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in order. Each stage gets what its predecessor kept, written
as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm import mixing, packing, quality_rules, simhash, surrogates
from tradetally.llm.tables import saved, table
from tradetally.llm.tokens import tokenizer_path


def reject_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules learned from ``labels``.

    Null and empty texts have too few words and go; repeated rows share their fate.
    """
    return quality_rules.good_documents(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Of repeated rows one stays. Texts without words are one group; rows may lack a ``doc_id``.
    """
    return simhash.without_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets; ``n_chars`` follows the new text.

    Null and empty texts stay as they are; repeated rows are replaced alike.
    """
    replaced = surrogates.with_surrogates(docs, key=b"corpus", count=None)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of each source as often as its weight asks for.

    Null sources are a source of their own; rows without a ``doc_id`` are taken together.
    """
    return mixing.mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 token ids.

    Null and empty texts hold the end id alone; texts of any length are cut into pieces.
    """
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_private_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's ``documents``: one row per piece of a document.

    Every stage takes empty tables, and all but packing keep further columns, whatever their names.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
