"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most ``2 r`` bits apart have a value in common that is at most
``r`` bits from either. So every distinct fingerprint emits all values within ``r``
bits, and only fingerprints that meet at a value are compared. At most
``1 + 64 + ...`` fingerprints can meet at one value, however many documents there
are, so no key grows hot; copies of a document share one fingerprint and are
handled as one. At each value the fingerprints are linked in a chain, which joins
the same groups as all their pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetally.llm.tables import free_name, saved, table


def simhash_value(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text as a signed integer; zero without words."""
    from xxhash import xxh64_intdigest

    # Bytes are lower-cased and split by ASCII rules.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    begins = [0, *ends]
    last = ends[min(shingle_words, len(words)) - 1:]
    hashes = np.array([xxh64_intdigest(line[begin:end - 1], 42)
                       for begin, end in zip(begins, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """A column with the fingerprints of whole texts as signed 64-bit integers.

    A-Z count as a-z. A bit is one if it is one in over half of the XXH64 hashes
    (seed 42) of the text's word shingles, repeats included. Shorter texts are
    one shingle; null texts and texts without words get zero.
    """
    @F.arrow_udf("long")
    def values(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([simhash_value(text.as_py(), shingle_words) for text in texts],
                           pa.int64())

    return values(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` with a < b between the ``node`` ids of close fingerprints.

    ``fingerprints`` has distinct ``fingerprint`` values, each with a ``node``.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even, so that both sides emit the same ball")
    ball = [_signed(sum(1 << bit for bit in bits)) for size in range(max_distance // 2 + 1)
            for bits in combinations(range(64), size)]
    at_value = Window.partitionBy("value").orderBy("node")
    return (fingerprints.select("node", "fingerprint", F.explode(F.lit(ball)).alias("flips"))
            .select("node", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("value"))
            .select(F.lag("node").over(at_value).alias("a"), F.col("node").alias("b"),
                    F.lag("fingerprint").over(at_value).bitwiseXOR(F.col("fingerprint")).alias("differing"))
            .where(F.col("a").isNotNull() & (F.bit_count("differing") <= max_distance))
            .select("a", "b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all linked nodes but each component's smallest.

    ``links`` has two different ids per row, ``a`` and ``b``; ``component`` is the
    smallest id reachable. Every round moves links towards smaller ids, first from
    larger neighbours, then from smaller ones, until all point at the smallest.
    The number of rounds grows with the logarithm of a component's size.
    """
    links, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        links = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(moved.union(least).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group the documents whose fingerprints are linked within ``max_distance`` bits.

    One row per row of ``docs``: ``doc_id``, ``fingerprint`` as 16 hexadecimal
    digits, and ``component_id``, the smallest ``doc_id`` of the group. Texts
    without words are linked like any other. Repeated rows stay repeated. A row
    without a ``doc_id`` joins a group only as a copy of a row that has one. Other
    columns are ignored. No rows give no rows.
    """
    marked = saved(docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
                   "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    links = saved(linked_fingerprints(distinct.where("node is not null"), max_distance), "links")
    groups = saved(distinct.join(connected_components(links), "node", "left")
                   .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows count by their texts alone: they may lack an id or share it with other texts.
    """
    row = free_name(docs, "row")
    # Saved, so that every row keeps its number.
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_distance)
    groups = saved(groups.select(F.col("doc_id").alias("number"), "component_id"), "row-groups")
    first = (numbered.select(F.col(row).alias("number"), F.col("doc_id").alias("id")).join(groups, "number")
             .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "number")).alias("first"))
             .select("first.number"))
    # A table of its own, so that Spark knows its size and sends it to the texts if it is small.
    dropped = saved(groups.join(first, "number", "left_anti").select(F.col("number").alias(row)), "dropped")
    return numbered.join(dropped, row, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 bits apart."""
    return near_duplicates(table(spark, sf_dir, "documents"))
