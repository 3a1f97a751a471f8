"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to integers, and each component is split into impacts: a
multiple of 8, then of 2 of what is left, then the rest. The index keeps, block by
block, the postings of one impact level together, largest impacts first; as
embeddings have few zeros, a dimension's postings are stored as a column. A search
adds up one level at a time for many queries at once. The norm of what is left of a
vector bounds how far its score can still move, so after each level the vectors that
can still be among the best are known. Once these are few, they are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetally.llm.tables import saved, table

IMPACT_STEPS = (8, 2, 1)
# Vectors per index block and queries scored together; both bound a task's memory.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 512
# Score exactly once this share of a block is left.
_FEW = 0.05


def quantised(vector: Column | str, scale: int = 64) -> Column:
    """Components as ``floor(scale * x)``; null if any is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~unusable,
                  F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def split_impacts(vectors: np.ndarray) -> list[np.ndarray]:
    """Parts that add up to ``vectors``, one per impact step."""
    parts, rest = [], vectors
    for step in IMPACT_STEPS:
        parts.append((rest + step // 2) // step * step)
        rest = rest - parts[-1]
    return parts


def best_matches(queries: np.ndarray, query_ids: np.ndarray, parts: list[np.ndarray],
                 vector_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of one block for each query: query number, vector id, score.

    A vector with the query's own id is left out; equal scores go to smaller ids.
    """
    width = min(queries.shape[1], parts[0].shape[1])
    queries, parts = queries[:, :width], [part[:, :width] for part in parts]
    vectors = sum(parts)
    largest = width * int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0))
    # The narrowest numbers in which every sum is exact.
    kind = np.float32 if largest < 1 << 22 else np.float64 if largest < 1 << 51 else np.int64
    weights = queries.astype(kind)
    own = query_ids[:, None] == vector_ids[None, :]
    scores, rest = np.zeros((len(queries), len(vectors)), kind), vectors
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    for part in parts:
        scores += weights @ part.T.astype(kind)
        rest = rest - part
        # No score can still move by more than this; a little is added for rounding.
        slack = np.outer(norms, np.sqrt((rest.astype(float) ** 2).sum(axis=1)) * (1 + 1e-6)).astype(kind) + (
            1 if rest.any() else 0)
        low = np.where(own, np.iinfo(np.int64).min if kind is np.int64 else -np.inf, scores - slack)
        if len(vectors) > k:
            least = np.partition(low, len(vectors) - k, axis=1)[:, len(vectors) - k]
            possible = (scores + slack >= least[:, None]) & ~own
        else:
            possible = ~own
        if not rest.any() or possible.sum() <= _FEW * possible.size:
            break
    query, vector = np.nonzero(possible)
    exact = np.concatenate([np.zeros(0, np.int64), *(
        np.einsum("ij,ij->i", queries[query[at:at + 100_000]], vectors[vector[at:at + 100_000]])
        for at in range(0, len(query), 100_000))])
    order = np.lexsort((vector_ids[vector], -exact, query))
    query, vector, exact = query[order], vector[order], exact[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], vector_ids[vector[rank < k]], exact[rank < k]


def _matrix(vectors: pa.Scalar) -> np.ndarray:
    """The rows of one block; shorter vectors end in zeros."""
    lists = vectors.values
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lengths), max(lengths.max(initial=0), 1)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def _blocks(rows: DataFrame, size: int, split: Callable[[np.ndarray], list[np.ndarray]]) -> tuple[DataFrame, int]:
    """Rows of ``id`` and ``parts`` in blocks of about ``size``, each ``split`` into matrices; and how many blocks."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                vectors = _matrix(batch.column(2)[k])
                kind = "<i2" if np.abs(vectors).max(initial=0) < 1 << 14 else "<i8"
                levels = [part.astype(kind).tobytes() for part in split(vectors)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(k, 1), batch.column(1).slice(k, 1), pa.array([kind]),
                     pa.array([levels], pa.list_(pa.binary()))], ["block", "ids", "kind", "levels"])

    count = max(1, -(-rows.count() // size))
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("parts").alias("vectors")).mapInArrow(
        packed, "block long, ids array<long>, kind string, levels array<binary>"), count


def build_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """The impact-ordered index of ``id`` and ``parts``: a row per block; and the blocks."""
    blocks, count = _blocks(rows, BLOCK_VECTORS, split_impacts)
    return saved(blocks, "impacts"), count


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query.

    Both inputs have ``vec_id`` and ``parts``, an array of integers such as
    ``quantised`` gives. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; a query's own id is left out, and ties go to smaller ids. Rows without
    an id or vector take no part. An id that occurs repeatedly counts once, with its
    smallest vector. Shorter vectors count as if they ended in zeros. Without queries
    or vectors there are no rows.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return (rows.where("vec_id is not null and parts is not null")
                .groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min("parts").alias("parts")))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for row in range(len(batch)):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                ids, block = value["ids"].values.to_numpy(), value["block"].as_py()
                levels = [np.frombuffer(level.as_buffer(), value["kind"].as_py())
                          .reshape(len(ids), -1).astype(np.int64) for level in value["levels"]]
                if value["asked"].as_py() < 0:
                    held, index_ids, parts = block, ids, levels
                elif held == block:
                    query, found, score = best_matches(levels[0], ids, parts, index_ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

    index, index_blocks = build_index(prepared(vectors))
    asked, _ = _blocks(saved(prepared(queries), "queries"), BLOCK_QUERIES, lambda block: [block])
    # Every block of the index is sent once, to a task of its own; the far smaller blocks of queries follow it there.
    columns = ["block", "asked", "ids", "kind", "levels"]
    pairs = index.withColumn("asked", F.lit(-1).cast("long")).select(columns).union(
        asked.withColumnRenamed("block", "asked")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index_blocks - 1).cast("long")))).select(columns))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.repartitionById(index_blocks, F.col("block").cast("int")).sortWithinPartitions("block", "asked")
            .mapInArrow(searched, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", quantised("embedding").alias("parts"))
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))
