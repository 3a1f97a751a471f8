"""Exact ranked search for texts, term at a time with a limit on accumulators.

The documents become an inverted index in segments, which keeps the terms that the
queries ask for. A segment is searched one query at a time, rarest term first. Each
document that a term finds gets an accumulator for its score. Once all later terms
together could not lift a new document to the k-th best score, no more accumulators are
made: the later terms, whose posting lists are the longest, only update those that exist.
All bounds are proven, so the result equals that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetally.llm.tables import saved, table

# Bytes that make up terms, A-Z as a-z; all others separate them.
_TERM_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else 32
                    for byte in range(256))
# A segment ends with the document that fills it.
_SEGMENT_DOCS, _SEGMENT_BYTES = 8_192, 16_000_000
# Queries are answered together up to this size of their texts, which bounds what tasks are sent.
_QUERY_BYTES = 4_000_000
_NO_ID = np.iinfo(np.int64).max

_INDEX = ("doc_ids array<long>, sizes array<long>, terms array<int>, ends array<int>, "
          "places array<int>, times array<int>")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _segments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    """Ids and texts of a batch's documents, in parts of bounded size."""
    ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    texts, start, size = [], 0, 0
    for text in batch.column(1):
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if len(texts) == _SEGMENT_DOCS or size >= _SEGMENT_BYTES:
            yield ids[start:start + len(texts)], texts
            texts, start, size = [], start + len(texts), 0
    if texts:
        yield ids[start:], texts


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """The inverted index of ``docs`` for the terms in ``numbers``, one row per segment.

    ``sizes`` has each document's number of terms. The postings of ``terms[k]`` end at
    ``ends[k]``: the ``places`` of its documents in the segment, and how often it occurs.
    """
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _segments(batch):
                sizes, found = np.zeros(len(texts), np.int64), []
                for place, text in enumerate(texts):
                    terms = terms_of(text)
                    sizes[place] = len(terms)
                    known = np.array([numbers.get(term, -1) for term in terms], np.int64)
                    found.append(known[known >= 0] * len(texts) + place)
                postings, times = np.unique(np.concatenate(found), return_counts=True)
                term, place = np.divmod(postings, len(texts))
                terms, starts = np.unique(term, return_index=True)
                columns = ids, sizes, terms, np.append(starts[1:], len(term))[:len(terms)], place, times
                kinds = pa.int64(), pa.int64(), *[pa.int32()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([values], pa.list_(kind)) for values, kind in zip(columns, kinds)],
                    ["doc_ids", "sizes", "terms", "ends", "places", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, _INDEX)


class Segment:
    """One segment of the index, with the scores that its postings give."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids, self.row, self.weights = row["doc_ids"], row, weights
        self.damping = 10 + 90 * row["sizes"] * n_docs // n_terms
        self.at = {term: k for k, term in enumerate(row["terms"].tolist())}
        self._postings: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a term occurs, and what it adds to the score there."""
        if term not in self._postings:
            k = self.at[term]
            part = slice(self.row["ends"][k - 1] if k else 0, self.row["ends"][k])
            places, times = self.row["places"][part], self.row["times"][part].astype(np.int64)
            self._postings[term] = places, self.weights[term] * (
                1_000_000_000 * times // (1000 * times + 8 * self.damping[places]))
        return self._postings[term]

    def best(self, terms: list[int], count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``count`` best documents for ``terms``, given rarest first.

        Documents that score less than ``floor`` may be missing.
        """
        terms = [term for term in terms if term in self.at]
        scores = np.zeros(len(self.ids), np.int64)
        # The most that the terms after each one can add to any document.
        most = [int(self.postings(term)[1].max()) for term in terms]
        after = [sum(most) - so_far for so_far in accumulate(most)]
        members = None
        for term, left in zip(terms, after):
            places, added = self.postings(term)
            if members is None:
                scores[places] += added
                if left < max(floor, int(scores.max())) and left < max(floor, _kth(scores, count)):
                    members = np.flatnonzero(scores)
            else:
                spot = np.minimum(np.searchsorted(places, members), len(places) - 1)
                hit = places[spot] == members
                scores[members[hit]] += added[spot[hit]]
        found = np.flatnonzero(scores >= max(floor, _kth(scores, count), 1))
        first = found[np.lexsort((self.ids[found], -scores[found]))[:count]]
        return scores[first], self.ids[first]


def _kth(scores: np.ndarray, count: int) -> int:
    """The ``count``-th highest score, or 0 if there are fewer."""
    return int(np.partition(scores, -count)[-count]) if len(scores) >= count else 0


def _search_block(docs: DataFrame, queries: list[tuple[int, int | None, set[bytes]]], count: int) -> DataFrame:
    """The best documents of each task for each query: ``query``, ``item_id``, ``doc_id``, ``score``."""
    numbers = {term: k for k, term in enumerate(sorted(set().union(*(terms for *_, terms in queries))))}
    index = saved(index_documents(docs, numbers), "postings")
    n_docs, n_terms = index.agg(F.sum(F.size(F.filter("sizes", lambda size: size > 0))),
                                F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    pairs = index.select(F.posexplode("terms").alias("k", "term"), "ends").select(
        "term", (F.get("ends", F.col("k")) - F.coalesce(F.get("ends", F.col("k") - 1), F.lit(0))).alias("n"))
    found = np.zeros(len(numbers), np.int64)
    for term, n in pairs.groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)
    asked = [(query, item, sorted((numbers[term] for term in terms), key=lambda term: (found[term], term)))
             for query, item, terms in queries]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {query: (none, none) for query, *_ in asked}
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at].values.to_numpy() for name in batch.schema.names}
                segment = Segment(row, weights, n_docs, max(n_terms, 1))
                for query, _, terms in asked:
                    scores, ids = best[query]
                    new_scores, new_ids = segment.best(terms, count, int(scores[-1]) if len(scores) == count else 0)
                    scores, ids = np.append(scores, new_scores), np.append(ids, new_ids)
                    order = np.lexsort((ids, -scores))[:count]
                    best[query] = scores[order], ids[order]
        for query, item, _ in asked:
            scores, ids = best[query]
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(ids), pa.int64()), pa.array([item] * len(ids), pa.int64()),
                 pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    return index.mapInArrow(searched, "query long, item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents that fit each query best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z lose their case.
    A query's terms count once each. Rare terms weigh more, repeats in a document add less
    and less, and long documents need more of them. All but the weights is whole-number
    arithmetic, so results agree everywhere. Equal scores rank by ``doc_id``, rows without
    an id last.

    Null and empty texts have no terms: such documents are never found, and such queries
    find nothing. Repeated documents each take a rank; repeated queries each get all of
    their rows. Other columns are ignored. The queries pass through the driver in blocks,
    and each block costs one pass over the documents.
    """
    blocks, size = [[]], 0
    for number, (item, text) in enumerate(queries.select(F.col("item_id").cast("long"), "text").toLocalIterator()):
        terms = set(terms_of(text))
        size += len(text or "")
        if size > _QUERY_BYTES:
            blocks, size = [*blocks, []], len(text)
        blocks[-1].append((number, item, terms))
    found = _search_block(docs, blocks[0], count)
    for block in blocks[1:]:
        found = found.union(_search_block(docs, block, count))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
