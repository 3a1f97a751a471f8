"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from tests.llm.conftest import SCHEMA
from tradetally.llm import term_search

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def score_all(docs, queries, count=10):
    """Every document's score for every query, without any index or bound."""
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(terms) for _, terms in counted), sum(sum(terms.values()) for _, terms in counted)
    held, rows = Counter(term for _, terms in counted for term in terms), []
    for item, text in queries:
        scores = []
        for doc_id, terms in counted:
            damping = 10 + 90 * sum(terms.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                        * (10**9 * terms[term] // (1000 * terms[term] + 8 * damping))
                        for term in set(_terms(text)) if terms[term])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item, rank, None if lacks else doc_id, -score)
                 for rank, (score, lacks, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return Counter(rows)


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    # Small segments, so that limits found in one apply to the next.
    monkeypatch.setattr(term_search, "_SEGMENT_DOCS", 50)
    monkeypatch.setattr(term_search, "_QUERY_BYTES", 300)
    pick = random.Random(11)
    words = [f"W{k}" if k % 3 else f"é{k}" for k in range(200)]
    # Common words are far more frequent than rare ones.
    docs = [(k, " ".join(words[int(200 * pick.random() ** 3)] for _ in range(pick.randrange(60)))) for k in range(900)]
    docs += [(2_000, None), (2_001, ""), (2_002, "--- !!"), (None, "w199 w199"), (2_003, "w199 w199"), (2_003, "w199 w199")]
    queries = [(k, ", ".join(pick.sample(words, 12)).upper()) for k in range(12)]
    queries += [(50, "w199"), (51, None), (52, "unknown"), (None, "w1 w1 w1"), (50, "w199")]
    found = term_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(queries, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == score_all(docs, queries)


def test_no_more_accumulators_once_new_documents_cannot_win():
    import numpy as np

    # Term 0 is rare and decides; term 1 is in every document.
    row = {"doc_ids": np.arange(100), "sizes": np.full(100, 5), "terms": np.array([0, 1]), "ends": np.array([3, 103]),
           "places": np.array([7, 8, 9, *range(100)]), "times": np.ones(103, int)}
    segment = term_search.Segment(row, np.array([9_000, 10]), 100, 500)
    scores, ids = segment.best([0, 1], 3, 0)
    assert ids.tolist() == [7, 8, 9] and len(set(scores.tolist())) == 1
    assert segment.best([1], 3, int(scores[-1]))[1].tolist() == []


def test_odd_rows_and_empty_tables(spark, odd, empty):
    queries = spark.createDataFrame([(1, "two words 漢字"), (2, "")], "item_id long, text string")
    found = term_search.search(odd, queries).collect()
    assert {row.doc_id for row in found} == {4, 6} and all(row.item_id == 1 for row in found)
    assert term_search.search(empty, queries).count() == 0
    assert term_search.search(odd, queries.limit(0)).count() == 0
    assert term_search.search(spark.createDataFrame([(1, None, *[None] * 6)], SCHEMA), queries).count() == 0
