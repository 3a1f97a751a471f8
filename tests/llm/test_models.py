"""Text scores, toxicity grades and exact search on small rows."""

import math
import os
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, prose
from tradetally.llm import impact_search, suffix_tree, toxicity
from tradetally.llm.tables import passing_tables


def test_scores_match_word_counts_and_beat_them(spark, odd):
    # Words follow each other in a fixed order, which only the contexts can know.
    chain = [(1000 + k, " ".join("abcdefghijkl"[(k + j) % 12] * 3 for j in range(60)), *[None] * 6) for k in range(60)]
    docs = odd.union(spark.createDataFrame(chain, SCHEMA))
    rows = suffix_tree.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    words = {row.doc_id: (row.text or "").encode().lower().split() + [None] for row in docs.collect()}
    counts = Counter(w for row in docs.collect() if row.doc_id % 5 for w in words[row.doc_id])
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == docs.count()
    for row in rows:
        own = words[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            row.doc_id % 5 == 0, len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, sum(
            math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own), rel_tol=1e-9)
        if row.held_out and row.doc_id >= 1000:
            assert row.base_score < row.score < 0


def plain_tree(texts, longest=4, context_count=16, gram_count=2, divergence=2.0):
    """The chance of a word after the words before it, by plain Python."""
    texts = [[None, *text.split(), None] for text in texts]
    seen = [Counter((word,) for text in texts for word in text[1:])]
    total, left = sum(seen[0].values()), {}

    def chance(word, context):
        if not context:
            n = seen[0][word,]
            return (n - 0.75 if n else 0.75 * len(seen[0])) / total
        shorter = chance(word, context[1:])
        if context not in left:
            return shorter
        n = seen[len(context)][*context, word]
        return left[context][0] * shorter + (max(n - 0.75, 0) / left[context][1] if n >= gram_count else 0)

    open_ = {word for word, n in seen[0].items() if n >= context_count}
    while open_ and len(seen) <= longest:
        length, after = len(seen), defaultdict(dict)
        seen.append(Counter(tuple(text[k - length:k + 1]) for text in texts for k in range(length, len(text))))
        for gram, n in seen[length].items():
            if gram[:-1] in open_:
                after[gram[:-1]][gram[-1]] = n
        for context, words in after.items():
            all_, words = sum(words.values()), {word: n for word, n in words.items() if n >= gram_count}
            others, less = all_ - sum(words.values()), {word: chance(word, context[1:]) for word in words}
            ratio = sum(n * math.log(n / all_ / less[word]) for word, n in words.items())
            ratio += others * math.log(max(others, 1) / all_ / max(1 - sum(less.values()), 1e-12))
            if words and ratio > divergence * len(words):
                left[context] = (others + 0.75 * len(words)) / all_, all_
        # A kept context may grow by the word before it.
        open_ = {(*context, word) for context, words in after.items() for word, n in words.items()
                 if n >= context_count and (*context, word)[1:] in left}
    return chance, left, [word for word, in seen[0]]


def test_scores_match_a_plain_tree_whose_probabilities_add_up(spark, monkeypatch):
    # Few bits and short steps, so that grams share places and texts are cut in several parts.
    monkeypatch.setattr(suffix_tree, "_ONCE_BITS", 12)
    monkeypatch.setattr(suffix_tree, "_STEP_BYTES", 500)
    monkeypatch.setattr(suffix_tree, "_STEP_WORDS", 100)
    monkeypatch.setattr(suffix_tree, "_MANY_GRAMS", 0.0)
    texts = [prose(k, 40 + k) + " ab cd ef" * (k % 3) for k in range(150)]
    # What follows "x" depends on the word three before it.
    texts += [f"{first} x x x {then}" for first, then in (("p", "q"), ("r", "s")) for _ in range(60)]
    chance, left, words = plain_tree(texts)
    assert {len(context) for context in left} == {1, 2, 3, 4}
    for context in left:
        assert math.isclose(sum(chance(word, context) for word in [*words, "never seen"]), 1)
    docs = spark.createDataFrame([(k, text, *[None] * 6) for k, text in enumerate([*texts, "ab cd unseen ab cd ef"])], SCHEMA)
    # Looked up with a join or sent to the tasks, the same words and contexts give the same scores.
    for share in (0.0, 1e-3, 1.0):
        for row in suffix_tree.score_texts(docs, F.col("doc_id") == len(texts), share, 4).collect():
            text = [None, *[*texts, "ab cd unseen ab cd ef"][row.doc_id].split(), None]
            longest = max(map(len, left))
            assert math.isclose(row.score, sum(
                math.log10(chance(text[k], tuple(text[max(k - longest, 0):k])))
                for k in range(1, len(text))), rel_tol=1e-9)


def test_contexts_stay_however_large_the_corpus(spark):
    # "left" and "right" tell what follows, but are a tiny share of all words.
    rare = spark.createDataFrame(enumerate(["left alpha", "right beta"] * 40), "doc_id long, text string")
    docs = rare.union(spark.range(100, 190).select("id", F.repeat(F.lit("filler "), 100_000)))
    scores = {row.doc_id: row.score for row in suffix_tree.score_texts(docs, F.lit(False)).where("doc_id < 80").collect()}
    # Half of the rare texts begin with either word, and the rest follows from that.
    assert all(score > math.log10(0.2) for score in scores.values())


def test_scoring_passes_few_texts_at_once_to_python(spark, odd, monkeypatch):
    limit, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before, hash_words = spark.conf.get(limit), suffix_tree.hash_words
    monkeypatch.setattr(suffix_tree, "hash_words", lambda texts: seen.append(int(spark.conf.get(limit))) or hash_words(texts))
    suffix_tree.score_texts(odd, F.col("doc_id") % 5 == 0)
    assert 0 < seen[0] <= 2_000 and spark.conf.get(limit) == before


def test_scores_without_training_or_rows(odd, empty):
    assert {row.score for row in suffix_tree.score_texts(odd, F.lit(True)).collect()} == {0}
    assert suffix_tree.score_texts(empty, F.lit(False)).count() == 0


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(impact_search, "BLOCK_QUERIES", 7)
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.2, (400, 16)).round(1)
    vectors[50:60] = vectors[40]
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 16), (1003, [float("inf")] * 16), (None, [1.0] * 16), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select(
        "vec_id", impact_search.quantised("embedding").alias("parts"))
    found = impact_search.top_matches(table, table.where("vec_id % 20 = 0"), k=20).collect()
    whole = np.floor(64 * vectors).astype(int)
    want = []
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != query][:20]
        want += [(query, rank, k, scores[k]) for rank, k in enumerate(best, 1)]
    assert sorted(tuple(row) for row in found) == sorted(want)
    assert impact_search.top_matches(table.limit(0), table.limit(0)).count() == 0


def test_search_sends_no_vectors_through_the_driver(spark):
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1).cast("long")).alias("parts"))
    plan = impact_search.top_matches(vectors, vectors.where("vec_id % 20 = 0"))._jdf.queryExecution().toString()
    assert "Broadcast" not in plan and "Join" not in plan, plan


def test_toxicity_on_held_out_texts(spark, odd, empty):
    # Invented abuse: the more of it, the higher the grade.
    rude = ["zork", "blarg", "snivel"]
    rows = [(k, prose(k, 50) + " " + " ".join(rude[j % 3] for j in range(0 if k % 4 else 2 + k % 9)), *[None] * 6)
            for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(200)] + [(None, 1, 1), (1, 1, None)],
                                   "doc_id long, quality int, toxic int")
    graded = toxicity.grade_toxicity(docs, labels).where("doc_id >= 200").collect()
    assert all(row.toxic == (row.doc_id % 4 == 0) for row in graded)
    severe = [row.expected_severity for row in graded if row.doc_id % 36 == 8]
    mild = [row.expected_severity for row in graded if row.doc_id % 36 == 0]
    assert np.mean(severe) > np.mean(mild)
    assert not any(row.toxic for row in toxicity.grade_toxicity(odd, labels.limit(0)).collect())
    assert toxicity.grade_toxicity(empty, labels).count() == 0


def test_passing_tables_store_repeated_numbers_once(spark):
    # Like words: most are frequent, but there are too many different ones for a small dictionary.
    number = F.when(F.col("id") % 4 == 0, F.col("id") % 600_000).otherwise(F.col("id") % 10_000)
    numbers = spark.range(0, 2_000_000, 1, 1).select(F.xxhash64(number).alias("n"))
    with passing_tables(spark) as save:
        size = sum(os.path.getsize(urlparse(path).path) for path in save(numbers, "numbers").inputFiles())
    assert size < 10_000_000


def test_rare_grams_are_looked_up_part_by_part(spark, odd, monkeypatch):
    def scores():
        rows = suffix_tree.score_texts(odd, F.col("doc_id") % 10 == 0, frequent_share=0.01, context_count=4).collect()
        return sorted((row.doc_id, row.n_known, round(row.base_score, 6), round(row.score, 6)) for row in rows)

    tables, save = [], suffix_tree.saved
    monkeypatch.setattr(suffix_tree, "saved", lambda df, name: tables.append(name) or save(df, name))
    at_once = scores()
    assert tables.count("others") == 1
    monkeypatch.setattr(suffix_tree, "_LOOKUP_WORDS", 5_000)
    assert scores() == at_once and tables.count("others") > 2
