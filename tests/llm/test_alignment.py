"""Token alignment against a plain version that looks every end up."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.conftest import odd_rows
from tradetally.llm import alignment
from tradetally.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def paths():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def plain_alignment(docs, paths):
    """Whole texts, encoded one at a time; groups are what lies between ends of both."""
    both, rows, held = alignment.TwoTokenizers(*paths), [], Counter()
    for doc_id, text in docs:
        spaced = " " + (text or "")
        a = both.by_bytes.encode(spaced, add_special_tokens=False).ids
        b = both.by_pieces.encode(text or "")
        ends, groups = [], []
        for ids, tokens in ((a, both.byte_tokens), (b, both.piece_tokens)):
            ends.append(np.cumsum([len(tokens[k]) for k in ids]).tolist())
            if not text or b"".join(tokens[k] for k in ids) != spaced.encode():
                a, b, ends = [], [], [[], []]
                break
        from_a = from_b = 0
        for end in sorted(set(ends[0]) & set(ends[1])) if len(ends) == 2 else []:
            to_a, to_b = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((a[from_a:to_a], b[from_b:to_b]))
            from_a, from_b = to_a, to_b
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        held.update(links.keys())
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        rows.append((doc_id, len(a), len(b), len(groups), links, sha256(written.encode()).hexdigest() if groups else ""))
    most = {}
    for (x, _), n in held.items():
        most[x] = max(most.get(x, 0), n)
    return Counter((doc_id, n_a, n_b, n_groups, links.total(), sum(n for link, n in links.items() if held[link] == most[link[0]]),
                    sum(n * held[link] for link, n in links.items()), digest)
                   for doc_id, n_a, n_b, n_groups, links, digest in rows)


@pytest.mark.parametrize("frequent", [1e-6, 0.002, 2.0])
def test_alignment_equals_the_plain_version(spark, paths, monkeypatch, frequent):
    # With larger shares more links, or all, are looked up by the join.
    monkeypatch.setattr(alignment, "_FREQUENT", frequent)
    pick = random.Random(3)
    parts = ["a", "B", " ", " ", "  ", "\n", "é", "漢", "▁", "<s>", "<|endoftext|>", "x" * 9, "don't", "\0", " ", "ing", "the"]
    docs = [(k, "".join(pick.choices(parts, k=pick.randrange(25)))) for k in range(400)]
    docs += [(row[0] + 1_000, row[1]) for row in odd_rows()] + [(5_000, "ab" * 3_000), (5_000, "ab" * 3_000), (None, "some text")]
    found = alignment.compare_tokenizers(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), *paths)
    assert Counter(map(tuple, found.collect())) == plain_alignment(docs, paths)


def test_large_groups_count_links_without_listing_them(spark, paths, monkeypatch):
    monkeypatch.setattr(alignment, "_LARGE_GROUP", 3)
    docs = [(k, row[1]) for k, row in enumerate(odd_rows())]
    found = alignment.compare_tokenizers(spark.createDataFrame(docs, "doc_id long, text string"), *paths)
    assert Counter(map(tuple, found.collect())) == plain_alignment(docs, paths)


def test_common_ends_of_random_lists():
    pick = np.random.default_rng(8)
    for _ in range(200):
        last = int(pick.integers(1, 300))
        first, second = (np.unique(np.append(pick.integers(1, last + 1, pick.integers(0, last)), last)) for _ in range(2))
        groups_a, groups_b = alignment.common_ends(first, second)
        common = np.intersect1d(first, second)
        assert first[groups_a - 1].tolist() == second[groups_b - 1].tolist() == common.tolist()
    assert all(len(groups) == 0 for groups in alignment.common_ends(np.zeros(0, int), np.zeros(0, int)))


def test_odd_columns_and_empty_tables(odd, empty, paths):
    assert alignment.compare_tokenizers(odd, *paths).count() == odd.count()
    assert alignment.compare_tokenizers(empty, *paths).count() == 0
