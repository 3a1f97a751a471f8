"""Order MinHash fingerprints against a plain version, and what they feel."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.conftest import SCHEMA, prose
from tradetally.llm import order_minhash


def _chain(*parts):
    value = 42
    for part in parts:
        value = xxh64_intdigest(part, value)
    return value


def plain_minhash(text, words=2, orders=64, tuple_size=2):
    """Every k-mer is ranked anew for each order."""
    found = re.findall(r"[^\x20\x09-\x0D\u0E00-\U0010FFFF]{1,16}|[^\x20\x09-\x0D]", text)
    seen, kmers = Counter(), []
    for at in range(max(len(found) - words + 1, min(len(found), 1))):
        value = _chain(*(word.encode() for word in found[at:at + words])) % 2**33
        signed = value - 2**33 if value >> 32 else value
        if seen[value]:
            kmers.append((_chain(signed.to_bytes(8, "little", signed=True), seen[value].to_bytes(4, "little")) % 2**33, at))
        else:
            kmers.append((value, at))
        seen[value] += 1
    result = []
    for order in range(orders if kmers else 0):
        start = (2**63 + order * (2**64 // orders)) % 2**64
        chosen = sorted(kmers, key=lambda kmer: ((kmer[0] << 31 | kmer[1]) - start) % 2**64)[:tuple_size]
        parts = (value for value, _ in sorted(chosen, key=lambda kmer: kmer[1]))
        result.append(_chain(*(value.to_bytes(8, "little") for value in parts)) % 2**32)
    return result


def test_fingerprints_equal_the_plain_version(spark):
    texts = ["", " \n", "one", "one two", "漢字かな交じり文", "x" * 300, prose(3, 40), "a b a b a b a b " * 9, prose(4, 700)]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    for sizes in ({}, {"words": 3, "orders": 16, "tuple_size": 3}, {"words": 1, "orders": 8}):
        got = {row[0]: row[1] for row in rows.select("text", order_minhash.order_minhash(F.col("text"), **sizes)).collect()}
        for text in texts:
            assert got[text] == plain_minhash(text, **sizes), text[:40]


def test_fingerprints_feel_edits_and_order(spark):
    # Invented sentences: one text, a copy with one word changed, and one with its halves swapped.
    words = [f"word{k}" for k in range(400)]
    edited, swapped = [*words[:200], "other", *words[201:]], words[200:] + words[:200]
    rows = spark.createDataFrame([(" ".join(words), " ".join(edited), " ".join(swapped))], "a string, b string, c string")
    a, b, c = (order_minhash.order_minhash(F.col(name), orders=128) for name in "abc")
    near, moved = rows.select(order_minhash.likeness(a, b), order_minhash.likeness(a, c)).first()
    assert near > 0.9 and 0.3 < moved < 0.7


def test_edited_texts_and_odd_rows(odd, empty):
    rows = odd.dropDuplicates(["doc_id"])
    texts = {row.doc_id: row.text or "" for row in rows.collect()}
    ids = sorted(texts)
    got = {row.doc_id: row for row in order_minhash.compare_edited(rows).collect()}
    assert sorted(got) == ids
    for at, doc_id in enumerate(ids):
        text, following = texts[doc_id], texts[ids[(at + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == "".join(f"{value:08x}" for value in plain_minhash(text))
        assert row.edited_fingerprint == "".join(f"{value:08x}" for value in plain_minhash(edited))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert got[9].near_next > 0 and got[0].near_next == 1
    assert order_minhash.compare_edited(empty).count() == 0
    assert order_minhash.compare_edited(odd).count() == odd.count()


def test_rows_without_an_id_have_no_next(spark):
    rows = [(None, "a b c d", *[None] * 6), (5, "e f g h", *[None] * 6)]
    got = {row.doc_id: row for row in order_minhash.compare_edited(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[None].near_next is None and got[5].near_next == 1
    assert got[None].edited_sha256 == hashlib.sha256(b"a b ").hexdigest()
