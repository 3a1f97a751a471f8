"""Token counts, records and packing against the tokenizer's own encoding of whole texts."""

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from tradetally.llm import packing
from tradetally.llm.packing import nonnegative_least_squares, pack_documents
from tradetally.llm.token_counts import count_in_chunks, token_count
from tradetally.llm.token_records import frame, read_records, record_at, write_records
from tradetally.llm.tokens import PieceEncoder, tokenizer_path
from tradetally.sources.store import new_run_dir


def encoded(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_records_round_trip_in_order(spark, odd, tokenizer):
    folder = new_run_dir(spark, "records-test")
    index = sorted(write_records(odd, folder, tokenizer, records_per_file=7).collect(), key=lambda r: r.start)
    rows = sorted(odd.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in index] == [r.doc_id for r in rows]
    start = 0
    for found, row in zip(index, rows):
        ids = np.array([*encoded(tokenizer, row.text), 0], "<u4")
        assert (found.start, found.n_tokens, found.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        with open(found.file.removeprefix("file:"), "rb") as file:
            doc_id, read, after = record_at(file, found.offset)
        assert (doc_id, read.tolist(), after) == (row.doc_id, ids.tolist(), found.offset + found.length)
        start += len(ids)
    assert Counter(r.doc_id for r in read_records(spark, folder).collect()) == Counter(r.doc_id for r in rows)


def test_damaged_record_is_noticed(tmp_path):
    data = bytearray(frame(7, np.arange(9), 2))
    data[20] ^= 1
    (tmp_path / "part").write_bytes(data)
    with open(tmp_path / "part", "rb") as file, pytest.raises(ValueError):
        record_at(file, 0)


def test_packing_keeps_every_id_once(odd, tokenizer):
    texts = {row.doc_id: np.array([*encoded(tokenizer, row.text), 0], "<u4") for row in odd.collect()}
    pieces = pack_documents(odd, tokenizer, window=256).collect()
    sequences = {}
    for piece in pieces:
        ids = texts[piece.doc_id][piece.start:piece.start + piece.length]
        assert piece.ids == ids.tobytes() and piece.doc_tokens == len(texts[piece.doc_id])
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    repeated = 9
    total = sum(map(len, texts.values())) + len(texts[repeated])
    assert sum(piece.length for piece in pieces) == total
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.02 * total


def test_least_squares_is_nonnegative_and_exact():
    matrix = np.array([[1.0, 2, 0], [0, 1, 1], [3, 0, 1]])
    assert np.allclose(nonnegative_least_squares(matrix, matrix @ [2, 0, 5]), [2, 0, 5])
    assert (nonnegative_least_squares(matrix, np.array([-1.0, -2, -3])) == 0).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_count_like_the_whole_text(name):
    tokenizer, draw = Tokenizer.from_file(tokenizer_path(name)), random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "<|endoftext|>", "<|end", "é", "é", "'s", "22", ",", "ab cd", "漢", "x" * 40]
    for _ in range(400):
        text = "".join(draw.choices(parts, k=draw.randint(0, 90)))
        assert count_in_chunks(tokenizer, text, draw.choice([15, 24, 64]), 14) == len(
            tokenizer.encode(text, add_special_tokens=False))


def test_counts_of_odd_rows(odd):
    path = tokenizer_path("word_bpe_49k.json")
    for row in odd.select("text", token_count("text", path, chunk=2_000, overlap=64).alias("n")).collect():
        assert row.n == len(encoded(path, row.text))


def test_no_rows(spark, empty, tokenizer):
    assert write_records(empty, new_run_dir(spark, "records-test"), tokenizer).count() == 0
    assert pack_documents(empty, tokenizer).count() == 0
    assert empty.select(token_count("text", tokenizer)).count() == 0


def test_packing_holds_the_ids_of_a_group_once(spark, monkeypatch):
    class Encoder:
        """Twenty runs of made-up ids, each for a hundred texts."""

        def encode(self, texts, *_):
            for _ in range(20):
                yield np.ones(200_000, np.uint32), np.arange(1, 101) * 2_000

    class Task:
        partitionId = staticmethod(lambda: 0)
        get = classmethod(lambda cls: cls)

    class Documents:
        select = lambda self, *_: self
        mapInArrow = lambda self, function, _: function

    monkeypatch.setattr(packing, "piece_encoder", lambda _: Encoder())
    monkeypatch.setattr(packing, "TaskContext", Task)
    batch = pa.RecordBatch.from_arrays([pa.array(range(2_000)), pa.array(["x"] * 2_000)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        n_ids = sum(pc.sum(piece["length"]).as_py() for piece in packing.pack_documents(Documents(), "")([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_ids == 20 * 200_100
    assert peak < 1.5 * 4 * n_ids


def test_new_words_are_encoded_as_few_texts(tokenizer):
    encoder = PieceEncoder(tokenizer)
    library, texts = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, part, **options):
            texts.extend(part)
            return library.encode_batch_fast(part, **options)

    encoder.tokenizer = Counting()
    # Made-up words, among them a special string, the mark of a space, and white space within a piece.
    docs = [" ".join(f"w{k * 7919}x" for k in range(start, start + 500)) for start in (0, 400)]
    docs += ["a <|endoftext|> b", "one\ntwo three\n", "c \u0120\u0120d \u0120 e", " \u3000f g", "h's i\u00a0j k\x00l m", "n " * 9, ""]
    (ids, ends), = encoder.encode(pa.array(docs))
    wanted = [library.encode(text, add_special_tokens=False).ids for text in docs]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == wanted
    assert len(texts) < 50

    texts.clear()
    (ids, _), = encoder.encode(pa.array([docs[1] + " new1 new2 new3"]))
    assert ids.tolist() == library.encode(docs[1] + " new1 new2 new3", add_special_tokens=False).ids
    assert len(texts) == 1
