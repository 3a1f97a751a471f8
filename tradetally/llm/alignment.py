"""Which tokens of two tokenizers belong together, and how often they do across a corpus.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends: the smallest
pieces of text that both cut alike. Groups are found by following the diagonal: as long
as both cut alike, ends are equal at a fixed shift between the two lists, so ever longer
stretches are compared at once. Where one fails, the few tokens up to the next common end
are walked one by one, which gives the new shift.

A link is a token of one tokenizer with a token of the other in the same group. How many
documents hold a link is counted over the whole corpus. The links that hold a share of
all are looked up inside the tasks, which bounds what is sent there, the others by a join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm.tables import saved, table
from tradetally.llm.tokens import tokenizer_path

_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# A space next to other white space, at either end, or the mark used for cutting.
_UNEVEN_SPACE = rf"\x00|^ | $|{_SPACE} | {_SPACE}"
# What cannot stand between two spaces like a word.
_NO_WORD = rf"[ \x00]|^{_SPACE}|{_SPACE}$|^$"
# Bytes of text aligned together, and words a worker remembers; both bound its memory.
_STEP_BYTES, _MEMO_WORDS = 1_500_000, 250_000
# Larger groups list their different links with counts instead of each link.
_LARGE_GROUP = 4_096
# Links that make up this share of all are sent to every task: at most a million.
_FREQUENT = 1e-6
# The first token of a link is in the high bits, the second in the low ones.
_ID_BITS = 20


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class TwoTokenizers:
    """A byte-level and a SentencePiece tokenizer, applied to the same texts.

    Both put a space before the text. If words can be encoded on their own, each distinct
    word is encoded once.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.by_bytes = Tokenizer.from_file(byte_path)
        self.by_bytes.no_truncation()
        self.by_bytes.no_padding()
        self.by_bytes.encode_special_tokens = True
        as_byte = _byte_characters()
        size = self.by_bytes.get_vocab_size(with_added_tokens=True)
        with open(byte_path, encoding="utf-8") as file:
            added = {token["id"]: token["content"].encode() for token in json.load(file).get("added_tokens", [])}
        entries = [self.by_bytes.id_to_token(k) or "" for k in range(size)]
        self.byte_tokens = [added.get(k, bytes(as_byte.get(character, 0) for character in entry))
                            for k, entry in enumerate(entries)]

        self.by_pieces = SentencePieceProcessor(model_file=piece_path)
        ids = range(self.by_pieces.vocab_size())
        pieces = [self.by_pieces.id_to_piece(k) for k in ids]
        self.piece_tokens = [bytes([int(piece[3:5], 16)]) if self.by_pieces.is_byte(k) else
                             piece.replace("▁", " ").encode() for k, piece in zip(ids, pieces)]
        # A piece that goes on after a space would join two words.
        self.cuts_words = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._memo: dict[str, tuple[bytes, bytes] | None] = {}
        self._older: dict[str, tuple[bytes, bytes] | None] = {}
        self._sizes = [np.array([len(token) for token in tokens], np.int64)
                       for tokens in (self.byte_tokens, self.piece_tokens)]

    def _encode(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Both lists of ids as 32-bit integers of each word, encoded together; None if they do not spell it."""
        text = " ".join(words)
        both = (self.by_bytes.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids,
                self.by_pieces.encode(text, num_threads=1))
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        cuts = []
        for ids, tokens, sizes in zip(both, (self.byte_tokens, self.piece_tokens), self._sizes):
            if b"".join(map(tokens.__getitem__, ids)) != b" " + text.encode():
                return [None] if len(words) == 1 else [self._encode([word])[0] for word in words]
            last = np.searchsorted(np.cumsum(sizes[ids]), ends)
            cuts.append((np.array(ids, np.int32).tobytes(), [0, *(4 * last + 4).tolist()]))
        (a, ends_a), (b, ends_b) = cuts
        return [(a[ends_a[k]:ends_a[k + 1]], b[ends_b[k]:ends_b[k + 1]]) for k in range(len(words))]

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[tuple[bytes, bytes] | None]]:
        """The number of words of each text, each word's place in the list of encoded words, and that list."""
        cut = pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)
        if self.cuts_words:
            split = pc.split_pattern(pc.replace_substring(texts, " ", "\0"), "\0")
            whole = pc.match_substring_regex(texts, _UNEVEN_SPACE)
            cut = pc.if_else(whole, cut, split) if pc.any(whole).as_py() else split
        words = pc.dictionary_encode(cut.flatten())
        if len(self._memo) > _MEMO_WORDS:
            # Words that were in use lately move on, the others are forgotten.
            self._memo, self._older = {}, self._memo
        memo, older, listed, new = self._memo, self._older, words.dictionary.to_pylist(), []
        for word in listed:
            if word not in memo:
                if word in older:
                    memo[word] = older[word]
                else:
                    new.append(word)
        odd = pc.match_substring_regex(pa.array(new, pa.string()), _NO_WORD).to_pylist()
        memo.update({word: self._encode([word])[0] for word, alone in zip(new, odd) if alone})
        plain = [word for word, alone in zip(new, odd) if not alone]
        for at in range(0, len(plain), 1_000):
            memo.update(zip(plain[at:at + 1_000], self._encode(plain[at:at + 1_000])))
        return (pc.list_value_length(cut).to_numpy(zero_copy_only=False), words.indices.to_numpy(),
                [memo[word] for word in listed])


@lru_cache(maxsize=1)
def _two_tokenizers(byte_path: str, piece_path: str) -> TwoTokenizers:
    """One pair per Python worker, so that its memo outlives a task."""
    return TwoTokenizers(byte_path, piece_path)


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list end by each common end; both lists of ends ascend to the same last one."""
    # Unlike numbers at the end stop every comparison there.
    a, b = [*first.tolist(), -1], [*second.tolist(), -2]
    ends_a, ends_b = bytearray(b"\1") * len(first), bytearray(b"\1") * len(second)
    i = j = 0
    while True:
        width = 1
        while a[i:i + width] == b[j:j + width]:
            i, j, width = i + width, j + width, 2 * width
        while width > 1:
            width //= 2
            if a[i:i + width] == b[j:j + width]:
                i, j = i + width, j + width
        if i == len(first):
            break
        # Up to the next common end the tokens are walked one by one.
        from_i, from_j, end_a, end_b = i, j, a[i], b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        ends_a[from_i:i] = bytes(i - from_i)
        ends_b[from_j:j] = bytes(j - from_j)
        i, j = i + 1, j + 1
    return np.flatnonzero(np.frombuffer(ends_a, np.uint8)) + 1, np.flatnonzero(np.frombuffer(ends_b, np.uint8)) + 1


def _flat(parts: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words ``which`` refers to one after the other, and how many each has."""
    ids, lengths = np.frombuffer(b"".join(parts), np.int32), np.array([len(part) // 4 for part in parts], np.int64)
    starts, lengths = (np.cumsum(lengths) - lengths)[which], lengths[which]
    ends = np.cumsum(lengths)
    return ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)], lengths


class Aligner:
    """Aligns runs of texts and describes each text's groups and links."""

    def __init__(self, tokenizers: TwoTokenizers):
        self.tokenizers = tokenizers
        self.sizes = [np.array([len(token) for token in tokens], np.int64)
                      for tokens in (tokenizers.byte_tokens, tokenizers.piece_tokens)]
        # Every id with what may follow it in the description of groups.
        self.kinds = max(map(len, self.sizes))
        self.written = pa.array([f"{k}{mark}" for mark in ",|;" for k in range(self.kinds)])

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, ``links`` and ``times`` of each text."""
        count = len(texts)
        n_words, which, encoded = self.tokenizers.words(texts)
        owner = np.repeat(np.arange(count), n_words)
        spelled = np.array([word is not None for word in encoded], bool)
        left_out = np.bincount(owner, ~spelled[which], count).astype(bool) | (pc.binary_length(texts).to_numpy() == 0)
        owner, which = owner[keep := ~left_out[owner]], which[keep]
        encoded = [word or (b"", b"") for word in encoded]
        (a, of_a), (b, of_b) = (_flat([word[side] for word in encoded], which) for side in (0, 1))
        groups_a, groups_b = common_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))

        n_a, n_b = (np.bincount(owner, lengths, count).astype(np.int64) for lengths in (of_a, of_b))
        text = np.repeat(np.arange(count), n_a)[groups_a - 1]
        size_a, size_b = np.diff(groups_a, prepend=0), np.diff(groups_b, prepend=0)
        n_links = np.zeros(count, np.int64)
        np.add.at(n_links, text, size_a * size_b)
        links, times, of_text = self._links(a, b, groups_a - size_a, groups_b - size_b, size_a, size_b, text)
        ends = np.concatenate([[0], np.cumsum(np.bincount(of_text, minlength=count))]).astype(np.int32)
        return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text, minlength=count)), pa.array(n_links),
                pa.array(self._described(a, b, groups_a, groups_b, n_a + n_b)),
                pa.ListArray.from_arrays(ends, links), pa.ListArray.from_arrays(ends, times)]

    @staticmethod
    def _links(a, b, from_a, from_b, size_a, size_b, text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's different links, how often it has them, and the text, in order of texts."""
        # A text's number goes before the link, so that sorting numbers brings equal ones together.
        before = text.astype(np.int64) << 2 * _ID_BITS
        large = size_a * size_b > _LARGE_GROUP
        counted = []
        for k in np.flatnonzero(large):
            (ids_a, times_a), (ids_b, times_b) = (
                np.unique(ids[start:start + size], return_counts=True)
                for ids, start, size in ((a, from_a[k], size_a[k]), (b, from_b[k], size_b[k])))
            counted.append(((before[k] | ids_a.astype(np.int64)[:, None] << _ID_BITS | ids_b).ravel(),
                            np.outer(times_a, times_b).ravel()))
        from_a, from_b, size_a, size_b, before = (
            part[~large] for part in (from_a, from_b, size_a, size_b, before)) if counted else (
            from_a, from_b, size_a, size_b, before)
        each = size_a * size_b
        group = np.repeat(np.arange(len(each)), each)
        step_a, step_b = np.divmod(np.arange(len(group)) - (np.cumsum(each) - each)[group], size_b[group])
        links, times = np.unique(before[group] | a[from_a[group] + step_a].astype(np.int64) << _ID_BITS
                                 | b[from_b[group] + step_b], return_counts=True)
        if counted:
            links, of = np.unique(np.concatenate([links, *(part for part, _ in counted)]), return_inverse=True)
            sums = np.zeros(len(links), np.int64)
            np.add.at(sums, of, np.concatenate([times, *(part for _, part in counted)]))
            times = sums
        return links & (1 << 2 * _ID_BITS) - 1, times, links >> 2 * _ID_BITS

    def _described(self, a, b, groups_a, groups_b, n_tokens) -> list[str]:
        """SHA-256 of each text's groups, written as ids ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        # In the order of writing, a group's first tokens come before its second ones.
        at_a = np.arange(len(a)) + np.repeat(np.concatenate([[0], groups_b[:-1]]), np.diff(groups_a, prepend=0))
        at_b = np.arange(len(b)) + np.repeat(groups_a, np.diff(groups_b, prepend=0))
        order = np.zeros(len(a) + len(b), np.int64)
        order[at_a], order[at_b] = a, b
        order[at_a[groups_a - 1]] += self.kinds
        order[at_b[groups_b - 1]] += 2 * self.kinds
        written = self.written.take(pa.array(order))
        ends = np.frombuffer(written.buffers()[1], np.int32)[np.concatenate([[0], np.cumsum(n_tokens)])]
        data = memoryview(written.buffers()[2] or b"")
        return [sha256(data[start:end - 1]).hexdigest() if end > start else ""
                for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """A row with an own number for each row of ``docs``, with its groups and ``links`` and their ``times``."""
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, aligner = TaskContext.get().partitionId() << 36, Aligner(_two_tokenizers(byte_path, piece_path))
        for batch in batches:
            texts = batch.column(1).fill_null("")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            at = 0
            while at < len(texts):
                before = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, before + _STEP_BYTES, side="right")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + end - at)), batch.column(0).slice(at, end - at),
                     *aligner.align(texts.slice(at, end - at))], ["row", "doc_id", *names])
                row, at = row + end - at, end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "links array<long>, times array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """For every ``link`` of the corpus, ``n`` documents that hold it, and whether that is its first id's most."""
    counts = saved(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "links")
    first = F.shiftright("link", _ID_BITS)
    most = counts.groupBy(first.alias("id")).agg(F.max("n").alias("most"))
    return counts.join(most, first == F.col("id")).select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def _link_sums(aligned: DataFrame, frequent: pa.Table) -> DataFrame:
    """Per row ``n_best`` and ``count_sum`` over its frequent links, and its ``others`` with their times."""
    order = np.argsort(frequent["link"].to_numpy())
    links = np.append(frequent["link"].to_numpy()[order], np.iinfo(np.int64).max)
    counts, best = (np.append(frequent[name].to_numpy()[order], 0) for name in ("n", "best"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, times = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            owner = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(1)).to_numpy())
            spot = np.searchsorted(links, held)
            rare = links[spot] != held
            times_known = np.where(rare, 0, times)
            sums = []
            for values in (best, counts):
                sums.append(np.zeros(len(batch), np.int64))
                np.add.at(sums[-1], owner, times_known * values[spot])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(batch)))]).astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(held[rare]), pa.array(times[rare])], ["link", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(ends, others)],
                ["row", "n_best", "count_sum", "others"])

    return aligned.select("row", "links", "times").mapInArrow(
        summed, "row long, n_best long, count_sum long, others array<struct<link: long, times: long>>")


def compare_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level (a) and a SentencePiece tokenizer (b) in every text.

    One row per row of ``docs``: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups and of links, ``n_best`` (links that no other link of the same first token beats
    in documents), ``count_sum`` (documents that hold a link, summed over the text's links)
    and ``groups_sha256``, a hash of the groups as token ids.

    A space goes before each text, and special strings inside are plain text. Null and
    empty texts, and those whose tokens do not spell them, have zeros and an empty hash.
    Repeated rows count and return repeatedly. Other columns are ignored; no rows give no rows.
    """
    aligned = saved(align_texts(docs, byte_path, piece_path), "aligned")
    counts = saved(count_links(aligned), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sums = saved(_link_sums(aligned, counts.where(F.col("n") >= _FREQUENT * total).toArrow()), "sums")
    others = (sums.select("row", F.explode("others").alias("other")).select("row", "other.*").join(counts, "link")
              .groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"),
                                  F.sum(F.col("times") * F.col("n")).alias("more")))
    return (aligned.drop("links", "times").join(sums.drop("others"), "row").join(others, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256"))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two public tokenizers over all documents."""
    return compare_tokenizers(table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                              tokenizer_path("piece_bpe_32k.model"))
