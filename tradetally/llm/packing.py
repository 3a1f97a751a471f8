"""Packing documents into training sequences by non-negative least squares.

A document is cut into full windows and one tail. Which tails share a window is
decided for a group of documents at once:

1. Tail lengths are counted in a coarse histogram.
2. All combinations of up to three lengths that fill a window are listed.
3. Non-negative least squares finds how often to repeat each combination so
   that together they use up the histogram; the counts are rounded down.
4. Each repetition is filled with real tails, the last one chosen by exact length.
5. What is left is packed greedily, longest first, and cut where a window ends.

A group's last, unfilled window is written as a few sequences whose lengths are
powers of two, so that it needs no padding either.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm.tables import table
from tradetally.llm.tokens import piece_encoder, tokenizer_path

_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
           "offset long, ids binary")
# Bytes of text encoded at once, next to which a task holds the ids of a group.
_STEP_BYTES = 2_000_000


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``matrix @ x`` closest to ``target`` (active set method)."""
    gram, pull = matrix.T @ matrix, matrix.T @ target
    x, active = np.zeros(len(pull)), np.zeros(len(pull), bool)
    tolerance = 1e-9 * max(1.0, np.abs(pull).max(initial=0))
    for _ in range(3 * len(target) + 10):
        gain = np.where(active, -np.inf, pull - gram @ x)
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            solved = np.zeros_like(x)
            solved[active] = np.linalg.lstsq(gram[np.ix_(active, active)], pull[active],
                                             rcond=None)[0]
            below = active & (solved <= tolerance)
            if not below.any():
                x = solved
                break
            # Go towards the solution until the first count would turn negative.
            step = np.min(x[below] / np.maximum(x[below] - solved[below], 1e-300))
            x = np.maximum(x + step * (solved - x), 0)
            active &= x > tolerance
            x[~active] = 0
    return x


@lru_cache(maxsize=4)
def window_combinations(bins: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Up to three bins that add up to ``bins``, and how often each uses which bin."""
    found = [(a, bins - a) for a in range(1, bins // 2 + 1)]
    found += [(a, b, bins - a - b) for a in range(1, bins // 3 + 1)
              for b in range(a, (bins - a) // 2 + 1)]
    uses = np.zeros((bins, len(found)))
    for k, parts in enumerate(found):
        for part in parts:
            uses[part, k] += 1
    return found, uses


def pack_tails(tails: np.ndarray, window: int, grain: int = 16) -> list[list[tuple[int, int]]]:
    """Put tails shorter than ``window`` into windows.

    Returns for each sequence its pieces as (tail, length). A tail that is cut
    shows up in several pieces, which take its ids from front to back in the
    order of the sequences.
    """
    free: list[list[int]] = [[] for _ in range(window)]
    for tail, length in enumerate(tails):
        free[length].append(tail)
    bins = window // grain
    bin_of = np.clip((np.arange(window) + grain // 2) // grain, 1, bins - 1)
    combinations, uses = window_combinations(bins)
    repeats = nonnegative_least_squares(
        uses, np.bincount(bin_of[tails], minlength=bins).astype(float)).astype(int)
    lengths_of = [[n for n in np.flatnonzero(bin_of == b) if n] for b in range(bins)]

    sequences = []
    for k in np.argsort(-repeats, kind="stable"):
        for _ in range(repeats[k]):
            if not (taken := _fill(free, lengths_of, combinations[k], window, grain)):
                break
            sequences.append(taken)

    left = sorted((length, tail) for length in range(window) for tail in free[length])
    while left:
        length, tail = left.pop()
        sequence, room = [(tail, length)], window - length
        # A few free places are not worth cutting a document for.
        while room >= grain // 2 and left:
            fits = bisect.bisect_right(left, (room, len(tails)))
            length, tail = left.pop(max(fits - 1, 0))
            if length > room:
                bisect.insort(left, (length - room, tail))
                length = room
            sequence.append((tail, length))
            room -= length
        sequences.append(sequence)
    if sequences and (total := sum(length for _, length in sequences[-1])) < window:
        sequences[-1:] = _powers_of_two(sequences[-1], total)
    return sequences


def _fill(free: list[list[int]], lengths_of: list[list[int]], parts: tuple[int, ...],
          window: int, grain: int) -> list[tuple[int, int]]:
    """Take one tail per part, the last of exact length; nothing when there are none."""
    taken, room = [], window
    for part in parts[:-1]:
        length = max(lengths_of[part], key=lambda n: len(free[n]))
        if not free[length]:
            break
        taken.append((free[length].pop(), length))
        room -= length
    else:
        # An exact fit, or one that wastes next to nothing.
        for length in range(min(room, window - 1), max(room - grain // 8, 1) - 1, -1):
            if free[length]:
                return [*taken, (free[length].pop(), length)]
    for tail, length in taken:
        free[length].append(tail)
    return []


def _powers_of_two(sequence: list[tuple[int, int]], total: int) -> list[list[tuple[int, int]]]:
    """Cut a short sequence into ones whose lengths are powers of two."""
    cut, rest = [], list(reversed(sequence))
    for power in reversed(range(total.bit_length())):
        if not total >> power & 1:
            continue
        part, room = [], 1 << power
        while room:
            tail, length = rest.pop()
            if length > room:
                rest.append((tail, length - room))
                length = room
            part.append((tail, length))
            room -= length
        cut.append(part)
    return cut


def _pack_group(counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Pieces in order of document and start: document, start, length, sequence, offset."""
    full, tails = counts // window, counts % window
    documents = np.repeat(np.arange(len(counts)), full)
    number = np.arange(len(documents))
    starts = (number - np.repeat(np.cumsum(full) - full, full)) * window
    rows = [np.stack([documents, starts, np.full(len(number), window), number,
                      np.zeros(len(number), int)])]
    with_tail = np.flatnonzero(tails)
    used, pieces = np.zeros(len(with_tail), int), []
    for sequence, parts in enumerate(pack_tails(tails[with_tail], window), len(documents)):
        offset = 0
        for tail, length in parts:
            document = with_tail[tail]
            pieces.append((document, full[document] * window + used[tail], length, sequence, offset))
            used[tail] += length
            offset += length
    rows.append(np.array(pieces, int).reshape(-1, 5).T)
    table_ = np.concatenate(rows, axis=1)
    return tuple(table_[:, np.lexsort((table_[1], table_[0]))])


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0,
                   group_tokens: int = 6_000_000) -> DataFrame:
    """Pack the ``text`` of ``docs`` into sequences of at most ``window`` token ids.

    One row per piece: the document's id, where the piece starts in it and how
    long it is, the document's token count with its end id, the sequence and the
    offset there, and the token ids (little-endian unsigned 32-bit). Every id
    lies in one piece, and the pieces of a sequence leave no gap. Each task packs
    the documents it reads in groups of about ``group_tokens``, so nothing is
    shuffled and memory stays bounded.

    Null and empty texts are documents of just the end id. Repeated rows are
    packed as often as they occur. Other columns are ignored. No rows give no
    pieces.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are used again and may still hold memory of an earlier job.
        pa.default_memory_pool().release_unused()
        encoder, first_sequence = piece_encoder(tokenizer), TaskContext.get().partitionId() << 36
        doc_ids, parts, counts, tokens = [], [], [], 0

        def group() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            count = np.concatenate(counts)
            document, start, length, sequence, offset = _pack_group(count, window)
            columns = [pa.array(doc_ids, pa.int64()).take(pa.array(document)),
                       *map(pa.array, (start, length, count[document], sequence + first_sequence, offset))]
            first_sequence += int(sequence.max()) + 1
            # Pieces are in the order of the ids, so each run of ids is sent as it is, without a copy of all.
            at = 0
            for end, ids in zip(np.searchsorted(document, np.cumsum([len(part) for part in counts])), parts):
                ends = np.append(0, np.cumsum(length[at:end])) * 4
                pieces = pa.Array.from_buffers(pa.binary(), end - at, [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
                batch = pa.RecordBatch.from_arrays(
                    [*(column.slice(at, end - at) for column in columns), pieces],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                for first in range(0, len(batch), 5_000):
                    yield batch.slice(first, 5_000)
                at = end

        for batch in batches:
            seen = 0
            for ids, ends in encoder.encode(batch.column(1), _STEP_BYTES):
                # Arrow would keep what the encoder needed on the way.
                pa.default_memory_pool().release_unused()
                doc_ids += batch.column(0).slice(seen, len(ends)).to_pylist()
                seen += len(ends)
                parts.append(np.insert(ids, ends, end_id))
                counts.append(np.diff(ends, prepend=0) + 1)
                tokens += len(parts[-1])
                if tokens >= group_tokens:
                    yield from group()
                    doc_ids, parts, counts, tokens = [], [], [], 0
        if doc_ids:
            yield from group()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, _SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 token ids; one row per piece."""
    pieces = pack_documents(table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
