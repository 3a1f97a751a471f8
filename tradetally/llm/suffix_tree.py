"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of varying length: nothing, the last word, or the last
few. A longer context is kept only if the words after it diverge from what the longest
kept shorter one predicts, and its distribution is smoothed with that of the shorter
one. Each word is scored in the state of the longest kept context before it. Words never
seen in training are one word, as in the plain word-count score.

A gram is a context with the word after it, and the context of the word that follows if
one does. So the tree is a table with one value per gram: what the gram adds to the log
probability of a text wherever it occurs, as a word in its context and as a context.
A text's score is the sum over its words and grams. Words and grams are known by 64-bit
hashes.

What is worth keeping depends on counts and not on shares, so the tree grows with the
corpus and stays a table. Only the grams and words that hold a share of the corpus are
sent to every task, which bounds them. All others are looked up with a join.

Most grams occur once and say nothing. So before grams are counted, tasks exchange only
where in a large row of bits each gram falls; grams that are alone there are left out.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetally.llm.tables import WORD_BREAKS, passing_tables, saved, small_batches, table

_DISCOUNT = 0.75
# A set of grams is sent to tasks as two to this power of bits at most, of which a gram's highest bits choose one.
_PLACE_BITS = 27
# The same for the bits that tell grams seen once from others, and in how many parts they are worked out.
_ONCE_BITS, _PART_BITS = 28, 6
# They are told apart if the contexts make up this share of all words.
_MANY_GRAMS = 0.1
# Bytes of text that are cut into words at once, which bounds the memory for it.
_STEP_BYTES = 1_000_000
# Texts, or lists of their words, that are passed to Python at once.
_BATCH_ROWS = 2_000
# Words whose grams are worked out at once.
_STEP_WORDS = 500_000
# Grams are counted in about one part for so many words, and in two to the second power parts at most.
_PART_WORDS, _MOST_PARTS = 1_000_000, 14
# What is not frequent is looked up in one part for so many training words, and in so many parts at most.
_LOOKUP_WORDS, _MOST_LOOKUPS = 16_000_000, 8

_LETTER = np.array([byte + 33 if 65 <= byte <= 90 else byte + 1 for byte in range(256)], np.uint64)
_BREAK = np.isin(np.arange(256), list(WORD_BREAKS.encode()))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Stands for a text's end.
_END = np.uint64(0x2545F4914F6CDD1D)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the numbers."""
    numbers = (numbers ^ numbers >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ numbers >> np.uint64(32)


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in the bytes of some texts, A-Z as a-z, and how many each text has."""
    inside = ~_BREAK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    letters = _LETTER[data[inside]]
    begins = np.cumsum(inside, dtype=np.int32)[starts] - 1
    sizes = np.diff(begins, append=len(letters))
    powers = np.cumprod(np.full(sizes.max(), _FACTOR))
    letters *= powers[np.arange(len(letters), dtype=np.int32) - np.repeat(begins, sizes)]
    return _mixed(np.add.reduceat(letters, begins)), counts


def _parts(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose rows have at most this size together, or are single, which bounds the memory for one."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def hash_words(texts: DataFrame) -> DataFrame:
    """``texts`` with the column ``words``, the hashes of its words and its end, in place of the last column, ``text``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in _parts(batch, pc.binary_length(batch.column(-1)), _STEP_BYTES)):
            text = batch.column(batch.num_columns - 1).fill_null("").cast(pa.large_string())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            words, counts = _word_hashes(data, offsets[1:] - offsets[0])
            words = np.insert(words, np.cumsum(counts), _END)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts + 1)), pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names)

    names = [*texts.columns[:-1], "words"]
    kinds = [f"{name} {kind}" for name, kind in texts.dtypes[:-1]]
    return texts.mapInArrow(hashed, ", ".join([*kinds, "words array<long>"]))


def _gram_hashes(contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of grams from those of their contexts and of the grams without their first words."""
    return _mixed((contexts ^ contexts >> np.uint64(32)) * _FACTOR + shorter)


class Words:
    """The word hashes of some texts in one row, with all grams among them."""

    def __init__(self, lists: pa.ListArray):
        offsets = lists.offsets.to_numpy()
        self.hashes = lists.values.to_numpy()[offsets[0]:offsets[-1]].view(np.uint64)
        self.starts, self.counts = offsets[:-1] - offsets[0], np.diff(offsets)

    def grams(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For contexts of one word, two words and so on: at each word whether it has such a
        context, and hashes of the gram there, of its context, and of the gram without its first word.

        A text's first word follows an end, and nothing before that counts.
        """
        shorter, there = self.hashes, np.ones(len(self.hashes), bool)
        for length in range(1, longest + 1):
            if length > 1:
                there[self.starts[self.counts > length - 2] + length - 2] = False
            context = np.roll(shorter, 1)
            gram = _gram_hashes(context, shorter)
            yield there, gram, context, shorter
            shorter = gram


def _word_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (part for batch in batches for part in _parts(batch, pc.list_value_length(batch.column("words")), _STEP_WORDS))


def count_words(texts: DataFrame) -> DataFrame:
    """``gram``, each hash in the column ``words``, and its count ``n``."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _word_parts(batches):
            words, n = np.unique(Words(batch.column(0)).hashes.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["gram", "n"])

    return texts.select("words").mapInArrow(counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _power(least: int, wanted: int, most: int) -> int:
    """The power of two that gives ``wanted`` bits, between the other two."""
    return min(max(least, int(wanted).bit_length()), most)


def _places(grams: DataFrame, n_words: int) -> np.ndarray:
    """The set of ``gram`` as bits, about one per word of the texts.

    Few others look like members, more once the texts have more words than there may be bits.
    """
    power = _power(15, n_words, _PLACE_BITS)
    place = F.shiftrightunsigned("gram", 64 - power) + 1
    buckets = (grams.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
               .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    places = np.zeros(1 << power - 3, np.uint8)
    for bucket, bits in buckets.collect():
        places[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return places


def _may_hold(places: np.ndarray, grams: np.ndarray) -> np.ndarray:
    at = grams >> np.uint64(62 - len(places).bit_length())
    return (places[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once neither Python nor the JVM refers to them."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _open_grams(words: pa.ListArray, length: int, contexts: np.ndarray) -> list[np.ndarray]:
    """The grams with contexts of ``length`` words that may be in the set, these contexts, and the shorter grams."""
    for there, grams, before, after in Words(words).grams(length):
        pass  # only the longest are wanted
    open_ = np.flatnonzero(there & _may_hold(contexts, before))
    return [grams[open_], before[open_], after[open_]]


def _repeated(texts: DataFrame, length: int, contexts: Broadcast, n_words: int) -> np.ndarray:
    """Bits that are set for all grams which occur more than once, and for few others.

    A task writes for each part of the bits where its grams fall, as steps from one to the
    next, so a gram takes four bytes. Each part is then put together in one task, which
    keeps only its bits. With far more grams than bits more single grams look repeated,
    which costs time but changes no result.
    """
    power = _power(12, 4 * n_words, _ONCE_BITS)
    part_size = 1 << power - _PART_BITS

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _word_parts(batches):
            grams, *_ = _open_grams(batch.column(0), length, contexts.value)
            places, times = np.unique(grams >> np.uint64(64 - power), return_counts=True)
            places = np.repeat(places.astype(np.int64), np.minimum(times, 2))
            cuts = np.searchsorted(places, np.arange(1, 1 << _PART_BITS) * part_size)
            steps = [np.diff(part % part_size, prepend=0).astype(np.uint32).tobytes() for part in np.split(places, cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(steps))), pa.array(steps, pa.binary())], ["part", "steps"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = again = part = None
        for batch in batches:
            for number, steps in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != part:
                    if part is not None:
                        yield bits(part, again)
                    once, again, part = np.zeros(part_size, bool), np.zeros(part_size, bool), number
                places = np.cumsum(np.frombuffer(steps.as_buffer(), np.uint32), dtype=np.int64)
                repeat = np.diff(places, prepend=-1) == 0
                again[places[repeat]] = True
                again[places] |= once[places]
                once[places] = True
        if part is not None:
            yield bits(part, again)

    def bits(part: int, again: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(again, bitorder="little").tobytes()])],
                                          ["part", "bits"])

    found = np.zeros(1 << power - 3, np.uint8)
    parts = (texts.mapInArrow(placed, "part long, steps binary").repartition(1 << _PART_BITS, "part")
             .sortWithinPartitions("part").mapInArrow(merged, "part long, bits binary"))
    # As Arrow data the bits pass the driver with fewest copies.
    table = parts.toArrow()
    for part, values in zip(table["part"].to_pylist(), table["bits"]):
        bytes_ = np.frombuffer(values.as_buffer(), np.uint8)
        found[part * len(bytes_):(part + 1) * len(bytes_)] = bytes_
    return found


def _counted_grams(texts: DataFrame, length: int, contexts: Broadcast, repeated: Broadcast, n_words: int,
                   gram_count: int) -> DataFrame:
    """``gram``, ``context``, ``shorter`` and the count ``n`` of the grams that may be in both sets and occur often enough.

    As most rows would be different grams, tasks exchange them as columns of numbers, cut by the
    grams' highest bits. There are more parts for more words, so one part always fits in a task.
    The grams' own hashes follow from the other columns and are left out.
    """
    power = _power(3, n_words // _PART_WORDS, _MOST_PARTS)

    def summed(columns: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Each gram once, in order, with its count, the last column, added up."""
        order = np.argsort(columns[0], kind="stable")
        grams = columns[0][order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        return *(values[order[first]] for values in columns[:-1]), np.add.reduceat(columns[-1][order], first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _word_parts(batches):
            found = _open_grams(batch.column(0), length, contexts.value)
            more = np.flatnonzero(_may_hold(repeated.value, found[0]))
            if len(more):
                grams, *columns = summed([*(values[more] for values in found), np.ones(len(more), np.uint64)])
                parts, begins = np.unique(grams >> np.uint64(64 - power), return_index=True)
                blocks = [part.tobytes() for part in np.split(np.stack(columns), begins[1:], axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(parts.view(np.int64)), pa.array(blocks, pa.binary())], ["part", "block"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((number, block) for batch in batches for number, block in zip(batch.column(0).to_pylist(), batch.column(1)))
        for _, part in groupby(rows, key=itemgetter(0)):
            columns = np.concatenate([np.frombuffer(block.as_buffer(), np.uint64).reshape(3, -1) for _, block in part], axis=1)
            columns = summed([_gram_hashes(columns[0], columns[1]), *columns])
            often = columns[-1] >= gram_count
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)) for values in columns],
                                             ["gram", "context", "shorter", "n"])

    return (texts.mapInArrow(cut, "part long, block binary").repartition(1 << power, "part").sortWithinPartitions("part")
            .mapInArrow(merged, "gram long, context long, shorter long, n long"))


def _longer_grams(texts: DataFrame, shorter: DataFrame, contexts: DataFrame, length: int, n_words: int, context_count: int,
                  gram_count: int, divergence: float, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The grams with ``contexts`` of ``length`` words, which have ``context`` and its count ``total``.

    ``shorter`` has the grams with contexts one word shorter: ``gram``, its count ``n`` and
    ``chance``, the log10 probability of its last word after the others. The new grams have
    these too, and ``value``, by how much a kept context changes it. Those that are frequent
    enough for a context have ``shorter``, the gram without its first word. One gram of each
    kept context has ``context``, ``total`` and ``left``, the share left to shorter contexts.
    """
    share = texts.sparkSession.sparkContext.broadcast
    places = share(_places(contexts.select(F.col("context").alias("gram")), n_words))
    # Few grams need no telling apart before they are counted.
    many = gram_count > 1 and (contexts.agg(F.sum("total")).first()[0] or 0) > _MANY_GRAMS * n_words
    repeated = share(_repeated(texts, length, places, n_words) if many else np.full(1, 255, np.uint8))
    _free_shuffles(texts.sparkSession)

    with passing_tables(texts.sparkSession) as save_counted:
        # Once they are written, the much larger shuffle before it can go.
        counted = save_counted(_counted_grams(texts, length, places, repeated, n_words, gram_count), "counted")
        places.destroy()
        repeated.destroy()
        _free_shuffles(texts.sparkSession)
        return save(_smoothed(counted, shorter, contexts, context_count, divergence), "longer")


def _smoothed(counted: DataFrame, shorter: DataFrame, contexts: DataFrame, context_count: int, divergence: float) -> DataFrame:
    """The table that ``_longer_grams`` describes, from its grams as ``_counted_grams`` has them."""
    grams = (counted.join(shorter.select(F.col("gram").alias("shorter"), F.col("chance").alias("less")), "shorter")
             .join(contexts, "context"))
    # A context has at most as many grams as there are different words.
    siblings = Window.partitionBy("context")
    grams = grams.select(
        "*", F.count("*").over(siblings).alias("kinds"), F.sum("n").over(siblings).alias("listed"),
        F.sum(F.pow(F.lit(10.0), "less")).over(siblings).alias("mass"),
        F.sum(F.col("n") * (F.log(F.col("n") / F.col("total")) - F.col("less") * float(np.log(10)))).over(siblings).alias("ratio"),
        (F.min("gram").over(siblings) == F.col("gram")).alias("first"))
    # What exceeds the counts of a context's grams is left to shorter contexts.
    others = F.col("total") - F.col("listed")
    expected = F.greatest(1 - F.col("mass"), F.lit(1e-12))
    ratio = F.col("ratio") + others * F.log(F.greatest(others, F.lit(1)) / F.col("total") / expected)
    # The likelihood ratio must exceed what as many free choices give by chance.
    grams = grams.withColumn("left", F.when(
        ratio > divergence * F.col("kinds"), (others + _DISCOUNT * F.col("kinds")) / F.col("total")))
    chance = F.log10((F.col("n") - _DISCOUNT) / F.col("total") + F.col("left") * F.pow(F.lit(10.0), "less"))
    stands = F.col("first") & F.col("left").isNotNull()
    return grams.select(
        "gram", "n", F.coalesce(chance, "less").alias("chance"), (chance - F.col("less") - F.log10("left")).alias("value"),
        F.when(F.col("n") >= context_count, F.col("shorter")).alias("shorter"),
        *(F.when(stands, F.col(name)).alias(name) for name in ("context", "total", "left")))


def fit_tree(texts: DataFrame, words: DataFrame, n_words: int, longest: int, context_count: int,
             gram_count: int, divergence: float, save: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame, int]:
    """Learn from the column ``words`` of ``texts``: values of words as contexts, of grams, and the longest context's length.

    ``words`` has ``gram``, ``n`` and ``chance`` of the different words among the texts'
    ``n_words``. Both results have ``gram``, ``n`` and ``value``. Contexts grow as long as
    any can be kept, at most to ``longest`` words. ``save`` writes the tables between the steps.
    """
    shorter, parts, length = words, [], 0
    while not length or length < longest:
        contexts = shorter.where(f"n >= {context_count}")
        if length:
            # A gram may become a context if it is a kept context with one more word before it.
            contexts = contexts.join(kept.select(F.col("context").alias("shorter")), "shorter", "left_semi")
        contexts = save(contexts.select(F.col("gram").alias("context"), F.col("n").alias("total")), "open")
        if length and contexts.isEmpty():
            break
        length += 1
        shorter = _longer_grams(texts, shorter, contexts, length, n_words, context_count, gram_count, divergence, save)
        kept = shorter.where("context is not null")
        parts += (kept.select(F.col("context").alias("gram"), F.col("total").alias("n"), F.log10("left").alias("value")),
                  shorter.where("value is not null").select("gram", "n", "value"))
        _free_shuffles(texts.sparkSession)
    of_words, grams = parts[0], parts[1]
    for part in parts[2:]:
        grams = grams.union(part)
    return of_words, saved(grams.groupBy("gram").agg(F.max("n").alias("n"), F.sum("value").alias("value")), "tree"), length


def _listed(owner: np.ndarray, size: int, values: pa.Array) -> pa.Array:
    """A list for each of ``size`` texts with the values that it owns, which are in order of owners."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=size))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


class Lookup:
    """Finds 64-bit hashes among others, given in order, by their highest bits."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.shift = keys, np.uint64(64 - max(len(keys).bit_length(), 1))
        sizes = np.bincount((keys >> self.shift).view(np.int64), minlength=1 << 64 - int(self.shift))
        self.begins = np.append(0, np.cumsum(sizes)).astype(np.int32)

    def spots(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is, or the number of keys if it is not there."""
        bucket = (hashes >> self.shift).view(np.int64)
        at, ends = self.begins[bucket], self.begins[bucket + 1]
        spots, left = np.full(len(hashes), len(self.keys), np.int32), np.flatnonzero(at < ends)
        while len(left):
            hit = self.keys[at[left]] == hashes[left]
            spots[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < ends[left]]
        return spots


def _in_order(found: pa.Table, names: list[str]) -> tuple[np.ndarray, ...]:
    """The hashes in ``gram`` in order, and the columns ``names``, with a last value for hashes not among them."""
    keys = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], *(np.append(found[name].to_numpy()[order], 0.0) for name in names)


def _text_sums(marked: DataFrame, frequent: Broadcast, longest: int) -> DataFrame:
    """Sums over each text's frequent words and grams, and its other words and grams."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, *known_values), (grams, gram_values), places = frequent.value
        row, known_words, known_grams = TaskContext.get().partitionId() << 36, Lookup(known), Lookup(grams)
        for batch in _word_parts(batches):
            size, words = len(batch), Words(batch.column(2))
            text = np.repeat(np.arange(size), words.counts)
            spot = known_words.spots(words.hashes)
            base, score = (np.bincount(text, value[spot], size) for value in known_values)
            rare = np.flatnonzero(spot == len(known))
            seen = words.counts - np.bincount(text[rare], minlength=size)
            owners, rest = [], []
            for there, found, _, _ in words.grams(longest):
                at = np.flatnonzero(there & _may_hold(places, found))
                spot = known_grams.spots(found[at])
                score += np.bincount(text[at], gram_values[spot], size)
                at = at[spot == len(grams)]
                owners.append(text[at])
                rest.append(found[at])
            owner, found = np.concatenate(owners), np.concatenate(rest)
            by_text = np.argsort(owner, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + size)), batch.column(0), batch.column(1),
                 *(pa.array(values) for values in (words.counts.astype(np.int64), seen, base, score)),
                 _listed(text[rare], size, pa.array(words.hashes[rare].view(np.int64))),
                 _listed(owner, size, pa.array(found[by_text].view(np.int64)))],
                ["row", "doc_id", "held_out", "n_tokens", "seen", "base", "score", "words", "grams"])
            row += size

    return marked.select("doc_id", "held_out", "words").mapInArrow(
        summed, "row long, doc_id long, held_out boolean, n_tokens long, seen long, base double, "
                "score double, words array<long>, grams array<long>")


def _other_sums(texts: DataFrame, lexicon: DataFrame, tree: DataFrame, unknown: tuple[float, float], parts: int) -> DataFrame:
    """Sums by ``row`` over the words and grams that ``_text_sums`` left, with the values ``unknown`` for words not in ``lexicon``.

    They are shuffled twice, which takes several times the space of their hashes. So one part of
    them is looked up after the other, and only each part's sums are kept.
    """
    def of_part(rows: DataFrame, part: int) -> DataFrame:
        return rows.where(F.pmod("gram", F.lit(parts)) == part)

    sums = []
    for part in range(parts):
        words = (of_part(texts.select("row", F.explode("words").alias("gram")), part).join(of_part(lexicon, part), "gram", "left")
                 .select("row", F.col("n").isNotNull().cast("long"), *(F.coalesce(name, F.lit(value)) for name, value in
                                                                       zip(("base", "score"), unknown))))
        grams = (of_part(texts.select("row", F.explode("grams").alias("gram")), part).join(of_part(tree, part), "gram")
                 .select("row", F.lit(0).cast("long"), F.lit(0.0), "value"))
        sums.append(saved(words.union(grams).toDF("row", "seen", "base", "score").groupBy("row")
                          .agg(*(F.sum(name).alias(name) for name in ("seen", "base", "score"))), "others"))
        del words, grams
        _free_shuffles(texts.sparkSession)
    return (reduce(DataFrame.union, sums).groupBy("row")
            .agg(*(F.sum(name).alias(f"other_{name}") for name in ("seen", "base", "score"))))


def score_texts(docs: DataFrame, held_out: Column, frequent_share: float = 1e-7, longest_context: int = 3,
                context_count: int = 16, gram_count: int = 2, divergence: float = 2.0) -> DataFrame:
    """Score the ``text`` of all ``docs`` with a model of those that are not ``held_out``.

    One row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and the
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability by word counts, 0.1 added to each) and ``score`` (by the suffix tree).

    The tree has the contexts seen ``context_count`` times or more that pass the test of
    ``divergence``, and the words seen ``gram_count`` times or more after them. Contexts
    have at most ``longest_context`` words; each word more costs a pass over the texts.
    ``frequent_share`` of the training tokens makes a word or gram one that is sent to
    every task; it does not change the scores.

    Null texts score like empty ones. Rows for which ``held_out`` is null are trained on.
    Repeated rows count and score repeatedly; other columns are ignored; no rows give no
    rows. Without training rows every text scores 0.
    """
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    with small_batches(docs.sparkSession, _BATCH_ROWS), passing_tables(docs.sparkSession) as save_words:
        marked = save_words(hash_words(marked), "hashed")
        with passing_tables(docs.sparkSession) as save:
            training = marked.where("not held_out").select("words")
            counts = save(count_words(training), "words")
            total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
            words = counts.withColumn("chance", F.log10((F.col("n") - _DISCOUNT) / F.lit(float(max(total, 1)))))
            contexts, tree, longest = fit_tree(training, words, total, longest_context, context_count, gram_count, divergence, save)

            # A part of each word's count is left to unseen words.
            unseen = float(np.log10(_DISCOUNT * kinds / total)) if total else 0.0
            smoothed = total + 0.1 * (kinds + 1)
            lexicon = saved(words.join(contexts.select("gram", "value"), "gram", "left").select(
                "gram", "n", F.log10((F.col("n") + 0.1) / F.lit(smoothed)).alias("base"),
                (F.col("chance") + F.coalesce("value", F.lit(0.0))).alias("score")), "lexicon")
        is_frequent = F.col("n") >= frequent_share * total
        frequent = docs.sparkSession.sparkContext.broadcast((
            _in_order(lexicon.where(is_frequent).select("gram", "base", "score").toArrow(), ["base", "score"]),
            _in_order(tree.where(is_frequent).select("gram", "value").toArrow(), ["value"]), _places(tree, total)))
        texts = saved(_text_sums(marked, frequent, longest), "texts")
        frequent.destroy()
    _free_shuffles(docs.sparkSession)
    unknown = float(np.log10(0.1 / smoothed)), unseen
    others = _other_sums(texts, lexicon.where(~is_frequent), tree.where(~is_frequent), unknown,
                         min(1 + total // _LOOKUP_WORDS, _MOST_LOOKUPS))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"other_{name}", F.lit(0))

    return texts.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("seen").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("score").alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth, by a hash of the id, is not trained on."""
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(table(spark, sf_dir, "documents"), tenth)
