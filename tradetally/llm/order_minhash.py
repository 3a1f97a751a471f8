"""Fingerprints of whole documents by Order MinHash, which feel edits and moved passages.

A text's k-mers are its runs of words, each numbered by how often it occurred before, so
that repeats count. A random order of k-mers picks the smallest few, these are put back
into the order of the text, and a hash of the tuple is one value of the fingerprint. Two
texts share a value only if they share these k-mers and have them in the same order, so
the share of equal values falls with the edit distance.

The random orders are one hash read from different starting points, as on a ring. So a
text is hashed and sorted once, and each order costs one binary search. Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetally.llm.tables import table

# A word has at most 16 characters. From U+0E00 on, where the scripts without spaces begin,
# each character is a word.
_WORD = r"[^\x20\x09-\x0D\x{E00}-\x{10FFFF}]{1,16}+|\S"
# A k-mer is a number whose high bits are its hash and whose low bits its place in the text.
_PLACE_BITS = 31
_HASH_BITS = 64 - _PLACE_BITS


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count_below(ordered: Column, powers: Column, value: Column) -> Column:
    """How many numbers of the ascending array are below ``value``.

    ``powers`` has the powers of two up to the array's size, largest first.
    """
    return F.aggregate(powers, F.lit(0), lambda at, step: F.when(
        F.get(ordered, at + step - 1) < value, at + step).otherwise(at))


def _powers(values: Column) -> Column:
    top = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    return F.transform(F.sequence(top, F.lit(0), F.lit(-1)), lambda bit: F.call_function("shiftleft", F.lit(1), bit))


def _placed(value: Column, place: Column) -> Column:
    return F.shiftleft(value, _PLACE_BITS).bitwiseOR(place.cast("long"))


def _numbered(kmers: Column) -> Column:
    """Ascending k-mers, those that occurred before in the text with a hash of their own."""
    def with_number(powers: Column) -> Column:
        def one(kmer: Column, at: Column) -> Column:
            value = F.shiftright(kmer, _PLACE_BITS)
            before = at - _count_below(kmers, powers, F.shiftleft(value, _PLACE_BITS))
            place = kmer.bitwiseAND((1 << _PLACE_BITS) - 1)
            return F.when(value == F.shiftright(F.get(kmers, at - 1), _PLACE_BITS),
                          _placed(F.xxhash64(value, before), place)).otherwise(kmer)
        return F.transform(kmers, one)

    return F.sort_array(_let(_powers(kmers), with_number))


def _signature(kmers: Column, orders: int, tuple_size: int) -> Column:
    """One value for each of ``orders`` starting points on the ring of ascending k-mers."""
    size, step = F.size(kmers), (1 << 64) // orders
    starts = F.lit([k * step - (1 << 63) for k in range(orders)])

    def value(powers: Column, start: Column) -> Column:
        # Places first, so that sorting restores the order of the text.
        chosen = _let(_count_below(kmers, powers, start), lambda at: F.transform(
            F.sequence(at, at + F.least(size, F.lit(tuple_size)) - 1),
            lambda k: _let(F.get(kmers, k % size), lambda kmer: F.shiftleft(kmer, _HASH_BITS).bitwiseOR(
                F.shiftrightunsigned(kmer, _PLACE_BITS)))))
        in_order = F.transform(F.sort_array(chosen), lambda kmer: kmer.bitwiseAND((1 << _HASH_BITS) - 1))
        return F.xxhash64(in_order).bitwiseAND(0xFFFFFFFF)

    return _let(_powers(kmers), lambda powers: F.transform(starts, lambda start: value(powers, start)))


def order_minhash(text: Column, words: int = 2, orders: int = 64, tuple_size: int = 2) -> Column:
    """The fingerprint of a whole text: an array of ``orders`` 32-bit values, empty without words.

    K-mers have ``words`` words (a shorter text is one k-mer), and every value stands for
    ``tuple_size`` of them. Null texts count as empty. Equal texts have equal fingerprints.
    """
    def hashed(found: Column) -> Column:
        starts = F.slice(found, F.lit(1), F.greatest(F.size(found) - (words - 1), F.lit(1)))
        return F.sort_array(F.transform(starts, lambda word, at: _placed(
            F.xxhash64(word, *(F.get(found, at + k) for k in range(1, words))), at)))

    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    return _let(found, lambda found: F.when(F.size(found) > 0, _let(hashed(found), lambda kmers: _let(
        _numbered(kmers), lambda kmers: _signature(kmers, orders, tuple_size)))).otherwise(
            F.array().cast("array<long>")))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal values of two fingerprints; 1 for two texts without words."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(
        equal / F.greatest(F.size(left), F.size(right)))


def hexadecimal(fingerprint: Column) -> Column:
    """A fingerprint as text: eight digits for each value."""
    return F.array_join(F.transform(fingerprint, lambda value: F.lpad(F.lower(F.hex(value)), 8, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc`` and, as ``next``, the row with the next larger ``doc_id``.

    After the last id comes the first. Rows that share an id follow each other in no fixed
    order; rows without an id have a null ``next`` and are nobody's next. The ids are cut
    into blocks of about equal size, a few for each shuffle partition, whose first ids pass
    through the driver. A block also gets the first row of the following one, so that all
    other rows are shuffled once.
    """
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts, least = docs.agg(F.percentile_approx("doc_id", [k / blocks for k in range(blocks)], 50 * blocks),
                           F.min("doc_id")).first()
    firsts = sorted({*(cuts or []), least} - {None})
    rows = docs.select(F.struct("*").alias("doc"), "doc_id")
    alone = rows.where("doc_id is null").select("doc", F.when(F.lit(False), F.col("doc")).alias("next"))
    if not firsts:
        return alone
    bounds = F.lit(firsts)
    block = _let(_powers(bounds), lambda powers: _count_below(bounds, powers, F.col("doc_id") + 1))
    own = F.struct("block", F.lit(False).alias("guest"))
    before = F.struct(F.when(F.col("block") > 1, F.col("block") - 1).otherwise(len(firsts)).alias("block"),
                      F.lit(True).alias("guest"))
    placed = (rows.where("doc_id is not null").withColumn("block", block)
              .withColumn("place", F.explode(F.when(F.get(bounds, F.col("block") - 1) == F.col("doc_id"),
                                                    F.array(own, before)).otherwise(F.array(own)))))
    in_order = Window.partitionBy("place.block").orderBy("place.guest", "doc_id")
    return (placed.select("doc", "place", F.lead("doc").over(in_order).alias("next"))
            .where("not place.guest").select("doc", "next").union(alone))


def compare_edited(docs: DataFrame, **minhash) -> DataFrame:
    """Fingerprint every text and an edited one, which ends like the next document begins.

    One row per row of ``docs``: ``doc_id``, ``n_chars`` of the text, ``edited_sha256`` of
    the edited text, in which the second half of the characters is replaced by as many of
    the next document's first (or all that it has), both fingerprints in hexadecimal
    digits, and how alike the text's fingerprint is to the edited text's and to the next
    document's, from 0 to 1. ``minhash`` are the sizes that ``order_minhash`` takes.

    Null texts count as empty, and texts without words are alike. Repeated rows stay
    repeated. A row without an id is edited with nothing, and its ``near_next`` is null.
    Other columns are ignored; no rows give no rows.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(whole.withColumn("values", order_minhash(F.col("text"), **minhash)))
    n_chars, text = F.length("doc.text"), F.col("doc.text")
    half = F.floor(n_chars / 2).cast("int")
    edited = pairs.select(
        "doc.doc_id", n_chars.cast("long").alias("n_chars"), F.col("doc.values").alias("values"),
        F.col("next.values").alias("next_values"),
        F.concat(F.left(text, n_chars - half), F.left(F.coalesce("next.text", F.lit("")), half)).alias("edited"))
    return (edited.withColumn("edited_values", order_minhash(F.col("edited"), **minhash))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    hexadecimal(F.col("values")).alias("fingerprint"),
                    hexadecimal(F.col("edited_values")).alias("edited_fingerprint"),
                    likeness(F.col("values"), F.col("edited_values")).alias("near_edited"),
                    likeness(F.col("values"), F.col("next_values")).alias("near_next")))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order MinHash fingerprints of all documents and of their edited texts."""
    return compare_edited(table(spark, sf_dir, "documents"))
