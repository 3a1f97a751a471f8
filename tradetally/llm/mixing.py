"""Mixing sources to target weights with hash thresholds.

Every document has a fixed 64-bit hash. A source whose target is t whole passes
over it plus a rest takes every document t times, and those with a hash below a
threshold once more. The threshold comes from histograms: words are summed by
source and leading hash bits, which shows the one bucket where the rest runs out;
only that bucket is summed again by its next bits, and so on. No document is
sorted or ranked, a larger target always takes a superset, and reruns agree.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetally.llm.tables import WORD_PATTERN, saved, table

_LEVEL_BITS = 12
_HASH_BITS = 60
# Plans of up to this many sources, some 10 MB, go to every task whole.
_MOST_SOURCES_SENT = 100_000


def word_count(text: Column | str) -> Column:
    """The number of words; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], share: Fraction = Fraction(3, 2),
                   weights: tuple[int, ...] = (5, 2, 1), most_passes: int = 2) -> dict[str | None, Fraction]:
    """Words to take from each source.

    Sources in code point order, null last, weigh ``weights`` in turn and divide
    ``share`` of all words. No target exceeds ``most_passes`` times its source; what
    that leaves over is shared out again by weight.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    targets = dict.fromkeys(order, Fraction(0))
    open_, left = [source for source in order if sizes[source]], share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[source] for source in open_)
        full = [source for source in open_ if unit * weight[source] > most_passes * sizes[source]]
        if not full:
            targets.update({source: unit * weight[source] for source in open_})
            break
        for source in full:
            targets[source] = Fraction(most_passes * sizes[source])
            left -= targets[source]
        open_ = [source for source in open_ if source not in full]
    return targets


def _thresholds(rows: DataFrame, rests: dict[str | None, int]) -> dict[str | None, int]:
    """Per source the hash below which its documents hold about ``rests`` words."""
    spark = rows.sparkSession
    found = {source: 0 for source in rests}
    bounds = [(source, 0, rest) for source, rest in rests.items() if rest > 0]
    for level in range(_LEVEL_BITS, _HASH_BITS + 1, _LEVEL_BITS):
        if not bounds:
            break
        # One row per source: the bucket in question and the words still to take from it.
        edge = spark.createDataFrame(bounds, "edge_source string, prefix long, rest long")
        shift = _HASH_BITS - level
        bucket = F.shiftright("hash", shift)
        inside = (rows.join(edge, F.col("source").eqNullSafe(F.col("edge_source"))
                            & (F.shiftright("hash", shift + _LEVEL_BITS) == F.col("prefix")))
                  .groupBy("source", "rest", bucket.alias("bucket"))
                  .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high")))
        so_far = Window.partitionBy("source").orderBy("bucket")
        crossing = (inside.withColumn("upto", F.sum("words").over(so_far))
                    .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest"))))
        bounds = []
        for row in crossing.collect():
            rest = row.rest - (row.upto - row.words)
            if row.low == row.high:
                # A single document: take it if that brings the sum closer.
                found[row.source] = row.high + (2 * rest > row.words)
            else:
                bounds.append((row.source, row.bucket, rest))
    return found


def _sizes(docs: DataFrame) -> DataFrame:
    """What mixing needs to know of each document, without its text."""
    return saved(docs.select("doc_id", "source", word_count("text").alias("size"), _hash().alias("hash")), "sizes")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _HASH_BITS)


def _copies() -> Column:
    """How often a document is taken, given its source's plan."""
    return F.col("passes") + (_hash() < F.col("below")).cast("int")


def plan_mix(rows: DataFrame, **mix) -> DataFrame:
    """Per source its size, target, whole passes and the hash below which one more is taken.

    The sources' totals pass through the driver, one row per source of the mix. A plan of
    few sources is marked to be sent to the rows, so that a large source stays spread out.
    """
    sizes = {row.source: row.size for row in
             rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, **mix)
    passes = {source: int(target // sizes[source]) if sizes[source] else 0
              for source, target in targets.items()}
    below = _thresholds(rows, {source: round(targets[source] - passes[source] * sizes[source])
                               for source in sizes})
    plan = rows.sparkSession.createDataFrame(
        [(source, sizes[source], float(targets[source]), passes[source], below[source]) for source in sizes],
        "plan_source string, source_size long, target double, passes int, below long")
    return F.broadcast(plan) if len(sizes) <= _MOST_SOURCES_SENT else plan


def mix_sources(docs: DataFrame, **mix) -> DataFrame:
    """How often to take each document so that sources reach their targets.

    ``mix`` are ``share``, ``weights`` and ``most_passes`` of ``source_targets``. One row
    per row of ``docs``: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, ``copies`` (how often the document is taken) and ``taken`` (words
    taken, repeats counted). Each source ends within half a document of its target.

    Null texts have size 0; a null source is a source of its own; rows with the same id are
    taken together. Other columns are ignored. No rows give no rows.
    """
    rows = _sizes(docs)
    return (rows.join(plan_mix(rows, **mix), F.col("source").eqNullSafe(F.col("plan_source")))
            .select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"),
                    (F.col("size") * _copies()).alias("taken")))


def mixed_rows(docs: DataFrame, **mix) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, or not at all.

    Null texts have no words and are taken like others of their source; null sources are a
    source of their own; rows with the same ``doc_id``, or none, are taken together. All
    columns stay as they are. No rows give no rows.
    """
    plan = plan_mix(_sizes(docs), **mix)
    return (docs.select(F.struct("*").alias("doc"), "doc_id", "source")
            .join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .select("doc", F.explode(F.array_repeat(F.lit(0), _copies()))).select("doc.*"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to 150 % of their words, sources weighing 5, 2, 1 in turn."""
    return mix_sources(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
