"""Quality rules learned as a decision list.

Statistics of every text are computed with Spark's own functions. From labelled
documents, sequential covering learns rules that reject bad texts: a rule grows by
the threshold condition with the best information gain until it covers no good
document of two thirds of the rows, is pruned on the other third, and then its
rows are set aside for the next rule. The rules become one ordered conditional
expression, which Spark evaluates like any other column.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm.tables import WORD_BREAKS, saved, table

WINDOW_WORDS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where it is used in a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more."""
    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next repeated window's start.
        return F.aggregate(
            F.sequence(F.lit(1), F.size(starts)), F.lit(0),
            lambda total, k: total + F.when(k == F.size(starts), window).otherwise(
                F.least(F.lit(window), F.get(starts, k) - F.get(starts, k - 1))))

    def repeated_starts(windows: Column) -> Column:
        same = lambda k, x: F.coalesce(F.get(windows, k)["hash"] == x["hash"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(windows, lambda x, k: F.when(k > 0, same(k - 1, x)).otherwise(False) | same(k + 1, x)),
            lambda x: x["start"]))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(
            _let(F.array_sort(F.transform(hashes, lambda hash_, k: F.struct(
                hash_.alias("hash"), k.alias("start")))), repeated_starts), covered))

    hashes = _let(F.transform(words, lambda word: F.xxhash64(word)), lambda each: F.transform(
        F.sequence(F.lit(1), F.size(each) - (window - 1)),
        lambda start: F.xxhash64(F.slice(each, start, window))))
    return F.when(F.size(words) > window, _let(hashes, count)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """The counts on which rules build, beside each row as ``doc``; null texts have none of anything.

    Words are separated by ASCII white space. ``word_chars`` are the characters in
    words, ``n_symbols`` those of ``#*$%&|<>``, ``n_upper`` capital letters and
    ``n_marks`` punctuation. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in repeated windows of eight words.
    """
    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")

    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("text", F.lit(WORD_BREAKS))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WORD_BREAKS)) != "")
    return (docs.select(F.struct("*").alias("doc"), text.alias("text"))
            .withColumn("words", F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
            .select("doc", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    count(r"[#*$%&|<>]").alias("n_symbols"),
                    _let(lines, lambda each: F.size(each) - F.size(F.array_distinct(each)))
                    .cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).alias("n_repeat_words"),
                    count(r"[A-Z]").alias("n_upper"), count(r"[!?;:=_/\\(){}\[\]]").alias("n_marks")))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda counts: counts[part] / F.greatest(counts[whole], F.lit(1))


# What rules may compare with a threshold, from a struct of the counts.
MEASURES = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word": _share("word_chars", "n_words"),
    "symbol_share": _share("n_symbols", "word_chars"),
    "upper_share": _share("n_upper", "word_chars"),
    "mark_share": _share("n_marks", "word_chars"),
    "dup_lines_per_word": _share("n_dup_lines", "n_words"),
    "repeat_share": _share("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    """``measure <= threshold``, or ``>`` if ``above``; ``cut`` is the threshold's number."""

    measure: str
    above: bool
    cut: int
    threshold: float

    def column(self, counts: Column) -> Column:
        measure = MEASURES[self.measure](counts)
        return measure > self.threshold if self.above else measure <= self.threshold


# A cell counts rows alike: its cut numbers by measure, bad, held out for pruning, rows.
Cell = tuple[dict[str, int], bool, bool, int]


def _covers(rule: list[Condition], cuts: dict[str, int]) -> bool:
    return all((cuts[c.measure] > c.cut) == c.above for c in rule)


def _tally(cells: list[Cell], rule: list[Condition]) -> tuple[int, int]:
    """Bad and good rows that the rule covers."""
    counts = [0, 0]
    for cuts, bad, _, rows in cells:
        if _covers(rule, cuts):
            counts[not bad] += rows
    return counts[0], counts[1]


def _grow(cells: list[Cell], thresholds: dict[str, list[float]], most_conditions: int) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < most_conditions:
        bad, good = _tally(cells, rule)
        if not bad or not good and rule:
            break
        inside = [cell for cell in cells if _covers(rule, cell[0])]
        best, chosen = 0.0, None
        for measure, values in thresholds.items():
            rows = [[0] * (len(values) + 1) for _ in range(2)]
            for cuts, is_bad, _, count in inside:
                rows[not is_bad][cuts[measure]] += count
            for cut, value in enumerate(values):
                low = [sum(side[:cut + 1]) for side in rows]
                for above, (p, n) in ((False, low), (True, [bad - low[0], good - low[1]])):
                    if p and (gain := p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))) > best:
                        best, chosen = gain, Condition(measure, above, cut, value)
        if chosen is None:
            break
        rule.append(chosen)
    return rule


def learn_rules(cells: list[Cell], thresholds: dict[str, list[float]], most_rules: int = 12,
                most_conditions: int = 4, least_precision: float = 0.9) -> list[list[Condition]]:
    """Sequential covering: rules that reject bad rows, most useful first."""
    rules = []
    while len(rules) < most_rules:
        grown = _grow([cell for cell in cells if not cell[2]], thresholds, most_conditions)
        if not grown:
            break
        held_out = [cell for cell in cells if cell[2]]

        def worth(size: int) -> float:
            bad, good = _tally(held_out, grown[:size])
            return (bad - good) / (bad + good) if bad + good else -1.0

        rule = grown[:max(range(1, len(grown) + 1), key=worth)]
        bad, good = _tally(cells, rule)
        if bad < least_precision * (bad + good) or worth(len(rule)) < 2 * least_precision - 1:
            break
        rules.append(rule)
        cells = [cell for cell in cells if not _covers(rule, cell[0])]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
              cuts: int = 24) -> list[list[Condition]]:
    """Learn rules from ``labels`` (``doc_id``, ``quality`` 1 for good and 0 for bad).

    Learns from at most ``sample_rows`` labelled documents, those with the smallest
    hash of their id; ``cuts`` thresholds per measure are tried. Rows without an id or
    label are ignored. Without labels of both kinds there are no rules.
    """
    sample = saved(labels.where("doc_id is not null and quality is not null")
                   .select("doc_id", (F.col("quality") == 0).alias("bad"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(sample_rows), "labelled")
    # The sample has a fixed number of rows, so it may go to every task.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi")
    measured = saved(text_statistics(known).select("doc.doc_id", "*").join(F.broadcast(sample), "doc_id").select(
        "bad", (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("held_out"),
        *(measure(F.struct(*COUNTS)).cast("double").alias(name) for name, measure in MEASURES.items())), "measured")
    steps = [k / (cuts + 1) for k in range(1, cuts + 1)]
    quantiles = measured.groupBy("bad").agg(
        *(F.percentile_approx(name, steps).alias(name) for name in MEASURES)).collect()
    if len(quantiles) < 2:
        return []
    thresholds = {}
    for name in MEASURES:
        values = sorted({value for row in quantiles for value in row[name]})
        # Half-way points leave good texts near a threshold some room.
        thresholds[name] = [(a + b) / 2 for a, b in zip(values, values[1:])] or values

    def thresholds_below(name: str) -> Column:
        return F.size(F.filter(F.lit(thresholds[name]), lambda value: value < F.col(name))).alias(name)

    # The number of thresholds below a value says which conditions it meets.
    rows = measured.select("bad", "held_out", *map(thresholds_below, MEASURES)).groupBy(
        "bad", "held_out", *MEASURES).count()
    cells = [({name: row[name] for name in MEASURES}, row.bad, row.held_out, row["count"])
             for row in rows.collect()]
    return learn_rules(cells, thresholds)


def rule_number(rules: list[list[Condition]], counts: Column) -> Column:
    """The number of the first rule that rejects a struct of counts, null for none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        together = rule[0].column(counts)
        for condition in rule[1:]:
            together &= condition.column(counts)
        verdict = F.when(together, number).otherwise(verdict)
    return verdict


def grade_documents(docs: DataFrame, labels: DataFrame, least_words: int = 20,
                    most_repeated: int = 30, sample_rows: int = 20_000) -> DataFrame:
    """Statistics and verdict for every row of ``docs``, which stands beside them as ``doc``.

    ``base_failed`` texts have fewer than ``least_words`` words or over
    ``most_repeated`` percent repeated ones; ``kept`` ones passed that and every
    learned rule; ``rejected_by`` is the first rule against a text. Null and empty
    texts fail. Repeated rows are graded alike; other columns do not matter; no rows
    give no rows.
    """
    rules = fit_rules(docs, labels, sample_rows)

    def verdict(counts: Column) -> Column:
        base_failed = ((counts["n_words"] < least_words)
                       | (100 * counts["n_repeat_words"] > most_repeated * counts["n_words"]))
        rejected_by = rule_number(rules, counts)
        return F.struct(base_failed.alias("base_failed"), rejected_by.alias("rejected_by"),
                        (~base_failed & rejected_by.isNull()).alias("kept"))

    # A filter on the verdict evaluates the counts once, however often the rules use them.
    return (text_statistics(docs).withColumn("verdict", _let(F.struct(*COUNTS), verdict))
            .select("doc", *COUNTS, "verdict.*"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    return grade_documents(docs, labels).where("kept").select("doc.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdicts for all documents, learned from ``labels``."""
    return grade_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rejected_by", "n_upper", "n_marks")
