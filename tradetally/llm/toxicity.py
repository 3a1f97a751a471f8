"""Toxicity grades by cumulative-link ordinal regression.

Severity has ordered grades: 0 for clean texts, and 1 to 3 for toxic ones by how much
abuse they hold. One set of word weights gives a text its score, and ordered
thresholds on that score separate the grades: P(grade <= g) = logistic(t_g - score).
So sparse evidence for any grade helps all of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm.tables import saved, table

GRADES = 4
_WORD = re.compile(r"\w+")


def word_features(text: str | None, known: dict[str, int]) -> dict[int, float]:
    """How often a text has each known word, on a logarithmic scale."""
    counts = Counter(map(known.get, _WORD.findall((text or "").lower())))
    counts.pop(None, None)
    return {word: float(np.log1p(count)) for word, count in counts.items()}


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    """Word weights shared by all grades, and the thresholds between grades."""

    words: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > g) for g = 0, 1, ..."""
        score = sum(self.weights[word] * value for word, value in word_features(text, self.words).items())
        return 1 - _logistic(self.thresholds - score)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                n_columns: int, steps: int = 400, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make the grades most likely (Adam).

    The feature matrix is given by its non-zero ``values`` at ``rows`` and ``columns``.
    """
    n, levels = len(grades), GRADES - 1
    # The first threshold, then the logarithms of the gaps between thresholds.
    params = np.concatenate([np.zeros(n_columns), [2.0], np.zeros(levels - 1)])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:n_columns], np.exp(params[n_columns + 1:])
        thresholds = params[n_columns] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns] * values, n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        by_score = 1 - upper - lower
        by_edge = (np.bincount(grades + 1, -upper * (1 - upper) / chance, levels + 2)
                   + np.bincount(grades, lower * (1 - lower) / chance, levels + 2))[1:-1]
        slope = np.concatenate([
            np.bincount(columns, by_score[rows] * values, n_columns) / n + ridge * weights,
            [by_edge.sum() / n], [by_edge[k:].sum() / n * gaps[k - 1] for k in range(1, levels)]])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        params = params - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return params[:n_columns], params[n_columns] + np.concatenate(
        [[0.0], np.cumsum(np.exp(params[n_columns + 1:]))])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                 most_words: int = 2_000) -> OrdinalModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses at most ``sample_rows`` labelled documents, those with the smallest hash of
    their id, and as features the ``most_words`` words that tell toxic from clean texts
    best. A toxic text's grade is the third in which its number of such words falls.
    Rows without an id or label are ignored; without toxic labels all texts are clean.
    """
    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = list(set(_WORD.findall((text.as_py() or "").lower())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array([toxic.as_py()] * len(words), pa.int32())],
                    ["word", "toxic"])

    sample = saved(labels.where("doc_id is not null and toxic is not null")
                   .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows), "labelled")
    # The sample has a fixed number of rows, so it may go to every task.
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"),
                  "labelled-texts")
    size = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if not size.get(1):
        return OrdinalModel({}, np.zeros(0), np.full(GRADES - 1, np.inf))
    odds = F.log((F.col("bad") + 0.5) / (size[1] + 1.0)) - F.log((F.col("good") + 0.5) / (size.get(0, 0) + 1.0))
    chosen = (texts.mapInArrow(distinct_words, "word string, toxic int").groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where("bad + good >= 3").withColumn("odds", odds)
              # Log-odds in units of their standard error.
              .withColumn("worth", F.col("odds") / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5)))
              .where("abs(worth) > 2").orderBy(F.desc(F.abs("worth")), "word").limit(most_words).collect())
    words = {row.word: k for k, row in enumerate(chosen)}
    abusive = np.array([row.worth > 0 for row in chosen], bool)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_features(text.as_py(), words) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(x) for x in found], pa.list_(pa.int32())),
                 pa.array([list(x.values()) for x in found], pa.list_(pa.float64())), batch.column(1)],
                ["columns", "amounts", "toxic"])

    seen = texts.mapInArrow(features, "columns array<int>, amounts array<double>, toxic int").toArrow()
    lists = seen["columns"].combine_chunks()
    columns = lists.flatten().to_numpy()
    values = seen["amounts"].combine_chunks().flatten().to_numpy()
    rows = np.repeat(np.arange(len(seen)), np.diff(lists.offsets.to_numpy()))
    toxic = seen["toxic"].to_numpy() == 1
    abuse = np.bincount(rows, np.expm1(values) * abusive[columns], len(seen))
    thirds = np.quantile(abuse[toxic], [1 / 3, 2 / 3])
    grades = np.where(toxic, 1 + np.searchsorted(thirds, abuse), 0)
    return OrdinalModel(words, *fit_ordinal(rows, columns, values, grades, len(words)))


def severity(text: Column | str, model: OrdinalModel) -> Column:
    """``expected_severity`` (0 to 3), the likeliest side of each threshold as ``grade``,
    and ``toxic``, whether a text is more likely toxic than not. Null texts are clean."""
    @F.arrow_udf("expected_severity double, grade int, toxic boolean")
    def graded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            above = np.array([model.above(text.as_py()) for text in texts]).reshape(-1, GRADES - 1)
            yield pa.StructArray.from_arrays(
                [pa.array(above.sum(axis=1)), pa.array((above > 0.5).sum(axis=1), pa.int32()),
                 pa.array(above[:, 0] > 0.5)], ["expected_severity", "grade", "toxic"])

    return graded(text)


def grade_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``expected_severity``, ``grade`` and ``toxic`` for every row of ``docs``.

    Null and empty texts are graded like a text without any known word. Repeated rows
    are graded alike; other columns are ignored; no rows give no rows.
    """
    model = fit_toxicity(docs, labels, sample_rows)
    return docs.select("doc_id", severity("text", model).alias("graded")).select("doc_id", "graded.*")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of the toxicity of all documents, learned from ``labels``."""
    return grade_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
