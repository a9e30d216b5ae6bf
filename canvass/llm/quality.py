"""Text quality from document statistics: kernel ridge regression with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) stand in for a Gaussian
kernel over a text's statistics. Each task sums its share of the normal
equations, the driver adds the few sums and solves for the ridge weights, and
isotonic regression over examples kept aside turns the raw score into the
share of good documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from canvass.llm.common import held_out, isotonic_knots, labelled_texts, read_table, share_of
from canvass.sources.storage import stage

GOOD = 0.7
# Labelled documents to learn from, for each label; more do not improve a model of this size.
EXAMPLES_PER_LABEL = 10_000
FEATURES = 256
RIDGE = 1e-3
TRAINING_TASKS = 8

LOWER, UPPER, DIGIT, MARK, SPACE, OTHER = range(6)
KIND = np.full(256, OTHER, np.uint8)
KIND[33:127] = MARK
KIND[ord("a") : ord("z") + 1] = LOWER
KIND[ord("A") : ord("Z") + 1] = UPPER
KIND[ord("0") : ord("9") + 1] = DIGIT
KIND[[9, 10, 11, 12, 13, 32]] = SPACE

STATISTICS = 14


def document_statistics(text: str | None) -> list[float]:
    """Fourteen figures of a whole text: its length, kinds of characters, and repetition."""
    words = (text or "").split()
    if not words:
        return [0.0] * STATISTICS
    kinds = KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    n, chars = len(words), len(kinds)
    counts = np.bincount(kinds, minlength=6)
    lines = text.split("\n")
    marks, spaces = kinds == MARK, kinds == SPACE
    before_space = marks[:-1] & spaces[1:]
    return [
        float(np.log1p(n)),
        (chars - counts[SPACE]) / n,
        counts[UPPER] / max(1, counts[UPPER] + counts[LOWER]),
        counts[DIGIT] / chars,
        counts[MARK] / chars,
        counts[OTHER] / chars,
        counts[SPACE] / chars,
        float(np.log(len(set(words))) / np.log(n + 1)),
        max(Counter(words).values()) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        float(np.log(len(lines) / n)),
        int(before_space.sum()) / n,
        int((before_space[1:] & spaces[:-2]).sum()) / n,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([document_statistics(t) for t in texts])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.knots)


def fit_quality(docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL) -> QualityModel | None:
    """Learn from labelled documents that are not held out; None if both labels do not occur."""
    texts = labelled_texts(docs, labels, "quality", examples_per_label)
    fit = share_of(F.col("doc_id"), 13) < 0.7
    examples = stage(texts.select("y", "stands_for", fit.alias("fit"), _statistics("text").alias("x")), "quality")
    moments = examples.select(
        *[F.max(F.when(F.col("y") == y, F.col("stands_for"))) for y in (0, 1)], *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    ).first()
    per_bad, per_good = moments[:2]
    if per_bad is None or per_good is None:
        return None
    draw = np.random.default_rng(5)
    mean, spread = np.array(moments[2:], dtype=float).reshape(2, STATISTICS)
    model = QualityModel(
        mean, np.maximum(spread, 1e-6), draw.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS), draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1)
    )

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        square, product = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            if len(batch):
                z, y = model.features(np.stack(batch["x"])), batch["y"].to_numpy(float)
                square += z.T @ z
                product += z.T @ y
        yield pd.DataFrame({"square": [square.tobytes()], "product": [product.tobytes()]})

    parts = examples.where("fit").select("y", "x").coalesce(TRAINING_TASKS).mapInPandas(sums, "square binary, product binary").collect()
    square = sum((np.frombuffer(p["square"]).reshape(FEATURES + 1, -1) for p in parts), np.zeros((FEATURES + 1, FEATURES + 1)))
    product = sum((np.frombuffer(p["product"]) for p in parts), np.zeros(FEATURES + 1))
    # Where chance put all of a few examples aside, the weights are 0 and the calibration is the share of good ones.
    ridge = RIDGE * np.trace(square) / FEATURES or 1.0
    model.weights = np.linalg.solve(square + ridge * np.eye(FEATURES + 1), product)
    aside = examples.where(~F.col("fit")).select("y", "x").toPandas()
    if len(aside):
        # The more common label is thinned more; weigh the odds back to how common both are.
        x, share = isotonic_knots(model.raw(np.stack(aside["x"])), aside["y"].to_numpy(float))
        model.knots = x, share * per_good / (share * per_good + (1 - share) * per_bad)
    return model


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Score from 0 to 1 of each text; 0.5 everywhere if there was nothing to learn from."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([document_statistics(t) for t in texts]).reshape(-1, STATISTICS)
            yield pd.Series(model.score(x))

    return of_texts(text)


def scored_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row for each row of ``docs``.

    ``score`` estimates the chance that the text would be labelled good;
    ``predicted`` is 1 from 0.7 on. Only the text is looked at. NULL texts are
    scored like empty ones. Without examples of both labels each score is 0.5.
    """
    score = quality_score(F.col("text"), fit_quality(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return scored_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
