"""Expected toxicity severity of documents from a cumulative-link ordinal model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.llm.names import free_name
from spendlab.operators.ordering import materialize

WORD = re.compile(r"[^\W_]+")
#: Besides whole words, their beginnings of these lengths are features: they carry over to unseen forms.
PREFIXES = range(3, 7)
#: The fit uses up to this many labelled documents of each grade.
SAMPLE_PER_GRADE = 5_000
#: Of the sample's features, the fit uses this many that tell the grades apart best.
MAX_FEATURES = 2_000


def word_features(word: str) -> list[str]:
    return [f"={word}", *(f"^{word[:n]}" for n in PREFIXES if len(word) >= n)]


def text_features(text: str | None) -> set[str]:
    return {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade >= k) = sigmoid(score - thresholds[k - 1]): one weight per feature, shared by all thresholds."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade for each score."""
        return _sigmoid(scores[:, None] - np.array(self.thresholds)).sum(axis=1)


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    steps: int = 400,
    penalty: float = 3e-5,
    stands_for: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds for 0/1 features given as (row, column) pairs.

    Accelerated proximal gradient steps on the mean log-likelihood with an L1
    penalty, which leaves most weights at exactly zero. ``stands_for`` says how
    many rows of the whole each row of a sample represents, one if left out.
    """
    n, top = len(grades), int(grades.max())
    counts = np.ones(n) if stands_for is None else stands_for / stands_for.mean()
    weights = np.zeros(n_features)
    above = np.array([counts[grades >= k].sum() / n for k in range(1, top + 1)])
    thresholds = np.log((1 - above) / above)

    def times(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights=w[columns], minlength=n)

    def back(r: np.ndarray) -> np.ndarray:
        return np.bincount(columns, weights=r[rows], minlength=n_features)

    direction = np.ones(n_features)
    for _ in range(20):  # power iteration for the largest curvature
        direction = back(counts * times(direction))
        norm = np.linalg.norm(direction) or 1.0
        direction /= norm
    rate = 1 / (0.25 * norm / n + 1e-9)
    ahead, momentum = weights, 1.0
    for _ in range(steps):
        scores = times(ahead)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = _sigmoid(bounds[grades] - scores), _sigmoid(bounds[grades + 1] - scores)
        chance = np.maximum(high - low, 1e-12)
        moved = ahead - rate * back(counts * (1 - low - high)) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / after * (new - weights), new, after
        slope = np.zeros(top + 2)
        np.add.at(slope, grades + 1, -counts * high * (1 - high) / chance)
        np.add.at(slope, grades, counts * low * (1 - low) / chance)
        thresholds = np.maximum.accumulate(thresholds - slope[1:-1] / n)
    return weights, thresholds


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_id_col: str = "doc_id",
    grade_col: str = "toxic",
    sample_per_grade: int = SAMPLE_PER_GRADE,
    max_features: int = MAX_FEATURES,
) -> OrdinalModel:
    """Fit the model on labelled documents with integer grades 0, 1, 2 and so on.

    Up to ``sample_per_grade`` labelled documents of each grade take part,
    drawn by a hash of their ids. Each counts for as many as its grade has per
    document drawn, so the thresholds follow the grades' shares among all
    labels, whatever the size of the table. Severity counts from the lowest grade present. Spark extracts and selects the features; the driver sees only
    the selected ones. With fewer than two grades there is nothing to learn
    and every document gets severity 0.
    """
    graded = labels.select(F.col(label_id_col).alias("_id"), F.col(grade_col).cast("int").alias("_grade"))
    graded = graded.join(docs.select(docs[id_col].alias("_id")), "_id", "left_semi").where("_grade >= 0")
    labelled = dict(graded.groupBy("_grade").count().collect())
    grades = sorted(labelled)
    if len(grades) < 2:
        return OrdinalModel({}, ())
    samples = [
        graded.where(F.col("_grade") == g).orderBy(F.xxhash64("_id"), "_id").limit(sample_per_grade) for g in grades
    ]
    sample = samples[0]
    for other in samples[1:]:
        sample = sample.union(other)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(text_features(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["grade", "features"])

    texts = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
    # Bounded by the sample size times the number of grades.
    joined = texts.join(F.broadcast(sample), "_id").select("_grade", "_text")
    rows = materialize(
        joined.mapInArrow(extract, "grade int, features array<string>").withColumn("row", F.monotonically_increasing_id())
    )
    n, mean, spread = rows.agg(F.count("grade"), F.avg("grade"), F.stddev_pop("grade")).first()
    if not n or not spread:
        return OrdinalModel({}, ())
    pairs = rows.select("row", "grade", F.explode("features").alias("feature"))
    lift = F.abs(F.sum("grade") - F.count("grade") * mean) / (F.sqrt(F.count("grade")) * spread)
    chosen = (
        pairs.groupBy("feature").agg(lift.alias("lift"), F.count("grade").alias("n")).where("n >= 3")
        .orderBy(F.desc("lift"), "feature").limit(max_features).select("feature")
    )
    names = [r[0] for r in chosen.collect()]
    numbers = docs.sparkSession.sparkContext.broadcast({name: i for i, name in enumerate(names)})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [[numbers.value[f] for f in x if f in numbers.value] for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int32()))], ["grade", "own"])

    table = rows.select("grade", "features").mapInArrow(number, "grade int, own array<int>").toArrow().combine_chunks()
    own = table.column("own").combine_chunks()
    sizes = np.diff(np.asarray(own.offsets))
    level = np.searchsorted(grades, np.asarray(table.column("grade")))
    per_drawn = np.array([max(1.0, labelled[g] / sample_per_grade) for g in grades])
    weights, thresholds = fit_ordinal(
        np.repeat(np.arange(len(sizes)), sizes), np.asarray(own.flatten()), level, len(names), stands_for=per_drawn[level]
    )
    # A grade that no row has shares the threshold of the next higher one.
    steps = np.repeat(thresholds, np.diff(grades))
    return OrdinalModel({names[i]: float(weights[i]) for i in np.flatnonzero(weights)}, tuple(map(float, steps)))


class _Known(dict):
    """The weighted features of each word met so far, up to a bounded number of words."""

    def __init__(self, weights: dict[str, float], most: int = 100_000):
        super().__init__()
        self.weights, self.most = weights, most

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = tuple(f for f in word_features(word) if f in self.weights)
        if len(self) >= self.most:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def score(self, text: str) -> float:
        features = set().union(*filter(None, map(self.__getitem__, set(WORD.findall(text.lower())))))
        return sum(self.weights[f] for f in sorted(features))


def with_severity(docs: DataFrame, model: OrdinalModel, text_col: str = "text", name: str = "severity") -> DataFrame:
    """``docs`` with each whole text's expected grade in a DOUBLE column ``name``.

    A NULL or empty text has no features; it gets what the thresholds alone
    give, which is near the lowest grade. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index(text_col)
    column = free_name(docs, name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(shared.value.weights)
        for batch in batches:
            scores = np.fromiter((known.score(t.as_py() or "") for t in batch.column(text_at)), float, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.severity(scores))], [*batch.schema.names, column]
            )

    return docs.mapInArrow(run, docs.withColumn(column, F.lit(0.0).cast("double")).schema)
