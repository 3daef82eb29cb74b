"""Quality grades by ordinal regression: one weight per hashed text feature, shared by all grades, and ordered thresholds.

P(grade >= k) = sigmoid(score - threshold k). The score is the sum of the weights of the features that a text has, so one
model gives both the expected grade and the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from riskscreen.llm.text_arrays import Texts, mix, slices

BUCKETS = 1 << 18

_shape = np.full(256, ord("s"), np.uint8)  # symbols, and letters beyond ASCII as "x"
_shape[128:] = ord("x")
for _first, _last, _kind in (("a", "z", "x"), ("A", "Z", "X"), ("0", "9", "9"), ("!", "!", "!"), (".", ".", "."), (",", ",", ".")):
    _shape[ord(_first) : ord(_last) + 1] = ord(_kind)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature buckets of each text, text by text, and the bounds of each text's part.

    Features are whole words and their first three to five bytes in lower case, and how often (in tenths of the words)
    each word shape and an immediate repetition of a word occurs.
    """
    texts, cased = Texts(column, lower=True), Texts(column)
    starts, ends, owners = texts.words()
    words = texts.hashes(starts, ends)
    keys, of = [words], [owners]
    for size in (3, 4, 5):
        long = ends - starts > size
        keys.append(texts.hashes(starts[long], starts[long] + size) + np.uint64(size))
        of.append(owners[long])
    # the kinds of a word's first, second and last byte
    shape = _shape[cased.data]
    kinds = np.zeros(len(starts), np.int64)
    for at in (starts, np.minimum(starts + 1, ends - 1), ends - 1):
        kinds = kinds * 128 + shape[at]
    again = np.zeros(len(starts), bool)
    again[1:] = (words[1:] == words[:-1]) & (owners[1:] == owners[:-1])
    kinds[again] = -1
    pairs, counts = np.unique(owners * (1 << 22) + kinds + 1, return_counts=True)
    total = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
    holder = pairs >> 22
    keys.append((pairs & ((1 << 22) - 1)).astype(np.uint64) * np.uint64(16) + (10 * counts // total[holder]).astype(np.uint64))
    of.append(holder)
    used = np.unique((np.concatenate(of) << 18) | (mix(np.concatenate(keys)) >> np.uint64(46)).astype(np.int64))
    return (used & (BUCKETS - 1)).astype(np.int32), np.searchsorted(used >> 18, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class Grading:
    """weights: one per bucket; thresholds: ascending, one between each two grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...: one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - _sums(self.weights[buckets], bounds)[:, None], -60, 60)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def fit_grades(buckets: np.ndarray, bounds: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 100, rate: float = 0.2, penalty: float = 0.05, least: int = 4) -> Grading:
    """Maximise the likelihood of the grades by gradient steps scaled per weight (AdaGrad); weights that the
    number of texts doesn't support shrink to 0.

    Buckets that fewer than `least` documents use have weight 0.
    """
    common = (np.bincount(buckets, minlength=BUCKETS) >= least)[buckets]
    bounds = np.concatenate([[0], np.cumsum(common)])[bounds]
    buckets = buckets[common]
    weights, scale = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    share = [np.clip((grades >= k).mean() if len(grades) else 0.5, 0.01, 0.99) for k in range(1, n_grades)]
    thresholds = np.array([-np.log(p / (1 - p)) for p in share])
    for _ in range(steps if len(grades) else 0):
        reach = Grading(weights, thresholds).reach(buckets, bounds)
        # P(grade = g) = P(>= g) - P(>= g + 1); the slope of its logarithm in the score is 1 - P(>= g) - P(>= g + 1)
        edges = np.column_stack([np.ones(len(grades)), reach, np.zeros(len(grades))])
        rows = np.arange(len(grades))
        upper, lower = edges[rows, grades], edges[rows, grades + 1]
        slope = (1 - upper - lower) / len(grades)
        gradient = np.bincount(buckets, np.repeat(slope, np.diff(bounds)), BUCKETS)
        scale += gradient**2
        step = rate / np.sqrt(scale)
        weights += step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty / np.sqrt(len(grades)), 0)
        change, chance = reach * (1 - reach), np.maximum(upper - lower, 1e-9)
        for k in range(n_grades - 1):
            thresholds[k] += 2 * (np.where(grades == k, 1, 0) - np.where(grades == k + 1, 1, 0)) @ (change[:, k] / chance) / len(grades)
        thresholds = np.maximum.accumulate(thresholds + np.arange(n_grades - 1) * 1e-3)
    return Grading(weights.astype(np.float32), thresholds)


def fit(documents: DataFrame, ratings: DataFrame, n_grades: int, sample: int = 10_000) -> Grading:
    """Fit on at most `sample` rated documents, picked by a hash of doc_id. ratings: doc_id, grade (0 to n_grades - 1).

    A document rated twice counts with its lower grade. Without ratings every document gets the same probabilities.
    """
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    picked = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            buckets, bounds = text_features(piece.column("text"))
            own = [buckets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch({"grade": piece.column("grade"), "buckets": pa.array(own, pa.binary())})

    table = documents.select("doc_id", "text").join(picked, "doc_id").select("text", "grade").mapInArrow(run, "grade int, buckets binary").toArrow()
    own = table.column("buckets").to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in own], dtype=np.int64)]).astype(np.int64)
    return fit_grades(np.frombuffer(b"".join(own), np.int32), bounds, table.column("grade").to_numpy(), n_grades)


def grade(documents: DataFrame, grading: Grading) -> DataFrame:
    """Each row's doc_id, expected_grade, and reach: the probabilities of grade 1 or better, 2 or better, and so on.

    A null or empty text has no feature; its score is 0. Repeated rows and null ids stay as they are. Python gets the text
    alone, so a doc_id that holds a whole row costs no more than a number.
    """
    shared = documents.sparkSession.sparkContext.broadcast(grading)

    @F.arrow_udf(ArrayType(DoubleType()))
    def reach(text: pa.Array) -> pa.Array:
        pieces = slices(iter([pa.record_batch({"text": text})]))
        return pa.array([own for piece in pieces for own in shared.value.reach(*text_features(piece.column("text")))], pa.list_(pa.float64()))

    graded = documents.select("doc_id", reach("text").alias("reach"))
    return graded.select("doc_id", F.aggregate("reach", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"), "reach")
