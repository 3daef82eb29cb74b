"""Quality verdicts from document statistics by gradient-boosted trees.

The trees are small and fitted with numpy on a bounded sample of labelled documents. They are kept as flat node arrays,
so a batch of documents is scored level by level without Python work per document. Chosen features are monotonic: more
repetition or more symbols never makes a document better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.text_arrays import Texts, mix, slices

#: The count columns that `statistics` returns, and the features made of them. -1: the verdict never improves as it grows.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_lines": -1,
    "repeat_words": -1,
    "upper": -1,
    "digits": 0,
    "marks": 0,
}

_symbols, _marks, _upper, _digits = (np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&|<>", b"!?.,;:-", range(65, 91), range(48, 58)))


def count(column: pa.Array) -> dict[str, np.ndarray]:
    """COUNTS of each text: words, code points in words, symbols, repeated lines, words in repeated three-word windows,
    lines with a word, capital letters, digits and punctuation marks."""
    texts = Texts(column)
    n = len(texts)
    starts, ends, owners = texts.words()
    heads = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    per_text = lambda of: np.add.reduceat(np.append(of, 0), np.minimum(texts.bounds[:-1], len(of))) * (np.diff(texts.bounds) > 0)
    out = {"n_words": np.bincount(owners, minlength=n), "word_chars": np.bincount(owners, heads[ends] - heads[starts], n).astype(np.int64)}
    out["n_symbols"] = per_text(_symbols[texts.data].astype(np.int64))

    first, last, of = texts.lines()
    wordy = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last, of = first[wordy], last[wordy], of[wordy]
    lines = np.unique(_within(texts.hashes(first, last), of))
    out["n_lines"] = np.bincount(of, minlength=n)
    out["n_dup_lines"] = out["n_lines"] - np.bincount((lines >> np.uint64(48)).astype(np.int64), minlength=n)

    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        words = texts.hashes(starts, ends)
        windows = _within(mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(3) + words[2:]), owners[:-2])
        order = np.argsort(windows)
        order = order[owners[order] == owners[order + 2]]
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            repeated[twice + k] = True
    out["n_repeat_words"] = np.bincount(owners[repeated], minlength=n)
    for name, kind in (("n_upper", _upper), ("n_digits", _digits), ("n_marks", _marks)):
        out[name] = per_text(kind[texts.data].astype(np.int64))
    return out


def _within(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that compare equal only within one text: the text's place in the upper 16 bits."""
    return (owners.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per document, one column per entry of FEATURES."""
    c = {name: np.asarray(counts[name], np.float64) for name in COUNTS}
    words, chars, lines = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(c["n_lines"], 1)
    return np.column_stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / words,
            c["n_symbols"] / words,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            c["n_upper"] / chars,
            c["n_digits"] / chars,
            c["n_marks"] / words,
        ]
    )


@dataclass(frozen=True)
class Trees:
    """Flat node arrays over all trees. A node's children are at `left` and `left + 1`; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability that each row is a good document."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            left = self.left[node]
            node = np.where(left == node, node, left + (x[rows, self.feature[node]] > self.threshold[node]))
        return 1 / (1 + np.exp(-self.value[node].sum(1)))


def fit_trees(x: np.ndarray, good: np.ndarray, signs: list[int], trees: int = 40, depth: int = 3, rate: float = 0.3, least: float = 5.0) -> Trees:
    """Boost trees for the log-odds of `good`. signs[k] = -1 or 1 makes the score fall or rise with feature k, or stay."""
    feature, threshold, left, value, roots = [], [], [], [], []
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, 64))[:-1]) if len(x) else np.zeros(0) for k in range(len(signs))]
    bins = np.column_stack([np.searchsorted(c, x[:, k], side="left") for k, c in enumerate(cuts)]) if len(x) else np.zeros((0, len(signs)), int)
    score = np.zeros(len(x))

    def leaf(low: float, high: float, g: float, h: float) -> int:
        feature.append(0), threshold.append(0.0), left.append(len(left)), value.append(rate * float(np.clip(-g / (h + 1), low, high)))
        return len(left) - 1

    def split(node: int, rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float, level: int) -> None:
        best = (1e-6, -1, 0, 0.0, 0.0)
        for k, sign in enumerate(signs if level < depth else []):
            size = len(cuts[k]) + 1
            gl = np.cumsum(np.bincount(bins[rows, k], g[rows], size))
            hl = np.cumsum(np.bincount(bins[rows, k], h[rows], size))
            gr, hr = gl[-1] - gl, hl[-1] - hl
            vl, vr = np.clip(-gl / (hl + 1), low, high), np.clip(-gr / (hr + 1), low, high)
            gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - gl[-1] ** 2 / (hl[-1] + 1)
            gain[(hl < least / 4) | (hr < least / 4) | (sign * (vr - vl) < 0)] = 0
            cut = int(gain[:-1].argmax()) if size > 1 else 0
            if size > 1 and gain[cut] > best[0]:
                best = (gain[cut], k, cut, vl[cut], vr[cut])
        _, k, cut, vl, vr = best
        if k < 0:
            score[rows] += value[node]
            return
        goes_right = bins[rows, k] > cut
        middle = (vl + vr) / 2
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[signs[k]]
        feature[node], threshold[node], left[node] = k, float(cuts[k][cut]), len(left)
        parts = [rows[~goes_right], rows[goes_right]]
        nodes = [leaf(*bound, g[part].sum(), h[part].sum()) for bound, part in zip(bounds, parts)]
        for child, part, bound in zip(nodes, parts, bounds):
            split(child, part, g, h, *bound, level + 1)

    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-score))
        g, h = p - good, p * (1 - p)
        roots.append(leaf(-np.inf, np.inf, g.sum(), h.sum()))
        split(roots[-1], np.arange(len(x)), g, h, -np.inf, np.inf, 0)
    return Trees(np.array(feature, int), np.array(threshold), np.array(left, int), np.array(value), np.array(roots, int), depth)


def statistics(documents: DataFrame) -> DataFrame:
    """Each row's doc_id and COUNTS of its whole text. A null or empty text counts 0 throughout."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            counts = count(piece.column("text"))
            yield pa.record_batch({"doc_id": piece.column("doc_id")} | {name: counts[name].astype(np.int64) for name in COUNTS})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in COUNTS))


def fit(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Fit on at most `sample` labelled documents, picked by a hash of doc_id. labels: doc_id, quality (1 good, 0 bad).

    Without labelled documents there are no trees, and every document scores one half.
    """
    picked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    table = statistics(documents.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi")).join(picked, "doc_id").toArrow()
    x = features({name: table.column(name).to_numpy() for name in COUNTS})
    return fit_trees(x, (table.column("quality").to_numpy() > 0).astype(float), list(FEATURES.values()))


def judge(documents: DataFrame, trees: Trees, least: float = 0.5) -> DataFrame:
    """The statistics of each row with base_failed (under 50 words, or over half of them in repeated windows), the trees'
    probability of a good document, and kept: not base_failed, and a probability of at least `least`."""
    counted = statistics(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = trees.probability(features({name: batch.column(name).to_numpy() for name in COUNTS}))
            yield pa.record_batch([*batch.columns, pa.array(good)], [*batch.schema.names, "probability"])

    scored = counted.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counted.schema) + ", probability double")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= least))
