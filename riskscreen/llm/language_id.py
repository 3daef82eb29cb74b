"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts per language and hash bucket are summed by Spark. The log-probability matrix has one row per bucket and one
column per learned language, so its size doesn't depend on the corpus; it goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.text_arrays import Texts, mix, slices

BUCKETS = 1 << 16
GRAM_SIZES = (1, 2, 3)
UNDETERMINED = "und"

_multipliers = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of every text, ASCII letters in lower case, and the bounds of each text's part.

    An n-gram may start near a text's end; it then counts the end as a space. So every character starts one of each size.
    """
    texts = Texts(column, lower=True)
    heads = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    bounds = heads[texts.bounds]
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4").astype(np.uint64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))  # characters from here to the text's end
    value, all_grams = np.zeros(len(codes), np.uint64), np.empty((len(codes), len(GRAM_SIZES)), np.uint16)
    for k, size in enumerate(GRAM_SIZES):
        here = np.full(len(codes), 32, np.uint64)
        here[: len(codes) - k] = codes[k:]
        value = value + np.where(left > k, here, 32) * _multipliers[k]
        all_grams[:, k] = mix(value + np.uint64(size)) >> np.uint64(48)
    return all_grams.ravel(), bounds * len(GRAM_SIZES)


class LanguageModel:
    """Languages in alphabetical order and log P(bucket | language), one row per bucket."""

    def __init__(self, languages: list[str], log_probability: np.ndarray):
        self.languages, self.log_probability = languages, log_probability

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its posterior probability, all languages alike beforehand."""
        grams, bounds = _grams(column)
        sums = np.zeros((len(column), len(self.languages)))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            for k in range(len(self.languages)):
                sums[full, k] = np.add.reduceat(self.log_probability[k][grams], bounds[full], dtype=np.float64)
        best = sums.argmax(1)
        odds = np.exp(sums - sums.max(1, keepdims=True))
        return [self.languages[k] for k in best], 1 / odds.sum(1)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang) whose lang isn't null. Without any such row no language is known."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for piece in slices(batches):
            grams, bounds = _grams(piece.column("text"))
            for k, lang in enumerate(piece.column("lang").to_pylist()):
                if lang not in counts:
                    counts[lang] = np.zeros(BUCKETS, np.int64)
                own = grams[bounds[k] : bounds[k + 1]]
                if len(own) > BUCKETS // 8:
                    counts[lang] += np.bincount(own, minlength=BUCKETS)
                else:
                    np.add.at(counts[lang], own, 1)
        for lang, of in counts.items():
            used = np.flatnonzero(of)
            yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used, pa.int32()), "n": of[used]})

    rows = labelled.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, bucket int, n bigint")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((len(languages), BUCKETS))
    place = {lang: k for k, lang in enumerate(languages)}
    np.add.at(counts, ([place[x] for x in table.column("lang").to_pylist()], table.column("bucket").to_numpy()), table.column("n").to_numpy())
    return LanguageModel(languages, np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row's doc_id, lang_pred and score (0 to 1). A text that is null or has no letter is `und` with score 0, as is
    every text when the model knows no language. Repeated rows and null ids stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            lettered = piece.column("lettered").to_pylist()
            if shared.value.languages:
                languages, scores = shared.value.predict(piece.column("text"))
            else:
                languages, scores, lettered = [UNDETERMINED] * len(piece), np.zeros(len(piece)), [False] * len(piece)
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id"),
                    "lang_pred": pa.array([x if ok else UNDETERMINED for x, ok in zip(languages, lettered)], pa.string()),
                    "score": np.where(lettered, scores, 0.0),
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return documents.select("doc_id", "text", lettered).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
