"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. For each decision, a tree of contexts (the bytes before it, none to DEPTH of them) holds
how often either bit followed. Every context estimates the next bit from its own counts (Krichevsky-Trofimov), and the
estimates of all depths are mixed with the weights that context-tree weighting gives them on the training text. The trees
hold every context of the training text, as tables with a row for each context and decision.

Texts are read as their words in lower case (A-Z), one space between them and a line feed at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.linking import stored
from riskscreen.llm.text_arrays import WIDE_SLICE_BYTES, Texts, slices

DEPTH = 5

#: Counts of at most this many frequent words, and scores of as many strings, go to every task; the others are joined.
FREQUENT_WORDS = 1 << 20

END = 0x0A


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count values over many arrays; partial counts go out whenever there are many."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for values in arrays:
        parts.append(np.unique(values, return_counts=True))
        if len(parts) >= 8:
            parts = [_merged(parts)]
            if len(parts[0][0]) > 2_000_000:
                yield pa.record_batch({"key": parts[0][0].astype(np.int64), "n": parts[0][1].astype(np.int64)})
                parts = []
    if parts:
        keys, counts = _merged(parts)
        yield pa.record_batch({"key": keys.astype(np.int64), "n": counts.astype(np.int64)})


def _strings(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text as the model reads it: the byte and the DEPTH bytes before it, the latest lowest; and the
    bounds of each text's part. Before a text lie line feeds."""
    starts, ends, owners = texts.words()
    counts = np.bincount(owners, minlength=len(texts))
    none = np.flatnonzero(counts == 0)
    order = np.argsort(np.concatenate([owners, none]), kind="stable")
    starts, ends, owners = (np.concatenate([x, y])[order] for x, y in ((starts, none * 0), (ends, none * 0), (owners, none)))
    sizes = ends - starts + 1  # each word with what follows it
    stops = np.cumsum(sizes)
    at = np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)
    read = np.append(texts.data, np.uint8(0))[np.minimum(at, len(texts.data))].astype(np.uint64)
    read[stops - 1] = 0x20
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owners, sizes, len(texts)).astype(np.int64))])
    read[bounds[1:] - 1] = END
    strings, place = read.copy(), np.arange(len(read)) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in range(1, DEPTH + 1):
        before = np.full(len(read), END, np.uint64)
        before[k:] = read[:-k] if k < len(read) else before[k:]
        before[place < k] = END
        strings |= before << np.uint64(8 * k)
    return strings, bounds


def _decisions(strings: DataFrame) -> DataFrame:
    """The eight decisions of each string's last byte: node (1 and the bits of the byte so far, then the context) and bit."""
    byte, context = F.col("key").bitwiseAND(255), F.shiftright("key", 8)
    steps = [
        F.struct((F.shiftleft(F.shiftright(byte, 8 - k) + (1 << k), 8 * DEPTH) + context).alias("node"), F.shiftright(byte, 7 - k).bitwiseAND(1).alias("bit"))
        for k in range(8)
    ]
    return strings.select("*", F.explode(F.array(*steps)).alias("d")).select(*strings.columns, "d.node", "d.bit")


def _shorter(depth: int) -> Column:
    """The node of the same decision with `depth` bytes of context."""
    return F.col("node").bitwiseAND(255 << 8 * DEPTH | (1 << 8 * depth) - 1)


def _log_gamma(x: Column) -> Column:
    """Stirling's series at x + 8, and the recurrence back to x."""
    z = x + 8
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3)) - F.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


class ContextTrees:
    """The mixed probability of a 1 for each context and decision, and the score of each string of the training text."""

    def __init__(self, strings: DataFrame):
        """strings: key (a context and the byte that follows it, that byte lowest) and n."""
        own = _log_gamma(F.col("a") + 0.5) + _log_gamma(F.col("b") + 0.5) - _log_gamma(F.col("a") + F.col("b") + 1) - math.log(math.pi)
        zeros, ones = F.sum(F.col("n") * (1 - F.col("bit"))), F.sum(F.col("n") * F.col("bit"))
        counted = _decisions(strings).groupBy("node").agg(zeros.cast("double").alias("a"), ones.cast("double").alias("b"))
        # from the longest contexts up: the evidence for a node's own estimate against that of its longer contexts
        trees = [stored(counted.select("*", own.alias("total"), F.lit(1.0).alias("stop")), "contexts")]
        for depth in range(DEPTH - 1, -1, -1):
            joined = trees[0].groupBy(_shorter(depth).alias("node")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("total").alias("longer"))
            both = F.greatest("own", "longer") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("longer")))) - math.log(2)
            weighed = joined.withColumn("own", own).withColumn("total", both)
            trees.insert(0, stored(weighed.select("node", "a", "b", "total", F.exp(F.col("own") - math.log(2) - F.col("total")).alias("stop")), "contexts"))
        # from no context down: what the shorter contexts have mixed so far, and the weight they leave
        one = (F.col("b") + 0.5) / (F.col("a") + F.col("b") + 1)
        self.levels: list[DataFrame] = []
        for depth, tree in enumerate(trees):
            if depth:
                above = self.levels[-1].select(F.col("node").alias("parent"), "mixed", "left")
                tree = tree.withColumn("parent", _shorter(depth - 1)).join(above, "parent")
            else:
                tree = tree.select("*", F.lit(0.0).alias("mixed"), F.lit(1.0).alias("left"))
            mixed, left = F.col("mixed"), F.col("left")
            probability = F.least(F.greatest(mixed + left * one, F.lit(1e-12)), F.lit(1 - 1e-12))
            level = tree.select("node", probability.alias("one"), (mixed + left * F.col("stop") * one).alias("mixed"), (left * (1 - F.col("stop"))).alias("left"))
            self.levels.append(stored(level, "mixed"))
        known = _decisions(strings).join(self.levels[DEPTH].select("node", "one"), "node")
        self.known = stored(known.groupBy("key").agg(F.first("n").alias("n"), self._log10()), "known")

    @staticmethod
    def _log10() -> Column:
        return F.sum(F.log10(F.when(F.col("bit") == 1, F.col("one")).otherwise(1 - F.col("one")))).alias("log10")

    def estimated(self, strings: DataFrame) -> DataFrame:
        """key and log10 P(last byte | bytes before it) of distinct strings. Each decision uses the longest context that has its node."""
        open_ = _decisions(strings.select("key")).withColumn("one", F.lit(None).cast("double"))
        for depth in range(DEPTH, -1, -1):
            level = self.levels[depth].select(F.col("node").alias("found"), F.col("one").alias("own"))
            open_ = open_.withColumn("found", _shorter(depth)).join(level, "found", "left").select("key", "node", "bit", F.coalesce("one", "own").alias("one"))
        return open_.withColumn("one", F.coalesce("one", F.lit(0.5))).groupBy("key").agg(self._log10())


def fit(documents: DataFrame) -> ContextTrees:
    """Learn from the whole text of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(_strings(Texts(piece.column("text"), lower=True))[0] for piece in slices(batches, WIDE_SLICE_BYTES))

    return ContextTrees(stored(documents.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "strings"))


def word_counts(documents: DataFrame) -> DataFrame:
    """key (a hash of the lower-case word) and n for every word of the documents, and for the end of a text (key 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(_tokens(Texts(piece.column("text"), lower=True))[0] for piece in slices(batches, WIDE_SLICE_BYTES))

    return stored(documents.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "words")


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The key of each token, and its text; an end for each text comes last."""
    starts, ends, owners = texts.words()
    ends_of_texts = np.arange(len(texts))
    return np.concatenate([texts.hashes(starts, ends).astype(np.int64), 0 * ends_of_texts]), np.concatenate([owners, ends_of_texts])


def _frequent(counts: DataFrame, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """Keys, ascending, and values of the most frequent rows, as many as a limit on the count n leaves within the bound."""
    by_size = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, None
    for size, n in by_size:
        if (total := total + n) > FREQUENT_WORDS:
            break
        least = 2**size
    table = counts.where(F.col("n") >= least if least else F.lit(False)).select("key", F.col(value).alias("value")).toArrow()
    keys, values = table.column("key").to_numpy(), table.column("value").to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key among the ascending keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _lists(owners: np.ndarray, values: np.ndarray, many: int) -> pa.ListArray:
    """The values of each of `many` owners as a list."""
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=many))]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, values[np.argsort(owners, kind="stable")])


def score(documents: DataFrame, counts: DataFrame, model: ContextTrees) -> DataFrame:
    """Each row's doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for its whole text.

    A text's tokens are its words and one end. base_score adds log10((c + 0.5) / (N + 0.5 (V + 1))) over them: c is the
    token's count in training, N the count of all tokens, V that of distinct ones. A null or empty text is an end alone.
    documents: doc_id, text, held_out.
    """
    spark = documents.sparkSession
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent, trees = spark.sparkContext.broadcast(_frequent(counts)), spark.sparkContext.broadcast(_frequent(model.known, "log10"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes = frequent.value
        strings, scores = trees.value
        for piece in slices(batches, WIDE_SLICE_BYTES):
            texts = Texts(piece.column("text"), lower=True)
            token, owner = _tokens(texts)
            at, known = _found(keys, token)
            of, many = owner[known], len(texts)
            read, bounds = _strings(texts)
            distinct, where = np.unique(read.astype(np.int64), return_inverse=True)
            place, scored = _found(strings, distinct)
            values = np.zeros(len(distinct))
            values[scored] = scores[place[scored]]
            open_ = np.flatnonzero(~scored[where])
            yield pa.record_batch(
                {
                    "id": piece.column("id"),
                    "doc_id": piece.column("doc_id"),
                    "held_out": piece.column("held_out"),
                    "n_tokens": np.bincount(owner, minlength=many),
                    "n_known": np.bincount(of, minlength=many),
                    "sum": np.bincount(of, np.log10(sizes[at[known]] + 0.5), many).astype(np.float64),
                    "score": np.add.reduceat(values[where], bounds[:-1]),
                    "rest": _lists(owner[~known], token[~known], many),
                    "strings": _lists(np.searchsorted(bounds, open_, side="right") - 1, distinct[where[open_]], many),
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    numbered = documents.select(F.monotonically_increasing_id().alias("id"), "doc_id", "text", "held_out")
    scored = stored(
        numbered.mapInArrow(run, f"id bigint, doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, sum double, score double, rest array<bigint>, strings array<bigint>"), "scores"
    )
    rare = scored.select("id", F.explode("rest").alias("key")).groupBy("key", "id").agg(F.count("*").alias("times")).join(counts, "key", "left")
    known, found = F.when(F.col("n") > 0, F.col("times")).otherwise(0), F.coalesce("n", F.lit(0))
    rare = rare.groupBy("id").agg(F.sum(known).alias("more"), F.sum(F.col("times") * F.log10(found + 0.5)).alias("rest_sum"))
    base = F.col("sum") + F.coalesce("rest_sum", F.lit(0.0)) - F.col("n_tokens") * math.log10(n + 0.5 * (v + 1))
    strings = stored(scored.select("id", F.explode("strings").alias("key")).groupBy("key", "id").agg(F.count("*").alias("times")), "rare")
    unseen = strings.select("key").distinct().join(model.known, "key", "left_anti")
    values = model.known.select("key", "log10").union(model.estimated(unseen))
    strings = strings.join(values, "key").groupBy("id").agg(F.sum(F.col("times") * F.col("log10")).alias("more_score"))
    return scored.drop("rest", "strings").join(rare, "id", "left").join(strings, "id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
