"""Benchmark decontamination by greedy string tiling.

A document and a benchmark passage are compared where they share a run of words. The longest common stretch is marked in
both, then the longest that is left, and so on. The marked share of the passage is high even if its parts stand in another
order, or apart, in the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.text_arrays import Rolling, Texts, slices

#: Passages go to the tasks in blocks of about this many bytes of text; a larger benchmark takes more blocks.
BLOCK_BYTES = 16 << 20


class Passages:
    """A block of passages as one sequence of word hashes, and an index of its runs of `least` words."""

    def __init__(self, items: list[int], column: pa.Array, least: int):
        texts = Texts(column, plain=True)
        starts, ends, self.owner = texts.words()
        self.items, self.least = items, least
        self.sizes = np.bincount(self.owner, minlength=len(items))
        self.first = np.cumsum(self.sizes) - self.sizes
        hashes, places = runs(texts.hashes(starts, ends), self.owner, least)
        order = np.argsort(hashes)
        self.hashes, self.places = hashes[order], places[order]
        self.short: dict[int, list[int]] = {}
        for passage, key in short_texts(texts.hashes(starts, ends), self.sizes, least):
            self.short.setdefault(key, []).append(passage)

    def seeds(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in hashes, place in the passages) whose runs are equal."""
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        count = high - low
        at = np.repeat(np.arange(len(hashes)), count)
        return at, self.places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(at))]


def runs(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first place of each run of `size` words inside one text."""
    places = np.arange(max(0, len(words) - size + 1))
    places = places[owners[places] == owners[places + size - 1]]
    return Rolling(words)(places, places + size), places


def short_texts(words: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Place and hash of each text with words, but fewer than `least`. sizes: the words of each text."""
    short = np.flatnonzero((sizes > 0) & (sizes < least))
    first = (np.cumsum(sizes) - sizes)[short]
    return zip(short.tolist(), Rolling(words)(first, first + sizes[short]).tolist())


def tiled(stretches: list[tuple[int, int, int]], least: int) -> int:
    """Words of the passage covered by greedy tiles. stretches: (length, place in document, place in passage)."""
    waiting = [(-length, a, b) for length, a, b in stretches]
    heapq.heapify(waiting)
    in_document: set[int] = set()
    in_passage: set[int] = set()
    while waiting:
        length, a, b = heapq.heappop(waiting)
        free = [k for k in range(-length) if a + k not in in_document and b + k not in in_passage]
        if len(free) == -length:
            in_document.update(range(a, a - length))
            in_passage.update(range(b, b - length))
            continue
        # what earlier tiles have left of it
        for part in np.split(free, np.flatnonzero(np.diff(free) > 1) + 1):
            if len(part) >= least:
                heapq.heappush(waiting, (-len(part), a + int(part[0]), b + int(part[0])))
    return len(in_passage)


def _coverage(texts: Texts, passages: Passages) -> Iterator[tuple[int, int, float]]:
    """(document, passage, covered share) for each pair that shares a seed."""
    starts, ends, owners = texts.words()
    hashes, places = runs(texts.hashes(starts, ends), owners, passages.least)
    at, b = passages.seeds(hashes)
    a = places[at]
    document, passage = owners[a], passages.owner[b]
    order = np.lexsort((a, a - b, passage, document))
    a, b, document, passage = a[order], b[order], document[order], passage[order]
    # seeds that follow one another on both sides form one stretch
    new = np.ones(len(a), bool)
    new[1:] = (np.diff(a) != 1) | (np.diff(b) != 1) | (np.diff(document) != 0) | (np.diff(passage) != 0)
    heads = np.flatnonzero(new)
    lengths = np.diff(np.append(heads, len(a))) + passages.least - 1
    pair = np.flatnonzero(np.append(True, (np.diff(document[heads]) != 0) | (np.diff(passage[heads]) != 0))) if len(heads) else heads
    for low, high in zip(pair, np.append(pair[1:], len(heads))):
        own = heads[low:high]
        covered = tiled(list(zip(lengths[low:high].tolist(), a[own].tolist(), b[own].tolist())), passages.least)
        yield int(document[own[0]]), int(passage[own[0]]), covered / passages.sizes[passage[own[0]]]
    for at, key in short_texts(texts.hashes(starts, ends), np.bincount(owners, minlength=len(texts)), passages.least) if passages.short else ():
        for passage in passages.short.get(key, ()):
            yield at, passage, 1.0


def _blocks(benchmark: DataFrame, least: int) -> Iterator[Broadcast]:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    rows = benchmark.where("text is not null").select("item_id", "text")
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow().combine_chunks()
        column = block.column("text").combine_chunks() if len(block) else pa.array([], pa.string())
        yield benchmark.sparkSession.sparkContext.broadcast(Passages(block.column("item_id").to_pylist(), column, least))


def leaked_passages(documents: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.7) -> DataFrame:
    """Each row's doc_id, item_ids (benchmark items it contains, ascending), covered (the highest covered share) and clean.

    An item is contained when tiles of at least `least` words cover `coverage` of its words. Case, punctuation and the value
    of digits don't count. An item with fewer words is found only where it is the whole text. A null or empty text is clean.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    item = benchmark.schema["item_id"].dataType.simpleString()
    found = documents.select("doc_id", "text", F.array().cast(f"array<{item}>").alias("item_ids"), F.lit(0.0).alias("covered"))
    for block in _blocks(benchmark, least):

        def run(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches):
                items, covered = piece.column("item_ids").to_pylist(), piece.column("covered").to_pylist()
                for document, passage, share in _coverage(Texts(piece.column("text"), plain=True), block.value):
                    covered[document] = max(covered[document], share)
                    if share >= coverage:
                        items[document].append(block.value.items[passage])
                yield pa.record_batch([piece.column("doc_id"), piece.column("text"), pa.array(items, piece.schema.field("item_ids").type), pa.array(covered)], ["doc_id", "text", "item_ids", "covered"])

        found = found.mapInArrow(run, f"doc_id {kind}, text string, item_ids array<{item}>, covered double")
    return found.select("doc_id", F.array_sort(F.array_distinct("item_ids")).alias("item_ids"), "covered", (F.size("item_ids") == 0).alias("clean"))
