"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full shingle sets, connected groups.

SuperMinHash gives every shingle a random permutation of the signature's places. Its value at a place is its rank there
plus a random fraction, so one shingle's values are spread over all places and estimates vary less than with independent
hashes. Once every place holds a low rank, the higher ranks of further shingles can't matter and aren't computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.linking import clusters, linked_items, one_by_one, stored
from riskscreen.llm.text_arrays import Texts, mix, shingle_sets, slices

#: Signature places, a power of two, and places in a band. At a similarity of 0.8 all 32 bands differ once in 2e7 pairs.
PLACES = 128
BAND = 4


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of PLACES values for each set; set i is values[bounds[i]:bounds[i + 1]]."""
    n = len(bounds) - 1
    signature = np.full(n * PLACES, np.iinfo(np.uint64).max, np.uint64)
    owner, x = np.repeat(np.arange(n), np.diff(bounds)), mix(values)
    for rank in range(PLACES):
        if not len(x):
            break
        # each step maps the places one to one, so the place of a rank is a permutation that depends on the shingle
        place = np.full(len(x), rank, np.uint64)
        for shift in (0, 8, 16):
            place = (place * ((x >> np.uint64(shift)) | np.uint64(1)) + (x >> np.uint64(32 + shift))) & np.uint64(PLACES - 1)
            place ^= place >> np.uint64(4)
        value = (np.uint64(rank) << np.uint64(32)) | (mix(x + np.uint64(rank)) >> np.uint64(32))
        np.minimum.at(signature, owner * PLACES + place.astype(np.int64), value)
        highest = signature.reshape(n, PLACES).max(1) >> np.uint64(32)
        going = highest[owner] > rank
        x, owner = x[going], owner[going]
    return signature.reshape(n, PLACES)


def _keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]]).astype(np.int64)


def sketch(documents: DataFrame, words: int) -> DataFrame:
    """Each row's doc_id, n_shingles, item (a key of its shingle set) and keys (one for each band; none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            values, bounds = shingle_sets(Texts(piece.column("text"), lower=True), words)
            bands = signatures(values, bounds).reshape(len(piece), -1, BAND)
            keys = np.tile(np.arange(bands.shape[1], dtype=np.uint64), (len(piece), 1))
            for k in range(BAND):
                keys = mix(keys * np.uint64(3) + bands[:, :, k])
            sizes = np.diff(bounds)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * keys.shape[1])]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id"),
                    "n_shingles": sizes.astype(np.int64),
                    "item": _keys(values, bounds),
                    "keys": pa.ListArray.from_arrays(ends, keys[sizes > 0].astype(np.int64).ravel()),
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles bigint, item bigint, keys array<bigint>")


def shingles(documents: DataFrame, words: int) -> DataFrame:
    """item and payload (its shingles, six bytes each) of each row's set; a set occurs once for each batch at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            values, bounds = shingle_sets(Texts(piece.column("text"), lower=True), words)
            items, first = np.unique(_keys(values, bounds), return_index=True)
            packed = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            payload = [packed[bounds[k] : bounds[k + 1]].tobytes() for k in first]
            yield pa.record_batch({"item": items, "payload": pa.array(payload, pa.binary())})

    return documents.select("text").mapInArrow(run, "item bigint, payload binary")


def _overlap(percent: int) -> Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]:
    """Compare shingle sets: 100 * intersection >= percent * union."""

    def prepare(payloads: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(p) // 6 for p in payloads])
        wide = np.zeros((sizes.sum(), 8), np.uint8)
        wide[:, :6] = np.frombuffer(b"".join(payloads), np.uint8).reshape(-1, 6)
        _, shingle = np.unique(wide.view("<u8").ravel(), return_inverse=True)
        holders = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(shingle, kind="stable")]
        begins = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
        ends = np.cumsum(sizes)

        def test(at: int, others: np.ndarray) -> np.ndarray:
            own = shingle[ends[at] - sizes[at] : ends[at]]
            own = own[begins[own + 1] - begins[own] > 1]
            lengths = begins[own + 1] - begins[own]
            places = np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(holders[places], minlength=len(sizes))[others]
            return 100 * shared >= percent * (sizes[at] + sizes[others] - shared)

        return test

    return prepare


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's doc_id, n_shingles, component_id (the smallest doc_id it reaches by links) and kept (it is its own).

    Documents are linked when 100 * intersection >= percent * union of their distinct word shingles. A text with fewer
    words has its whole sequence as one shingle. A null or wordless text is linked with nothing, so it is kept. Rows with
    equal text are linked; of rows with equal text and equal doc_id all are kept or none. A null doc_id is never smallest
    unless its group has no other.
    """
    sketches = stored(sketch(documents, words), "sketches")
    distinct = sketches.where("n_shingles > 0").groupBy("item").agg(F.first("keys").alias("keys"))
    groups = linked_items(shingles(documents, words), clusters(distinct), one_by_one(_overlap(percent)))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("root", "item"))
    grouped = sketches.drop("keys").join(groups.withColumnRenamed("node", "item"), "item", "left").select("doc_id", "n_shingles", own.alias("root"))
    first = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    out = grouped.join(first, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
