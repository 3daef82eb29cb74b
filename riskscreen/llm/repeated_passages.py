"""Removal of passages that occur more than once, by a difference cover of the texts.

A window of WINDOW bytes is repeated if it also starts somewhere else, in the same text or another. Sorting every suffix
of a corpus to find such windows takes many times its size. Instead, only entries for cover places are sorted: places whose
remainder modulo PERIOD is in COVER. Every remainder is a difference of two members of COVER, so two equal windows always
have cover places at the same distance from their starts.

1. Cover places are dealt into buckets by the hash of the KEY bytes that start there, and one bucket at a time is sorted by
   that hash. A hash of their surroundings (all windows that hold the key) settles ties: if it agrees too, those windows are
   repeated, and nothing more is compared.
2. Where keys agree but surroundings differ, somewhere near an end of a repeated passage, the hashes of the
   windows there are sorted bucket by bucket.

Local repetitions are merged before the shuffle, so a passage that a third of the texts share sends one entry for each piece
of text read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.fuzzy_lines import row_key
from riskscreen.llm.linking import pools, stored
from riskscreen.llm.text_arrays import WIDE_SLICE_BYTES, Texts, mix, slices

WINDOW = 200
#: A perfect difference set: each remainder but 0 is the difference of exactly one pair.
PERIOD = 91
COVER = (0, 1, 3, 9, 27, 49, 56, 61, 77, 81)
#: What equal windows still share from an aligned cover place on, wherever that lies in them.
KEY = WINDOW - PERIOD + 1

#: Bytes of text whose entries make up one bucket.
BUCKET_TEXT = 12 << 20

_is_cover = np.isin(np.arange(PERIOD), COVER)

#: What the buckets return for a place: SURE, the cover place's surroundings are repeated; LOOK, its windows must be
#: compared; WHOLE, the window that starts there is repeated. The kind lies above a place's lower KIND bits.
SURE, LOOK, WHOLE = 0, 1, 2
KIND = 30

ENTRIES = "bucket bigint, rows binary, counts binary, keys binary, ties binary, places binary"
MARKS = "bucket bigint, rows binary, places binary"


def _marks(rows: np.ndarray, places: np.ndarray, kind: int, buckets: int) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """Places and their rows by the bucket of the row, so that few records hold many places."""
    bucket = rows % buckets
    order = np.argsort(bucket, kind="stable")
    bucket, rows = bucket[order], rows[order].astype("<i8")
    places = places[order].astype("<u4") | np.uint32(kind << KIND)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts[1:], len(rows))
    return bucket[cuts], [rows[a:b].tobytes() for a, b in zip(cuts, ends)], [places[a:b].tobytes() for a, b in zip(cuts, ends)]


def _joined(pool: pa.Table, name: str, kind: str | type) -> np.ndarray:
    return np.frombuffer(b"".join(pool.column(name).to_pylist()), kind)


def _entries(rows: np.ndarray, owners: np.ndarray, places: np.ndarray, keys: np.ndarray, ties: np.ndarray, buckets: int, sure: int) -> Iterator[pa.RecordBatch]:
    """The places of one piece of text by bucket of their key. Of those that agree in key and tie, one is sent, marked as
    already repeated; the others are returned as sure at once, in a bucket of their own below zero."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    keys, ties = keys // np.uint64(buckets) & np.uint64(2**40 - 1), ties & np.uint64(2**32 - 1)
    order = np.lexsort((ties, keys, bucket))
    bucket, keys, ties, owners, places = (x[order] for x in (bucket, keys, ties, owners, places))
    first = np.ones(len(keys), bool)
    first[1:] = (np.diff(bucket) != 0) | (keys[1:] != keys[:-1]) | (ties[1:] != ties[:-1])
    again = np.append(~first[1:], False) & first
    if not first.all():
        own, of, blobs = _marks(rows[owners[~first]], places[~first], sure, buckets)
        none = pa.array([b""] * len(own), pa.binary())
        yield pa.record_batch([-1 - own, pa.array(of, pa.binary()), none, none, none, pa.array(blobs, pa.binary())], ["bucket", "rows", "counts", "keys", "ties", "places"])
    places = places.astype(np.uint32) | (again.astype(np.uint32) << np.uint32(31))
    bucket, keys, ties, owners, places = (x[first] for x in (bucket, keys, ties, owners, places))
    # inside a bucket, entries lie by row, so a row's key is sent once
    order = np.lexsort((owners, bucket))
    bucket, keys, ties, owners, places = (x[order] for x in (bucket, keys, ties, owners, places))
    packed = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    ties, places = ties.astype("<u4"), places.astype("<u4")
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    out: dict[str, list] = {name: [] for name in ("bucket", "rows", "counts", "keys", "ties", "places")}
    for a, b in zip(cuts, np.append(cuts[1:], len(bucket))):
        own, counts = np.unique(owners[a:b], return_counts=True)
        values = (int(bucket[a]), rows[own].astype("<i8").tobytes(), counts.astype("<u4").tobytes(), packed[a:b].tobytes(), ties[a:b].tobytes(), places[a:b].tobytes())
        for name, value in zip(out, values):
            out[name].append(value)
    yield pa.record_batch([pa.array(out["bucket"], pa.int64()), *(pa.array(out[name], pa.binary()) for name in list(out)[1:])], list(out))


def _sorted_buckets(entries: DataFrame, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], dict[int, np.ndarray]], buckets: int) -> DataFrame:
    """Sort each bucket's entries by key and tie. judge gets, in this order, where a new key starts, where a new tie starts,
    and how often each tie occurs; it returns the entries of each kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in pools(batches, "bucket"):
            bucket = pool.column("bucket").to_numpy()
            direct = int(np.searchsorted(bucket, 0))
            if direct:
                passed = pool.slice(0, direct).select(["rows", "places"]).combine_chunks()
                yield pa.record_batch([-1 - bucket[:direct], *(column.combine_chunks() for column in passed.columns)], ["bucket", "rows", "places"])
            pool = pool.slice(direct)
            if not len(pool):
                continue
            rows, places, ties = np.repeat(_joined(pool, "rows", "<i8"), _joined(pool, "counts", "<u4")), _joined(pool, "places", "<u4"), _joined(pool, "ties", "<u4")
            wide = np.zeros((len(places), 8), np.uint8)
            wide[:, :5] = _joined(pool, "keys", np.uint8).reshape(-1, 5)
            sizes = [len(p) // 4 for p in pool.column("places").to_pylist()]
            keys = wide.view("<u8").ravel() | (np.repeat(bucket[direct:] & 0xFFFFFF, sizes).astype(np.uint64) << np.uint64(40))
            order = np.lexsort((ties, keys))
            keys, ties, rows, places = keys[order], ties[order], rows[order], places[order]
            new_key = np.ones(len(keys), bool)
            new_key[1:] = keys[1:] != keys[:-1]
            new_tie = new_key.copy()
            new_tie[1:] |= ties[1:] != ties[:-1]
            tie = np.cumsum(new_tie) - 1
            often = np.bincount(tie, 1.0 + (places >> np.uint32(31)))[tie]
            for kind, found in judge(new_key, new_tie, often).items():
                own, of, blobs = _marks(rows[found], places[found] & np.uint32(2**31 - 1), kind, buckets)
                yield pa.record_batch([own, pa.array(of, pa.binary()), pa.array(blobs, pa.binary())], ["bucket", "rows", "places"])

    return entries.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, MARKS)


def _judge_cover(new_key: np.ndarray, new_tie: np.ndarray, often: np.ndarray) -> dict[int, np.ndarray]:
    """Surroundings that occur twice are sure. If a key has several surroundings, one entry of each must be looked at."""
    key = np.cumsum(new_key) - 1
    several = np.bincount(key, new_tie)[key] > 1
    return {SURE: often > 1, LOOK: several & new_tie}


def _judge_windows(new_key: np.ndarray, new_tie: np.ndarray, often: np.ndarray) -> dict[int, np.ndarray]:
    return {WHOLE: often > 1}


def _by_row(marks: DataFrame, kinds: tuple[int, ...]) -> DataFrame:
    """row, and all its places of these kinds in one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in pools(batches, "bucket"):
            rows, places = _joined(pool, "rows", "<i8"), _joined(pool, "places", "<u4")
            of_kind = np.isin(places >> np.uint32(KIND), kinds)
            rows, places = rows[of_kind], places[of_kind]
            order = np.argsort(rows, kind="stable")
            rows, places = rows[order], places[order]
            cuts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else np.zeros(0, int)
            parts = [places[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(rows)))]
            yield pa.record_batch([rows[cuts].astype(np.int64), pa.array(parts, pa.binary())], ["row", "places"])

    return marks.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "row bigint, places binary")


def _places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, place and kind of every mark."""
    parts = [own or b"" for own in column.to_pylist()]
    marks = np.frombuffer(b"".join(parts), "<u4").astype(np.int64)
    return np.repeat(np.arange(len(parts)), [len(p) // 4 for p in parts]), marks & ((1 << KIND) - 1), marks >> KIND


def _runs(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the stretches."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


def repeated_places(documents: DataFrame) -> DataFrame:
    """row (see row_key) and the places in its text that decide what is repeated, of the kinds SURE and WHOLE."""
    texts = documents.select("text", row_key()).where(F.octet_length("text") >= WINDOW)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_TEXT

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, WIDE_SLICE_BYTES):
            own = Texts(piece.column("text"))
            sizes = np.diff(own.bounds)
            owner = np.repeat(np.arange(len(own)), sizes)
            place = np.arange(len(own.data)) - own.bounds[owner]
            at = np.flatnonzero(_is_cover[place % PERIOD] & (place + KEY <= sizes[owner]))
            owner, place = owner[at], place[at]
            low = np.maximum(at - PERIOD + 1, own.bounds[owner])
            # the place inside the surroundings counts: near a text's ends several places have the same surroundings
            around = mix(own.hashes(low, np.minimum(at + WINDOW, own.bounds[owner + 1])) + (at - low).astype(np.uint64))
            yield from _entries(piece.column("row").to_numpy(), owner, place, own.hashes(at, at + KEY), around, buckets, SURE)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, WIDE_SLICE_BYTES):
            own = Texts(piece.column("text"))
            text, place, _ = _places(piece.column("places"))
            last = np.diff(own.bounds)[text] - WINDOW
            low, high = np.maximum(place - PERIOD + 1, 0), np.minimum(place, last) + 1
            there = low < high
            at = np.flatnonzero(_runs(len(own.data), own.bounds[text[there]] + low[there], own.bounds[text[there]] + high[there]))
            hashes, owner = own.hashes(at, at + WINDOW), own.owner(at)
            if len(at):
                yield from _entries(piece.column("row").to_numpy(), owner, at - own.bounds[owner], hashes, hashes >> np.uint64(32), buckets, WHOLE)

    near = stored(_sorted_buckets(texts.mapInArrow(cover, ENTRIES), _judge_cover, buckets), "cover")
    compared = texts.join(_by_row(near, (LOOK,)), "row").mapInArrow(windows, ENTRIES)
    whole = stored(_sorted_buckets(compared, _judge_windows, buckets), "windows")
    return _by_row(near.union(whole), (SURE, WHOLE))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each row's doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes, joined).

    Removed is every byte of a repeated window; windows are judged on the texts as given. A null or empty text has no
    bytes. Rows with equal text of WINDOW bytes or more lose all of it.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, WIDE_SLICE_BYTES):
            own = Texts(piece.column("text"))
            text, place, kind = _places(piece.column("places"))
            low = np.where(kind == SURE, np.maximum(place - PERIOD + 1, 0), place)
            high = np.minimum(place + WINDOW, np.diff(own.bounds)[text])
            removed = _runs(len(own.data), own.bounds[text] + low, own.bounds[text] + high)
            total = np.concatenate([[0], np.cumsum(removed)])
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            edges = own.bounds[:-1][np.diff(own.bounds) > 0]
            begins[edges] = removed[edges]
            spans = np.concatenate([[0], np.cumsum(begins)])
            kept, left = own.data[~removed].tobytes(), own.bounds - total[own.bounds]
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id"),
                    "n_bytes": np.diff(own.bounds),
                    "n_removed": np.diff(total[own.bounds]),
                    "n_spans": np.diff(spans[own.bounds]),
                    "kept": pa.array([kept[a:b] for a, b in zip(left, left[1:])], pa.binary()),
                }
            )

    marked = documents.select("doc_id", "text", row_key()).join(repeated_places(documents), "row", "left")
    return marked.mapInArrow(run, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
