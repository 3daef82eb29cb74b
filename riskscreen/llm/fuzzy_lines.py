"""Fuzzy line de-duplication: SimHash, rarest word runs, edit similarity, one occurrence per connected group.

Lines are compared without case, punctuation, digit values and extra white space. A SimHash has 128 bits in four blocks:
lines whose hashes differ in at most three bits agree in one block at least, and so do many others that are less alike.
Most lines with a changed word differ in more bits. So each line also lists its rarest runs of three neighbouring words, one
more than the allowed edits can break: an edit breaks three. In any fixed order of all runs, two lines within the allowed edits
have one of these in common. Short lines haven't enough runs of three and list runs of two. Lines that share a block or such a
run are candidates, and the edit similarity of their word sequences decides.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskscreen.llm.linking import Linker, grouped, linked_items, pools, stored
from riskscreen.llm.text_arrays import SLICE_BYTES, Rolling, Texts, mix, slices

BLOCKS = 4

#: Words are counted by this many low bits of their hashes, in parts of as many counts.
_COUNTED, _COUNTS = 20, 1 << 12
#: What lines can share, as a number: a hash (36 bits, besides those that choose the part), then the words of the line (12 bits).
_SIZE = np.uint64(12)
_MOST_WORDS = (1 << 12) - 1
#: Lines meet in parts of about this many bytes.
MEETING_BYTES = 8 << 20
#: So many pairs of lines are compared by their word counts at once.
_PAIRS = 1 << 16
#: So many tables of edit distances are filled at once; fewer than the second number, or with more edits, one by one.
_TABLES, _FEW, _MOST_EDITS = 256, 12, 400

#: The lowest bit of each byte: eight counters of one byte each in one number.
_LOWEST = np.uint64(0x0101010101010101)


def _lines(texts: Texts, least_words: int) -> tuple[np.ndarray, ...]:
    """Start, end, text, number in its text, first word and last word of each line with enough words; all word hashes."""
    starts, ends, owners = texts.lines()
    number = np.arange(len(starts)) - np.searchsorted(owners, owners)
    first_word, last_word, _ = texts.words()
    words = texts.hashes(first_word, last_word)
    low, high = np.searchsorted(first_word, starts), np.searchsorted(first_word, ends)
    long = high - low >= least_words
    return starts[long], ends[long], owners[long], number[long], low[long], high[long], words


def _simhash(words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Four 32-bit blocks for each stretch of words: each bit is the majority over the words' hash bits."""
    counts = np.empty((len(low), 2, 8, 8), np.uint8)
    total = np.zeros(len(words) + 1, np.uint64)
    halves = words, mix(words + np.uint64(1))
    for half, hashes in enumerate(halves):
        for bit in range(8):
            # this bit of all eight bytes in one running sum; differences are right as long as no counter passes 255
            np.cumsum(hashes >> np.uint64(bit) & _LOWEST, out=total[1:])
            counts[:, half, :, 7 - bit] = (total[high] - total[low]).view(np.uint8).reshape(-1, 8)
    most = counts.reshape(-1, 128) > ((high - low) // 2).clip(0, 255).astype(np.uint8)[:, None]
    for line in np.flatnonzero(high - low > 255):
        bits = [np.unpackbits(hashes[low[line] : high[line], None].view(np.uint8), axis=1).sum(0, dtype=int) for hashes in halves]
        most[line] = 2 * np.concatenate(bits) > high[line] - low[line]
    return np.packbits(most, axis=1).view("<u4")


def row_key() -> Column:
    """Rows with equal doc_id and text are one document."""
    return F.xxhash64("doc_id", "text").alias("row")


def find_lines(documents: DataFrame, least_words: int) -> DataFrame:
    """row, doc_id, line (number from 0) and item (key of the normalised line) of each long line.

    Further rows without a `row` hold each task's word counts: `line` is the part, `counts` its numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << _COUNTED) // _COUNTS * _COUNTS, np.int64)
        empty = kind = None
        for piece in slices(batches):
            _, _, owners, number, low, high, words = _lines(Texts(piece.column("text"), plain=True), least_words)
            total += np.bincount((words & np.uint64(len(total) - 1)).astype(np.int64), minlength=len(total))
            row, doc_id = (piece.column(name).take(pa.array(owners)) for name in ("row", "doc_id"))
            kind = doc_id.type
            empty = pa.nulls(len(owners), pa.binary())
            yield pa.record_batch({"row": row, "doc_id": doc_id, "line": number.astype(np.int64), "item": Rolling(words)(low, high).astype(np.int64), "counts": empty})
        if total.any():
            parts = len(total) // _COUNTS
            counts = pa.array([part.tobytes() for part in total.reshape(parts, -1)], pa.binary())
            none = pa.nulls(parts, pa.int64())
            yield pa.record_batch({"row": none, "doc_id": pa.nulls(parts, kind), "line": np.arange(parts), "item": none, "counts": counts})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", row_key()).mapInArrow(run, f"row bigint, doc_id {kind}, line bigint, item bigint, counts binary")


def word_frequencies(lines: DataFrame) -> np.ndarray:
    """For each value of the counted hash bits, how many words have it, as a power of two: one byte each, 1 MB in all."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("line").to_pylist(), batch.column("counts").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        powers = [np.ceil(np.log2(total + 1)).astype(np.uint8).tobytes() for total in totals.values()]
        yield pa.record_batch({"part": pa.array(totals, pa.int64()), "powers": pa.array(powers, pa.binary())})

    counts = lines.where("counts is not null").select("line", "counts").repartition("line")
    found = np.zeros(1 << _COUNTED, np.uint8)
    for row in counts.mapInArrow(add, "part bigint, powers binary").collect():
        found[row["part"] * _COUNTS : (row["part"] + 1) * _COUNTS] = np.frombuffer(row["powers"], np.uint8)
    return found


def _normalised(documents: DataFrame, least_words: int) -> DataFrame:
    """item and payload (four bytes for each word) of the long lines; a line occurs once for each batch at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            _, _, _, _, low, high, words = _lines(Texts(piece.column("text"), plain=True), least_words)
            items, first = np.unique(Rolling(words)(low, high).astype(np.int64), return_index=True)
            _, word = _words_of(low[first], high[first])
            offsets = np.append(0, np.cumsum(high[first] - low[first]) * 4).astype(np.int32)
            payload = pa.Array.from_buffers(pa.binary(), len(items), [None, pa.py_buffer(offsets), pa.py_buffer(words[word].astype(np.uint32))])
            yield pa.record_batch({"item": items, "payload": payload})

    return documents.select("text").mapInArrow(run, "item bigint, payload binary")


def _words_of(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines low..high one word after another: each word's line and place."""
    sizes = high - low
    line = np.repeat(np.arange(len(low)), sizes)
    return line, np.arange(len(line)) + (low - np.cumsum(sizes) + sizes)[line]


def _rarest(words: np.ndarray, low: np.ndarray, high: np.ndarray, percent: int, frequencies: np.ndarray, run: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The rarest runs of so many neighbouring words of each line, and their lines: one more than the allowed edits can break,
    and all that equal the last in rank. Shorter lines have none."""
    found, lines, most = [np.zeros(0, np.uint64)], [np.zeros(0, int)], 1 << 13
    often = frequencies[(words & np.uint64(len(frequencies) - 1)).astype(np.int64)].astype(np.uint64)
    starts = max(0, len(words) - run + 1)
    runs, ranks = words[:starts], often[:starts]
    for k in range(1, run):
        runs, ranks = runs * np.uint64(31) + words[k : starts + k], ranks + often[k : starts + k]
    runs = mix(runs)
    ranks = ranks << np.uint64(43) | runs >> np.uint64(21)
    for chosen in np.split(np.flatnonzero(high - low >= run), range(most, len(low), most)):
        if len(chosen):
            line, place = _words_of(low[chosen], high[chosen] - run + 1)
            rank = line.astype(np.uint64) << np.uint64(51) | ranks[place]
            sizes = (high - low)[chosen]
            members = sizes - run + 1
            last = np.sort(rank)[np.cumsum(members) - members + np.minimum(run * (100 - percent) * sizes // 100, members - 1)]
            rare = rank <= last[line]
            found.append(runs[place[rare]])
            lines.append(chosen[line[rare]])
    return np.concatenate(found), np.concatenate(lines)


def _shared_runs(words: np.ndarray, low: np.ndarray, high: np.ndarray, percent: int, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words and their lines, such that two lines within the allowed edits have one in common.

    A line of n words has n - 2 runs of three, and the allowed edits break up to 3 * (100 - percent) * n / 100 of them. Where
    that could be all, in this line or in a shorter one that is similar, the line has runs of two.
    """
    left = (high - low) * (100 - 3 * (100 - percent))
    long, short = np.flatnonzero(left >= 300), np.flatnonzero(left * percent < 300 * 100)
    threes, of_threes = _rarest(words, low[long], high[long], percent, frequencies)
    twos, of_twos = _rarest(words, low[short], high[short], percent, frequencies, run=2)
    return np.append(threes, twos), np.append(long[of_threes], short[of_twos])


def _meeting(keys: np.ndarray, items: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """node, root, bytes: the lines that share a key and are of similar length. The root is the shortest line of them, so
    near copies, which share many keys, mostly have one root for all of them."""
    order = np.argsort(keys)
    same = np.diff(keys[order] >> _SIZE) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((items[order], keys[order]))]
    keys, items = keys[order], items[order]
    if not len(keys):
        return items, items, items
    first = np.append(True, (np.diff(keys) != 0) | (np.diff(items) != 0))
    keys, items = keys[first], items[first]
    size = (keys & np.uint64(_MOST_WORDS)).astype(int)
    apart = (percent * size[1:] > 100 * size[:-1]) & (size[1:] < _MOST_WORDS)
    starts = np.flatnonzero(np.append(True, (np.diff(keys >> _SIZE) != 0) | apart))
    members = np.diff(np.append(starts, len(keys)))
    useful = np.repeat(members > 1, members)
    return items[useful], np.repeat(items[starts], members)[useful], 4 * size[useful]


def _packed(keys: np.ndarray, items: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The keys (their 48 low bits) and items between each two cuts as one binary value of 14 bytes each."""
    rows = np.column_stack([keys.view("<u2").reshape(-1, 4)[:, :3], items.view("<u2").reshape(-1, 4)])
    offsets = (cuts * 14).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _unpacked(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The keys and items of `_packed` values."""
    rows = np.frombuffer(b"".join(values), "<u2").reshape(-1, 7)
    keys = np.zeros((len(rows), 4), "<u2")
    keys[:, :3] = rows[:, :3]
    return keys.view("<u8").ravel(), np.ascontiguousarray(rows[:, 3:]).view("<u8").ravel()


def candidates(documents: DataFrame, lines: DataFrame, least_words: int, percent: int) -> DataFrame:
    """node, root, bytes: the long lines that share a SimHash block or one of their rarest word runs. Any two within the
    allowed edits have a root in common. lines: of `find_lines`."""
    frequencies = word_frequencies(lines)
    # a line of n words sends some 5 + 0.6 n keys of 14 bytes, not many more bytes than its text has
    size = documents.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 << max(6, int(size / MEETING_BYTES).bit_length())
    shift = np.uint64(65 - parts.bit_length())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # each piece makes a row for each part
        for piece in slices(batches, 2 * SLICE_BYTES):
            _, _, _, _, low, high, words = _lines(Texts(piece.column("text"), plain=True), least_words)
            if not len(low):
                continue
            items, first = np.unique(Rolling(words)(low, high), return_index=True)
            low, high = low[first], high[first]
            blocks = mix(_simhash(words, low, high).astype(np.uint64) * np.uint64(BLOCKS) + np.arange(BLOCKS, dtype=np.uint64))
            keys, owners = _shared_runs(words, low, high, percent, frequencies)
            keys, owners = np.append(mix(keys), blocks.ravel()), np.append(owners, np.repeat(np.arange(len(low)), BLOCKS))
            # the highest bits choose the part, the lowest 36 the key within it
            part = (keys >> shift).astype(np.uint16 if parts <= 1 << 16 else np.int64)
            order = np.argsort(part, kind="stable")
            part = part[order].astype(np.int64)
            starts = np.flatnonzero(np.append(True, np.diff(part) != 0))
            keys = keys << _SIZE | (high - low)[owners].clip(0, _MOST_WORDS).astype(np.uint64)
            yield pa.record_batch({"part": part[starts], "pairs": _packed(keys[order], items[owners[order]], np.append(starts, len(keys)))})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in pools(batches, "part"):
            part = pool.column("part").to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            for start, end in zip(cuts, cuts[1:]):
                found = _meeting(*_unpacked(pool.column("pairs").slice(start, end - start).to_pylist()), percent)
                yield pa.record_batch([column.astype(np.int64) for column in found], names=["node", "root", "bytes"])

    found = documents.select("text").mapInArrow(find, "part bigint, pairs binary")
    return found.repartition("part").sortWithinPartitions("part").mapInArrow(match, "node bigint, root bigint, bytes bigint").distinct()


def edit_distance(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """Levenshtein distance of two sequences, a column of the table at a time as bits of one integer (Myers)."""
    if not a:
        return len(b)
    places: dict[Hashable, int] = {}
    for k, part in enumerate(a):
        places[part] = places.get(part, 0) | 1 << k
    mask, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = mask, 0, len(a)
    for part in b:
        same = places.get(part, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(level | up) & mask, up & level
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1 | 1) & mask, right_down << 1 & mask
        up, down = right_down | ~(level | right_up) & mask, right_up & level
    return distance


def edit_distances(lines: list[tuple[np.ndarray, np.ndarray]], most: int) -> np.ndarray:
    """Levenshtein distances of many pairs of sequences at once; where a distance is above `most`, any number above it.

    Fills the tables of all pairs one counter-diagonal after another, as far as `most` edits can lead from the diagonal.
    Axis 0 is the place in the first sequence, axis 1 the pair.
    """
    sizes = np.array([[len(a), len(b)] for a, b in lines])
    (n, m), far = sizes.max(0).tolist(), 1 << 14
    left, right = np.zeros((n + 1, len(lines)), np.uint32), np.zeros((m + 1, len(lines)), np.uint32)
    for pair, (a, b) in enumerate(lines):
        left[1 : len(a) + 1, pair] = a
        right[m - len(b) : m, pair] = b[::-1]
    # row i + 1 of each diagonal belongs to place i
    before, last, now = (np.full((n + 3, len(lines)), far, np.int16) for _ in range(3))
    last[1] = 0
    ends, found = sizes.sum(1), np.zeros(len(lines), int)
    for t in range(1, n + m + 1):
        low, high = min(n + 1, max(0, t - m, (t - most + 1) // 2)), min(n, t, (t + most) // 2)
        if low <= high:
            cells = np.minimum(last[low + 1 : high + 2], last[low : high + 1]) + np.int16(1)
            differ = left[low : high + 1] != right[m - t + low : m - t + high + 1]
            np.minimum(cells, before[low : high + 1] + differ, out=now[low + 1 : high + 2])
        now[low] = now[high + 2] = far
        done = np.flatnonzero(ends == t)
        found[done] = now[sizes[done, 0] + 1, done]
        before, last, now = last, now, before
    # where the lengths differ by more edits, the last cell was never filled
    return np.where(np.abs(sizes[:, 0] - sizes[:, 1]) > most, most + 1, found)


def _word_counts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each line between two bounds how many of its words have each value of six hash bits, 255 at most."""
    counts, most = np.empty((len(bounds) - 1, 64), np.uint8), 1 << 14
    for start in range(0, len(counts), most):
        cuts = bounds[start : start + most + 1]
        line = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        found = np.bincount(line * 64 + (words[cuts[0] : cuts[-1]] & 63), minlength=64 * (len(cuts) - 1))
        counts[start : start + most] = found.clip(0, 255).reshape(-1, 64)
    return counts


def _alike(percent: int) -> Linker:
    """100 * edits <= (100 - percent) * words of the longer line; an edit adds, drops or replaces a word."""

    def link(payloads: list[bytes], cuts: np.ndarray) -> np.ndarray:
        words = np.frombuffer(b"".join(payloads), np.uint32)
        sizes = np.array([len(payload) // 4 for payload in payloads])
        bounds = np.append(0, np.cumsum(sizes))
        counts = _word_counts(words, bounds)

        def line(at: int) -> np.ndarray:
            return words[bounds[at] : bounds[at + 1]]

        def trimmed(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
            # a common beginning or end doesn't change the distance
            for _ in range(2):
                most = min(len(a), len(b))
                differ = a[:most] != b[:most]
                same = int(differ.argmax()) if differ.any() else most
                a, b = a[same:][::-1], b[same:][::-1]
            return a.tolist(), b.tolist()

        def edits(at: np.ndarray, others: np.ndarray, most: int) -> np.ndarray | list[int]:
            pairs = [(line(a), line(b)) for a, b in zip(at, others)]
            if len(pairs) < _FEW or most > _MOST_EDITS:
                return [edit_distance(*trimmed(a, b)) for a, b in pairs]
            return edit_distances(pairs, most)

        def similar(at: np.ndarray, others: np.ndarray) -> np.ndarray:
            allowed = (100 - percent) * np.maximum(sizes[at], sizes[others]) // 100
            near = np.flatnonzero(np.abs(sizes[others] - sizes[at]) <= allowed)
            for some in np.split(near, range(_PAIRS, len(near), _PAIRS)):
                # an edit changes two counts at most by one
                a, b = counts[at[some]], counts[others[some]]
                far = (np.maximum(a, b) - np.minimum(a, b)).sum(1, dtype=np.int32) > 2 * allowed[some]
                allowed[some[far]] = -1
            near = near[allowed[near] >= 0]
            near = near[np.argsort(allowed[near])]
            found = np.zeros(len(at), bool)
            for some in np.split(near, range(_TABLES, len(near), _TABLES)):
                if len(some):
                    found[some] = edits(at[some], others[some], int(allowed[some[-1]])) <= allowed[some]
            return found

        return grouped(cuts, similar)

    return link


def repeated_lines(documents: DataFrame, least_words: int = 5, percent: int = 80) -> DataFrame:
    """row, removed: for each document the numbers of its lines that repeat an earlier line of their group.

    A group is kept at its first line by doc_id and line number. Lines with fewer than `least_words` words are never
    removed. Rows with equal doc_id and text are one document and lose the same lines.
    """
    lines = stored(find_lines(documents, least_words), "lines")
    groups = linked_items(_normalised(documents, least_words), stored(candidates(documents, lines, least_words, percent), "candidates"), _alike(percent))
    lines = lines.where("row is not null")
    place = F.struct("doc_id", "row", "line")
    grouped = lines.join(groups.withColumnRenamed("node", "item"), "item", "left").select(F.coalesce("root", "item").alias("root"), place.alias("place"))
    first = grouped.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = grouped.join(first, "root").where("place > first")
    return later.groupBy("place.row").agg(F.array_sort(F.collect_set("place.line")).alias("removed"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, removed: pd.Series) -> pd.Series:
    """The text without the lines of these numbers; null where there are none."""

    def left(lines: str, gone: set[int]) -> str:
        return "\n".join(line for k, line in enumerate(lines.split("\n")) if k not in gone)

    return pd.Series([None if gone is None else left(lines, set(gone)) for lines, gone in zip(text, removed)], dtype=object)


def deduplicate_lines(documents: DataFrame, least_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with all their columns, `text` without repeated lines, and n_removed_lines (bigint).

    A text that loses all its lines becomes empty. A null text stays null. A column n_removed_lines of the input is replaced.
    """
    repeated = repeated_lines(documents, least_words, percent)
    columns = [name for name in documents.columns if name != "n_removed_lines"]
    joined = documents.select(F.struct(*[F.col(f"`{name}`") for name in columns]).alias("document"), row_key()).join(repeated, "row", "left")
    # a filter on the new text would otherwise have it made twice, each time by a Python worker of its own
    without = _without.asNondeterministic()
    text = F.coalesce(without(F.when(F.col("removed").isNotNull(), F.col("document.text")), "removed"), "document.text")
    kept = [text.alias("text") if name == "text" else F.col(f"document.`{name}`") for name in columns]
    return joined.select(*kept, F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed_lines"))
