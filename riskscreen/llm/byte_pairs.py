"""Byte-level BPE encoding by replaying the merges over a whole batch of distinct words, and decoding.

Every text is cut into pieces by the tokenizer's split pattern. The distinct pieces of a batch are laid out in one array
of tokens, with an index of the merge that applies at each place. Merges are replayed in rank order over all pieces
together. Each one rewrites its places and updates the index only for the two neighbours it touched.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskscreen.llm.text_arrays import slices

#: How the tokenizers of this format cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A worker starts afresh once it remembers the ids of more pieces than this.
REMEMBERED_PIECES = 500_000

#: Words of more bytes than this are replayed one by one.
LONG = 500

#: Above every token: no merge applies.
NONE = 1 << 40


def read_ranks(path: str) -> bytes:
    """The rank file, one line per token: its bytes in base64, a space, its id. Read once, where the job is started."""
    with open(path, "rb") as file:
        return file.read()


class BytePairEncoding:
    """The merges of one rank file, and the pieces encoded so far."""

    def __init__(self, ranks: bytes):
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, rank in ids.items():
            self.tokens[rank] = token
        self.single = np.array([ids[bytes([b])] for b in range(256)])
        merges = sorted(
            (left << 32 | right, rank)
            for token, rank in ids.items()
            for cut in range(1, len(token))
            if (left := ids.get(token[:cut])) is not None and (right := ids.get(token[cut:])) is not None
        )
        self.pairs, self.results = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self.merged: dict[int, int] = {}
        self.known: dict[str, bytes] = {}

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, NONE where there is none. A lower token is an earlier merge."""
        keys = (left << 32) | right
        at = np.searchsorted(self.pairs, keys)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == keys, self.results[at], NONE)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word after all merges, as little-endian unsigned 32-bit integers.

        The index holds, for each place, the merge that applies there. Words don't touch each other, so one pass can take
        the lowest merge of every word at once, at its leftmost place; this is the order of replaying merge by merge.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        index = np.full(len(tokens), NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        index[inner] = self._merge(tokens[inner], tokens[inner + 1])
        done_words, done_tokens = [], []
        while len(tokens):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(tokens)])
            lowest = np.minimum.reduceat(index, starts)
            if (lowest == NONE).any():  # these words are ready
                ready = np.repeat(lowest == NONE, lengths)
                done_words.append(word[ready])
                done_tokens.append(tokens[ready])
                tokens, word, index = tokens[~ready], word[~ready], index[~ready]
                continue
            places = np.flatnonzero(index == np.repeat(lowest, lengths))
            places = places[np.r_[True, word[places[1:]] != word[places[:-1]]]]
            tokens[places] = lowest
            kept = np.ones(len(tokens), bool)
            kept[places + 1] = False
            places -= np.arange(len(places))  # where they stand once the right halves are gone
            tokens, word, index = tokens[kept], word[kept], index[kept]
            index[places] = NONE
            for touched in (places[places > 0] - 1, places[places < len(tokens) - 1]):
                touched = touched[word[touched] == word[touched + 1]]
                index[touched] = self._merge(tokens[touched], tokens[touched + 1])
        if not done_words:
            return []
        word, tokens = np.concatenate(done_words), np.concatenate(done_tokens).astype("<u4")
        order = np.argsort(word, kind="stable")
        ids, ends = tokens[order].tobytes(), (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def replay_long(self, word: bytes) -> bytes:
        """As replay, for one long word: a heap holds the places by merge and position, so time grows as n log n."""
        merged = self.merged = self.merged or dict(zip(self.pairs.tolist(), self.results.tolist()))
        tokens = self.single[np.frombuffer(word, np.uint8)].tolist()
        following, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        places = [(merged[pair], at) for at in range(len(tokens) - 1) if (pair := tokens[at] << 32 | tokens[at + 1]) in merged]
        heapq.heapify(places)
        while places:
            rank, at = heapq.heappop(places)
            right = following[at]
            if tokens[at] < 0 or right == len(tokens) or merged.get(tokens[at] << 32 | tokens[right]) != rank:
                continue  # an earlier merge has taken one side
            after = following[at] = following[right]
            tokens[at], tokens[right] = rank, -1
            if after < len(tokens):
                before[after] = at
            for left, right in ((before[at], at), (at, after)):
                if left >= 0 and right < len(tokens) and (new := merged.get(tokens[left] << 32 | tokens[right])) is not None:
                    heapq.heappush(places, (new, left))
        return np.array([token for token in tokens if token >= 0], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [_split().findall(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = list(set(chain.from_iterable(pieces)) - self.known.keys())
        words = [piece.encode() for piece in new]
        self.known.update(zip(new, self.replay([word if len(word) <= LONG else b"" for word in words])))
        self.known.update((piece, self.replay_long(word)) for piece, word in zip(new, words) if len(word) > LONG)
        return [b"".join(map(self.known.__getitem__, of)) for of in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def _split() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


@lru_cache(2)
def encoding(ranks: bytes) -> BytePairEncoding:
    """The encoding of a rank file; a worker builds it once."""
    return BytePairEncoding(ranks)


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Each row's doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) for its whole text.

    A null or empty text has no tokens. Repeated rows and null ids stay as they are. No shuffle is needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for piece in slices(batches):
            ids = bpe.encode([text or "" for text in piece.column("text").to_pylist()])
            yield pa.record_batch(
                {"doc_id": piece.column("doc_id"), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The encoded rows with their decoded bytes. Null ids decode to no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for batch in batches:
            decoded = pa.array([bpe.decode(ids or b"") for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.record_batch([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary, decoded binary")
