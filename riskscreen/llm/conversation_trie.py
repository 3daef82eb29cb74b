"""The trie of all conversation beginnings, with what each shared beginning saves.

Every distinct sequence of first turns is a node. Conversations enter z-fast tries, one for each task and batch: only nodes
where conversations end or part are kept, hashed by their beginning at the handle depth, the depth on their edge that is
divisible by the highest power of two. A conversation finds the last node that it runs through by a binary search over
such depths. The edges are then expanded to one row a node, and Spark adds up the rows of all tries: however many
conversations share a beginning, a trie sends it once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.linking import stored
from riskscreen.llm.text_arrays import Rolling, mix

#: A trie is expanded and started anew after this many turns.
BATCH_TURNS = 1 << 20
#: Conversation ids are listed in pieces of this range, so a piece has no more ids.
_IDS = 1 << 16

_NODE = "node binary, parent binary, depth bigint, size bigint, first bigint, weight bigint, text bigint"


def handle(above: int, extent: int) -> int:
    """The number in (above, extent] that is divisible by the highest power of two."""
    return extent & -1 << (above ^ extent).bit_length() - 1


class ZFastTrie:
    """Conversations as sequences of keys: key d stands for the first d turns.

    A node has an extent (its depth), the depth of the node above it, and one conversation that runs through it.
    """

    def __init__(self):
        self.keys: list[list[bytes]] = []
        self.extent, self.above, self.through = [0], [-1], [0]
        self.by_handle: dict[bytes, int] = {}
        self.by_first_turn: dict[bytes, int] = {}

    def _locate(self, keys: list[bytes]) -> int:
        """The deepest node whose whole beginning starts the conversation."""
        node, low, high = 0, 0, len(keys) - 1
        while low < high:
            middle = handle(low, high)
            found = self.by_handle.get(keys[middle])
            if found is None:
                high = middle - 1
            elif self.extent[found] < len(keys) and self.keys[self.through[found]][self.extent[found]] == keys[self.extent[found]]:
                node, low = found, self.extent[found]
            else:
                # the conversation leaves on this node's edge, so no deeper node starts it
                high = middle - 1
        return node

    def _place(self, node: int) -> None:
        keys, above = self.keys[self.through[node]], self.extent[self.above[node]]
        self.by_handle[keys[handle(above, self.extent[node])]] = node
        self.by_first_turn[keys[above + 1]] = node

    def _add(self, extent: int, above: int) -> int:
        self.extent.append(extent)
        self.above.append(above)
        self.through.append(len(self.keys) - 1)
        return len(self.extent) - 1

    def insert(self, keys: list[bytes]) -> int:
        """The node at which the conversation ends."""
        self.keys.append(keys)
        node, last = self._locate(keys), len(keys) - 1
        if self.extent[node] == last:
            return node
        below = self.by_first_turn.get(keys[self.extent[node] + 1])
        if below is not None:
            other = self.keys[self.through[below]]
            low, high = self.extent[node] + 1, min(last, self.extent[below])
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if other[middle] == keys[middle] else (low, middle - 1)
            # the edge is split where the conversation leaves it
            del self.by_handle[other[handle(self.extent[node], self.extent[below])]]
            node = self._add(low, node)
            self.above[below] = node
            self._place(node)
            self._place(below)
        if self.extent[node] < last:
            node = self._add(last, node)
            self._place(node)
        return node

    def expand(self, ends: list[int], ids: list[int], starts: list[int], weights: list[int], sizes: list[np.ndarray]) -> pa.RecordBatch:
        """One row for each node and depth: key, key above, depth, size of its last text, smallest id, sum of weights, and text.

        text: over the conversations through a node, the sizes of their texts from there on, without those before their start.
        """
        extent, above, through = (np.array(x) for x in (self.extent, self.above, self.through))
        length = extent - np.where(above < 0, -1, extent[above])
        stop = np.cumsum(length)
        start = stop - length
        owner = np.repeat(np.arange(len(extent)), length)
        depth = np.arange(len(owner)) - start[owner] + extent[owner] - length[owner] + 1
        first, weight, running = np.full(len(extent), np.iinfo(np.int64).max), np.zeros(len(owner), np.int64), np.zeros(len(owner), np.int64)
        for end, id_, since, value in zip(ends, ids, starts, weights):
            first[end] = min(first[end], id_)
            weight[stop[end] - 1] += value
            running[stop[end] - 1] += 1
            if since:
                while extent[end] - length[end] >= since - 1:
                    end = above[end]
                running[stop[end] - 1 - (extent[end] - since + 1)] -= 1
        upward = np.argsort(-extent, kind="stable").tolist()
        for node in upward[:-1]:
            first[above[node]] = min(first[above[node]], first[node])

        def below(values: np.ndarray) -> np.ndarray:
            """For each row the sum of the values of its subtree."""
            sums, more = np.append(0, np.cumsum(values)), np.zeros(len(extent), np.int64)
            for node in upward[:-1]:
                more[above[node]] += sums[stop[node]] - sums[start[node]] + more[node]
            return sums[stop[owner]] - sums[:-1] + more[owner]

        size = np.array([sizes[k][d - 1] if d else 0 for k, d in zip(through[owner].tolist(), depth.tolist())], np.int64)
        keys = [self.keys[k][d] for k, d in zip(through[owner].tolist(), depth.tolist())]
        parents = [self.keys[k][d - 1] if d else None for k, d in zip(through[owner].tolist(), depth.tolist())]
        columns = [depth, size, first[owner], below(weight), below(below(running) * size)]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(parents, pa.binary()), *map(pa.array, columns)], names=[c.split()[0] for c in _NODE.split(", ")])


def _beginnings(turns: np.ndarray) -> list[bytes]:
    """16 bytes for each number of first turns, from 0. turns: two hashes for each turn."""
    ends = np.arange(len(turns) + 1)
    halves = [Rolling(mix(turns[:, k] + np.uint64(k)))(np.zeros_like(ends), ends) + ends.astype(np.uint64) for k in (0, 1)]
    data = np.column_stack(halves).tobytes()
    return [data[k : k + 16] for k in range(0, len(data), 16)]


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id and its turns in order, as arrays of two hashes and the number of code points; empty without turns."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.length(text).cast("bigint").alias("size"))
    listed = turns.select("conv_id", turn.alias("turn")).union(conversations.select("conv_id", F.lit(None).cast("struct<turn:bigint,a:bigint,b:bigint,size:bigint>")))
    ordered = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", *[F.col(f"turns.{name}").alias(name) for name in ("a", "b", "size")])


def _nodes(sequences: DataFrame) -> DataFrame:
    """The expanded nodes of the tries of all tasks. sequences: conv_id, a, b, size, start, weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows, turns = ZFastTrie(), [], 0
        for batch in batches:
            arrays = [batch.column(name) for name in ("a", "b", "size")]
            for k, (id_, start, weight) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("conv_id", "start", "weight")))):
                a, b, size = (array[k].values.to_numpy(zero_copy_only=False).astype(np.int64) for array in arrays)
                rows.append((trie.insert(_beginnings(np.column_stack([a, b]).view(np.uint64))), id_, start, weight, size))
                turns += len(a) + 1
                if turns >= BATCH_TURNS:
                    yield trie.expand(*zip(*rows))
                    trie, rows, turns = ZFastTrie(), [], 0
        if rows:
            yield trie.expand(*zip(*rows))

    totals = [F.first(name).alias(name) for name in ("parent", "depth", "size")] + [F.min("first").alias("first")]
    return sequences.mapInArrow(run, _NODE).groupBy("node").agg(*totals, F.sum("weight").alias("weight"), F.sum("text").alias("text"))


def _digests(ends: DataFrame) -> DataFrame:
    """node, sha256 of the ids of the conversations that end there, ascending, comma-joined. ends: node, conv_id.

    Only pieces of text reach the task that digests a node, one after another.
    """
    piece = F.floor(F.col("conv_id") / _IDS).alias("piece")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    pieces = ends.groupBy("node", piece).agg(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if at == node:
                    digest.update(b",")
                elif node is not None:
                    yield pa.record_batch({"node": pa.array([node], pa.binary()), "sha256": [digest.hexdigest()]})
                    digest = hashlib.sha256()
                node = at
                digest.update(ids.encode())
        if node is not None:
            yield pa.record_batch({"node": pa.array([node], pa.binary()), "sha256": [digest.hexdigest()]})

    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(run, "node binary, sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text), the empty one included.

    conv_id is the smallest conversation that starts so, parent_conv_id that of the sequence without its last turn. n_convs
    counts the conversations, n_children the sequences one turn longer, n_leaves those below without any longer. saved_tokens:
    code points of all texts below that needn't be stored or processed again. ends_sha256 digests the ids of the
    conversations that end here.

    turns: conv_id, turn, role, text; a null turn comes first, null role and text are empty, equal turns are ordered by
    their hashes. conversations: conv_id of those to include even without turns. Null ids take no part.
    """
    sequences = stored(_sequences(turns.where("conv_id is not null"), conversations.where("conv_id is not null")), "conversations")
    nodes = stored(_nodes(sequences.select("*", F.lit(0).alias("start"), F.lit(1).alias("weight"))), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    # a conversation is the smallest from some depth down to its end: there its texts are new, before it they are saved
    own = nodes.groupBy(F.col("first").alias("conv_id")).agg(F.min("depth").alias("start"), F.max((F.col("n_children") == 0).cast("bigint")).alias("weight"))
    distinct = _nodes(sequences.join(own, "conv_id")).select("node", F.col("weight").alias("n_leaves"), F.col("text").alias("new_text"))

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [[batch.column(name)[k].values.to_numpy(zero_copy_only=False).astype(np.int64) for name in ("a", "b")] for k in range(batch.num_rows)]
            nodes = [_beginnings(np.column_stack(pair).view(np.uint64))[-1] for pair in hashes]
            yield pa.record_batch({"node": pa.array(nodes, pa.binary()), "conv_id": batch.column("conv_id")})

    digests = _digests(sequences.select("conv_id", "a", "b").mapInArrow(last, "node binary, conv_id bigint"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    result = nodes.join(distinct, "node").join(digests, "node", "left").join(parents, "parent", "left")
    return result.select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", F.col("weight").alias("n_convs"), "n_children", "n_leaves",
        (F.col("text") - F.col("new_text")).alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
