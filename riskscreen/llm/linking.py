"""Exact groups of similar items from hashed blocks: candidate clusters, verification inside them, connected groups.

Items that share any block key may be similar. Only one link per item and block key is made, to the key's first item, so
the links grow with the items and not with the square of a block. The connected clusters of these links hold every pair
that shares a key. Items are then compared inside their cluster, in parts of bounded size. Where unlike items often share
a key, clusters grow into one another, and items are compared inside each shared block instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.session import fresh_folder

#: A cluster's items are compared in parts of about this many payload bytes.
PART_BYTES = 24 << 20

#: (payloads, cuts between parts) -> for each payload the place of the first one of its group.
Linker = Callable[[list[bytes], np.ndarray], np.ndarray]

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> str:
    """Write the rows to a new folder below the shared checkpoint folder, and return its path.

    The shuffle files of the write are of no use afterwards; Spark removes them at once instead of with its next clean-up.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.unset(REMOVE_SHUFFLES) if before is None else spark.conf.set(REMOVE_SHUFFLES, before)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read back: later steps don't compute them again."""
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that `written` made and that no later step reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def connected(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that each node of the links (a, b) reaches.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its smaller ones, to the
    smallest node it knows. Long chains fold up in a logarithmic number of rounds, and a node with many links is only
    aggregated and joined, never gathered.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    spark, schema = links.sparkSession, edges.schema
    folder, state = written(edges, "links"), None
    while True:
        edges = spark.read.schema(schema).parquet(folder)
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = larger.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        before, folder = folder, written(smaller.select("e.*").where("a > b").distinct(), "links")
        discard(spark, before)
        edges = spark.read.schema(schema).parquet(folder)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now


def shared_blocks(blocks: DataFrame) -> DataFrame:
    """node, root, first: every item with each block key that it shares, and the key's first item. blocks: item, keys."""
    members = blocks.select(F.col("item").alias("node"), F.explode("keys").alias("root"))
    first = members.groupBy("root").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return members.join(first.drop("last"), "root").select("node", "root", "first")


def clusters(blocks: DataFrame) -> DataFrame:
    """node, root for every item that shares a block key with another one. blocks: item, keys (array<bigint>)."""
    return connected(shared_blocks(blocks).select(F.col("node").alias("a"), F.col("first").alias("b")))


def pools(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """Whole groups, several at a time, from batches that are sorted by group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > PART_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            groups = table.column(group).to_numpy()
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def one_by_one(similar: Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]) -> Linker:
    """Groups of large items: each part is prepared by similar(payloads), which returns a test: (place, other places) ->
    which of them are similar."""

    def link(payloads: list[bytes], cuts: np.ndarray) -> np.ndarray:
        first = np.arange(len(payloads))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            test = similar(payloads[start:end])
            first[start:end] = start + grouped(np.array([0, end - start]), lambda at, others: test(int(at[0]), others))
        return first

    return link


def grouped(cuts: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each place the first place of the group that it belongs to; groups stay within the parts between two cuts.

    In each round every part compares one of its items with all that no group has taken in yet: an item that a group has
    just taken in, or else the first without a group. similar(places, other places) tests pair by pair.
    """
    first = np.arange(cuts[-1])
    part = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    taken = np.zeros(len(first), bool)
    left = first
    while len(left):
        starts = np.flatnonzero(np.append(True, np.diff(part[left]) != 0))
        at = np.minimum.reduceat(np.where(taken[left], left, left + len(first)), starts) % len(first)
        at = np.repeat(at, np.diff(np.append(starts, len(left))))
        at, left = at[at != left], left[at != left]
        free = ~taken[left]
        near = np.flatnonzero(free)
        near = near[similar(at[near], left[near])] if len(near) else near
        taken[left[near]] = True
        first[left[near]] = first[at[near]]
        # a part is done when every item left in it has a group
        free[near] = False
        left = left[np.bincount(part[left], free, minlength=len(cuts) - 1)[part[left]] > 0]
    return first


def _parts(members: DataFrame, size: Column) -> DataFrame:
    """root, parts: the parts of about PART_BYTES that the members of each root fill."""
    return members.groupBy("root").agg(F.ceil(F.sum(size + 64) / PART_BYTES).cast("int").alias("parts"))


def linked_items(payloads: DataFrame, clustered: DataFrame, link: Linker) -> DataFrame:
    """node, root: the exact groups of similar items. payloads: item, payload (what `link` compares).

    clustered: node, root for the items to compare, those of a root with each other. An item may have several roots. With a
    column bytes, the size of the node's payload, the payloads needn't be written before they are dealt into parts.

    link(payloads, cuts) takes several parts at once, each between two cuts, and returns what `grouped` does: inside a part
    every item is compared with all that no group has yet taken in. A cluster beyond one part has every pair of its parts
    compared, so its work grows with the square of the number of parts, but no link is lost and no task grows.
    """
    # the payloads are shuffled whatever the size of the clusters: a plan that changes with it would hide what it costs
    payloads, clustered = payloads.hint("merge"), clustered.withColumnRenamed("node", "item")
    own = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    if "bytes" in clustered.columns:
        dealt = clustered.join(_parts(clustered, F.col("bytes")), "root").select("item", "root", "parts", own, other)
        dealt = payloads.groupBy("item").agg(F.first("payload").alias("payload")).join(dealt, "item")
    else:
        items = stored(payloads.join(clustered, "item").groupBy("item", "root").agg(F.first("payload").alias("payload")), "items")
        dealt = items.join(_parts(items, F.octet_length("payload")), "root").select("item", "payload", "root", "parts", own, other)
    dealt = dealt.withColumn("part", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in pools(batches, "part"):
            part, item = pool.column("part").to_numpy(), pool.column("item").to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            first = link(pool.column("payload").to_pylist(), cuts)
            linked = first != np.arange(len(first))
            yield pa.record_batch({"a": item[linked], "b": item[first[linked]]})

    links = dealt.select("part", "item", "payload").repartition("part").sortWithinPartitions("part").mapInArrow(run, "a bigint, b bigint")
    return connected(links)
