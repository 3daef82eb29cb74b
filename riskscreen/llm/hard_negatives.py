"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

For an anchor and one of its most similar rows of the same label, a hard negative is a row of another label that is nearly,
but not quite, as similar. Each vector's two halves are assigned to the nearest of a few codewords; the two codewords name its
cell. A half's inner product with the anchor is at most that of its codeword plus the codeword's radius times the half's
length, so the sum of two such bounds holds for a whole cell. A heap hands out the cells of a block of rows from the highest
bound down, and the search ends once no remaining cell can change what was found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.llm.linking import stored

#: The codebooks are fitted on at most this many rows, those with the smallest hashes. They affect only the speed.
SAMPLE_ROWS = 4096
CODEWORDS = 8
#: Rows and anchors meet in blocks of about these sizes. Every block of anchors is sent to every block of rows, so what is
#: sent grows with the rows times the anchors, divided by these.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 4096
#: The meetings are dealt over at most this many tasks.
_MOST_TASKS = 4096
#: Rows are scored in steps of about this many.
_STEP = 1024


def quantised(vector: str, steps: int = 256) -> Column:
    """Each component times `steps`, rounded down; null if the vector or a component is null, not a number or infinite."""

    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    return F.when(~F.exists(vector, odd), whole)


def _codewords(points: np.ndarray) -> np.ndarray:
    """The centres of k-means, started at points far from each other."""
    centres = points[:1]
    while 0 < len(centres) < min(CODEWORDS, len(points)):
        away = ((points[:, None] - centres) ** 2).sum(2).min(1)
        centres = np.vstack([centres, points[away.argmax()]])
    for _ in range(8):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1) if len(points) else []
        centres = np.array([points[nearest == k].mean(0) if (nearest == k).any() else centre for k, centre in enumerate(centres)])
    return centres


class MultiIndex:
    """The rows of one block by cell, with the radius of each half codeword."""

    def __init__(self, rows: np.ndarray, codebooks: list[np.ndarray]):
        self.books, codes, self.radii = codebooks, [], []
        for half, book in zip(self.halves(rows), codebooks):
            squares = ((half[:, None].astype(float) - book) ** 2).sum(2)
            codes.append(squares.argmin(1))
            self.radii.append(np.array([np.sqrt(squares[codes[-1] == k, k].max(initial=0)) for k in range(len(book))]))
        cells = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cells, kind="stable")
        self.rows = rows[self.order]
        self.bounds = np.searchsorted(cells[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    @staticmethod
    def halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[..., : rows.shape[-1] // 2], rows[..., rows.shape[-1] // 2 :]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """The stretch of rows of each cell and the highest inner product that they can have with the anchor, from the highest down."""
        tops = [half @ book.T + np.linalg.norm(half) * radii for half, book, radii in zip(self.halves(anchor), self.books, self.radii)]
        first, second = (np.argsort(-top) for top in tops)
        a, b = tops[0][first].tolist(), tops[1][second].tolist()
        slack = 1e-9 * (1 + abs(a[0]) + abs(b[0]) + abs(a[-1]) + abs(b[-1]))
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(b):
                heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = int(first[i]) * len(b) + int(second[j])
            if self.bounds[cell] < self.bounds[cell + 1]:
                yield slack - bound, slice(self.bounds[cell], self.bounds[cell + 1])

    def search(self, anchor: np.ndarray, wanted: np.ndarray, certain: Callable[[np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Places and inner products of the wanted rows seen until `certain` (products, highest one still possible) holds."""
        places, products = [np.zeros(0, int)], [np.zeros(0, self.rows.dtype)]
        waiting, size = [], 0

        def look() -> None:
            at = np.concatenate([self.order[cell] for cell in waiting])
            found = np.concatenate([self.rows[cell] @ anchor for cell in waiting])
            places.append(at[wanted[at]])
            products.append(found[wanted[at]])

        for bound, cell in self.cells(anchor):
            if size >= _STEP:
                look()
                waiting, size = [], 0
                if certain(np.concatenate(products), bound):
                    break
            waiting.append(cell)
            size += cell.stop - cell.start
        if waiting:
            look()
        return np.concatenate(places), np.concatenate(products)


def _best(places: np.ndarray, products: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the highest products, ties by the smaller id."""
    return np.lexsort((ids[places], -products))[:most]


def _matrix(column: pa.ListScalar) -> np.ndarray:
    rows = column.values
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _matrices(pair: dict) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of the rows and of the anchors; as floats, which multiply faster, where every inner product stays exact."""
    rows, anchors = _matrix(pair["vector"]), _matrix(pair["a_vector"])
    largest = [np.abs(vectors.astype(float)).max(initial=0) for vectors in (rows, anchors)]
    exact = largest[0] * largest[1] * rows.shape[1] < 2**52
    return (rows.astype(float), anchors.astype(float)) if exact else (rows, anchors)


def _meet(anchors: DataFrame, rows: DataFrame, find: Callable, schema: str) -> DataFrame:
    """What `find` yields for each block of anchors with each block of rows."""
    counts = [max(1, -(-df.count() // most)) for df, most in ((anchors, BLOCK_ANCHORS), (rows, BLOCK_ROWS))]
    columns = [[c for c in df.columns if c != "block"] for df in (anchors, rows)]

    def packed(df: DataFrame, names: list[str], blocks: int, prefix: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(blocks)).alias(f"{prefix}block")
        members = df.groupBy(block).agg(F.collect_list(F.struct(*names)).alias("m"))
        return members.select(f"{prefix}block", *[F.col(f"m.{name}").alias(prefix + name) for name in names])

    left = packed(anchors, columns[0], counts[0], "a_").withColumn("block", F.explode(F.expr(f"sequence(0L, {counts[1] - 1}L)")))
    # without the hint Spark may broadcast one side, which then has to fit the driver's memory
    both = left.hint("merge").join(packed(rows, columns[1], counts[1], "").withColumnRenamed("block", "r_block"), F.col("block") == F.col("r_block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                found = list(find({name: batch.column(name)[pair] for name in batch.schema.names}))
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], names=names) if found else empty

    names = [part.split()[0] for part in schema.split(", ")]
    empty = pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * len(names), names=names)
    # a fixed number of tasks: by their bytes alone, a few tasks would get all the searches
    return both.drop("r_block").repartition(min(counts[0] * counts[1], _MOST_TASKS), "a_block", "block").mapInArrow(run, schema)


def _sample(rows: DataFrame) -> DataFrame:
    """The SAMPLE_ROWS distinct rows with the smallest hashes. Each task sends the driver its own smallest ones, so all but
    about twice as many as are wanted are left out first."""
    hashed = rows.withColumn("hash", F.xxhash64("vec_id", "label", "vector"))
    share = 2 * SAMPLE_ROWS / max(1, rows.count())
    if share < 1:
        hashed = hashed.where(F.col("hash") < int(share * 2**64) - 2**63)
    return hashed.orderBy("hash", "vec_id").limit(SAMPLE_ROWS).drop("hash")


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    vectors: vec_id, label, vector (whole numbers) and anchor (boolean). Scores are inner products; higher ones come first,
    ties by the smaller vec_id. For each anchor and each of its first `positives` other rows of its label come the first
    `negatives` rows of other labels whose score is between `low` and `high` percent of the positive's; fewer, if there are
    fewer. Rows with a null take no part. Equal rows count once. Shorter vectors count as if zeros followed.
    """
    rows = vectors.select("vec_id", "label", "vector", F.coalesce("anchor", F.lit(False)).alias("anchor")).dropna().distinct()
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    # two halves of at least one component each
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(max(longest, 2)) - F.size("vector")))
    rows = stored(rows.withColumn("vector", padded), "vectors")
    sample = [row["vector"] for row in _sample(rows).select("vector").collect()]
    codebooks = [_codewords(half) for half in MultiIndex.halves(np.array(sample, float).reshape(len(sample), -1))] if sample else []

    def similar(pair: dict) -> Iterator[tuple[int, ...]]:
        rows, anchors = _matrices(pair)
        index, ids, labels = MultiIndex(rows, codebooks), *(pair[c].values.to_numpy() for c in ("vec_id", "label"))
        for anchor_id, label, anchor in zip(pair["a_vec_id"].as_py(), pair["a_label"].as_py(), anchors):
            wanted = (labels == label) & (ids != anchor_id)
            places, products = index.search(anchor, wanted, lambda seen, bound: (seen > bound).sum() >= positives)
            for k in _best(places, products, ids, positives):
                yield anchor_id, int(ids[places[k]]), int(products[k])

    def nearly(pair: dict) -> Iterator[tuple[int, ...]]:
        rows, anchors = _matrices(pair)
        index, ids, labels = MultiIndex(rows, codebooks), *(pair[c].values.to_numpy() for c in ("vec_id", "label"))
        for anchor_id, label, anchor, found in zip(pair["a_vec_id"].as_py(), pair["a_label"].as_py(), anchors, pair["a_found"].as_py()):
            windows = [(-(-low * f["score"] // 100), high * f["score"] // 100) for f in found]

            def certain(seen: np.ndarray, bound: float) -> bool:
                return all(least > bound or ((seen > bound) & (seen >= least) & (seen <= most)).sum() >= negatives for least, most in windows)

            places, products = index.search(anchor, labels != label, certain)
            for f, (least, most) in zip(found, windows):
                inside = (products >= least) & (products <= most)
                for k in _best(places[inside], products[inside], ids, negatives):
                    yield anchor_id, f["id"], f["score"], int(ids[places[inside][k]]), int(products[inside][k])

    def first(df: DataFrame, by: list[str], id_: str, score: str, most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), id_)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    index_rows, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")
    close = first(_meet(anchors, index_rows, similar, "vec_id bigint, id bigint, score bigint"), ["vec_id"], "id", "score", positives)
    close = stored(close.groupBy("vec_id").agg(F.collect_list(F.struct("id", "score")).alias("found")), "positives")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    mined = first(_meet(anchors.join(close, "vec_id"), index_rows, nearly, schema), ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
