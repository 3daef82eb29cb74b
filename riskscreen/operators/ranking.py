"""Global 1-based positions in a total order, without funnelling rows into one task.

A window with no partition key moves every row to a single task.  Instead the
rows are range-partitioned and sorted by the order, each row is tagged with
its partition and its place inside it, the tagged rows are checkpointed
(cutting lineage and fixing the tags), and a per-partition row count (one row
per partition) gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.session import reliable_checkpoint


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based place in ``order`` (which must be a total order)."""
    tagged = reliable_checkpoint(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    # One row per partition, so this small window is bounded by the partition count.
    offsets = per_part.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_first", "_before")
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_before") + F.col("_seq") - F.col("_first") + F.lit(1)).cast("bigint").alias(name),
    )
