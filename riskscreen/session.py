"""Session-level helpers: the shared work folder, size-checked broadcasts and actions that run side by side."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have and still be broadcast to
# every executor.  The watchlist holds a few dozen countries; the bound only
# matters if a caller passes something much larger.
BROADCAST_MAX_ROWS = 1_000_000


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs write their side outputs and lineage cuts below it.  There is no
    fallback to a machine-local folder: on a cluster every executor must be
    able to read what another one wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if root and context is not None and not context.getCheckpointDir():
        # Named on the session after the context started: let checkpoint() use it too.
        context.setCheckpointDir(root)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by all executors "
            "(for example an object-store or HDFS path)."
        )
    return root.rstrip("/")


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain folder name when it is on a disk that the machines mount; None for object stores, HDFS and the like."""
    context = _context(spark)
    if context is None:
        return None
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    full = place.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return full.getPath() if full.getScheme() == "file" else None


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder (cuts lineage, survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/riskscreen/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a fresh folder and read back: several later steps then share one computation."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check is a plain count, whose partial counts are one row per task.  Above the bound the frame is returned unchanged
    and Spark plans a shuffle join (with adaptive skew handling) instead.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def run_together(*steps, workers: int = 4) -> None:
    """Run independent Spark actions from driver threads; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()
