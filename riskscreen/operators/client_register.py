"""A register of all clients over time: latest outcome, change since the previous screening, and counts.

The register is a table of versions. An update adds the uploads that no earlier version has counted and writes the next
version; a version counts once its write is complete, so a stopped or repeated update changes nothing. For each client only
the last two screenings are kept beside the counts, which is enough to add uploads in any order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen.session import stored

_LATEST = ("uploaded_at", "upload_id", "row_id", "country", "status", "weighted_score", "rag_rating")


def _version(spark: SparkSession, path: str, number: int) -> DataFrame | None:
    """The clients of a complete version."""
    try:
        spark.read.text(f"{path}/version={number}/clients/_SUCCESS").limit(1).collect()
    except AnalysisException:
        return None
    return spark.read.parquet(f"{path}/version={number}/clients")


def _current(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """Number and clients of the latest complete version; -1 and None before the first update."""
    number, clients = -1, None
    while (following := _version(spark, path, number + 1)) is not None:
        number, clients = number + 1, following
    return number, clients


def update_register(screened: DataFrame, uploads: DataFrame, path: str) -> None:
    """Add the screened lines of uploads that the register at ``path`` hasn't counted yet. Lines without a name are left out.

    ``screened`` must hold all lines of each upload that it holds. Assumes one writer at a time.
    """
    spark = screened.sparkSession
    number, clients = _current(spark, path)
    lines = screened.join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    if clients is not None:
        counted = spark.read.parquet(*[f"{path}/version={k}/uploads" for k in range(number + 1)])
        lines = lines.join(counted, "upload_id", "left_anti")
    # Three aggregations read these lines: without a copy each of them would screen all lines again.
    lines = stored(lines.select("name", *_LATEST), "register_lines")
    folder = f"{path}/version={number + 1}"
    # stored first: the clients are made from exactly these uploads
    lines.select("upload_id").distinct().write.mode("overwrite").parquet(f"{folder}/uploads")
    named = lines.where("name is not null")
    latest = named.select("name", F.struct(*_LATEST).alias("screening"))
    counts = named.select("name", F.lit(1).alias("n"), (F.col("status") == "BLOCKED").cast("bigint").alias("blocked"), F.col("uploaded_at").alias("first"))
    if clients is not None:
        latest = latest.union(clients.select("name", F.explode("latest")))
        counts = counts.union(clients.select("name", "screenings", "times_blocked", "first_screened_at"))
    order = Window.partitionBy("name").orderBy(F.desc("screening.uploaded_at"), F.desc("screening.upload_id"))
    last_two = latest.withColumn("_rank", F.row_number().over(order)).where("_rank <= 2").groupBy("name")
    last_two = last_two.agg(F.reverse(F.array_sort(F.collect_list("screening"))).alias("latest"))
    totals = counts.groupBy("name").agg(F.sum("n").alias("screenings"), F.sum("blocked").alias("times_blocked"), F.min("first").alias("first_screened_at"))
    last_two.join(totals, "name").write.mode("overwrite").parquet(f"{folder}/clients")


def client_risk_register(spark: SparkSession, path: str) -> DataFrame:
    """The register at ``path``: one row for each client name, compared exactly."""
    _, clients = _current(spark, path)
    if clients is None:
        raise ValueError(f"There is no client register at {path}.")
    last, before = F.col("latest")[0], F.get("latest", F.lit(1))
    return clients.select(
        "name", *[last[name].alias(name) for name in ("row_id", "upload_id", "country", "status", "weighted_score", "rag_rating")],
        before["rag_rating"].alias("previous_rating"), (last["weighted_score"] - before["weighted_score"]).alias("score_change"),
        "screenings", "times_blocked", "first_screened_at", last["uploaded_at"].alias("last_screened_at"),
    )
