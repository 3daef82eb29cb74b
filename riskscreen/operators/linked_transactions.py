"""Clients whose approved amounts each stay within the limit but together exceed it within some days.

A busy client may hold a large share of all lines, so no step gathers a client's lines. They are summed per client and upload
time, then per client and day. A line's period is made of three pieces: the whole days inside it, its own day up to its time,
and the rest of the day on which the period begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskscreen.functions.rules import APPROVED
from riskscreen.session import stored

DAYS = 90


def latest_transactions(screened: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines with a name, with their upload's time and limit. Of lines equal in name, amount and file name the last uploaded one stays."""
    terms = uploads.select("upload_id", "file_name", "uploaded_at", "tx_limit")
    lines = screened.where("name is not null").join(terms, "upload_id")
    line = F.struct("uploaded_at", "upload_id", "row_id", "tx_limit", "status")
    return lines.groupBy("name", "transaction_amount", "file_name").agg(F.max(line).alias("line")).select("name", "transaction_amount", "line.*")


def _merged(*pieces: str) -> list[Column]:
    """Total, count and first time over pieces that may be missing."""
    total, count = (sum((F.coalesce(f"{piece}.{name}", F.lit(0)) for piece in pieces), F.lit(0)) for name in ("total", "n"))
    first = F.least(*[F.col(f"{piece}.first") for piece in pieces])
    return [total.cast("double").alias("linked_total"), count.cast("bigint").alias("linked_count"), first.alias("first_linked_at")]


def _sums(window: WindowSpec, kept: Column | None = None) -> Column:
    """Total, count and first time of the window's rows, or of those that are kept."""
    total, n, first = (F.col(name) if kept is None else F.when(kept, F.col(name)) for name in ("total", "n", "first"))
    return F.struct(F.sum(total).over(window).alias("total"), F.sum(n).over(window).alias("n"), F.min(first).over(window).alias("first"))


def linked_transactions(screened: DataFrame, uploads: DataFrame, days: int = DAYS) -> DataFrame:
    """Approved lines whose client's approved amounts of the last ``days`` days, the line included, exceed the line's own limit.

    A client is a name, compared exactly. A period includes both its ends. Negative amounts count as they are.
    """
    # the sums and the result each read these lines: screen them once
    lines = stored(latest_transactions(screened, uploads).where(F.col("status") == APPROVED).drop("status"), "transactions")
    moments = lines.groupBy("name", F.col("uploaded_at").alias("at")).agg(F.sum("transaction_amount").alias("total"), F.count("*").alias("n"))
    moments = moments.select("name", "at", F.unix_date(F.to_date("at")).alias("day"), "total", "n", F.col("at").alias("first"), F.lit(False).alias("leaves"))

    by_day = moments.groupBy("name", "day").agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.min("first").alias("first"))
    between = Window.partitionBy("name").orderBy("day").rangeBetween(1 - days, -1)
    whole_days = by_day.select("name", "day", _sums(between).alias("whole_days"))

    # each moment comes again when it is about to leave the period: those that leave later on a day still count
    leaving = moments.withColumn("at", F.col("at") + F.make_dt_interval(F.lit(days))).withColumn("day", F.col("day") + days).withColumn("leaves", F.lit(True))
    of_day = Window.partitionBy("name", "day")
    until_now = of_day.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = of_day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = moments.union(leaving).select("name", "at", "day", "leaves", _sums(until_now, ~F.col("leaves")).alias("own_day"), _sums(from_now, F.col("leaves")).alias("first_day"))
    periods = pieces.where(~F.col("leaves")).join(whole_days, ["name", "day"])
    periods = periods.select("name", F.col("at").alias("uploaded_at"), *_merged("first_day", "whole_days", "own_day"))

    linked = lines.join(periods, ["name", "uploaded_at"]).where(F.round("linked_total", 2) > F.col("tx_limit"))
    return linked.select("row_id", "upload_id", "name", "transaction_amount", "uploaded_at", "tx_limit", "linked_count", "linked_total", "first_linked_at")
