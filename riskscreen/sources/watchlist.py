"""The sanctions / high-risk country watchlist.

A watchlist document holds two arrays of entries and a metadata struct.
Documents are versioned; the current one is the latest by ``published_at``.
Only the country text takes part in screening, matched exactly and
case-sensitively (``iran`` is not ``Iran``), so callers must clean client
countries the same way the list spells them.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen import schemas
from riskscreen.sources.tables import read_watchlists

log = logging.getLogger(__name__)

SANCTIONED = "sanctioned"
HIGH_RISK = "high_risk"

# Built-in list used only when no watchlist document exists at all.
DEFAULT_SANCTIONED = ("North Korea", "Iran", "Syria", "Russia", "Belarus", "Cuba", "Myanmar", "Venezuela")
DEFAULT_HIGH_RISK = ("Afghanistan", "Pakistan", "Nigeria", "South Sudan")

EM_DASH = "—"


def current_document(watchlists: DataFrame, watchlist_id: int | None = None) -> DataFrame:
    """One document: the given ``watchlist_id``, or the latest by ``published_at``."""
    if watchlist_id is not None:
        return watchlists.filter(F.col("watchlist_id") == F.lit(watchlist_id))
    return watchlists.orderBy(F.col("published_at").desc(), F.col("watchlist_id").desc()).limit(1)


def _required(array: Column, name: str) -> Column:
    message = F.concat(
        F.lit("watchlist document "),
        F.coalesce(F.col("watchlist_id").cast("string"), F.lit("(no id)")),
        F.lit(f" has no {name} array"),
    )
    return F.when(array.isNull(), F.raise_error(message)).otherwise(array)


def watchlist_entries(document: DataFrame) -> DataFrame:
    """Flatten a document to one row per array entry.

    ``position`` is the 0-based index in its array.  Repeated countries stay
    separate rows.  A document whose sanctioned or high-risk array is null
    fails the job: treating it as empty would let sanctioned clients through.
    """
    if "watchlist_id" not in document.columns:
        document = document.withColumn("watchlist_id", F.lit(None).cast("bigint"))
    checked = document.select(
        _required(F.col("sanctioned_countries"), "sanctioned_countries").alias("s"),
        _required(F.col("high_risk_countries"), "high_risk_countries").alias("h"),
    )
    sanctioned = checked.select(F.posexplode("s").alias("position", "e")).select(
        F.col("position").cast("bigint").alias("position"),
        F.lit(SANCTIONED).alias("category"),
        F.col("e.country").alias("country"),
        F.col("e.list").alias("list"),
        F.col("e.risk_level").alias("risk_level"),
        F.lit(None).cast("string").alias("reason"),
    )
    high_risk = checked.select(F.posexplode("h").alias("position", "e")).select(
        F.col("position").cast("bigint").alias("position"),
        F.lit(HIGH_RISK).alias("category"),
        F.col("e.country").alias("country"),
        F.lit(None).cast("string").alias("list"),
        F.lit(None).cast("string").alias("risk_level"),
        F.col("e.reason").alias("reason"),
    )
    return sanctioned.unionByName(high_risk)


def watchlist_load(watchlists: DataFrame, watchlist_id: int | None = None) -> DataFrame:
    """Entries of one document (default: the current one)."""
    return watchlist_entries(current_document(watchlists, watchlist_id))


def default_entries(spark: SparkSession) -> DataFrame:
    """The built-in list: eight sanctioned and four high-risk countries, no attributes."""
    rows = [(i, SANCTIONED, c, None, None, None) for i, c in enumerate(DEFAULT_SANCTIONED)]
    rows += [(i, HIGH_RISK, c, None, None, None) for i, c in enumerate(DEFAULT_HIGH_RISK)]
    return spark.createDataFrame(rows, schemas.WATCHLIST_ENTRIES)


def watchlist_fallback(spark: SparkSession, watchlists: DataFrame | None) -> DataFrame:
    """The current document's entries, or the built-in list (with a warning) when there is none.

    Only an absent or empty table falls back; a broken document is an error.
    """
    if watchlists is None or watchlists.limit(1).count() == 0:
        message = "No watchlist document found; screening against the built-in country list."
        warnings.warn(message, stacklevel=2)
        log.warning(message)
        return default_entries(spark)
    return watchlist_load(watchlists)


def load_watchlists_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored watchlist table, or None when nothing exists at ``path``."""
    try:
        return read_watchlists(spark, path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e.getCondition() or "") or "Path does not exist" in str(e):
            return None
        raise


def read_watchlist_json(spark: SparkSession, path: str) -> DataFrame:
    """Read watchlist JSON documents (one document per file, possibly spanning lines)."""
    return spark.read.schema(schemas.WATCHLIST_DOCUMENT).option("multiLine", "true").json(path)


def watchlist_countries(entries: DataFrame) -> DataFrame:
    """One row per distinct listed country; sanctioned wins over high-risk.

    Joining clients to this table never multiplies them, however often a
    country is repeated in the document.
    """
    return (
        entries.groupBy("country")
        .agg(F.bool_or(F.col("category") == F.lit(SANCTIONED)).alias("is_sanctioned"))
        .filter(F.col("country").isNotNull())
        .select(
            "country",
            "is_sanctioned",
            F.when(F.col("is_sanctioned"), F.lit(100)).otherwise(F.lit(60)).cast("bigint").alias("country_score"),
        )
    )


def watchlist_metadata(watchlists: DataFrame) -> DataFrame:
    """Provenance of every version: version and date (an em dash when absent) and joined sources."""
    md = F.col("metadata")
    return watchlists.select(
        "watchlist_id",
        F.coalesce(md.getField("version"), F.lit(EM_DASH)).alias("version"),
        F.coalesce(md.getField("last_updated"), F.lit(EM_DASH)).alias("last_updated"),
        F.coalesce(F.array_join(md.getField("sources"), ", "), F.lit("")).alias("sources"),
        "published_at",
    )
