"""Clients who escape the exact watchlist match only by the spelling of their country."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskscreen import policy as P
from riskscreen.operators.screening import score_and_decide
from riskscreen.session import broadcast_if_small
from riskscreen.sources.watchlist import watchlist_countries


def folded(text: str) -> str:
    """The text decomposed, without combining marks and white space, in lower case."""
    marks = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M") and not c.isspace())
    return "".join(marks).lower()


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    keys = {text: folded(text) for text in texts.dropna().unique()}
    return texts.map(keys.get, na_action="ignore")


def watchlist_near_misses(screened: DataFrame, entries: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Screened lines whose country equals no listed country but is alike to one, with their outcome had it matched.

    Countries are alike when they differ only in case, accents and white space. Of several listed ones a sanctioned one comes
    first, then the smallest text. The lines are passed over once: only the watchlist, by its keys, is joined to them. A key
    is made once for each distinct country of a batch of lines. ``policy``: that of the screening.
    """
    listed = watchlist_countries(entries).select(F.col("country").alias("listed_country"), "is_sanctioned")
    best = F.min(F.struct((~F.col("is_sanctioned")).alias("later"), "listed_country")).alias("best")
    spellings = F.collect_set("listed_country").alias("_spellings")
    by_key = listed.groupBy(_folded("listed_country").alias("_listed_key")).agg(best, spellings)
    keyed = screened.where("country is not null").withColumn("_key", _folded("country"))
    # No key is null, but for a plain equality Spark would add a filter that says so, and make every key twice.
    same_key = F.col("_key").eqNullSafe(F.col("_listed_key"))
    alike = keyed.join(broadcast_if_small(by_key), same_key).where(~F.array_contains("_spellings", F.col("country")))
    missed = alike.withColumns({"listed_country": F.col("best.listed_country"), "_is_sanctioned": ~F.col("best.later")})
    outcome = [F.col(name).alias(f"_own_{name}") for name in ("country", "status", "weighted_score")]
    matched = missed.select("*", *outcome).withColumn("country", F.col("listed_country"))
    extra = ["listed_country", "_is_sanctioned", "_own_country", "_own_status", "_own_weighted_score"]
    rescored = score_and_decide(matched, policy.tx_limit, policy.min_age, extra=extra)
    return rescored.select(
        "row_id", "upload_id", "name", F.col("_own_country").alias("country"), "listed_country", F.col("_is_sanctioned").alias("is_sanctioned"),
        F.col("_own_status").alias("status"), F.col("_own_weighted_score").alias("weighted_score"),
        F.col("status").alias("matched_status"), F.col("weighted_score").alias("matched_score"),
    )
