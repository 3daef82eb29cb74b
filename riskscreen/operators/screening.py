"""Screening: country lookup, factor scores, weighted score, rating and decision.

``run_screening`` is one broadcast hash join against the watchlist (a few
dozen countries, size-checked before broadcasting) followed by projections,
so the client side is never shuffled and every rule runs inside whole-stage
generated code.  Thresholds are literals for a single run, or columns when
each upload carries its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen import policy as P
from riskscreen.functions import rules
from riskscreen.functions.text import or_empty, pounds
from riskscreen.operators.normalize import NORMALIZED_COLUMNS, screenable
from riskscreen.schemas import SCREENED_COLUMNS
from riskscreen.session import broadcast_if_small
from riskscreen.sources.watchlist import watchlist_countries

ColumnOrInt = Column | int


def country_lookup(entries: DataFrame) -> DataFrame:
    """Watchlist entries reduced to one (country, is_sanctioned) row per country, ready to broadcast."""
    lookup = watchlist_countries(entries).select(
        F.col("country").alias("_listed_country"), F.col("is_sanctioned").alias("_is_sanctioned")
    )
    return broadcast_if_small(lookup)


def with_sanction_flag(clients: DataFrame, lookup: DataFrame, name: str = "_is_sanctioned") -> DataFrame:
    """Add ``name``: true (sanctioned), false (high-risk) or null (not listed), by exact country match."""
    lk = lookup.withColumnRenamed("_is_sanctioned", name)
    return clients.join(lk, clients["country"] == lk["_listed_country"], "left").drop("_listed_country")


def country_risk(clients: DataFrame, entries: DataFrame) -> DataFrame:
    """Per line: country score (100 sanctioned, 60 high-risk, else 0) and note."""
    flagged = with_sanction_flag(clients, country_lookup(entries))
    s = F.col("_is_sanctioned")
    return flagged.select(
        "row_id", "country", rules.country_score(s).alias("country_score"), rules.country_note(s).alias("country_note")
    )


def transaction_risk(clients: DataFrame, tx_limit: ColumnOrInt = P.DEFAULT_POLICY.tx_limit) -> DataFrame:
    return clients.filter(F.col("transaction_amount").isNotNull()).select(
        "row_id", "transaction_amount", rules.transaction_risk(F.col("transaction_amount"), tx_limit).alias("tx_score")
    )


def kyc_risk(clients: DataFrame) -> DataFrame:
    return clients.select("row_id", "is_verified", rules.kyc_risk(F.col("is_verified")).alias("kyc_score"))


def age_risk(clients: DataFrame, min_age: ColumnOrInt = P.DEFAULT_POLICY.min_age) -> DataFrame:
    return clients.filter(F.col("age").isNotNull()).select(
        "row_id", "age", rules.age_risk(F.col("age"), min_age).alias("age_score")
    )


def score_and_decide(
    flagged: DataFrame,
    tx_limit: ColumnOrInt,
    min_age: ColumnOrInt,
    sanction_flag: str = "_is_sanctioned",
    extra: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Add the nine screening columns to screenable lines that carry a sanction flag.

    ``extra`` names input columns to carry through after the screened columns.
    """
    s = F.col(sanction_flag)
    decision = rules.screen_decision(
        F.col("country"), s, F.col("is_verified"), F.col("age"), F.col("transaction_amount"), tx_limit, min_age
    )
    factors = flagged.select(
        *NORMALIZED_COLUMNS,
        *extra,
        decision.alias("decision"),
        rules.country_score(s).alias("country_score"),
        rules.country_note(s).alias("country_note"),
        rules.transaction_risk(F.col("transaction_amount"), tx_limit).alias("tx_score"),
        rules.kyc_risk(F.col("is_verified")).alias("kyc_score"),
        rules.age_risk(F.col("age"), min_age).alias("age_score"),
    )
    weighted = rules.weighted_score(
        F.col("country_score"), F.col("tx_score"), F.col("kyc_score"), F.col("age_score")
    )
    return factors.withColumn("status", rules.status_of(F.col("decision"))).withColumn(
        "weighted_score", weighted
    ).withColumn("rag_rating", rules.rag_rating(F.col("weighted_score"))).select(*SCREENED_COLUMNS, *extra)


def run_screening(
    clients: DataFrame,
    entries: DataFrame,
    tx_limit: ColumnOrInt = P.DEFAULT_POLICY.tx_limit,
    min_age: ColumnOrInt = P.DEFAULT_POLICY.min_age,
) -> DataFrame:
    """Screen every screenable line: normalised fields plus decision, status, factor scores and rating.

    ``clients`` is the output of ``normalize_clients``; ``entries`` the
    watchlist entries.  Lines whose age or amount is not a number are left
    out.  Decision and score are computed independently of each other.
    """
    if isinstance(tx_limit, int) and isinstance(min_age, int):
        P.Policy(tx_limit, min_age)  # rejects a limit that is not positive
    flagged = with_sanction_flag(screenable(clients), country_lookup(entries))
    return score_and_decide(flagged, tx_limit, min_age)


def screen_decision(screened: DataFrame) -> DataFrame:
    return screened.select("row_id", "decision", "status")


def block_reason(screened: DataFrame) -> DataFrame:
    """Blocked lines with the reason of the first rule that blocked them."""
    return screened.filter(F.col("status") == F.lit(rules.BLOCKED)).select(
        "row_id", "decision", rules.block_reason(F.col("decision")).alias("reason")
    )


def weighted_score(screened: DataFrame) -> DataFrame:
    return screened.select("row_id", "country_score", "tx_score", "kyc_score", "age_score", "weighted_score")


def rag_rating(screened: DataFrame) -> DataFrame:
    return screened.select("row_id", "weighted_score", "rag_rating")


def _factor_structs() -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(label).alias("factor"),
                F.col(score).alias("raw_score"),
                F.lit(tenths / 10).alias("weight"),
                rules.factor_points(F.col(score), tenths).alias("points"),
            )
            for label, score, tenths in P.FACTOR_WEIGHTS_TENTHS
        ]
    )


def factor_contributions(screened: DataFrame) -> DataFrame:
    """Four rows per line: each factor's raw score, weight and points (score x weight, exact tenths).

    The points may sum to a value up to 0.5 away from ``weighted_score``,
    which is rounded from the unrounded sum.
    """
    return screened.select("row_id", "weighted_score", F.inline(_factor_structs())).select(
        "row_id", "factor", "raw_score", "weight", "points", "weighted_score"
    )


def _points_text(score: str, tenths: int) -> Column:
    return F.format_string("%.1f", rules.factor_points(F.col(score), tenths))


def explanation(tx_limit: int = P.DEFAULT_POLICY.tx_limit) -> Column:
    """The explanation text of a screened row: a heading and one line per factor."""
    evidence = {
        "country_score": F.col("country_note"),
        "tx_score": F.concat(pounds(F.col("transaction_amount")), F.lit(" vs "), pounds(F.lit(tx_limit)), F.lit(" limit")),
        "kyc_score": F.when(F.col("is_verified"), F.lit("Verified")).otherwise(F.lit("Not verified")),
        "age_score": F.concat(F.lit("Age "), F.col("age").cast("string")),
    }
    heading = F.concat(
        F.lit("Why "), or_empty(F.col("name")), F.lit(" scored "), F.col("weighted_score").cast("string"), F.lit("/100:")
    )
    lines = [heading]
    for label, score, tenths in P.FACTOR_WEIGHTS_TENTHS:
        lines.append(
            F.concat(
                F.lit(f"- {label} — "),
                evidence[score],
                F.lit(" → raw score "),
                F.col(score).cast("string"),
                F.lit("/100 → "),
                _points_text(score, tenths),
                F.lit(f" points ({tenths * 10}% weight)"),
            )
        )
    return F.concat_ws("\n", *lines)


def explain_score(screened: DataFrame, tx_limit: int = P.DEFAULT_POLICY.tx_limit) -> DataFrame:
    """A plain-text explanation per screened line, one line per factor with evidence and points."""
    return screened.select("row_id", explanation(tx_limit).alias("explanation"))
