"""Factor scores, the weighted score, the rating and the screening decision.

Every function maps Columns to a Column, so the same rule runs in a batch
projection, a streaming query or a per-upload policy (thresholds given as
columns instead of literals).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscreen import policy as P
from riskscreen.functions.text import whole_pounds

ColumnOrInt = Column | int


def _col(v: ColumnOrInt) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def first_match(cases: Sequence[tuple[Column, Column | str]], otherwise: Column | str) -> Column:
    """The value of the first case whose condition is true (a null condition is not true)."""
    expr = None
    for cond, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return other if expr is None else expr.otherwise(other)


def country_score(is_sanctioned: Column) -> Column:
    """100 for a sanctioned country, 60 for a high-risk one, else 0.

    ``is_sanctioned`` is true, false, or null when the country is on no list.
    """
    return first_match(
        [(is_sanctioned, F.lit(P.SANCTIONED_SCORE)), (~is_sanctioned, F.lit(P.HIGH_RISK_SCORE))],
        F.lit(P.STANDARD_SCORE),
    ).cast("bigint")


def country_note(is_sanctioned: Column) -> Column:
    return first_match(
        [(is_sanctioned, P.SANCTIONED_NOTE), (~is_sanctioned, P.HIGH_RISK_NOTE)], P.STANDARD_NOTE
    )


def transaction_risk(amount: Column, tx_limit: ColumnOrInt) -> Column:
    """min(100, amount / (limit x 2) x 100), rounded half to even, in that order; no floor.

    The product is computed in double precision exactly in the stated order
    (54,500 scores 55 and 57,500 scores 57 at the default limit).  A result
    beyond the bigint range (an absurd negative amount) is null.
    """
    raw = F.rint(amount / (_col(tx_limit).cast("double") * F.lit(2.0)) * F.lit(100.0))
    return F.least(F.lit(100.0), raw).try_cast("bigint")


def kyc_risk(is_verified: Column) -> Column:
    """0 when verified, else 100."""
    return F.when(is_verified, F.lit(0)).otherwise(F.lit(100)).cast("bigint")


def age_risk(age: Column, min_age: ColumnOrInt) -> Column:
    """100 below the minimum age, 30 below 25, else 0."""
    return first_match(
        [(age < _col(min_age), F.lit(P.UNDERAGE_SCORE)), (age < F.lit(P.YOUNG_ADULT_AGE), F.lit(P.YOUNG_ADULT_SCORE))],
        F.lit(0),
    ).cast("bigint")


def weighted_score(country: Column, tx: Column, kyc: Column, age: Column) -> Column:
    """Country x 0.40 + transaction x 0.30 + KYC x 0.20 + age x 0.10, rounded half to even.

    Summed left to right in double precision, as the weights are listed.
    """
    scores = (country, tx, kyc, age)
    total = None
    for (_, _, tenths), score in zip(P.FACTOR_WEIGHTS_TENTHS, scores):
        term = score.cast("double") * F.lit(tenths / 10)
        total = term if total is None else total + term
    return F.rint(total).try_cast("bigint")


def rag_rating(score: Column) -> Column:
    """Low / Medium / High / Critical by inclusive bands; a score outside every band is Low."""
    return first_match([(score.between(lo, hi), name) for name, lo, hi in P.RATING_BANDS], "Low")


def factor_points(raw_score: Column, weight_tenths: int) -> Column:
    """raw score x weight as the exact decimal product (the weight has one decimal)."""
    return raw_score.cast("double") * F.lit(float(weight_tenths)) / F.lit(10.0)


# Decision texts of the screening rules, in the order they are tried.
APPROVED = "APPROVED"
BLOCKED = "BLOCKED"
BLOCK_PREFIX = "BLOCKED: "


def screen_decision(
    country: Column,
    is_sanctioned: Column,
    is_verified: Column,
    age: Column,
    amount: Column,
    tx_limit: ColumnOrInt,
    min_age: ColumnOrInt,
) -> Column:
    """First matching rule: sanctioned country, not verified, underage, amount over the limit.

    A high-risk (not sanctioned) country never blocks.  An amount equal to the
    limit is approved.  Amounts print in whole pounds, halves to even.
    """
    tx_limit, min_age = _col(tx_limit), _col(min_age)
    return first_match(
        [
            (is_sanctioned, F.concat(F.lit(BLOCK_PREFIX + "Sanctioned country ("), country, F.lit(")"))),
            (~is_verified, F.lit(BLOCK_PREFIX + "KYC not verified")),
            (
                age < min_age,
                F.concat(
                    F.lit(BLOCK_PREFIX + "Underage (age "),
                    age.cast("string"),
                    F.lit(", minimum "),
                    min_age.cast("string"),
                    F.lit(")"),
                ),
            ),
            (
                amount > tx_limit.cast("double"),
                F.concat(
                    F.lit(BLOCK_PREFIX + "Transaction limit crossed (£"),
                    whole_pounds(amount),
                    F.lit(" > £"),
                    whole_pounds(tx_limit),
                    F.lit(")"),
                ),
            ),
        ],
        APPROVED,
    )


def status_of(decision: Column) -> Column:
    """'APPROVED' or 'BLOCKED' from a decision text."""
    return F.when(decision == F.lit(APPROVED), F.lit(APPROVED)).otherwise(F.lit(BLOCKED))


def block_reason(decision: Column) -> Column:
    """The decision without 'BLOCKED: ', cut before the first '(' and trimmed."""
    rest = F.regexp_replace(decision, "^" + BLOCK_PREFIX, "")
    return F.trim(F.substring_index(rest, "(", 1))
