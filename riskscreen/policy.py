"""Screening policy: thresholds, factor weights and rating bands."""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

# Factor weights of the weighted risk score, in the order they are summed.
# Each weight is stored in tenths so that points (score x weight) can be
# computed as an exact decimal product.
FACTOR_WEIGHTS_TENTHS = (
    ("Country risk", "country_score", 4),
    ("Transaction risk", "tx_score", 3),
    ("KYC risk", "kyc_score", 2),
    ("Age risk", "age_score", 1),
)

# Rating bands of the weighted score, inclusive on both ends.  A score outside
# every band (a negative score) is rated Low.
RATING_BANDS = (
    ("Low", 0, 35),
    ("Medium", 36, 60),
    ("High", 61, 80),
    ("Critical", 81, 100),
)

# Country factor scores and notes.
SANCTIONED_SCORE = 100
HIGH_RISK_SCORE = 60
STANDARD_SCORE = 0
SANCTIONED_NOTE = "Sanctioned jurisdiction"
HIGH_RISK_NOTE = "FATF high-risk jurisdiction"
STANDARD_NOTE = "Standard jurisdiction"

# Age factor: below the minimum age scores 100, below this age scores 30.
YOUNG_ADULT_AGE = 25
UNDERAGE_SCORE = 100
YOUNG_ADULT_SCORE = 30

# Range offered for the transaction limit and the minimum age.
TX_LIMIT_RANGE = (1_000, 200_000, 1_000)
MIN_AGE_RANGE = (16, 21)

# Guidance label printed in run reports.
THRESHOLDS_LABEL = "JMLSG Part I, Chapter 4"

NOT_SPECIFIED_ANALYST = "Not specified"


@dataclass(frozen=True)
class Policy:
    """Run thresholds: block amounts above ``tx_limit`` and clients below ``min_age``."""

    tx_limit: int = 50_000
    min_age: int = 18

    def __post_init__(self) -> None:
        if self.tx_limit <= 0:
            raise ValueError("tx_limit must be positive")


DEFAULT_POLICY = Policy()


@dataclass(frozen=True)
class RunInfo:
    """Who ran a screening, on which file, and when.

    Time and session are inputs rather than read from the clock inside an
    operator, so that a re-run of the same job gives the same rows.  Without a
    session, each RunInfo is a session of its own.
    """

    timestamp: _dt.datetime
    analyst: str | None = None
    file_name: str = ""
    session_id: str = field(default_factory=lambda: uuid.uuid4().hex)
