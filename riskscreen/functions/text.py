"""Parsing and formatting of client fields, all as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values an uploaded file uses for "no value"; each is read as null when it
# is the whole field, matched exactly (case-sensitive, untrimmed).  These are
# the default missing-value tokens of the pandas CSV reader.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted spellings of the KYC flag (compared lower-cased), and the subset
# that means "verified".
VERIFIED_TOKENS = ("true", "1", "yes")
KYC_TOKENS = ("true", "false", "1", "0", "yes", "no")

# White space removed around fields: the Unicode White_Space characters plus
# the four ASCII separator controls (the set Python's str.strip() removes).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_SPACES = f"[{WHITE_SPACE}]*"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent, white space around it.  Hex, 'inf', 'nan' and '1,000' are not.
_NUMBER = rf"^{_SPACES}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACES}$"
_VERIFIED = rf"^{_SPACES}(?i:{'|'.join(VERIFIED_TOKENS)}){_SPACES}$"

# Bigint range as doubles: [-2^63, 2^63).
_BIGINT_LOW = -9.223372036854775808e18
_BIGINT_HIGH = 9.223372036854775808e18


def null_missing(c: Column) -> Column:
    """Null when the field is empty or one of the missing-value tokens."""
    return F.when((c == F.lit("")) | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces (tab, no-break space) included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _as_double(c: Column) -> Column:
    """The field as a double. The cast itself skips ASCII white space; only other spaces need the slower stripping."""
    return F.coalesce(c.try_cast("double"), strip_space(c).try_cast("double"))


def to_number(c: Column) -> Column:
    """The field as a finite double, or null when it is not a plain decimal number.

    The pattern rules out 'inf' and 'nan', so an infinite value can only come
    from overflow ('1e999'); the comparison drops it.
    """
    d = _as_double(c)
    return F.when(c.rlike(_NUMBER) & (F.abs(d) < F.lit(float("inf"))), d)


def is_number(c: Column) -> Column:
    """True when the field is a plain finite decimal number (false for null)."""
    return F.coalesce(to_number(c).isNotNull(), F.lit(False))


def to_whole_number(c: Column) -> Column:
    """The number truncated toward zero as a bigint; null when not a number or out of range.

    The range test also rejects infinite values.
    """
    d = _as_double(c)
    return F.when(c.rlike(_NUMBER) & (d >= F.lit(_BIGINT_LOW)) & (d < F.lit(_BIGINT_HIGH)), d.cast("bigint"))


def to_verified(c: Column) -> Column:
    """True exactly when the trimmed, lower-cased flag is true, 1 or yes."""
    return F.coalesce(c.rlike(_VERIFIED), F.lit(False))


def whole_pounds(amount: Column) -> Column:
    """Amount rounded to whole pounds (halves to even) with comma thousands separators."""
    return F.format_number(amount, 0)


def pounds(amount: Column) -> Column:
    """'£' followed by :func:`whole_pounds`."""
    return F.concat(F.lit("£"), whole_pounds(amount))


def or_empty(c: Column) -> Column:
    """The text, or the empty string for null (how a missing value prints)."""
    return F.coalesce(c.cast("string"), F.lit(""))
