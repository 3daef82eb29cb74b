"""Declared schemas of the stored tables.

Every read names its schema, so a file with a drifted layout fails loudly
instead of being silently re-typed by inference.
"""

from pyspark.sql import types as T

CLIENT_FIELDS = ("name", "age", "country", "is_verified", "transaction_amount", "risk_score")
REQUIRED_COLUMNS = CLIENT_FIELDS
TEXT_FIELDS = CLIENT_FIELDS + ("notes",)

CLIENT_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in TEXT_FIELDS],
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("analyst", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("tx_limit", T.LongType()),
        T.StructField("min_age", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

SANCTIONED_ENTRY = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("list", T.StringType()),
        T.StructField("risk_level", T.StringType()),
    ]
)
HIGH_RISK_ENTRY = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("reason", T.StringType())]
)
WATCHLIST_METADATA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("sources", T.ArrayType(T.StringType())),
    ]
)
WATCHLIST_DOCUMENT = T.StructType(
    [
        T.StructField("sanctioned_countries", T.ArrayType(SANCTIONED_ENTRY)),
        T.StructField("high_risk_countries", T.ArrayType(HIGH_RISK_ENTRY)),
        T.StructField("metadata", WATCHLIST_METADATA),
    ]
)
WATCHLISTS = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        *WATCHLIST_DOCUMENT.fields,
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

WATCHLIST_ENTRIES = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("list", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The ten columns of an audit record as exported.
AUDIT_EXPORT_COLUMNS = (
    "timestamp",
    "analyst",
    "file_screened",
    "total_clients",
    "approved",
    "blocked",
    "high_critical",
    "block_rate_pct",
    "tx_limit",
    "min_age",
)

AUDIT_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("analyst", T.StringType()),
        T.StructField("file_screened", T.StringType()),
        T.StructField("total_clients", T.LongType()),
        T.StructField("approved", T.LongType()),
        T.StructField("blocked", T.LongType()),
        T.StructField("high_critical", T.LongType()),
        T.StructField("block_rate_pct", T.DoubleType()),
        T.StructField("tx_limit", T.LongType()),
        T.StructField("min_age", T.LongType()),
    ]
)
AUDIT_LOG_COLUMNS = tuple(f.name for f in AUDIT_LOG.fields)

AUDIT_ATTEMPTS = T.StructType(
    [*AUDIT_LOG.fields, T.StructField("received_at", T.TimestampNTZType())]
)

SCREENED_COLUMNS = (
    "row_id",
    "upload_id",
    "line_no",
    "name",
    "age",
    "country",
    "is_verified",
    "transaction_amount",
    "risk_score",
    "decision",
    "status",
    "country_score",
    "country_note",
    "tx_score",
    "kyc_score",
    "age_score",
    "weighted_score",
    "rag_rating",
)

# Layouts of the CSV exports, for reading them back.
RESULTS_EXPORT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("weighted_score", T.LongType()),
        T.StructField("rag_rating", T.StringType()),
        T.StructField("decision", T.StringType()),
    ]
)
DECISIONS_EXPORT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("decision", T.StringType()),
    ]
)
AUDIT_EXPORT = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [f for f in AUDIT_LOG.fields if f.name in AUDIT_EXPORT_COLUMNS[1:]]
)
