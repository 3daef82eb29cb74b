"""File checks and line positions against plain-Python versions, on random made-up uploads."""

from __future__ import annotations

import math
import random
import re

from riskscreen import schemas
from riskscreen.operators import validation as V
from riskscreen.operators import views
from riskscreen.sources.tables import client_lines
from tests import builders as B

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
MESSAGES = {
    2: "File contains completely empty rows — please clean your data.",
    3: "Column age contains non-numeric values.",
    4: "Column transaction_amount contains non-numeric values.",
    5: "Column risk_score must contain values between 1 and 4.",
    6: "Column is_verified must be True/False, Yes/No, or 1/0.",
}


def nulled(v):
    return None if v is None or v in MISSING else v


def number(v):
    if v is None:
        return None
    s = v.strip()
    if not NUMBER.fullmatch(s):
        return None
    x = float(s)
    return x if math.isfinite(x) else None


def expected_report(uploads, lines):
    """The seven checks per upload, computed row by row in Python."""
    out = {}
    for upload_id, header in uploads:
        missing = [c for c in schemas.REQUIRED_COLUMNS if c not in header]
        out[(upload_id, 1)] = (not missing, len(missing), ("Missing columns: " + ", ".join(missing)) if missing else None)
        if missing:
            continue
        mine = [r for r in lines if r["upload_id"] == upload_id]
        counts = {
            2: sum(all(r[c] is None for c in schemas.TEXT_FIELDS) for r in mine),
            3: sum(number(r["age"]) is None for r in mine),
            4: sum(number(r["transaction_amount"]) is None for r in mine),
            5: sum(not (number(r["risk_score"]) is not None and 1 <= number(r["risk_score"]) <= 4) for r in mine),
            6: sum(r["is_verified"] is None or r["is_verified"].lower() not in ("true", "false", "1", "0", "yes", "no") for r in mine),
        }
        for no, n in counts.items():
            out[(upload_id, no)] = (n == 0, n, MESSAGES[no] if n else None)
        seen = {}
        for r in sorted(mine, key=lambda r: r["line_no"]):
            seen.setdefault(r["name"], []).append(r["line_no"])
        repeated = sorted(((lines_[0], name) for name, lines_ in seen.items() if len(lines_) > 1), key=lambda t: t[0])
        text = ", ".join(name for _, name in repeated if name is not None)
        out[(upload_id, 7)] = (not repeated, len(repeated), ("Duplicate names found: " + text) if repeated else None)
    return out


def random_uploads(spark, seed=3):
    rng = random.Random(seed)
    tokens = {
        "name": ["Ann", "Bob", "Cy", "ann", "Bob ", None, "NA", "Dee", "Eve"],
        "age": ["30", "17.9", " 40", "abc", "", None, "inf", "1e2", "-1"],
        "country": ["Iran", " Cuba", None, "NULL", "x"],
        "is_verified": ["True", "no", " yes", "YES", "maybe", None, "0", "t"],
        "transaction_amount": ["100", "50000.5", "1,000", "£5", "7500.", None, "NaN", "-300"],
        "risk_score": ["1", "2.5", "4", "5", "0", "high", None, "3.0"],
        "notes": [None, None, "called", "", "null"],
    }
    uploads, raw = [], []
    row_id = 1
    for upload_id in range(1, 13):
        header = list(schemas.REQUIRED_COLUMNS)
        if upload_id % 5 == 0:
            header[1] = "Age"
        uploads.append((upload_id, header))
        for line in range(rng.randint(0, 12)):
            fields = {c: rng.choice(v) for c, v in tokens.items()}
            if rng.random() < 0.1:
                fields = {c: None for c in tokens}
            row = (row_id, upload_id, line + 2, *[fields[c] for c in schemas.TEXT_FIELDS], B.T0)
            raw.append(row)
            if rng.random() < 0.15:
                raw.append(row)
            row_id += 1
    upload_rows = [(u, f"f{u}.csv", "s", None, B.T0, 50000, 18, h) for u, h in uploads]
    return uploads, spark.createDataFrame(raw, schemas.CLIENT_ROWS), B.uploads(spark, upload_rows)


def test_validation_report_matches_plain_python(spark):
    uploads, raw, upload_df = random_uploads(spark)
    lines = client_lines(raw)
    distinct = {}
    for r in raw.collect():
        distinct[r["row_id"]] = {c: (nulled(r[c]) if c in schemas.TEXT_FIELDS else r[c]) for c in r.asDict()}
    expected = expected_report(uploads, list(distinct.values()))
    got = {
        (r["upload_id"], r["check_no"]): (r["passed"], r["violations"], r["message"])
        for r in V.validation_report(lines, upload_df).collect()
    }
    assert got == expected
    verdicts = {r["upload_id"]: (r["accepted"], r["failed_checks"], r["lines"]) for r in V.upload_verdicts(lines, upload_df).collect()}
    for upload_id, _ in uploads:
        failed = sum(1 for (u, _), v in expected.items() if u == upload_id and not v[0])
        n_lines = sum(1 for r in distinct.values() if r["upload_id"] == upload_id)
        assert verdicts[upload_id] == (failed == 0, failed, n_lines)


def test_client_at_matches_plain_sort(spark):
    _, raw, _ = random_uploads(spark, seed=9)
    lines = client_lines(raw, ("name",))
    rows = {r["row_id"]: r for r in raw.collect()}
    for position in (0, 1, 4):
        got = {r["upload_id"]: r["row_id"] for r in views.client_at(lines, position, salt_buckets=4).collect()}
        expected = {}
        for upload_id in {r["upload_id"] for r in rows.values()}:
            ordered = sorted((r for r in rows.values() if r["upload_id"] == upload_id), key=lambda r: r["line_no"])
            if len(ordered) > position:
                expected[upload_id] = ordered[position]["row_id"]
        assert got == expected, position
