"""The seven file checks on small made-up uploads."""

from __future__ import annotations

from riskscreen.operators import validation as V
from riskscreen.sources.tables import client_lines
from tests import builders as B


def setup(spark, rows, header=None, notes=None):
    lines = client_lines(B.client_lines(spark, rows, upload_id=1, notes=notes))
    uploads = B.uploads(
        spark,
        [
            (1, "clients.csv", "s1", "Ann", B.T0, 50000, 18, header or B.FULL_HEADER),
            (2, "empty.csv", "s1", None, B.T0, 50000, 18, B.FULL_HEADER),
        ],
    )
    return lines, uploads


def report(spark, rows, header=None, notes=None):
    lines, uploads = setup(spark, rows, header, notes)
    return {
        (r["upload_id"], r["check_no"]): (r["passed"], r["violations"], r["message"])
        for r in V.validation_report(lines, uploads).collect()
    }


def test_clean_file_passes_every_check(spark):
    got = report(spark, B.SAMPLE_CLIENTS)
    assert all(v[0] for v in got.values())
    assert sorted(k[1] for k in got if k[0] == 1) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted(k[1] for k in got if k[0] == 2) == [1, 2, 3, 4, 5, 6, 7]


def test_missing_column_skips_line_checks(spark):
    header = ["name", "Age", "country", "is_verified", "transaction_amount"]
    got = report(spark, B.SAMPLE_CLIENTS, header=header)
    assert got[(1, 1)] == (False, 2, "Missing columns: age, risk_score")
    assert [k for k in got if k[0] == 1] == [(1, 1)]


def test_each_line_check(spark):
    rows = list(B.SAMPLE_CLIENTS) + [
        (None, None, None, None, None, None),
        ("Bad age", "abc", "India", "yes", "100", "1"),
        ("Bad amount", "30", "India", "yes", "1,000", "1"),
        ("Bad score", "30", "India", "yes", "100", "5"),
        ("Bad flag", "30", "India", " yes", "100", "1"),
        ("Ada Lindqvist", "30", "India", "yes", "100", "1"),
        ("ada lindqvist", "30", "India", "yes", "100", "1"),
    ]
    got = report(spark, rows)
    assert got[(1, 2)] == (False, 1, "File contains completely empty rows — please clean your data.")
    assert got[(1, 3)][:2] == (False, 2)
    assert got[(1, 4)][:2] == (False, 2)
    assert got[(1, 5)][:2] == (False, 2)
    assert got[(1, 6)][:2] == (False, 2)
    assert got[(1, 7)] == (False, 1, "Duplicate names found: Ada Lindqvist")
    verdict = {r["upload_id"]: (r["accepted"], r["failed_checks"], r["lines"]) for r in V.upload_verdicts(*setup(spark, rows)).collect()}
    assert verdict == {1: (False, 6, 14), 2: (True, 0, 0)}


def test_notes_keep_a_line_from_being_empty(spark):
    rows = [(None, None, None, None, None, None)]
    got = report(spark, rows, notes=["called back"])
    assert got[(1, 2)][0] is True


def test_duplicate_names_list_in_first_line_order(spark):
    rows = [("B", "30", "X", "1", "1", "1"), ("A", "30", "X", "1", "1", "1"), ("A", "30", "X", "1", "1", "1"),
            ("B", "30", "X", "1", "1", "1"), (None, "30", "X", "1", "1", "1"), (None, "30", "X", "1", "1", "1")]
    lines, uploads = setup(spark, rows)
    dups = {(r["name"], r["occurrences"], r["first_line_no"]) for r in V.check_duplicate_names(lines, uploads).collect()}
    assert dups == {("B", 2, 2), ("A", 2, 3), (None, 2, 6)}
    assert report(spark, rows)[(1, 7)] == (False, 3, "Duplicate names found: B, A")


def test_redelivered_lines_are_not_repeats(spark):
    raw = B.client_lines(spark, [("Wren", "30", "India", "yes", "100", "1")])
    lines = client_lines(raw.unionByName(raw))
    _, uploads = setup(spark, [])
    assert lines.count() == 1
    assert V.check_duplicate_names(lines, uploads).count() == 0


def test_required_columns_positions(spark):
    uploads = B.uploads(spark, [(1, "f.csv", "s", None, B.T0, 50000, 18, ["Age", "name"])])
    got = [(r["column_name"], r["position"]) for r in V.check_required_columns(uploads).orderBy("position").collect()]
    assert got == [("age", 2), ("country", 3), ("is_verified", 4), ("transaction_amount", 5), ("risk_score", 6)]
