"""Amounts that exceed the limit only together, against a plain comparison of all lines, on made-up clients."""

from __future__ import annotations

import datetime as dt
import random

from riskscreen.operators.linked_transactions import linked_transactions

START = dt.datetime(2026, 1, 1)
PERIOD = dt.timedelta(days=3)


def _found(spark, lines, uploads):
    screened = spark.createDataFrame(lines, "row_id bigint, upload_id bigint, name string, transaction_amount double, status string")
    terms = spark.createDataFrame(uploads, "upload_id bigint, file_name string, uploaded_at timestamp_ntz, tx_limit bigint")
    return {row.row_id: row for row in linked_transactions(screened, terms, PERIOD.days).collect()}


def test_matches_plain_comparison(spark):
    rng = random.Random(3)
    # times fall on few hours, so that some lie exactly one period apart
    uploads = [(u, f"file {u}", START + dt.timedelta(hours=12 * rng.randrange(24)), rng.choice([100, 150])) for u in range(40)]
    lines = [(10 * u + k, u, name, float(rng.randrange(-20, 90)), rng.choice(["APPROVED", "APPROVED", "BLOCKED"])) for u in range(40) for k, name in enumerate(["Ann", "ann", None])]
    expected, approved = {}, [line for line in lines if line[2] and line[4] == "APPROVED"]
    for row_id, upload, name, *_ in approved:
        at = uploads[upload][2]
        linked = [(uploads[u][2], amount) for _, u, other, amount, _ in approved if other == name and at - PERIOD <= uploads[u][2] <= at]
        if sum(amount for _, amount in linked) > uploads[upload][3]:
            expected[row_id] = (len(linked), sum(amount for _, amount in linked), min(linked)[0])
    found = _found(spark, lines, uploads)
    assert expected and {key: (row.linked_count, row.linked_total, row.first_linked_at) for key, row in found.items()} == expected


def test_file_uploaded_again_counts_once(spark):
    uploads = [(1, "a", START, 100), (2, "a", START + dt.timedelta(hours=1), 100), (3, "b", START + dt.timedelta(hours=2), 100)]
    lines = [(1, 1, "Ann", 60.0, "APPROVED"), (2, 2, "Ann", 60.0, "APPROVED")]
    assert _found(spark, lines, uploads) == {}
    found = _found(spark, [*lines, (3, 3, "Ann", 60.0, "APPROVED")], uploads)
    assert [(row.row_id, row.linked_count, row.linked_total) for row in found.values()] == [(3, 2, 120.0)]
    # the later upload of the line was blocked, so it counts no more
    assert _found(spark, [lines[0], (2, 2, "Ann", 60.0, "BLOCKED"), (3, 3, "Ann", 60.0, "APPROVED")], uploads) == {}


def test_lines_are_screened_once(spark, sf0001):
    """The sums and the result read one stored copy of the transactions, not the client lines again."""
    from riskscreen.plans import catalog

    files = catalog.linked_transactions(spark, sf0001).inputFiles()
    assert files and not any("client_rows" in file for file in files)
