"""Client files in their original CSV form: every rule of the format, and runs of many files. All contents are made up."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from riskscreen.plans import jobs
from riskscreen.sources import client_files as C
from riskscreen.sources.audit_log import audit_load
from riskscreen.sources.watchlist import watchlist_load
from tests import builders as B

HEADER = "name,age,country,is_verified,transaction_amount,risk_score"


def _files(spark, contents):
    return spark.createDataFrame(list(enumerate(contents)), "file_id bigint, content string")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a,b\r\n1,2\r3,4\n5,6", [["a", "b"], ["1", "2"], ["3", "4"], ["5", "6"]]),
        ("﻿a\n\n \t\n1\n", [["a"], ["1"]]),
        ('a\n""\n" "\n', [["a"], [""], [" "]]),
        ('a,b\n"x, ""y""\r\nz",2\n', [["a", "b"], ['x, "y"\r\nz', "2"]]),
        ('a\n"x"y"z"\nx"y"\n', [["a"], ['xy"z"'], ['x"y"']]),
        ("a\n" + "x" * 200_000, [["a"], ["x" * 200_000]]),
        ("", []),
    ],
)
def test_records(text, expected):
    assert list(C.records(text)) == expected


def test_problems():
    assert C.file_problem("") == (None, C.NO_HEADER)
    assert C.file_problem("﻿\n  \n") == (None, C.NO_HEADER)
    assert C.file_problem('a,b\n1,"2\n3,4\n')[1] == C.OPEN_QUOTE
    assert C.file_problem('"a,b')[1] == C.OPEN_QUOTE
    assert C.file_problem("a,b\n1,2,3\n") == (["a", "b"], C.LONG_RECORD)
    assert C.file_problem("a,b\n1\n") == (["a", "b"], None)


def test_fields_by_name(spark, monkeypatch):
    monkeypatch.setattr(C, "_BATCH_RECORDS", 2)
    contents = ["Age,name,desk,name,age\n9,Wren,d1,other,41\n,NA,null\n9, Juno ,,,7\n", "name\n\n1,2\n", None, "name;age\nx;1\n"]
    rows = C.read_clients_csv(_files(spark, contents)).orderBy("file_id", "record_no").collect()
    found = [(r.file_id, r.record_no, r.name, r.age, r.country, r.extras) for r in rows]
    assert found == [
        (0, 0, "Wren", "41", None, ["9", "d1", "other"]),
        (0, 1, None, None, None, [None, None, None]),
        (0, 2, " Juno ", "7", None, ["9", None, None]),
        (3, 0, None, None, None, ["x;1"]),
    ]
    assert {tuple(r) for r in C.unreadable_files(_files(spark, contents)).collect()} == {(1, C.LONG_RECORD), (2, C.NO_HEADER)}


def _runs(spark, contents):
    rows = [(k, f"{k}.csv", "s", None, dt.datetime(2026, 6, 1, 9, k), 50_000 if k else 100, 18, text) for k, text in enumerate(contents)]
    schema = "file_id bigint, file_name string, session_id string, analyst string, uploaded_at timestamp_ntz, tx_limit bigint, min_age bigint, content string"
    return spark.createDataFrame(rows, schema)


def test_each_file_is_its_own_run(spark, scratch_dir):
    line = "Wren,41,Norway,True,900,1\n"
    contents = [
        f"{HEADER}\n{line}",  # over its own low limit
        "risk_score,desk,transaction_amount,is_verified,country,age,name\n1,x,900,True,Norway,41,Wren\n",
        f'{HEADER}\n"{line}',  # unreadable
        f"{HEADER}\n{line}{line}",  # a repeated name
        f"{HEADER}\n",  # no records: accepted
        f"{HEADER},desk\n,,,,,,x\n",  # text in a further column only: not an empty line, but no age
    ]
    entries, out = watchlist_load(B.sample_watchlists(spark)), f"{scratch_dir}/files"
    for _ in range(2):  # the repeat adds no export and no audit record
        screened = jobs.screen_client_files(spark, _runs(spark, contents), entries, out, run_time=dt.datetime(2026, 6, 2))
    assert sorted((r.upload_id, r.line_no, r.status) for r in screened.collect()) == [(0, 2, "BLOCKED"), (1, 2, "APPROVED")]
    rejected = spark.read.parquet(f"{out}/rejected_files").orderBy("file_id", "check_no").collect()
    assert (rejected[0].file_id, rejected[0].message) == (2, C.OPEN_QUOTE)
    assert [(r.file_id, r.check_no) for r in rejected[1:]] == [(3, 7), (5, 3), (5, 4), (5, 5), (5, 6)]
    assert sorted((r.file_screened, r.total_clients) for r in audit_load(spark, f"{out}/audit_log").collect()) == [("0.csv", 1), ("1.csv", 1), ("4.csv", 0)]


def test_column_order_changes_nothing(spark):
    columns, values = HEADER.split(",")[:4], ["Wren", "41", "Norway", "True"]
    contents = ["\n".join(",".join(row[k] for k in order) for row in (columns, values)) for order in itertools.permutations(range(4))]
    assert C.read_clients_csv(_files(spark, contents)).select(F.struct(*columns)).distinct().count() == 1
