"""Uploaded CSV files, watchlist JSON documents and the built-in fallback list.

All files here are made up for the tests.
"""

from __future__ import annotations

import json
import warnings

import pytest

from riskscreen.operators import audit as A
from riskscreen.operators import views
from riskscreen.sources import watchlist as W
from riskscreen.sources.client_files import files_at, read_clients_csv


def test_read_clients_csv_by_header_with_missing_tokens(spark, scratch_dir):
    path = f"{scratch_dir}/clients.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("country,name,age,is_verified,transaction_amount,risk_score,notes\n")
        f.write('Norway,Wren,41,True,900,1,"called, twice"\n')
        f.write("NA,Juno,63,False,120,3,\n")
        f.write(" Chile ,  Odile Roy,19,True,7700,2,None\n")
    df = read_clients_csv(files_at(spark, path))
    rows = [(r["name"], r["country"], r["age"], r["extras"]) for r in df.orderBy("file_id", "record_no").collect()]
    assert rows == [("Wren", "Norway", "41", ["called, twice"]), ("Juno", None, "63", [None]), ("  Odile Roy", " Chile ", "19", [None])]


def test_read_clients_csv_with_quoted_newlines(spark, scratch_dir):
    path = f"{scratch_dir}/multi.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('name,age\n"Smith\nJones",40\n')
    rows = [(r["name"], r["age"]) for r in read_clients_csv(files_at(spark, path)).collect()]
    assert rows == [("Smith\nJones", "40")]


def _write_doc(path, doc):
    with open(path, "w", encoding="utf-8") as f:
        json.dump(doc, f, indent=2)


def test_watchlist_json_document(spark, scratch_dir):
    path = f"{scratch_dir}/watchlist.json"
    _write_doc(
        path,
        {
            "sanctioned_countries": [{"country": "Iran", "list": "List A", "risk_level": "Critical"}],
            "high_risk_countries": [{"country": "Nigeria", "reason": "Strategic deficiencies"}, {"country": "Iran", "reason": "x"}],
            "metadata": {"version": "1.0", "last_updated": "2026-04", "sources": ["A", "B"]},
        },
    )
    doc = W.read_watchlist_json(spark, path)
    entries = W.watchlist_entries(doc)
    assert sorted((r["category"], r["position"], r["country"]) for r in entries.collect()) == [
        ("high_risk", 0, "Nigeria"), ("high_risk", 1, "Iran"), ("sanctioned", 0, "Iran"),
    ]
    countries = {r["country"]: (r["is_sanctioned"], r["country_score"]) for r in W.watchlist_countries(entries).collect()}
    assert countries == {"Iran": (True, 100), "Nigeria": (False, 60)}


def test_missing_array_is_an_error_not_an_empty_list(spark, scratch_dir):
    path = f"{scratch_dir}/broken.json"
    _write_doc(path, {"sanctioned_countries": [{"country": "Iran"}], "metadata": None})
    with pytest.raises(Exception, match="high_risk_countries"):
        W.watchlist_entries(W.read_watchlist_json(spark, path)).collect()


def test_missing_watchlist_falls_back_with_a_warning(spark, scratch_dir):
    absent = W.load_watchlists_or_none(spark, f"{scratch_dir}/nothing_here.parquet")
    assert absent is None
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        entries = W.watchlist_fallback(spark, absent)
    assert any("built-in" in str(w.message) for w in caught)
    got = sorted((r["category"], r["position"], r["country"]) for r in entries.collect())
    assert got[:4] == [("high_risk", 0, "Afghanistan"), ("high_risk", 1, "Pakistan"), ("high_risk", 2, "Nigeria"), ("high_risk", 3, "South Sudan")]
    assert [c for _, _, c in got[4:]] == ["North Korea", "Iran", "Syria", "Russia", "Belarus", "Cuba", "Myanmar", "Venezuela"]


def test_history_labels_and_single_client_lookup(spark, sf0001):
    from riskscreen.plans.inputs import Inputs

    inputs = Inputs(spark, sf0001)
    labelled = A.audit_history(A.audit_dedup(inputs.attempts), labels=True)
    assert "Block Rate Pct" in labelled.columns and "Has Blocked" in labelled.columns
    first = inputs.screened.orderBy("upload_id", "line_no").select("name").filter("name is not null").first()["name"]
    found = views.lookup_client(inputs.screened, first).collect()
    assert len(found) == 1 and found[0]["name"] == first


def test_stored_draft_without_high_risk_array_fails(spark, sf0001):
    from riskscreen.plans.inputs import Inputs

    watchlists = Inputs(spark, sf0001).watchlists
    broken = [r["watchlist_id"] for r in watchlists.filter("high_risk_countries is null").collect()]
    assert broken, "the stored versions include a draft without its high-risk array"
    with pytest.raises(Exception, match="high_risk_countries"):
        W.watchlist_load(watchlists, broken[0]).collect()
    assert W.watchlist_fallback(spark, watchlists).count() > 0
