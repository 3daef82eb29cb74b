"""Re-screening a stored table after a watchlist update rewrites only what changed.

The watchlists built here are made up for the tests.
"""

from __future__ import annotations

import os
from pathlib import Path

from riskscreen.operators.normalize import normalize_clients
from riskscreen.operators.screening import run_screening
from riskscreen.operators.watchlist_change import (
    BUCKET_COLUMN,
    read_screened_table,
    rescreen_after_watchlist_update,
    watchlist_change_impact,
    write_screened_table,
)
from riskscreen.sources.tables import client_lines
from riskscreen.sources.watchlist import watchlist_load
from tests import builders as B
from tests.helpers import spark_rows


def _mtimes(path: str) -> dict[str, float]:
    return {str(p): os.path.getmtime(p) for p in Path(path).glob(f"{BUCKET_COLUMN}=*/*.parquet")}


def test_rescreen_updates_changed_rows_only(spark, scratch_dir):
    old = watchlist_load(B.watchlists(spark, [(1, ["Iran"], ["Nigeria"], B.T0)]))
    new = watchlist_load(B.watchlists(spark, [(2, ["Iran", "Norway"], ["Germany"], B.T0)]))
    clients = normalize_clients(client_lines(B.client_lines(spark, B.SAMPLE_CLIENTS)))
    path = f"{scratch_dir}/screened"
    write_screened_table(run_screening(clients, old), path)
    before = _mtimes(path)

    changed = rescreen_after_watchlist_update(spark, path, new)
    assert changed == 3  # Norway and Germany are newly listed, Nigeria no longer
    assert sorted(spark_rows(read_screened_table(spark, path))) == sorted(spark_rows(run_screening(clients, new)))
    after = _mtimes(path)
    untouched = [p for p in before if p in after and before[p] == after[p]]
    assert untouched, "buckets without changed rows keep their files"
    assert rescreen_after_watchlist_update(spark, path, new) == 0
    assert _mtimes(path) == after


def test_change_impact_lists_changed_lines(spark):
    old = watchlist_load(B.watchlists(spark, [(1, ["Iran", "Cuba"], [], B.T0)]))
    new = watchlist_load(B.watchlists(spark, [(2, [], ["Iran", "Cuba"], B.T0)]))
    clients = normalize_clients(client_lines(B.client_lines(spark, B.SAMPLE_CLIENTS)))
    got = {(r["row_id"], r["old_country_score"], r["new_country_score"], r["old_status"], r["new_status"])
           for r in watchlist_change_impact(clients, old, new).collect()}
    assert got == {(3, 100, 60, "BLOCKED", "APPROVED"), (7, 100, 60, "BLOCKED", "BLOCKED")}


def test_swapping_versions_swaps_old_and_new(spark, sf0001):
    from riskscreen.plans.inputs import Inputs

    inputs = Inputs(spark, sf0001)
    old, new = watchlist_load(inputs.watchlists, 1), inputs.entries
    forward = {(r[0], r[1], r[2], r[3], r[4], r[5]) for r in watchlist_change_impact(inputs.clients, old, new).collect()}
    backward = {(r[0], r[1], r[3], r[2], r[5], r[4]) for r in watchlist_change_impact(inputs.clients, new, old).collect()}
    assert forward and forward == backward


def test_change_impact_matches_plain_python_on_random_lists(spark):
    import random

    rng = random.Random(4)
    pool = ["Iran", "Cuba", "Nigeria", "Syria", "India", "Japan", "Lómaria", "iran"]
    rows = [(f"c{i}", str(rng.randint(10, 70)), rng.choice(pool), rng.choice(["yes", "no"]), str(rng.randint(0, 90000)), "1")
            for i in range(300)]
    old_s, old_h = rng.sample(pool, 3), rng.sample(pool, 2)
    new_s, new_h = rng.sample(pool, 3), rng.sample(pool, 2)
    old = watchlist_load(B.watchlists(spark, [(1, old_s, old_h, B.T0)]))
    new = watchlist_load(B.watchlists(spark, [(2, new_s, new_h, B.T0)]))
    clients = normalize_clients(client_lines(B.client_lines(spark, rows)))

    def outcome(country, verified, age, amount, sanctioned, high):
        score = 100 if country in sanctioned else 60 if country in high else 0
        blocked = country in sanctioned or not verified or age < 18 or amount > 50000
        return score, "BLOCKED" if blocked else "APPROVED"

    expected = set()
    for i, (_, age, country, verified, amount, _) in enumerate(rows):
        args = (country, verified == "yes", int(age), float(amount))
        (os_, ost), (ns, nst) = outcome(*args, old_s, old_h), outcome(*args, new_s, new_h)
        if (os_, ost) != (ns, nst):
            expected.add((i + 1, os_, ns, ost, nst))
    got = {(r["row_id"], r["old_country_score"], r["new_country_score"], r["old_status"], r["new_status"])
           for r in watchlist_change_impact(clients, old, new).collect()}
    assert got == expected
