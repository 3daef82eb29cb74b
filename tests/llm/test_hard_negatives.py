"""Hard negatives against a comparison of all rows, with ties, equal vectors and odd rows."""

from __future__ import annotations

import random

import pytest

from riskscreen.llm import hard_negatives as H

SCHEMA = "vec_id bigint, label int, embedding array<float>, anchor boolean, score int, block string"


def _expected(rows, positives=5, negatives=3, low=50, high=95):
    rows = sorted({(i, label, tuple(int(x * 256 // 1) for x in v), bool(a)) for i, label, v, a in rows if i is not None and label is not None and v is not None and all(x is not None and abs(x) < 1e9 for x in v)})
    found = set()
    for anchor_id, label, anchor, is_anchor in rows:
        if is_anchor:
            scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, other, v, _ in rows if i != anchor_id)
            for product, i, _ in [s for s in scored if s[2] == label][:positives]:
                near = [s for s in scored if s[2] != label and low * -product <= 100 * -s[0] <= high * -product]
                found |= {(anchor_id, i, k + 1, s[1], -product, -s[0]) for k, s in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_against_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(H, "BLOCK_ROWS", 90)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(H, "_STEP", 8)
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(7)]
    rows = [(k, rng.randrange(4), [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], k % 9 == 0) for k in range(300)]
    rows = [(i, label, [int(x * 64) / 64 for x in v], a) for i, label, v, a in rows]
    rows += [(k, k % 3, [0.5, 0.25, 0.0, 0.5], k % 30 == 0) for k in range(300, 400)]  # one common, shorter vector
    nan, inf = float("nan"), float("inf")
    odd = [(None, 1, [1.0] * 6, True), (500, None, [1.0] * 6, True), (501, 1, None, True), (502, 1, [1.0, None], True), (503, 1, [nan], True), (504, 1, [inf], True), (505, 1, [], None)]
    rows += [*odd, *rows[:20]]
    df = spark.createDataFrame([(*row, 1, "b") for row in rows], SCHEMA).withColumn("vector", H.quantised("embedding"))
    found = {tuple(r) for r in H.hard_negatives(df).collect()}
    assert found == _expected([row for row in rows if row[0] not in (503, 504)])
    assert len(found) > 300


def test_nothing_to_find(spark):
    df = spark.createDataFrame([(1, 1, [1.0], True, 0, "")], SCHEMA).withColumn("vector", H.quantised("embedding"))
    assert H.hard_negatives(df).count() == 0
    assert H.hard_negatives(df.limit(0)).count() == 0


def test_copies_of_anchors_are_not_broadcast(spark, monkeypatch):
    """Each block of anchors is copied once for every block of rows; together they may be far too large for one machine."""
    monkeypatch.setattr(H, "BLOCK_ROWS", 50)
    rows = [(k, k % 3, [k % 7 / 8, k % 5 / 8], k % 9 == 0, 0, "") for k in range(300)]
    mined = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).withColumn("vector", H.quantised("embedding")))
    assert mined.collect()
    plan = mined._jdf.queryExecution().executedPlan().toString()
    meeting = next(line for line in plan.splitlines() if "Join" in line and "block" in line)
    assert "SortMergeJoin" in meeting


def test_few_rows_are_sent_for_the_sample(spark, monkeypatch):
    """However many tasks there are, little more than the sample reaches the driver."""
    monkeypatch.setattr(H, "SAMPLE_ROWS", 50)
    rows = spark.range(4000).selectExpr("id as vec_id", "0 as label", "array(id) as vector").repartition(40)
    sample = H._sample(rows)
    assert sample.count() == 50
    assert "Filter" in sample._jdf.queryExecution().optimizedPlan().toString()
