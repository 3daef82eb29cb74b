"""Audit log: de-duplication per minute, append idempotence, listing order and export."""

from __future__ import annotations

import datetime as dt

from riskscreen import schemas
from riskscreen.operators import audit as A
from riskscreen.sources import audit_log
from riskscreen.sources.csv_files import read_csv_back


def attempts(spark, rows):
    """Audit attempts (made up) from (run_id, session, 'HH:MM:SS', file, blocked) tuples."""
    data = []
    for run_id, session, hms, file, blocked in rows:
        ts = dt.datetime.combine(dt.date(2026, 5, 4), dt.time.fromisoformat(hms))
        data.append((run_id, session, ts, "Ann", file, 10, 10 - blocked, blocked, 1, blocked * 10.0, 50000, 18, ts))
    return spark.createDataFrame(data, schemas.AUDIT_ATTEMPTS)


def test_first_record_per_session_file_and_minute(spark):
    df = attempts(
        spark,
        [
            (1, "s1", "10:00:05", "a.csv", 0),
            (2, "s1", "10:00:55", "a.csv", 1),
            (3, "s1", "10:01:00", "a.csv", 2),
            (4, "s2", "10:00:30", "a.csv", 0),
            (5, "s1", "10:00:05", "a.csv", 0),
            (1, "s1", "10:00:05", "a.csv", 0),
        ],
    )
    assert sorted(r["run_id"] for r in A.audit_dedup(df).collect()) == [1, 3, 4]


def test_append_creates_log_and_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/log"
    assert audit_log.audit_load(spark, path).count() == 0
    assert audit_log.audit_load(spark, path).schema == schemas.AUDIT_LOG
    kept = A.audit_dedup(attempts(spark, [(1, "s1", "10:00:05", "a.csv", 0), (3, "s1", "10:01:00", "a.csv", 2)]))
    audit_log.audit_append(spark, kept, path)
    audit_log.audit_append(spark, kept, path)
    assert sorted(r["run_id"] for r in audit_log.audit_load(spark, path).collect()) == [1, 3]
    more = A.audit_dedup(attempts(spark, [(7, "s9", "11:00:00", "b.csv", 1)]))
    audit_log.audit_append(spark, more, path)
    assert sorted(r["run_id"] for r in audit_log.audit_load(spark, path).collect()) == [1, 3, 7]


def test_history_and_trend_positions(spark):
    log = A.audit_dedup(
        attempts(spark, [(1, "s1", "10:00:05", "a", 0), (2, "s2", "10:00:05", "b", 3), (3, "s3", "09:00:00", "c", 1)])
    )
    hist = [(r["run_id"], r["position"], r["has_blocked"]) for r in A.audit_history(log).orderBy("position").collect()]
    assert hist == [(2, 1, True), (1, 2, False), (3, 3, True)]
    trend = [(r["run_id"], r["position"]) for r in A.audit_trend(log).orderBy("position").collect()]
    assert trend == [(3, 1), (1, 2), (2, 3)]


def test_positions_are_dense_over_many_partitions(spark):
    rows = [(i, f"s{i}", f"10:{i // 60 % 60:02d}:{i % 60:02d}", "f", i % 2) for i in range(1, 2001)]
    log = A.audit_dedup(attempts(spark, rows)).repartition(16)
    got = sorted((r["position"], r["run_id"]) for r in A.audit_trend(log).collect())
    assert got == [(i, i) for i in range(1, 2001)]


def test_summary_counts_exact_text(spark):
    df = attempts(spark, [(1, "s1", "10:00:05", "a", 2), (2, "s2", "10:00:05", "b", 3)])
    rows = df.collect()
    variants = spark.createDataFrame(
        [r.asDict() | {"analyst": name} for r, name in zip(rows, ["Ann", "ann "])], schemas.AUDIT_ATTEMPTS
    )
    s = A.audit_summary(A.audit_dedup(variants)).collect()[0].asDict()
    assert s == {"runs": 2, "total_clients": 20, "total_blocked": 5, "unique_analysts": 2}
    empty = A.audit_summary(spark.createDataFrame([], schemas.AUDIT_LOG)).collect()[0].asDict()
    assert empty == {"runs": 0, "total_clients": 0, "total_blocked": 0, "unique_analysts": 0}


def test_approx_summary_within_five_percent(spark):
    rows = [(i, f"s{i}", "10:00:00", "f", 0) for i in range(1, 5001)]
    df = attempts(spark, rows)
    named = spark.createDataFrame(
        [r.asDict() | {"analyst": f"analyst {r['run_id'] % 1234}"} for r in df.collect()], schemas.AUDIT_ATTEMPTS
    )
    est = A.audit_summary_approx(A.audit_dedup(named)).collect()[0]["unique_analysts"]
    assert abs(est - 1234) / 1234 <= 0.05


def test_export_round_trip(spark, scratch_dir):
    log = A.audit_dedup(attempts(spark, [(1, "s1", "10:00:05", "a, \"quoted\".csv", 0), (2, "s2", "10:00:06", "b.csv", 1)]))
    path = f"{scratch_dir}/{audit_log.audit_export_name(dt.date(2026, 5, 4))}"
    audit_log.audit_export_csv(log, path)
    back = read_csv_back(spark, path, schemas.AUDIT_EXPORT).collect()
    assert sorted((r["timestamp"], r["file_screened"]) for r in back) == [
        ("2026-05-04 10:00:05", 'a, "quoted".csv'),
        ("2026-05-04 10:00:06", "b.csv"),
    ]
    assert path.endswith("aml_audit_log_20260504")


def test_import_of_a_csv_log_is_idempotent(spark, scratch_dir):
    log = A.audit_dedup(attempts(spark, [(1, "s1", "10:00:05", "a.csv", 0), (2, "s2", "11:30:00", "b.csv", 3)]))
    csv_path = f"{scratch_dir}/{audit_log.audit_export_name(dt.date(2026, 5, 4))}"
    audit_log.audit_export_csv(log, csv_path)
    imported = audit_log.read_csv_log(spark, csv_path, "old")
    assert [(f.name, f.dataType) for f in imported.schema] == [(f.name, f.dataType) for f in schemas.AUDIT_LOG]
    stored = f"{scratch_dir}/log"
    audit_log.audit_append(spark, imported, stored)
    audit_log.import_csv_log(spark, csv_path, "old", stored)
    rows = sorted((r["timestamp"], r["file_screened"], r["blocked"]) for r in audit_log.audit_load(spark, stored).collect())
    assert rows == [
        (dt.datetime(2026, 5, 4, 10, 0, 5), "a.csv", 0),
        (dt.datetime(2026, 5, 4, 11, 30, 0), "b.csv", 3),
    ]


def test_import_of_a_growing_csv_log(spark, scratch_dir):
    """Made-up records, two of them equal: an import in two steps gives the same runs as one, and leaves other runs alone."""
    header = ",".join(schemas.AUDIT_EXPORT_COLUMNS)
    lines = [
        '2026-05-04 10:00:05,NA,"a, ""b"".csv",3,2,1,0,33.3,50000,18',
        '2026-05-04 10:00:05,NA,"a, ""b"".csv",3,2,1,0,33.3,50000,18',
        '2026-05-04 09:00:00, Ann ,"two\nlines.csv",0,0,0,0,0.0,50000,18',
        "2026-06-04 09:00:00,,c.csv,1,1,0,0,0.0,60000,21",
    ]
    own = A.audit_dedup(attempts(spark, [(1, "s1", "10:00:05", "a.csv", 0)]))
    for log in ("steps", "once"):
        audit_log.audit_append(spark, own, f"{scratch_dir}/{log}")
    for log, count in (("steps", 2), ("steps", 4), ("steps", 4), ("once", 4)):
        with open(f"{scratch_dir}/log.csv", "w", encoding="utf-8") as f:
            f.write("\n".join([header, *lines[:count]]) + "\n")
        audit_log.import_csv_log(spark, f"{scratch_dir}/log.csv", "old", f"{scratch_dir}/{log}")
    steps, once = (sorted(tuple(r) for r in audit_log.imported_runs(spark, f"{scratch_dir}/{log}", "old").collect()) for log in ("steps", "once"))
    assert steps == once
    assert [(r[0], r[2], r[3]) for r in steps] == [(0, None, 'a, "b".csv'), (1, None, 'a, "b".csv'), (2, " Ann ", "two\nlines.csv"), (3, None, "c.csv")]
    log = audit_log.audit_load(spark, f"{scratch_dir}/steps")
    assert log.count() == 5 and A.audit_history(log).count() == 5


def test_dedup_matches_plain_python_on_random_attempts(spark):
    """Random made-up attempts: reruns within a minute, several sessions, redelivered copies."""
    import random

    rng = random.Random(21)
    rows = []
    for run_id in range(1, 400):
        second = rng.randint(0, 600)
        hms = f"10:{second // 60:02d}:{second % 60:02d}"
        rows.append((run_id, rng.choice(["s1", "s2", "s3"]), hms, rng.choice(["a.csv", "b.csv", "A.csv"]), rng.randint(0, 3)))
    rows += rng.sample(rows, 40)
    df = attempts(spark, rows)
    best = {}
    for run_id, session, hms, file, _ in rows:
        key = (session, file, hms[:5])
        candidate = (hms, run_id)
        if key not in best or candidate < best[key]:
            best[key] = candidate
    expected = sorted(run_id for _, run_id in best.values())
    assert sorted(r["run_id"] for r in A.audit_dedup(df).collect()) == expected


def test_approx_summary_against_exact_on_stored_tables(spark, sf0001, odd_dir):
    from riskscreen.plans import catalog

    for tables in (sf0001, odd_dir):
        exact = catalog.audit_summary(spark, tables).collect()[0]
        approx = catalog.audit_summary_approx(spark, tables).collect()[0]
        assert (approx["runs"], approx["total_clients"], approx["total_blocked"]) == (
            exact["runs"], exact["total_clients"], exact["total_blocked"]
        )
        assert abs(approx["unique_analysts"] - exact["unique_analysts"]) <= 0.05 * exact["unique_analysts"]
