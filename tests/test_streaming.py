"""Streams over landing folders: late copies, restarts and late earlier audit records.

All lines and records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskscreen import schemas
from riskscreen.sources.watchlist import watchlist_load
from riskscreen.streaming import audit_dedup, screening, sources, upload_counts
from tests import builders as B


def land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_screening_stream_drops_late_copies_and_survives_restart(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    entries = watchlist_load(B.sample_watchlists(spark))
    first = B.client_lines(spark, B.SAMPLE_CLIENTS[:5])
    land(first, landing)

    def run():
        stream = sources.client_line_stream(spark, landing, files_per_batch=1)
        screening.start_screening_stream(stream, entries, out, ckpt).awaitTermination()

    run()
    assert spark.read.parquet(out).count() == 5
    # A redelivered copy of line 1 arrives later, with the rest of the file.
    late = B.client_lines(spark, B.SAMPLE_CLIENTS[5:], first_row_id=6).unionByName(first.limit(1))
    land(late, landing)
    run()
    run()
    result = spark.read.parquet(out)
    assert result.count() == 7
    assert result.select("row_id").distinct().count() == 7


def audit_rows(spark, rows):
    """Made-up audit records: (run_id, session, 'HH:MM:SS', file)."""
    data = []
    for run_id, session, hms, file in rows:
        ts = dt.datetime.combine(dt.date(2026, 5, 4), dt.time.fromisoformat(hms))
        data.append((run_id, session, ts, "Ann", file, 10, 9, 1, 0, 10.0, 50000, 18, ts))
    return spark.createDataFrame(data, schemas.AUDIT_ATTEMPTS)


def test_audit_stream_lets_a_late_earlier_record_replace_the_kept_one(spark, scratch_dir):
    landing, changes, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/changes", f"{scratch_dir}/ckpt"

    def run():
        stream = sources.audit_record_stream(spark, landing, files_per_batch=1)
        audit_dedup.start_audit_dedup_stream(stream, changes, ckpt).awaitTermination()

    land(audit_rows(spark, [(2, "s1", "10:00:55", "a.csv"), (3, "s1", "10:01:00", "a.csv")]), landing)
    run()
    assert sorted(r["run_id"] for r in audit_dedup.stored_log(spark, changes).collect()) == [2, 3]
    land(audit_rows(spark, [(1, "s1", "10:00:05", "a.csv"), (1, "s1", "10:00:05", "a.csv")]), landing)
    run()
    assert sorted(r["run_id"] for r in audit_dedup.stored_log(spark, changes).collect()) == [1, 3]


def test_upload_count_stream_counts_each_line_once(spark, scratch_dir):
    landing, changes, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/changes", f"{scratch_dir}/ckpt"
    entries = watchlist_load(B.sample_watchlists(spark))
    uploads = B.uploads(spark, [(1, "f.csv", "s", "Ann", B.T0, 50000, 18, B.FULL_HEADER)])
    lines = B.client_lines(spark, B.SAMPLE_CLIENTS)

    def run():
        stream = sources.client_line_stream(spark, landing, files_per_batch=1)
        upload_counts.start_upload_count_stream(stream, lambda: uploads, entries, changes, ckpt).awaitTermination()

    land(lines.limit(4), landing)
    run()
    land(lines.unionByName(lines.limit(2)), landing)
    run()
    row = upload_counts.current_counts(spark, changes).collect()[0].asDict()
    assert row == {"upload_id": 1, "total_clients": 7, "approved": 2, "blocked": 5, "high_critical": 1}


def test_lines_of_a_later_registered_upload_are_counted_once_it_exists(spark, scratch_dir):
    landing, changes, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/changes", f"{scratch_dir}/ckpt"
    entries = watchlist_load(B.sample_watchlists(spark))
    registered = [B.uploads(spark, [(1, "f.csv", "s", "Ann", B.T0, 50000, 18, B.FULL_HEADER)])]

    def run():
        stream = sources.client_line_stream(spark, landing, files_per_batch=1)
        upload_counts.start_upload_count_stream(stream, lambda: registered[0], entries, changes, ckpt).awaitTermination()

    land(B.client_lines(spark, B.SAMPLE_CLIENTS[:3], upload_id=1), landing)
    land(B.client_lines(spark, B.SAMPLE_CLIENTS[3:], upload_id=2, first_row_id=10), landing)
    run()
    assert {r["upload_id"]: r["total_clients"] for r in upload_counts.current_counts(spark, changes).collect()} == {1: 3}
    registered[0] = B.uploads(
        spark,
        [(1, "f.csv", "s", "Ann", B.T0, 50000, 18, B.FULL_HEADER), (2, "g.csv", "s", "Ann", B.T0, 50000, 18, B.FULL_HEADER)],
    )
    land(B.client_lines(spark, B.SAMPLE_CLIENTS[:1], upload_id=1), landing)
    run()
    assert {r["upload_id"]: r["total_clients"] for r in upload_counts.current_counts(spark, changes).collect()} == {1: 3, 2: 4}


def test_a_lost_snapshot_of_waiting_lines_stops_the_stream(spark, scratch_dir):
    line = B.client_lines(spark, B.SAMPLE_CLIENTS[:1])
    with pytest.raises(AnalysisException):
        upload_counts._pending_before(spark, f"{scratch_dir}/lost", 3, line.schema)
    assert upload_counts._pending_before(spark, f"{scratch_dir}/lost", 0, line.schema).count() == 0


def test_bounded_dedup_state_drops_copies_within_the_window(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    entries = watchlist_load(B.sample_watchlists(spark))
    lines = B.client_lines(spark, B.SAMPLE_CLIENTS)
    land(lines.unionByName(lines.limit(3)), landing)
    stream = sources.client_line_stream(spark, landing, files_per_batch=1)
    screening.start_screening_stream(stream, entries, out, ckpt, max_lateness="1 day").awaitTermination()
    result = spark.read.parquet(out)
    assert result.count() == 7 and result.select("row_id").distinct().count() == 7


def test_audit_records_count_however_late_they_arrive(spark, scratch_dir):
    landing, changes, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/changes", f"{scratch_dir}/ckpt"

    def run():
        stream = sources.audit_record_stream(spark, landing, files_per_batch=1)
        audit_dedup.start_audit_dedup_stream(stream, changes, ckpt).awaitTermination()

    land(audit_rows(spark, [(2, "s1", "10:00:55", "a.csv"), (3, "s1", "10:01:00", "a.csv")]), landing)
    run()
    land(audit_rows(spark, [(1, "s1", "10:00:05", "a.csv")]), landing)
    run()
    assert sorted(r["run_id"] for r in audit_dedup.stored_log(spark, changes).collect()) == [1, 3]
    much_later = audit_rows(spark, [(5, "s1", "10:00:00", "a.csv")]).withColumn("timestamp", F.expr("timestamp + interval 30 days"))
    land(much_later, landing)
    run()
    land(audit_rows(spark, [(4, "s1", "10:02:00", "a.csv")]), landing)
    run()
    assert sorted(r["run_id"] for r in audit_dedup.stored_log(spark, changes).collect()) == [1, 3, 4, 5]
