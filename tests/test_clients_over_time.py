"""Watchlist near misses and the client register, on made-up clients."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from riskscreen.operators.client_register import client_risk_register, update_register
from riskscreen.operators.near_misses import watchlist_near_misses
from riskscreen.operators.normalize import normalize_clients
from riskscreen.operators.screening import run_screening
from riskscreen.sources.watchlist import watchlist_load
from tests import builders as B


def _screened(spark, countries, listed, high_risk=()):
    lines = B.client_lines(spark, [(f"c{k}", "40", country, "yes", "1000", "1") for k, country in enumerate(countries)])
    entries = watchlist_load(B.watchlists(spark, [(1, listed, high_risk, B.T0)]))
    return run_screening(normalize_clients(lines), entries), entries


def test_near_misses(spark):
    listed = ("Côte Azul", "Lomaria", "Nord Land")
    high_risk = ("cote azul", "A b", "AB")
    countries = ["Côte Azul", "Côte  Azul", "COTE AZUL", "lomária", "Lomarias", None, "ab", "NordLand", "cote azul"]
    screened, entries = _screened(spark, countries, listed, high_risk)
    rows = watchlist_near_misses(screened, entries).collect()
    assert {(r.name, r.listed_country, r.is_sanctioned) for r in rows} == {
        ("c1", "Côte Azul", True), ("c2", "Côte Azul", True), ("c3", "Lomaria", True), ("c6", "A b", False), ("c7", "Nord Land", True),
    }
    assert all(r.matched_score >= r.weighted_score and r.country in countries for r in rows)
    assert {r.matched_status for r in rows if r.is_sanctioned} == {"BLOCKED"} and {r.status for r in rows} == {"APPROVED"}


def test_near_misses_of_repeated_and_empty_rows(spark):
    screened, entries = _screened(spark, ["lomaria", "", " ", None, "Lomaria", "Elsewhere"], ("Lomaria", "Lomaria"))
    assert sorted(r.name for r in watchlist_near_misses(screened.union(screened), entries).collect()) == ["c0", "c0"]
    assert watchlist_near_misses(screened.where("country is null"), entries).count() == 0


def _register(spark, path, batches):
    """The register after updates with these batches of uploads: (upload_id, day, names of its clients)."""
    for batch in batches:
        lines = [(u * 10 + k, u, n, "X", "BLOCKED" if u % 2 else "APPROVED", u, f"rating {u}") for u, _, names in batch for k, n in enumerate(names)]
        screened = spark.createDataFrame(lines, "row_id bigint, upload_id bigint, name string, country string, status string, weighted_score bigint, rag_rating string")
        uploads = spark.createDataFrame([(u, dt.datetime(2026, 1, day)) for u, day, _ in batch], "upload_id bigint, uploaded_at timestamp_ntz")
        update_register(screened, uploads, path)
    return {r.name: r for r in client_risk_register(spark, path).collect()}


def test_register_in_any_order(spark, scratch_dir):
    uploads = [(1, 5, ["Ann", "Bo", None]), (2, 5, ["Ann"]), (3, 1, ["Ann", "ann"])]
    whole = _register(spark, f"{scratch_dir}/whole", [uploads])
    ann = whole["Ann"]
    assert (ann.upload_id, ann.previous_rating, ann.score_change, ann.screenings, ann.times_blocked) == (2, "rating 1", 1, 3, 2)
    assert (ann.first_screened_at.day, ann.last_screened_at.day) == (1, 5)
    assert whole["Bo"].previous_rating is None and whole["Bo"].score_change is None and set(whole) == {"Ann", "Bo", "ann"}
    for number, order in enumerate(itertools.islice(itertools.permutations(uploads), 1, 6, 2)):
        # the first upload comes again at the end
        assert _register(spark, f"{scratch_dir}/{number}", [[upload] for upload in (*order, order[0])]) == whole


def test_unfinished_update_is_done_again(spark, scratch_dir):
    path = f"{scratch_dir}/register"
    before = _register(spark, path, [[(1, 1, ["Ann"])]])
    spark.range(2, 3).select(F.col("id").alias("upload_id")).write.parquet(f"{path}/version=1/uploads")
    assert {r.name: r for r in client_risk_register(spark, path).collect()} == before
    assert _register(spark, path, [[(2, 2, ["Ann"])]])["Ann"].screenings == 2


def test_update_screens_its_lines_once(spark, scratch_dir):
    screened = spark.sparkContext.accumulator(0)

    def screen(name):
        screened.add(1)
        return name

    lines = spark.range(20).selectExpr("id row_id", "id % 4 upload_id", "concat('client ', id % 5) name", "'X' country", "'APPROVED' status", "1L weighted_score", "'Low' rag_rating")
    uploads = spark.range(4).selectExpr("id upload_id", "timestamp_ntz'2026-01-01 00:00:00' uploaded_at")
    update_register(lines.withColumn("name", F.udf(screen, "string").asNondeterministic()("name")), uploads, f"{scratch_dir}/once")
    assert screened.value == 20
    assert client_risk_register(spark, f"{scratch_dir}/once").count() == 5
