"""The command-line entry point."""

from __future__ import annotations

from riskscreen.__main__ import main, query_names


def test_lists_queries(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "run_screening" in names and "screening_job" in names and names == sorted(names)
    assert names == query_names()


def test_query_writes_parquet(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/summary"
    assert main(["query", "screening_summary", "--tables", sf0001, "--out", out]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row["approved"] + row["blocked"] == row["total_clients"]


def test_runs_a_job(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/batch"
    assert main(["batch-decisions-job", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(f"{out}/decision_totals").count() > 0


def test_screen_one_file(spark, scratch_dir, capsys):
    """A made-up file and watchlist, with thresholds and analyst from the command line."""
    with open(f"{scratch_dir}/clients.csv", "w", encoding="utf-8") as f:
        f.write("name,age,country,is_verified,transaction_amount,risk_score\nWren,41,Norway,True,900,1\nJuno,20,Chile,True,90,1\n")
    with open(f"{scratch_dir}/list.json", "w", encoding="utf-8") as f:
        f.write('{"sanctioned_countries": [{"country": "Norway"}], "high_risk_countries": []}')
    out = f"{scratch_dir}/run"
    assert main(["screen-file", f"{scratch_dir}/clients.csv", "--watchlist", f"{scratch_dir}/list.json", "--min-age", "21", "--analyst", "Ann", "--out", out]) == 0
    assert "Clients screened: 2" in capsys.readouterr().out
    assert {r.name: r.decision.split(":")[1][:11] for r in spark.read.parquet(f"{out}/screened").collect()} == {"Wren": " Sanctioned", "Juno": " Underage ("}
    assert [r.analyst for r in spark.read.parquet(f"{out}/audit_log").collect()] == ["Ann"]
