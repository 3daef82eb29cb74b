"""CSV exports read back to exactly the exported rows, odd text included."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskscreen.plans import jobs
from riskscreen.plans.inputs import Inputs
from riskscreen.sources import csv_files, exports
from riskscreen.sources.csv_files import read_csv_back

SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("weighted_score", T.LongType()),
        T.StructField("rag_rating", T.StringType()),
        T.StructField("decision", T.StringType()),
    ]
)

# Made-up names chosen to stress CSV quoting.
ODD_ROWS = [
    ("Smith, Jones & Co", "Iran", 58, "Medium", "BLOCKED: Sanctioned country (Iran)"),
    ('The "Best" Trust', None, 2, "Low", "APPROVED"),
    ("  padded  ", "  ", 3, "Low", "APPROVED"),
    ("multi\nline", "Lómaria", 61, "High", "BLOCKED: KYC not verified"),
    ("", "Cuba", 40, "Medium", "BLOCKED: Sanctioned country (Cuba)"),
    (None, "Ström", -3, "Low", "APPROVED"),
    ("back\\slash", "x", 0, "Low", "APPROVED"),
]


def test_results_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    run = dt.datetime(2026, 6, 30, 23, 5, 9)
    path = exports.export_results_csv(df, scratch_dir, run)
    assert path.endswith("aml_results_20260630_230509")
    back = sorted(read_csv_back(spark, path, SCHEMA).collect(), key=str)
    assert back == sorted(spark.createDataFrame(ODD_ROWS, SCHEMA).collect(), key=str)


def test_blocked_export_keeps_only_blocked(spark, scratch_dir):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    path = exports.export_blocked_csv(df, scratch_dir, dt.datetime(2026, 1, 2, 3, 4, 5))
    assert path.endswith("aml_blocked_20260102_030405")
    assert sorted(r["name"] for r in read_csv_back(spark, path, SCHEMA).collect()) == ["", "Smith, Jones & Co", "multi\nline"]


def test_decisions_layouts(spark, scratch_dir):
    """Made-up decided lines in the batch and the display layouts."""
    decided = spark.createDataFrame(
        [("Wren", "Norway", 1.0, "APPROVED"), ("Juno", "Chile", None, "BLOCKED: KYC not verified")],
        "name string, country string, risk_score double, decision string",
    )
    assert exports.decision_records(decided).columns == ["name", "country", "risk_score", "decision"]
    assert exports.decision_records(decided, "display").columns == ["Name", "Country", "Decision"]
    path = exports.export_decisions_csv(decided, f"{scratch_dir}/display", layout="display")
    part = next(p for p in Path(path).glob("part-*.csv") if p.stat().st_size)
    header = part.read_text(encoding="utf-8").splitlines()[0]
    assert header == "Name,Country,Decision"


def _texts(path):
    """The text of each folder's files in the order of their names."""
    folders = {file.parent.name for file in Path(path).rglob("part-*.csv")}
    return {name: [file.read_text(encoding="utf-8") for file in sorted(Path(path, name).glob("part-*.csv"))] for name in folders}


def test_folders_on_a_mounted_disk_equal_those_of_spark(spark, scratch_dir, monkeypatch):
    """One CSV file for each number, written by the tasks, has the same bytes, and a repeat leaves no older folder."""
    rows = [(k % 3 or None, k, *row) for k, row in enumerate(ODD_ROWS)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("place", T.LongType()), *SCHEMA]))
    path = f"{scratch_dir}/small files"
    csv_files.write_csv(df.withColumn("upload_id", F.lit(7)), path, ["upload_id"], ["place"])
    assert set(_texts(path)) == {"upload_id=7"}
    csv_files.write_csv(df, path, ["upload_id"], ["place"])
    assert Path(path, "_SUCCESS").exists() and not list(Path(path).rglob("*/.part*"))
    monkeypatch.setattr(csv_files, "mounted_folder", lambda spark, path: None)
    csv_files.write_csv(df, f"{scratch_dir}/by_spark", ["upload_id"], ["place"])
    assert _texts(path) == _texts(f"{scratch_dir}/by_spark") and len(_texts(path)) == 3


def test_further_folders_hold_the_rows_of_their_condition(spark, scratch_dir, monkeypatch):
    """The same bytes from the tasks and from Spark; a number without such rows, or a decision without a value, gives none."""
    rows = [(k % 3, k, *row) for k, row in enumerate([*ODD_ROWS, (None,) * 5])]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("place", T.LongType()), *SCHEMA]))
    for by in ("tasks", "spark"):
        csv_files.write_csv(df, f"{scratch_dir}/{by}/all", ["upload_id"], ["place"], also={f"{scratch_dir}/{by}/blocked": exports.is_blocked()})
        monkeypatch.setattr(csv_files, "mounted_folder", lambda spark, path: None)
    csv_files.write_csv(df.filter(exports.is_blocked()), f"{scratch_dir}/alone", ["upload_id"], ["place"])
    assert _texts(f"{scratch_dir}/tasks/all") == _texts(f"{scratch_dir}/spark/all") and len(_texts(f"{scratch_dir}/tasks/all")) == 3
    assert _texts(f"{scratch_dir}/tasks/blocked") == _texts(f"{scratch_dir}/spark/blocked") == _texts(f"{scratch_dir}/alone") != {}
    assert Path(scratch_dir, "tasks/blocked/_SUCCESS").exists()


def test_screening_exports_share_one_pass(spark, sf0001, scratch_dir, monkeypatch):
    """The job reads its screened rows once to find the ranges and once to write both exports."""
    made, own = spark.sparkContext.accumulator(0), jobs.write_csv

    @F.udf("string")
    def counted(name):
        made.add(1)
        return name

    monkeypatch.setattr(jobs, "write_csv", lambda df, *args, **more: own(df.withColumn("name", counted("name")), *args, **more))
    inputs = Inputs(spark, sf0001)
    screened = jobs.screening_job(spark, inputs.check_lines, inputs.uploads, inputs.entries, f"{scratch_dir}/job")
    assert 0 < made.value <= 2 * screened.count()


def test_small_files_start_no_processes(spark, scratch_dir):
    """Setting the permissions of files through processes took most of the time of an export with many small files."""
    df = spark.range(300).select(F.col("id").alias("upload_id"), F.lit("Wren").alias("name"))
    csv_files.write_csv(df, f"{scratch_dir}/many", ["upload_id"])
    assert len(list(Path(scratch_dir, "many").rglob("part-*.csv"))) == 300
    assert not list(Path(scratch_dir, "many").rglob("upload_id=*/.*.crc"))
