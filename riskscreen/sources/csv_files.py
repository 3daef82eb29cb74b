"""Result CSV files, written and read back.

The CSV options are chosen so that text survives a round trip: quotes are
escaped by doubling, values are not trimmed, nulls are empty fields and empty
strings are quoted.
"""

from __future__ import annotations

import csv
import io
import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskscreen.session import mounted_folder, run_together

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    order_by: list[str] | None = None,
    also: dict[str, Column] | None = None,
) -> None:
    """Write ``df`` as UTF-8 CSV part files with a header line, replacing ``path``.

    With ``partition_by``, rows are first range-partitioned on the partition
    columns (then ``order_by``), so each task writes a contiguous run of
    partition values: about one file per value instead of one per task and
    value, and a very large value is split over several tasks.

    ``also`` names further folders, each for the rows that meet its condition.
    Partitioned folders on mounted disks are all written in one pass over the rows.
    """
    conditions = {path: F.lit(True)} | (also or {})
    if partition_by:
        keys = [*partition_by, *(order_by or [])]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        folders = [mounted_folder(df.sparkSession, place) for place in conditions]
        if all(folders) and all(isinstance(df.schema[name].dataType, T.IntegralType) for name in partition_by):
            _write_small_files(df, conditions, folders, partition_by)
            return
    elif order_by:
        df = df.orderBy(*order_by)

    def write(place: str, condition: Column) -> None:
        writer = df.filter(condition).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.csv(place)

    run_together(*[partial(write, *item) for item in conditions.items()])


def _write_small_files(df: DataFrame, conditions: dict[str, Column], folders: list[str], partition_by: list[str]) -> None:
    """What ``partitionBy(...).csv(path)`` writes, for rows sorted by whole-number partition columns and mounted disks.

    Hadoop's client for such disks starts several processes to set the permissions of each file, which takes far longer than
    writing a small file. So Spark formats the lines and the tasks write them. Spark also clears each path first and marks the
    end. A file gets its name once it is complete, and a repeated task replaces its own files. ``conditions`` says for each
    path which rows it gets; ``folders`` has the paths as plain folder names.
    """
    columns = [name for name in df.columns if name not in partition_by]
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    first_line = header.getvalue().encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"part-{TaskContext.get().partitionId():05d}.csv", 0
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for place, own in groupby(rows, itemgetter(0)):
            files = {}
            with ExitStack() as opened:
                for _, line, *chosen in own:
                    for folder in compress(folders, chosen):
                        if folder not in files:
                            os.makedirs(f"{folder}/{place}", exist_ok=True)
                            files[folder] = opened.enter_context(open(f"{folder}/{place}/.{name}.{uuid.uuid4().hex}", "wb"))
                            files[folder].write(first_line)
                        files[folder].write(line)
            for folder, file in files.items():
                os.replace(file.name, f"{folder}/{place}/{name}")
            count += len(files)
        yield pa.RecordBatch.from_pydict({"files": [count]})

    values = [F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for name in partition_by]
    line = F.concat(F.to_csv(F.struct(*columns), CSV_WRITE_OPTIONS), F.lit("\n")).cast("binary")
    chosen = [condition.alias(f"chosen_{number}") for number, condition in enumerate(conditions.values())]
    nothing = df.sparkSession.createDataFrame([], df.schema).write.partitionBy(*partition_by)
    for path in conditions:
        nothing.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path)
    df.select(F.concat_ws("/", *values).alias("place"), line.alias("line"), *chosen).mapInArrow(run, "files bigint").agg(F.sum("files")).collect()
    for path in conditions:
        nothing.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").csv(path)


# Marker for "no value" when reading files written by write_csv: unquoted
# empty fields (nulls) read as null, quoted empty fields ("") as "".
_READ_NULL_MARKER = "\u0000null\u0000"


def read_csv_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by :func:`write_csv` with their schema (quoted newlines allowed)."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )
