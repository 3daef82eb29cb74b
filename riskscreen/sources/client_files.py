"""Uploaded client files in their original CSV form, read by header name.

Files come as rows with their whole text, so one job reads any number of them and a broken file never stops the others. Each
file is parsed in one task; its records leave the task in batches.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.functions.text import null_missing
from riskscreen.schemas import REQUIRED_COLUMNS

NO_HEADER = "The file has no header line."
OPEN_QUOTE = "A quoted field never ends."
LONG_RECORD = "A line has more fields than the header."

_BATCH_RECORDS = 10_000
_END = "end of the file"


class _Lines:
    """The lines of a text with their ends, then one more, which shows whether a quoted field was still open."""

    def __init__(self, text: str):
        self.lines, self.last = io.StringIO(text.removeprefix("\ufeff"), newline=""), ""

    def __iter__(self) -> Iterator[str]:
        for self.last in self.lines:
            yield self.last
        self.last = _END
        yield _END


def records(text: str) -> Iterator[list[str]]:
    """The records of a comma-separated text, blank lines left out. Raises ValueError if a quoted field never ends.

    A field that starts with a double quote may hold commas, line ends and doubled quotes. Other quotes are plain text.
    """
    csv.field_size_limit(sys.maxsize)
    lines = _Lines(text)
    for record in csv.reader(lines):
        if lines.last is _END:
            if record != [_END]:
                raise ValueError(OPEN_QUOTE)
        elif len(record) > 1 or (record and record[0].strip(" \t")) or '"' in lines.last:
            yield record


def file_problem(text: str) -> tuple[list[str] | None, str | None]:
    """The header, and why the file can't be read."""
    try:
        found = records(text)
        header = next(found, None)
        if header is None:
            return None, NO_HEADER
        # every record is looked at: a quote may stay open to the end
        longest = max(map(len, found), default=0)
        return header, LONG_RECORD if longest > len(header) else None
    except ValueError as error:
        return None, str(error)


def parse_client_files(files: DataFrame) -> DataFrame:
    """One row for each record, and one for each file with its header and problem. files: file_id, content.

    Records have a record_no from 0 and their fields by the columns of client files; `extras` holds all other fields in
    header order. Of columns with the same name the first counts. Empty fields, missing fields and missing-value tokens are
    null. A file with a problem has no records. A null content is an empty file.
    """
    fields = [pa.field(name, pa.string()) for name in REQUIRED_COLUMNS]
    texts = pa.list_(pa.string())
    schema = pa.schema([("file_id", pa.int64()), ("record_no", pa.int64()), *fields, ("extras", texts), ("header", texts), ("problem", pa.string())])
    names = schema.names

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for file_id, content in zip(part.column("file_id").to_pylist(), part.column("content")):
                text = content.as_py() or ""
                header, problem = file_problem(text)
                rows = [(file_id, None, *[None] * (len(fields) + 1), header, problem)]
                if problem is None:
                    own = [header.index(name) if name in header else None for name in REQUIRED_COLUMNS]
                    others = [k for k in range(len(header)) if k not in own]
                    found = records(text)
                    next(found)
                    for number, record in enumerate(found):
                        record += [None] * (len(header) - len(record))
                        rows.append((file_id, number, *[None if k is None else record[k] for k in own], [record[k] for k in others], None, None))
                        if len(rows) >= _BATCH_RECORDS:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    types = [f"{name} string" for name in REQUIRED_COLUMNS]
    parsed = files.select(F.col("file_id").cast("bigint"), "content").mapInArrow(run, ", ".join(["file_id bigint", "record_no bigint", *types, "extras array<string>", "header array<string>", "problem string"]))
    known = [null_missing(F.col(name)).alias(name) for name in REQUIRED_COLUMNS]
    return parsed.select("file_id", "record_no", *known, F.transform("extras", null_missing).alias("extras"), *names[-2:])


def read_clients_csv(files: DataFrame) -> DataFrame:
    """The client records of all readable files, as text. See :func:`parse_client_files`."""
    return parse_client_files(files).where("record_no is not null").drop("header", "problem")


def unreadable_files(files: DataFrame) -> DataFrame:
    """file_id and problem of the files that can't be read."""
    return parse_client_files(files).where("problem is not null").select("file_id", "problem")


def files_at(spark: SparkSession, path: str) -> DataFrame:
    """file_id (from 0, by path) and content of the file at a path, or of all files in a folder."""
    stored = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    ids = {row["path"]: k for k, row in enumerate(stored.select("path").distinct().orderBy("path").collect())}
    numbers = spark.createDataFrame(list(ids.items()), "path string, file_id bigint")
    return stored.join(F.broadcast(numbers), "path").select("file_id", "content")
