"""Corpus preparation in five stages, from raw documents to token ids.

Each stage reads what its predecessor kept. All but the last return the columns of documents:

1. quality: documents that the grading rejects go;
2. lines: of lines that repeat exactly or nearly, one occurrence stays; a document left without text goes;
3. near duplicates: one document of each group stays;
4. benchmark: documents that contain a benchmark passage go;
5. tokens: the texts are encoded to token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm import byte_pairs, decontamination, fuzzy_lines, near_duplicates, quality_grades
from riskscreen.llm.fuzzy_lines import row_key
from riskscreen.llm.linking import stored
from riskscreen.llm.queries import GRADES, ratings, read


def _keyed(documents: DataFrame) -> DataFrame:
    """doc_id and text, with a key of both as the id: a verdict then holds for its own row, whatever ids are null or repeat."""
    return documents.select(row_key().alias("doc_id"), "text")


def _only(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """row (its key) and document (all its columns) for the rows whose key is among the kept ones."""
    rows = documents.select(row_key(), F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"))
    return rows.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of the best grade is at least one half. Equal rows all stay or all go."""
    grading = quality_grades.fit(docs, ratings(read(spark, sf_dir, "labels")), GRADES)
    good = F.element_at("reach", GRADES - 1) >= 0.5
    # the whole row stands for the id and comes back with its verdict: no join, so no text is shuffled
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc_id"), "text")
    return quality_grades.grade(rows, grading).where(good).select("doc_id.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that lose all their text go."""
    left = fuzzy_lines.deduplicate_lines(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.where("n_removed_lines = 0 or trim(text) <> ''").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; of equal rows one. Null ids come last."""
    ranked = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row_key())
    kept = near_duplicates.near_duplicates(docs.select(ranked.alias("doc_id"), "text")).where("kept").select("doc_id.row")
    return _only(docs, kept.withColumnRenamed("row", "doc_id")).dropDuplicates(["row"]).select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage. Equal rows all stay or all go."""
    leaks = decontamination.leaked_passages(_keyed(docs), read(spark, sf_dir, "benchmark"))
    return _only(docs, leaks.where("clean")).select("document.*")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids of each document, by the rank file in the folder that TOKENIZER_DIR names."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.encode(docs, ranks)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("byte-pair encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
