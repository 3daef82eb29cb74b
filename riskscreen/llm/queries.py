"""The operators of this package applied to stored tables: one function of (spark, tables folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm import (
    byte_pairs,
    context_trees,
    decontamination,
    fuzzy_lines,
    language_id,
    near_duplicates,
    quality_grades,
    quality_trees,
    repeated_passages,
    secret_scan,
)

#: Grades for quality_grades: toxic text, poor text, good text.
GRADES = 3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def share(modulus: int) -> Column:
    """The remainder that deals documents into shares by their id; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus, F.lit(-1))


def ratings(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic documents, 1 for others of poor quality, 2 for good ones."""
    grade = F.when(F.col("toxic") > 0, 0).when(F.col("quality") <= 0, 1).when(F.col("quality") > 0, 2)
    return labels.select("doc_id", grade.alias("grade"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every text under word counts and under a context-tree model of its bytes.

    Both learn from four of five shares of the documents; the other share shows how well they predict new text.
    """
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", (share(5) == 1).alias("held_out"))
    learned = documents.where("not held_out")
    counts = context_trees.word_counts(learned)
    return context_trees.score(documents, counts, context_trees.fit(learned))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains, whole or with their parts in another order."""
    return decontamination.leaked_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def graded_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, its probability of being good, and whether it is kept."""
    documents = read(spark, tables_dir, "documents")
    grading = quality_grades.fit(documents, ratings(read(spark, tables_dir, "labels")), GRADES)
    graded = quality_grades.grade(documents, grading)
    good = F.element_at("reach", GRADES - 1)
    return graded.select("doc_id", "expected_grade", F.element_at("reach", 1).alias("p_not_toxic"), good.alias("p_good"), (good >= 0.5).alias("kept"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats in stretches of 200 bytes or more, and a digest of what is left."""
    left = repeated_passages.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 % or more."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), words=4, percent=80)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat, exactly or nearly, a line kept elsewhere."""
    return fuzzy_lines.deduplicate_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))


def statistical_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and the verdict of the fitted trees."""
    documents = read(spark, tables_dir, "documents")
    judged = quality_trees.judge(documents, quality_trees.fit(documents, read(spark, tables_dir, "labels")))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*base, "probability")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of secrets in every document, with counts and a digest of those that the base rules find."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = secret_scan.listed(F.filter("spans", lambda s: s["kind"].isin(kinds)))
    return found.select("doc_id", *map(count, kinds), F.sha2(base, 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four shares of the documents with a known language."""
    documents = read(spark, tables_dir, "documents")
    learned = documents.select("doc_id", "text", "lang").where(share(4) != 2)
    identified = language_id.identify(documents, language_id.fit(learned))
    return identified.select("doc_id", (share(4) == 2).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the bytes decoded from them."""
    ranks = byte_pairs.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_pairs.decode(byte_pairs.encode(read(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
