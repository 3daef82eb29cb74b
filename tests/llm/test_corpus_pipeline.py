"""The corpus stages one by one and as a whole, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.corpora import words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, document string, n_removed_lines int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "xx", None, None if t is None else len(t), 5, "d", 0) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Tables of good and poor documents, and a passage of the benchmark."""
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [" ".join(words(rng, 60)) for _ in range(60)]
    poor = [" ".join(rng.choices(["buy", "now", "cheap", "pills", "click"], k=60)) for _ in range(60)]
    passage = " ".join(words(rng, 30, "be du fa gi ho"))
    labels = [(k, 1, 0) for k in range(60)] + [(100 + k, 0, k % 2) for k in range(60)]
    _docs(spark, [*enumerate(good), *enumerate(poor, 100)]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, good, poor, passage


def _kept(df):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in df.collect())


def test_quality_judges_each_row(spark, corpus):
    folder, good, poor, _ = corpus
    docs = _docs(spark, [*enumerate(good), *enumerate(poor, 100), (None, good[0]), (None, poor[0]), (7, poor[1])])
    kept = pipeline.good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _kept(kept) == sorted([*enumerate(good), (-1, good[0])])


def test_quality_shuffles_no_text(spark, corpus):
    folder, good, *_ = corpus
    plan = pipeline.good_quality(spark, _docs(spark, [*enumerate(good)]), folder)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_quality_hands_only_the_text_to_python(spark, corpus):
    folder, good, *_ = corpus
    plan = pipeline.good_quality(spark, _docs(spark, [*enumerate(good)]), folder)._jdf.queryExecution().executedPlan().toString()
    # rows that pass through Python are copied into its buffers, there and back
    assert "MapInArrow" not in plan and plan.count("ArrowEvalPython") == 1


def test_texts_without_repeated_lines_are_made_once(spark, corpus):
    folder, good, *_ = corpus
    plan = pipeline.without_repeated_lines(spark, _docs(spark, [*enumerate(good)]), folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("== Initial Plan ==")[0].count("ArrowEvalPython") == 1


def test_lines_without_a_text_go(spark, corpus):
    folder, good, *_ = corpus
    docs = _docs(spark, [(1, f"{good[0]}\n{good[1]}"), (2, good[1]), (2, good[2]), (None, None), (3, "")])
    kept = pipeline.without_repeated_lines(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {
        (1, f"{good[0]}\n{good[1]}", len(good[0]) + len(good[1]) + 1), (2, good[2], len(good[2])), (None, None, None), (3, "", 0),
    }


def test_one_near_duplicate_stays(spark, corpus):
    folder, good, *_ = corpus
    near = good[0] + " more"
    docs = _docs(spark, [(5, near), (4, good[0]), (4, good[0]), (None, good[0]), (None, good[1]), (None, good[1]), (6, good[2]), (6, good[3]), (8, None)])
    kept = pipeline.without_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(4, good[0]), (None, good[1]), (6, good[2]), (6, good[3]), (8, None)}
    assert kept.count() == 5


def test_leaks_go_by_row(spark, corpus):
    folder, good, _, passage = corpus
    docs = _docs(spark, [(1, good[0]), (1, f"{good[1]} {passage}"), (None, passage), (None, good[2]), (2, None)])
    assert {(r.doc_id, r.text) for r in pipeline.without_benchmark(spark, docs, folder).collect()} == {(1, good[0]), (None, good[2]), (2, None)}


def test_whole_run(spark, corpus):
    folder, good, *_ = corpus
    tokens = pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in tokens) == list(range(60))
    assert all(r.n_tokens > 0 for r in tokens)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_empty_table(spark, corpus, stage):
    assert stage(spark, _docs(spark, [(1, "a")]).limit(0), corpus[0]).count() == 0
