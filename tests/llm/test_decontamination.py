"""Leaked benchmark passages: whole, reordered and partial ones, and greedy tiling by hand."""

from __future__ import annotations

import random

from riskscreen.llm import decontamination
from riskscreen.llm.decontamination import leaked_passages, tiled
from tests.llm.corpora import ODD_TEXTS, documents, words


def test_whole_reordered_and_partial_passages(spark, monkeypatch):
    rng = random.Random(5)
    passages = [words(rng, 40) for _ in range(6)]
    benchmark = spark.createDataFrame([(k, " ".join(p)) for k, p in enumerate(passages)] + [(9, None), (10, "a b")], "item_id bigint, text string")
    filler = " ".join(words(rng, 80))
    shuffled = passages[1][20:] + passages[1][:10] + ["between"] + passages[1][10:20]
    texts = [*ODD_TEXTS, filler, f"{filler} {' '.join(passages[0]).upper()}! {filler}", " ".join(shuffled), " ".join(passages[2][:15]), f"{' '.join(passages[3])}\n{' '.join(passages[4])}"]
    n = len(ODD_TEXTS)
    expected = {n + 1: [0], n + 2: [1], n + 4: [3, 4]}
    for block in (decontamination.BLOCK_BYTES, 300):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        rows = leaked_passages(documents(spark, texts), benchmark).collect()
        assert {r.doc_id: r.item_ids for r in rows if not r.clean} == expected
        assert len(rows) == len(texts)
    assert leaked_passages(documents(spark, texts), benchmark.limit(0)).where("not clean").count() == 0
    assert leaked_passages(documents(spark, texts).limit(0), benchmark).count() == 0


def test_longer_tiles_go_first():
    # the second stretch overlaps the first in the passage by 3 words; 4 of its 7 words are left
    assert tiled([(10, 0, 0), (7, 50, 7)], least=4) == 14
    assert tiled([(10, 0, 0), (7, 50, 7)], least=5) == 10
    assert tiled([], least=5) == 0


def test_short_items_are_found_as_whole_texts(spark):
    items = spark.createDataFrame([(1, "Three words here"), (2, "three, words: here!"), (3, "one"), (4, ""), (5, None)], "item_id bigint, text string")
    texts = ["three words HERE.", "so three words here", "one", "", None, "one two three words here"]
    rows = leaked_passages(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [r.item_ids for r in rows] == [[1, 2], [], [3], [], [], []]
