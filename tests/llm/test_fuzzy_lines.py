"""Repeated lines: exact, nearly equal and different ones, and the edit distance against the plain table."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskscreen.llm.fuzzy_lines import _simhash, candidates, deduplicate_lines, edit_distance, edit_distances, find_lines
from tests.llm.corpora import ODD_TEXTS, documents, words


def _table(a, b):
    row = list(range(len(b) + 1))
    for k, x in enumerate(a, 1):
        last, row = row, [k]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@given(st.text("abc", max_size=20), st.text("abc", max_size=20))
def test_edit_distance(a, b):
    assert edit_distance(a.encode(), b.encode()) == _table(a, b)


@given(st.lists(st.tuples(st.text("abc", min_size=1, max_size=20), st.text("abc", min_size=1, max_size=20)), min_size=1, max_size=9), st.integers(0, 9))
def test_edit_distances_of_many_pairs(pairs, most):
    found = edit_distances([tuple(np.frombuffer(text.encode(), np.uint8) for text in pair) for pair in pairs], most)
    for (a, b), distance in zip(pairs, found):
        assert distance == _table(a, b) or min(distance, _table(a, b)) > most


def test_simhash_takes_the_majority_of_each_bit():
    hashes = np.random.default_rng(5).integers(0, 2**63, 1500, dtype=np.uint64)
    low, high = np.array([0, 7, 20, 500]), np.array([7, 12, 500, 1500])
    found = np.unpackbits(_simhash(hashes, low, high).view(np.uint8), axis=1)
    for line, (a, b) in enumerate(zip(low, high)):
        bits = np.unpackbits(hashes[a:b, None].view(np.uint8), axis=1)
        assert found[line, :64].tolist() == (2 * bits.sum(0, dtype=int) > b - a).astype(int).tolist()


def test_one_occurrence_stays(spark):
    rng = random.Random(4)
    lines = [" ".join(words(rng, 30)) for _ in range(8)]
    lines[2] += " first second"
    near = lines[1].upper() + " !!"  # equal but for case and punctuation
    reordered = lines[2].replace("first second", "second first")  # the same words, so the same SimHash
    texts = [*ODD_TEXTS, "\n".join(lines[:4]), f"{lines[5]}\n{near}\n\nshort line", f"{reordered}\nshort line\n{lines[6]}", lines[0], f"{lines[7]}\n{lines[7]}"]
    n = len(ODD_TEXTS)
    rows = {r.doc_id: r for r in deduplicate_lines(documents(spark, texts)).collect()}
    expected = dict(enumerate(texts)) | {n + 1: f"{lines[5]}\n\nshort line", n + 2: f"short line\n{lines[6]}", n + 3: "", n + 4: lines[7]}
    assert {k: r.text for k, r in rows.items()} == expected
    assert [rows[n + k].n_removed_lines for k in range(5)] == [0, 1, 1, 1, 1]
    assert rows[0].asDict().keys() == {*documents(spark, ["a"]).columns, "n_removed_lines"}
    assert deduplicate_lines(documents(spark, ["a"]).limit(0)).count() == 0


def test_no_near_line_is_missed(spark):
    """Lines with words replaced, added and dropped, up to the allowed edits and beyond, against a comparison of all pairs."""
    rng = random.Random(8)
    lines = []
    for size in [*range(5, 36), 60, 100]:
        line = [f"{word}{rng.choice('abcdefgh')}" for word in words(rng, size)]
        lines.append(line)
        for edits in (1, size // 5, size // 5, size // 5 + 1):
            near = list(line)
            for at in sorted(rng.sample(range(size), edits), reverse=True):
                near[at : at + 1] = rng.choice([["changed"], ["changed"], [], [near[at], "added"]])
            lines.append(near)
    rng.shuffle(lines)
    lines = [line for line in lines if len(line) >= 5]
    root = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if root[a] != root[b] and 5 * edit_distance(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b])):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = deduplicate_lines(documents(spark, [" ".join(line) for line in lines])).collect()
    assert {r.doc_id for r in rows if not r.n_removed_lines} == set(root)


def test_a_shared_word_pair_makes_no_candidates(spark):
    """Unlike lines often share two rare words by chance, seldom three."""
    rng = random.Random(3)
    common = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmno"]
    lines = [rng.sample(common, 30) for _ in range(100)]
    for line in lines[:2]:
        line[10:12] = ["rare", "pair"]
    docs = documents(spark, [" ".join(line) for line in [*lines, lines[5][:-1]]])
    found = candidates(docs, find_lines(docs, 5), 5, 80)
    assert found.select("node").distinct().count() == 2


def test_repeated_rows_are_one_document(spark):
    line = "one two three four five six seven"
    rows = deduplicate_lines(documents(spark, [line, line, line], [3, 3, None])).collect()
    assert sorted((r.doc_id or -1, r.text) for r in rows) == [(-1, line), (3, ""), (3, "")]
