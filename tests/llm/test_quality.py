"""The two quality classifiers: text statistics against plain Python, held-out accuracy, monotonic trees."""

from __future__ import annotations

import random
import re

import numpy as np

from riskscreen.llm import quality_grades, quality_trees
from tests.llm.corpora import documents, mixed_texts, words


def _counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return (len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_python(spark):
    texts = mixed_texts() + ["a b c a b c a", "x y z x y", "| a | a | a | a |\n\n| b\n| b", "#*$%&|<>", "a a a a", " a\na\n a\n"]
    rows = quality_trees.statistics(documents(spark, texts)).collect()
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _counts(texts[row.doc_id]), texts[row.doc_id]


def test_trees_learn_and_keep_their_signs():
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, (3000, 3))
    good = ((x[:, 0] < 0.6) & (x[:, 1] > 0.2)) ^ (rng.uniform(0, 1, 3000) < 0.05)
    trees = quality_trees.fit_trees(x[:2000], good[:2000].astype(float), [-1, 1, 0])
    assert ((trees.probability(x[2000:]) > 0.5) == good[2000:]).mean() > 0.9
    for feature, sign in ((0, -1), (1, 1)):
        grid = np.repeat(x[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        steps = np.diff(trees.probability(grid).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-12).all()


def _graded(spark, seed, n):
    """Made-up texts: grade 0 holds an insult made up for the test, grade 1 shouts, grade 2 is plain."""
    rng = random.Random(seed)
    texts, grades = [], []
    for _ in range(n):
        own, grade = words(rng, rng.randint(30, 200)), rng.choice([0, 1, 2, 2, 2])
        if grade == 0:
            for _ in range(4):
                own.insert(rng.randrange(len(own)), "zonkhead" + rng.choice(["", "ka", "lo"]))
        texts.append(" ".join(own).upper() + "!!" if grade == 1 else " ".join(own))
        grades.append(grade)
    return documents(spark, texts), grades


def test_grades_on_held_out_texts(spark):
    docs, grades = _graded(spark, 1, 1000)
    ratings = spark.createDataFrame([*enumerate(grades), (None, 1), (3, None)], "doc_id bigint, grade int")
    grading = quality_grades.fit(docs, ratings, 3)
    assert (np.diff(grading.thresholds) > 0).all()
    unseen, expected = _graded(spark, 2, 300)
    rows = {r.doc_id: r for r in quality_grades.grade(unseen, grading).collect()}
    assert sum((rows[k].reach[1] >= 0.5) == (g == 2) for k, g in enumerate(expected)) >= 270
    assert all(r.reach[0] >= r.reach[1] and abs(sum(r.reach) - r.expected_grade) < 1e-9 for r in rows.values())


def test_without_labels_or_documents(spark):
    docs = documents(spark, mixed_texts(n=5))
    none = spark.createDataFrame([], "doc_id bigint, grade int, quality int")
    assert quality_grades.grade(docs, quality_grades.fit(docs, none, 3)).count() == docs.count()
    trees = quality_trees.fit(docs, none)
    assert {r.probability for r in quality_trees.judge(docs, trees).collect()} == {0.5}
    assert quality_trees.judge(docs.limit(0), trees).count() == 0
