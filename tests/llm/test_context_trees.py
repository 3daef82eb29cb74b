"""Context-tree scores: word counts against plain Python, a true distribution over bytes, and better than word counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskscreen.llm import context_trees
from tests.llm.corpora import documents, mixed_texts, words


def _tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("frequent", [context_trees.FREQUENT_WORDS, 20, 0])
def test_base_scores_match_plain_python(spark, monkeypatch, frequent):
    monkeypatch.setattr(context_trees, "FREQUENT_WORDS", frequent)
    texts = mixed_texts()
    docs = documents(spark, texts).selectExpr("*", "doc_id % 3 = 0 held_out")
    learned = docs.where("not held_out")
    rows = {r.doc_id: r for r in context_trees.score(docs, context_trees.word_counts(learned), context_trees.fit(learned)).collect()}
    counts = Counter(t for k, text in enumerate(texts) if k % 3 for t in _tokens(text))
    n, v = sum(counts.values()), len(counts)
    for k, text in enumerate(texts):
        own = _tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert rows[k].base_score == pytest.approx(base) and rows[k].score < 0


def test_bytes_have_probabilities_that_add_up(spark):
    model = context_trees.fit(documents(spark, mixed_texts()))
    rng = np.random.default_rng(1)
    seen = [int.from_bytes(c, "big") for c in (b"ka lo", b"\n" * 5, b"mi ne", b"zzzzz")]
    contexts = {*seen, *rng.integers(0, 2**40, 5).tolist()}
    strings = spark.createDataFrame([(context << 8 | byte,) for context in contexts for byte in range(256)], "key bigint")
    sums = Counter()
    for row in model.estimated(strings).collect():
        sums[row.key >> 8] += 10.0**row.log10
    assert sums == {context: pytest.approx(1, abs=1e-4) for context in contexts}


def _plain_scores(learned, texts):
    """Context-tree weighting in plain Python: log10 probability of each text."""

    def strings(text):
        padded = "\n" * 5 + " ".join(text.split()) + "\n"
        return Counter(padded[k : k + 6] for k in range(len(padded) - 5))

    def bits(string):
        byte = f"{ord(string[-1]):08b}"
        return [(byte[:k], int(byte[k])) for k in range(8)]

    nodes, longer = {}, {}
    for string, n in sum(map(strings, learned), Counter()).items():
        for before, bit in bits(string):
            for depth in range(6):
                node = (string[5 - depth : 5], before)
                nodes.setdefault(node, [0, 0])[bit] += n
                if depth:
                    longer.setdefault((node[0][1:], before), set()).add(node)
    own = {k: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for k, (a, b) in nodes.items()}
    total = {}
    for node in sorted(nodes, key=lambda x: -len(x[0])):
        total[node] = own[node]
        if node in longer:
            total[node] = float(np.logaddexp(own[node], sum(total[x] for x in longer[node]))) - math.log(2)

    def probability(context, before):
        mixed, left, result = 0.0, 1.0, 0.5
        for depth in range(6):
            node = (context[5 - depth :], before)
            if node not in nodes:
                break
            a, b = nodes[node]
            one, stop = (b + 0.5) / (a + b + 1), math.exp(own[node] - math.log(2) - total[node]) if node in longer else 1.0
            result = mixed + left * one
            mixed, left = mixed + left * stop * one, left * (1 - stop)
        return result

    def score(string):
        return sum(math.log10(p if bit else 1 - p) for before, bit in bits(string) for p in [probability(string[:5], before)])

    return [sum(n * score(string) for string, n in strings(text).items()) for text in texts]


@pytest.mark.parametrize("frequent", [context_trees.FREQUENT_WORDS, 20])
def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch, frequent):
    monkeypatch.setattr(context_trees, "FREQUENT_WORDS", frequent)
    learned = ["ka lo mi ne " * 70_000, "zebra quartz", "ka zebra lo"]
    texts = [*learned[1:], "zebra quark", "mi ne unseen"]
    docs, known = documents(spark, texts).selectExpr("*", "false held_out"), documents(spark, learned)
    rows = {r.doc_id: r.score for r in context_trees.score(docs, context_trees.word_counts(known), context_trees.fit(known)).collect()}
    assert [rows[k] for k in range(len(texts))] == pytest.approx(_plain_scores(learned, texts), rel=1e-6)


def test_new_texts_are_better_predicted_than_by_single_bytes(spark):
    rng = random.Random(3)
    texts = [" ".join(words(rng, 150)) for _ in range(120)]
    docs = documents(spark, texts).selectExpr("*", "doc_id >= 100 held_out")
    learned = docs.where("not held_out")
    scores = context_trees.score(docs, context_trees.word_counts(learned), context_trees.fit(learned))
    counts = Counter("".join(texts[:100]))
    total = sum(counts.values())
    single = sum(math.log10(counts[c] / total) for text in texts[100:] for c in text)
    assert scores.where("held_out").selectExpr("sum(score)").first()[0] > single / 2


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", None]).selectExpr("*", "false held_out")
    none = docs.limit(0)
    rows = context_trees.score(docs, context_trees.word_counts(none), context_trees.fit(none)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
    assert context_trees.score(none, context_trees.word_counts(docs), context_trees.fit(docs)).count() == 0
