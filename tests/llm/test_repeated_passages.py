"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from riskscreen.llm import repeated_passages
from riskscreen.llm.repeated_passages import COVER, PERIOD, WINDOW, remove_repeated_passages
from tests.llm.corpora import documents, mixed_texts, words


def _expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + WINDOW] for d in data for k in range(len(d) - WINDOW + 1))
    out = []
    for k, d in enumerate(data):
        removed = bytearray(len(d))
        for at in range(len(d) - WINDOW + 1):
            if seen[d[at : at + WINDOW]] > 1:
                removed[at : at + WINDOW] = b"\1" * WINDOW
        spans = sum(1 for j in range(len(d)) if removed[j] and not (j and removed[j - 1]))
        out.append((k, len(d), sum(removed), spans, bytes(b for b, gone in zip(d, removed) if not gone)))
    return out


def _passages(seed):
    """Texts that share stretches just under, at and over the window, at odd distances from their starts."""
    rng = random.Random(seed)
    shared = [" ".join(words(rng, 150)) for _ in range(4)]
    texts = []
    for _ in range(40):
        parts = [" ".join(words(rng, rng.randint(0, 60)))]
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(200)
            parts += [rng.choice(shared)[start : start + rng.choice([150, 199, 200, 201, 230, 289, 290, 291, 400])], " ".join(words(rng, rng.randint(0, 60)))]
        texts.append(rng.choice(["", "é", " "]).join(parts))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_every_window_is_judged(spark, monkeypatch, seed):
    monkeypatch.setattr(repeated_passages, "BUCKET_TEXT", 5000)
    texts = mixed_texts(seed) + _passages(seed) + ["ab" * 300, "x" * 200, "x" * 199, "y" * 200, "q" * 201]
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == _expected(texts)


def test_no_documents_and_repeated_rows(spark):
    assert remove_repeated_passages(documents(spark, ["a"]).limit(0)).count() == 0
    text = " ".join(words(random.Random(1), 100))
    rows = remove_repeated_passages(documents(spark, [text, text, "short"], [None, None, 4])).collect()
    assert sorted((r.n_removed, r.n_spans) for r in rows) == [(0, 0), (len(text), 1), (len(text), 1)]


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
