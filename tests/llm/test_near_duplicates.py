"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from riskscreen.llm import linking
from riskscreen.llm.near_duplicates import near_duplicates, signatures
from tests.llm.corpora import documents, mixed_texts


def _set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1)))


def _groups(texts, size, percent):
    sets = [_set(t, size) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # smallest reachable id by repeated passes
        for a in range(len(texts)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return [(k, len(sets[k]), root[k], root[k] == k) for k in range(len(texts))]


@pytest.mark.parametrize("part_bytes", [linking.PART_BYTES, 2000])
def test_groups_match_all_pairs(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(linking, "PART_BYTES", part_bytes)
    texts = mixed_texts()
    got = near_duplicates(documents(spark, texts), words=4).collect()
    assert sorted(map(tuple, got)) == _groups(texts, 4, 80)


def test_no_documents_and_null_ids(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
    text = "one two three four five six"
    got = near_duplicates(documents(spark, [text, text, text, None], [None, 5, 5, None])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [(-1, -1, True), (-1, 5, False), (5, 5, True), (5, 5, True)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for overlap in (0.2, 0.5, 0.8):
        estimates = []
        for _ in range(60):
            values = rng.integers(0, 2**48, 300, dtype=np.uint64)
            shared = int(300 * overlap)
            own = (300 - shared) // 2
            a, b = values[: shared + own], np.concatenate([values[:shared], values[shared + own : shared + 2 * own]])
            one, two = signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            estimates.append((one == two).mean())
        assert abs(np.mean(estimates) - shared / (shared + 2 * own)) < 0.02
