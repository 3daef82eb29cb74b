"""Language identification: held-out accuracy on made-up languages, and texts without letters."""

from __future__ import annotations

import random

from riskscreen.llm.language_id import fit, identify
from tests.llm.corpora import ODD_TEXTS, words

SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ein ung ver keit", "cc": "ción os la que ñar"}


def _corpus(seed, n):
    rng = random.Random(seed)
    return [(k, " ".join(words(rng, rng.randint(5, 60), SYLLABLES[lang])), lang) for k in range(n) for lang in [rng.choice(list(SYLLABLES))]]


def test_held_out_accuracy(spark):
    schema = "doc_id bigint, text string, lang string"
    model = fit(spark.createDataFrame([*_corpus(1, 150), (None, None, "aa"), (1, "x", None)], schema))
    assert model.languages == sorted(SYLLABLES)
    unseen = _corpus(2, 200)
    got = {r.doc_id: r for r in identify(spark.createDataFrame(unseen, schema), model).collect()}
    assert sum(got[k].lang_pred == lang for k, _, lang in unseen) >= 195
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_texts_and_no_model(spark):
    rows = [(k, text, None) for k, text in enumerate(ODD_TEXTS)]
    schema = "doc_id bigint, text string, lang string"
    docs = spark.createDataFrame(rows, schema)
    got = {r.doc_id: r for r in identify(docs, fit(spark.createDataFrame(_corpus(1, 20), schema))).collect()}
    for k, text in enumerate(ODD_TEXTS):
        assert (got[k].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    unknown = identify(docs, fit(docs)).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}
    assert identify(docs.limit(0), fit(docs)).count() == 0
