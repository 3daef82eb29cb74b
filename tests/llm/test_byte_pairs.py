"""Encoding against the tiktoken library, and decoding back to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from riskscreen.llm.byte_pairs import SPLIT_PATTERN, decode, encode, encoding, read_ranks
from tests.llm.corpora import documents, mixed_texts


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def _library(ranks):
    table = {token: rank for rank, token in enumerate(encoding(ranks).tokens)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_round_trip_and_ids(spark, ranks):
    rng = random.Random(2)
    long = ["the" * 900, " " * 4000 + "x", "".join(rng.choices("abcdefgh", k=4000))]
    noise = ["".join(rng.choices("ab 'st\n\t1=é漢\U0001f600́½", k=80)) for _ in range(200)]
    texts = mixed_texts() + long + noise
    rows = {r.doc_id: r for r in decode(encode(documents(spark, texts), ranks), ranks).collect()}
    library = _library(ranks)
    for k, text in enumerate(texts):
        ids = np.frombuffer(rows[k].ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text or "")
        assert rows[k].n_tokens == len(ids)
        assert rows[k].decoded == (text or "").encode()


def test_no_documents(spark, ranks):
    assert decode(encode(documents(spark, ["a"]).limit(0), ranks), ranks).count() == 0
