"""Small corpora made up for the tests: odd texts, copies, near copies, and documents of several languages."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, item bigint, keys string"

ODD_TEXTS = [None, "", " ", "\n\n", "a", "Word", "ÀÉ ß x", "日本語 の テキスト", " \x0b\x1f", "tab\tand\x0bmore", "x" * 3000, "!!! ???", "\U0001f600 ok"]


def words(rng: random.Random, n: int, syllables: str = "ka lo mi ne ru sa to vi") -> list[str]:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n)]


def mixed_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Odd texts, random texts, exact copies, and copies with a few words or lines changed."""
    rng = random.Random(seed)
    texts: list[str | None] = list(ODD_TEXTS)
    for _ in range(n):
        if texts[len(ODD_TEXTS) :] and rng.random() < 0.6:
            own = str(rng.choice(texts[len(ODD_TEXTS) :])).split(" ")
            for _ in range(rng.choice([0, 1, 1, 3, 9])):
                own[rng.randrange(len(own))] = rng.choice(["changed", "Other", "new\nline", ""])
            texts.append(" ".join(own))
        else:
            texts.append(" ".join(w + rng.choice(["", "", "", ".\n", ","]) for w in words(rng, rng.randint(1, 120))))
    return texts


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Documents with columns whose names also occur inside the operators."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, None, None, None, 7, "k") for i, t in zip(ids, texts)], SCHEMA)
