"""Field parsing against a plain-Python statement of the same rules, on random strings."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from riskscreen.functions.text import is_number, strip_space, to_number, to_verified, to_whole_number

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ALPHABET = list("0123456789") * 4 + list("+-.eE ,") + ["\t", " ", "　", " ", "\x1c", "a", "x", "£", "inf", "nan", "yes", "TRUE", "1e400"]


def python_number(text):
    if text is None:
        return None
    s = text.strip()
    if not NUMBER.fullmatch(s):
        return None
    value = float(s)
    return value if math.isfinite(value) else None


def python_whole(text):
    value = python_number(text)
    if value is None:
        return None
    whole = int(value)
    return whole if -(2**63) <= whole < 2**63 and -(2**63) <= value < 2**63 else None


def random_strings(n, seed=11):
    rng = random.Random(seed)
    out = [None, "", " ", "  12 　", "9223372036854775807", "-9223372036854775808", "1e18", "9.3e18"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 8))))
    return out


def test_numbers_match_plain_python(spark):
    texts = random_strings(3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = df.select("i", to_number(F.col("t")).alias("d"), is_number(F.col("t")).alias("ok"), to_whole_number(F.col("t")).alias("w")).collect()
    for r in got:
        text = texts[r["i"]]
        assert r["d"] == python_number(text), text
        assert r["ok"] == (python_number(text) is not None), text
        assert r["w"] == python_whole(text), text


def test_strip_and_flag_match_plain_python(spark):
    texts = random_strings(3000, seed=5) + ["\x1c yes \x1f", " True ", " 1 "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = df.select("i", strip_space(F.col("t")).alias("s"), to_verified(F.col("t")).alias("v")).collect()
    for r in got:
        text = texts[r["i"]]
        assert r["s"] == (None if text is None else text.strip()), repr(text)
        assert r["v"] == (text is not None and text.strip().lower() in ("true", "1", "yes")), repr(text)
