"""Secret scans with a trigram index.

For each rule's expression, the trigrams that any match must contain are derived: a match has all trigrams of at least one
alternative. The index lists the documents that hold each such trigram. Its postings are intersected, and only the
remaining documents are searched for the rule. A rule without mandatory trigrams searches every document.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_parser = re._parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its group (0: all of it) has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: In the order in which spans that start together are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; a match holds all of one alternative. An empty alternative excludes nothing."""

    def walk(nodes, states: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
        """States: the trigrams so far, and the last two characters if they are known."""
        for kind, value in nodes:
            name = str(kind)
            if name == "SUBPATTERN":
                states = walk(value[-1], states)
            elif name == "BRANCH":
                states = set().union(*(walk(branch, states) for branch in value[1]))
            elif name == "LITERAL" or name == "IN" and len(value) <= 6 and all(str(k) == "LITERAL" for k, _ in value):
                letters = {chr(v).lower() for v in ([value] if name == "LITERAL" else [v for _, v in value])}
                states = {
                    (grams | {tail + c} if len(tail) == 2 else grams, (tail + c)[-2:]) for grams, tail in states for c in letters
                }
            elif name == "MAX_REPEAT" and value[1] == 1:
                states = states | walk(value[2], states)
            elif name == "MAX_REPEAT" and value[0]:
                states = {(grams, "") for grams, _ in walk(value[2], states)}
            else:
                states = {(grams, "") for grams, _ in states}
        return states

    found = {grams for grams, _ in walk(_parser.parse(pattern), {(frozenset(), "")})}
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """row and kinds: the rules for which the postings leave a document. Only rules with mandatory trigrams."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({gram for query in queries.values() for grams in query for gram in grams})
    text = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.lower("text").alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(gram)), F.lit(gram)) for gram in trigrams)))
    postings = text.select("row", F.explode(present).alias("trigram")).groupBy("row").agg(F.collect_set("trigram").alias("held"))
    holds = {
        kind: F.array_max(F.array(*(F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(grams))))) == len(grams) for grams in query)))
        for kind, query in queries.items()
    }
    kinds = F.array_compact(F.array(*(F.when(held, F.lit(kind)) for kind, held in holds.items())))
    return postings.select("row", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """Start, end (exclusive), order and kind of each match in `text`, in characters. What lies between matches comes from
    splitting by the same expression, so lengths add up to places."""
    pattern = F.lit(rule.pattern)
    between, found = F.split("text", rule.pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0))
    judged = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    pieces = F.arrays_zip(between.alias("gap"), found.alias("found"), judged.alias("judged"))
    # running end of the last match, and the spans so far
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,order:int,kind:string>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"))
        counts = F.length(piece["judged"]) >= max(rule.least, 1)
        return F.struct(end.alias("at"), F.when(counts, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, zero, add)["spans"]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Each row's doc_id and spans: array of (start, end, order, kind), by start and then by the order of the rules.

    Matches of one rule are leftmost and don't overlap. A null or empty text has no spans. Repeated rows stay.
    """
    indexed = tuple(rule for rule in rules if all(trigram_query(rule.pattern)))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    held = candidates(documents, indexed) if indexed else None
    rows = rows.join(held, "row", "left") if held is not None else rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    nothing = F.array().cast("array<struct<start:int,end:int,order:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        searched = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        found.append(F.when(searched, _spans(rule, order)).otherwise(nothing))
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
