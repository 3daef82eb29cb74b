"""Address rules: parts of an address, the longest rule, and aliases by canonical links and redirects."""

from __future__ import annotations

from riskscreen.llm.url_rules import RULES, judge

PAGES = "page_id bigint, url string, html string, node string, rule string"


def _judged(spark, pages, rules):
    rows = [(k, url, html, "x", "y") for k, (url, html) in enumerate(pages)]
    found = judge(spark.createDataFrame(rows, PAGES), spark.createDataFrame(rules, RULES)).collect()
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}


def test_parts_and_longest_rule(spark):
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "b.com", "/de/")]
    pages = [
        (None, None), ("", ""), ("no address", ""), ("http://", None), ("HTTP://WWW.A.NET/en/x?q=/de/#t", ""), ("x://a.net/EN/", ""),
        ("http://ba.net", ""), ("http://b.com/de/", ""), ("http://b.com/de", ""), ("http://Éa.b.com?x", ""), ("http://net/a://b.com/de/", ""),
    ]
    rows = _judged(spark, pages, rules)
    assert [rows[k] for k in range(4)] == [("", "", None, "allow")] * 4
    assert rows[4] == ("www.a.net", "/en/x", "a.net/en/", "allow")
    assert rows[5] == ("a.net", "/EN/", "net/", "block")
    assert rows[6] == ("ba.net", "", None, "allow")
    assert rows[7] == ("b.com", "/de/", "b.com/de/", "block")
    assert rows[8] == ("b.com", "/de", None, "allow")
    assert rows[9] == ("Éa.b.com", "", None, "allow")
    assert rows[10] == ("net", "/a://b.com/de/", "net/", "block")


def test_aliases(spark):
    """A blocked address blocks what is connected with it, by any number of links, unless an alias is allowed."""

    def canonical(url):
        return f"<head><link href='{url}' rel=canonical></head>"

    pages = [
        ("http://one.org/a", canonical("http://two.org/b")),
        ("http://two.org/b", '<META HTTP-EQUIV="refresh" content="0; URL=http://bad.net/">'),
        ("http://three.org/c", canonical("http://bad.net/?from=three")),
        ("http://four.org/d", canonical("http://worse.net/")),
        ("http://four.org/d?again", canonical("http://good.org/")),
        ("http://good.org/", "<p>rel=canonical"),
        ("http://five.org/e", canonical("/f")),
        ("https://five.org/f#part", '<link rel="canonical" href="http://bad.net/">'),
        ("http://six.org/", canonical("http://six.org/")),
    ]
    rules = [("block", "net", "/"), ("allow", "good.org", "/")]
    verdicts = {k: row[3] for k, row in _judged(spark, pages, rules).items()}
    assert verdicts == {0: "block", 1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "block", 8: "allow"}


def test_empty_tables_and_repeated_rows(spark):
    assert _judged(spark, [("http://a.b/", "")], []) == {0: ("a.b", "/", None, "allow")}
    pages = spark.createDataFrame([(1, "http://a.b/", "", "", ""), (1, "http://a.b/", "", "", ""), (None, "http://a.b/", None, "", "")], PAGES)
    rules = spark.createDataFrame([("block", "b", "/")], RULES)
    assert sorted(r.verdict for r in judge(pages, rules).collect()) == ["block"] * 3
    assert judge(pages.limit(0), rules).count() == 0
