"""Page addresses against rules and block lists."""

from __future__ import annotations

import pytest

from wharf.llm.jobs import SITE_RULES
from wharf.llm.url_filter import Cascade, Rule, judge_urls


def judged(spark, urls, listed=(), rules=(), **options):
    pages = spark.createDataFrame([(i, u, "mine", i) for i, u in enumerate(urls)], "page_id int, url string, rule string, _key int")
    listed = spark.createDataFrame([(x,) for x in listed], "address string")
    rows = judge_urls(pages, listed, rules, **options).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r._key)]


def test_the_longest_fitting_rule_decides(spark):
    urls = {
        "http://A.example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.org/fr": ("x.org", "/fr", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "x://y.com?a=http://z.net/": ("y.com", "", None, "allow"),
        "Ünsinn.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://x\n.com/a\nb": ("x\n.com", "/a\nb", None, "allow"),
    }
    assert judged(spark, [*urls, None], rules=SITE_RULES) == [*urls.values(), ("", "", None, "allow")]


def test_equally_long_rules(spark):
    rules = [Rule("block", "net", "/a/"), Rule("allow", "x.net")]
    assert judged(spark, ["http://x.net/a/"], rules=rules) == [("x.net", "/a/", "x.net/", "allow")]


def test_listed_addresses_are_blocked(spark):
    urls = ["http://a.com/1", "https://A.com/1?q", "http://a.com/2", "http://a.com/1", "http://b.net/1"]
    found = judged(spark, urls, ["a.com/1", "a.com/1", "b.net/1", None, "other.com/"], [Rule("allow", "net")])
    assert [v for *_, v in found] == ["block", "block", "allow", "block", "allow"]


@pytest.mark.parametrize("slice_keys", [10**6, 700])
def test_exact_for_every_address(spark, slice_keys):
    pages = spark.range(20000).selectExpr("id", "concat('http://h.org/', id) as url")
    listed = pages.where("id % 10 = 3").selectExpr("concat('h.org/', id)")
    wrong = judge_urls(pages, listed, slice_keys=slice_keys).where("(verdict = 'block') != (id % 10 = 3)")
    assert wrong.count() == 0


def test_later_filters_hold_what_earlier_ones_mistake(spark):
    keys = spark.range(20000).selectExpr("cast(id as string) as key")
    cascade = Cascade(keys.where("key % 2 = 0"), keys)
    assert len(cascade.words) > 1


def test_no_pages(spark):
    assert judged(spark, [], ["a.com/"]) == []
