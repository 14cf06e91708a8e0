"""URL verdicts against every rule tried on every page."""

from __future__ import annotations

import itertools
import re

from orderflow.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("a.b.net", "/", "block"), ("b.net", "/es/x", "allow"), ("Ex-ample.com", "/", "block")]


def _expected(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h.lower() + p, v) for h, p, v in RULES
            if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_match_brute_force(spark):
    hosts = ["com", "example.com", "www.Example.com", "x.www.example.com", "notexample.com", "example.com.", "net",
             "b.net", "a.b.net", "z.a.b.net", "ab.net", "example.com:80", "", "ex-ample.com", "ex.com", "üx.com", "org"]
    urls = [f"{s}{h}{p}" for s, h, p in itertools.product(
        ["http://", "x://", "", "a://b://"], hosts, ["", "/", "/en/", "/en", "/es/x?u=http://com/", "#/en/", "?/en/"])]
    urls += [None, "", "://", "no\nlines://example.com/en/\n"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: _expected(u) for i, u in enumerate(urls * 2)}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rules, "block").collect()] == [(1, "a.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
