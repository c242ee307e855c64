"""URL parts, rules and learned templates on made-up pages."""

from __future__ import annotations

import re

from tidemark.llm import url_paths
from tidemark.sources.tables import new_folder

URLS = [None, "", "no scheme/x", "http://", "HTTP://Ex.ORG", "http://a.example.org/en/12?x=/fr/", "x://example.org/en/2",
        "x://b.example.org/es/9#top", "http://notexample.org/es/1", "http://É.COM/fr/1", "http://sub.x.com/de/",
        "http://com/de/1", "http://telecom/de/1", "http://a.net?q=http://b.org/", "http://a.net/p://q/../r",
        "http://u.net:80/" + "deep/" * 50_000]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]) if m else ""
    path = m[2] if m else ""
    fits = [r for r in url_paths.RULES
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.place), default=None)


def test_hosts_paths_and_longest_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id bigint, url string, host string")
    labels = spark.createDataFrame([], "page_id bigint, bad boolean")
    got = {r.page_id: r for r in url_paths.judged_pages(pages, labels, new_folder(spark, "test")).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule = plain(url)
        want = (host, path, rule and rule.place, rule.verdict if rule else "allow")
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == want, url
    assert url_paths.judged_pages(pages.limit(0), labels, new_folder(spark, "test")).count() == 0


def test_a_bad_directory_is_learned_and_variable_parts_are_not(spark):
    rows = []
    for i in range(400):
        directory = ("news", "spam", "blog", "shop")[i % 4]
        rows.append((i, f"http://site.net/{directory}/title-{'abcdefgh'[i % 8]}{'xyz'[i % 3]}/{i}", directory == "spam"))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, bad boolean")
    labels = pages.filter("page_id % 2 = page_id % 4 div 2 OR page_id < 200").select("page_id", "bad")
    got = url_paths.judged_pages(pages, labels, new_folder(spark, "test")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {i for i, _, bad in rows if bad}
    assert {r.template for r in got} == {"/spam/*/*", "/blog|news|shop/*/*"}


def verdicts_by_directory(spark, directories):
    """Verdicts of 100 labelled pages for each ``(directory, bad pages)``."""
    rows = [(f"http://site.net{d}/{i}", i < bad) for d, bad in directories for i in range(100)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id bigint, url string, bad boolean")
    got = url_paths.judged_pages(pages, pages.select("page_id", "bad"), new_folder(spark, "test")).collect()
    found = {d: {r.verdict for r in got if r.path.rpartition("/")[0] == d} for d, _ in directories}
    assert all(len(v) == 1 for v in found.values())
    return {d: v.pop() for d, v in found.items()}


def test_a_bad_directory_among_many_or_deep_down_is_learned(spark):
    names = [f"/{a}{b}" for a in "abcdefgh" for b in "klmnopqrst"]
    deep = [("/x/x/x/x/x/x/good", 0), ("/x/x/x/x/x/x/spam", 100)]
    found = verdicts_by_directory(spark, [(d, 100 if d == "/cm" else 3) for d in names] + deep)
    assert {d for d, v in found.items() if v == "block"} == {"/cm", "/x/x/x/x/x/x/spam"}


def test_graded_directories_are_not_chained_together(spark):
    found = verdicts_by_directory(spark, [(f"/{'abcdefghi'[i]}", 10 * i + 10) for i in range(9)])
    assert found["/a"] == found["/b"] == "allow" and found["/h"] == found["/i"] == "block"
