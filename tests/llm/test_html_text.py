"""Layout of made-up pages, and every visible word of random ones."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.html_text import extracted, visible_text

CASES = {
    "<p>One <b>two</b>\n three<p>Four<br>five": "One two three\n\nFour\nfive",
    "<head><title>No</title></head><body>Yes<script>if (a<b) '</p>'</script><style>p{}</style> &amp; so</body>": "Yes & so",
    "a<!-- <p>no --> b<p hidden>no</p><div style='color:red; display : none'>no<div>no</div></div><i>c</i>": "a bc",
    "<ul><li>a<li>b<ul><li>c</ul><li>d</ul>": "- a\n- b\n  - c\n- d",
    "<ol start=3><li>x</li><li>y</li></ol>after": " 3. x\n 4. y\n\nafter",
    "<table><tr><th>Name<th>n<tr><td>long name<td>1<tr><td>b</td><td>22</td></table>": "Name       n\nlong name  1\nb          22",
    "<table><caption>Top</caption><tbody><tr><td><p>a</p><p>b</p><td>c</table>end": "Top\na  c\n\nb\n\nend",
    "<table><tr><td><p>One</p><ul><li>a<li>b</ul><td>side<tr><td>x<td>y</table>": "One  side\n\n- a\n- b\nx    y",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f": "a  b  c\n   d  e\nwide cell  f",
    "<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>": "yes",
    "<table style='visibility:hidden'><tr><td>no<tr style='visibility:visible'><td>yes": "yes",
    "<div style='display:none'>no<b style='visibility: visible'>no</b></div>end": "end",
    "<pre>a  b\n  c</pre>": "a  b\n  c",
    "x</b></div></nothing>y": "xy",
    "1 < 2 <a title='a > b' href=x>link</a>": "1 < 2 link",
    "<p>open <a href='": "open <a href='",
    "<div>a</div>b<div>c</div>": "a\nb\nc",
    "<head><title>T</title><p>Hello": "Hello",
    "<head> <meta charset=utf-8>\n<link href=x> Hello <b>you</b>": "Hello you",
    "<table><colgroup><col><tr><td>x": "x",
    "<table><caption>Top<colgroup><col><col><tr><td>x<td>y</table>end": "Top\nx  y\n\nend",
    "<table><caption>Top<tr><td>x<td>y<tr><td>long<td>z": "Top\nx     y\nlong  z",
    "": "",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert visible_text(page) == CASES[page]


def test_a_long_cell_does_not_widen_the_others():
    page = "<table><tr><td>" + "long " * 20_000 + "<td>x" + "<tr><td>a<td>b" * 1_000 + "</table>"
    text = visible_text(page)
    assert len(text) < len(page) and text.endswith("a  b")
    spans = "<table><tr>" + "<td rowspan=0>a" * 500 + "<tr><td>b" * 500
    assert len(visible_text(spans)) < 500 * 420


def test_every_visible_word_comes_out_once_and_in_order():
    rng = random.Random(7)
    for _ in range(300):
        shown, page = [], []
        for i in range(rng.randint(1, 60)):
            page.append(rng.choice(["<p>", "</p>", "<div>", "</div>", "<b>", "</b>", "<ul><li>", "<li>", "</ul>", "<br>",
                                    "<h1>", "</h1>", "<span>", "</span>", "<!-- x -->", "<script>no</script>", " "]))
            page.append(f" w{i} ")
            shown.append(f"w{i}")
        assert [w for w in visible_text("".join(page)).split() if w != "-"] == shown


def test_deep_and_long_pages_and_odd_rows(spark):
    pages = [(1, None), (2, ""), (3, "<div>" * 30_000 + "deep"), (4, "<table><tr><td>" * 300 + "cell"),
             (5, "<" * 100_000), (6, "<a b='" * 3_000), (7, "text " * 200_000)]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(pages, "page_id bigint, html string")).collect()}
    assert got[1] is None and got[2] == "" and got[3] == "deep" and got[4] == "cell"
    assert got[5] == "<" * 100_000 and len(got[7]) == 999_999
    assert extracted(spark.createDataFrame([], "page_id bigint, html string, text int")).count() == 0
