import pytest

from kardia.llm.html_text import extract_text, page_text

CASES = [
    ("<p>one<p>two  words<div>three</div>", "one\n\ntwo words\n\nthree"),
    ("a<br>b<b> c</b>d &lt;3 &amp; 2 < 3", "a\nb cd <3 & 2 < 3"),
    ("<ul><li>x<li>y<ol><li>1<li>2</ol><li>z</ul>", "- x\n- y\n  1. 1\n  2. 2\n- z"),
    ("<table><tr><th>Name<th>N<tr><td>apple<td>10</table>after", "Name   N\napple  10\n\nafter"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>", "ab     c\nd   e  f"),
    ("<pre>a\n   b\n\nc</pre>", "a\n   b\n\nc"),
    ("<title>t</title><script>var a = '</p>';</script><style>p{}</style>seen<!-- not -->", "seen"),
    ("<div hidden>a</div><p style='display: none'>b</p><span style=\"visibility:hidden\">c</span>d", "d"),
    ("<dl><dt>term<dd>text</dl>", "term\ntext"),
    ("</p></table></div>stray <i>end</b> tags</i>", "stray end tags"),
    ("<a href='x>y' title=\"<p>\">link</a> cut <a href=", "link cut"),
    ("so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> holds", "so x=2 holds"),
    ("<svg><title>t</title><defs/><defs><text>no</text></defs><desc>no</desc><text>Heart</text><path d='M0'/><text>Lung</text></svg> end", "Heart Lung end"),
    ("<desc>outside a drawing</desc>", "outside a drawing"),
    ("just text", "just text"), ("", ""), (None, ""), ("<div></div>", ""), ("<", "<"),
]


@pytest.mark.parametrize("html,text", CASES)
def test_rendering(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html", [
    "<div>" * 50_000 + "deep", "<a '" * 50_000, "<table><tr><td>" * 20_000 + "deep", "<!--" * 50_000, "<b =\"" * 50_000,
])
def test_broken_and_deep_pages_end(html):
    assert page_text(html) in ("deep", "")


def test_extracts_every_row_and_keeps_the_other_columns(spark):
    rows = [(1, "u", html, "old") for html, _ in CASES] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(r.text for r in found.collect()) == sorted([t for _, t in CASES] * 2)
    assert extract_text(pages.limit(0)).count() == 0
