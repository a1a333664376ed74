"""Main text of pages with different furniture, broken markup and odd rows.

All pages are made up for the tests.
"""

import pytest

from docsentinel.llm.page_text import extract_main_text, main_text

PARAGRAPHS = ["The river rose again in spring, and the mill stood still for weeks.",
              "Nobody had seen water that high; the bridge was closed, then opened, then closed.",
              "In May the owners sold it."]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">Link number {i}</a></li>' for i in range(30))
WANT = "\n\n".join(["The mill", *PARAGRAPHS])


@pytest.mark.parametrize("page", [
    f"<html><body><nav><ul>{LINKS}</ul></nav><article><h1>The mill</h1>{BODY}</article><footer>(c)</footer></body></html>",
    f'<body><header><h2>Site name</h2></header><div id="main"><h1>The mill</h1>{BODY}</div>'
    f'<div class="sidebar"><p>{PARAGRAPHS[0]}</p></div></body>',
    f'<body class="has-sidebar"><table><tr><td><ul>{LINKS}</ul></td><td><h1>The mill</h1>{BODY}</td></tr></table>',
    f'<div class="page"><h1>The mill</h1><div class="text">{BODY}</div><ul>{LINKS}</ul></div>',
    f'<main><header><h1>The mill</h1></header>{BODY}<form><p>{PARAGRAPHS[1]}</p><input></form></main>',
    f'<article><h1>The mill</h1>{BODY}<section id="comments"><p>{PARAGRAPHS[1]} Great, great, great!</p></section></article>'
    f'<div class="cookie-notice"><p>We use cookies, as everyone does, and hope that you agree.</p></div>',
    f'<article><h1>The mill</h1><script>if (a<b) {{ s = "</p><p>no, no, no"; }}</script>{BODY}<style>p{{}}</style></article>',
])
def test_keeps_the_article_alone(page):
    assert main_text(page) == WANT


@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_short_lists_and_tables_of_an_article(tag):
    paragraphs = [" ".join(PARAGRAPHS * 3)] * 5
    page = (f"<nav><ul>{LINKS}</ul></nav><{tag}>" + "".join(f"<p>{p}</p>" for p in paragraphs)
            + "<h2>Owners</h2><ul><li>Miller</li><li>Baker</li></ul><div><table><tr><td>1901</td><td>sold</td></tr></table></div>"
            + f"<aside>Adverts</aside></{tag}><ul>{LINKS}</ul>")
    assert main_text(page) == "\n\n".join([*paragraphs, "Owners", "Miller", "Baker", "1901", "sold"])


def test_keeps_short_lists_and_tables_of_a_page_without_article():
    long = [" ".join(PARAGRAPHS * 3)] * 5
    page = (f'<div class="top"><ul>{LINKS}</ul></div><div class="story">' + "".join(f"<p>{p}</p>" for p in long)
            + "<h2>Owners</h2><ul><li>Miller</li><li>Baker</li></ul><table><tr><td>1901</td><td>sold</td></tr></table></div>")
    assert main_text(page) == "\n\n".join([*long, "Owners", "Miller", "Baker", "1901", "sold"])


@pytest.mark.parametrize("page", [
    f'<article><h1>The mill</h1><section class="search-for-meaning">{BODY}</section></article>',
    f'<article><h1>The mill</h1>{BODY}</article><article><h2>The bakery</h2><p>It burnt down, too.</p></article>',
    f'<main><article><h1>The mill</h1>{BODY}</article><article><p>It burnt down, too.</p></article></main>',
    f'<main><h1>The mill</h1>{BODY}<h2>More stories</h2><ul>{LINKS}</ul></main>',
    f'<main><h1>The mill</h1>{BODY}<div><h3>More stories</h3><p><a href="a">One</a></p><p><a href="b">Two</a></p></div></main>',
])
def test_keeps_the_article_without_what_stands_by_it(page):
    assert main_text(page) == WANT


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("plain text,\n no markup", "plain text, no markup"),
    ("<p>a &lt;b&gt; &eacute;&#233; &am<p>c<b>d</b>e<br>f", "a <b> éé &am\n\ncde f"),
    ("<nav>only a menu</nav>", ""),
    ("<p>cut off in a <a href='x", "cut off in a"),
    ("<!-- note --><p>1 < 2 > 1</p><!-- open", "1 < 2 > 1"),
    ("</div></p><p>loose ends</i></p></section>", "loose ends"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_very_long_and_deep_pages():
    assert len(main_text("<p>word</p>" * 100_000).split()) == 100_000
    assert main_text("<div>" * 100_000 + "deep") == "deep"


def test_rows_stay_one_to_one(spark):
    rows = [(1, "u", "<p>é𝄞</p>", "x"), (1, "u", "<p>é𝄞</p>", "x"), (2, None, None, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = extract_main_text(df, ["page_id", "url"]).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in out) == [(1, "é𝄞", 2), (1, "é𝄞", 2), (2, "", 0)]
    assert extract_main_text(df.limit(0), ["page_id"]).count() == 0
