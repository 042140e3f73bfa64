"""Page operators on small pages, which are made up for the tests."""

from __future__ import annotations

import fnmatch

import pyarrow as pa
import pytest

from convlake.llm import main_text, url_rules


@pytest.fixture(scope="module")
def pages(spark):
    return lambda rows: spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host_path int")


def test_url_rules(pages):
    rows = [(1, "https://a.Example.ORG/en/12?x", "org/en", "block"), (2, "http://example.org/es/", None, "block"), (3, "http://badexample.org/es/", None, "allow"),
            (4, "x://u.com/de/?q", None, "block"), (5, "http://com/fr/1", None, "allow"), (6, None, None, "allow"), (7, "no host", None, "allow"),
            (8, "http://example.org", None, "allow"), (9, "http://a.net/x.com/de/", None, "allow"), (10, "http://é.com/de/" + "y" * 50_000 + "#f", None, "block")]
    found = {r.page_id: r for r in url_rules.judge_urls(pages([r[:3] for r in rows])).collect()}
    assert {k: r.verdict for k, r in found.items()} == {r[0]: r[3] for r in rows}
    assert [found[k].rule for k in (1, 2, 3, 4, 5, 6, 8, 9)] == ["example.org/en/1", "example.org/es/", "org/", "com/de/", "com/fr/", None, None, None]
    assert (found[1].host, found[1].path, found[6].host, found[7].path) == ("a.example.org", "/en/12", "", "")
    assert url_rules.judge_urls(pages([]), rules=()).count() == 0


def test_globs_against_fnmatch():
    globs = ["*", "a*b*c", "*ab", "ab*", "abc", "*a*a*a*", "", "b" * 70 + "*", *(f"*{x}{y}*" for x in "abc" for y in "abc")]
    texts = ["", "abc", "aabbcc", "cab", "ab", "aaa", "b" * 70, "b" * 69, "bb" * 40 + "c", "cba"]
    got = url_rules.GlobSet(globs).matches(pa.array([*texts, None]))
    assert got[:-1].tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site name</header><nav><a href="/">Home</a></nav>
<div class="post-%d"><h1>Title &amp;  more</h1><!-- a <p>note</p> --><p>First <b>bo</b>ld<br>line &lt;b&gt;<p title="a>b">Second&nbsp;one &#233;
<div class="ad-slot">Buy this</div><script>var a = "</p>";</script><form>Mail <input></form><ul><li>Point</ul></div>
<div class="comments"><p>I am a reader and have a long opinion on all of this, as every reader has, and I write it down here.</p></div>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(pages):
    text = "Title & more\n\nFirst bold line <b>\n\nSecond one é\n\nPoint"
    rows = [(1, "http://a.org/1", PAGE % 1), (2, "http://a.org/2", PAGE % 22), (3, None, None), (4, "http://a.org/3", ""), (5, "http://b.org", "only &am text"),
            (6, "http://a.org/4", "<p>short"), (6, "http://a.org/4", "<p>short"), (7, "http://c.org", "<nav>Menu</nav><script>x"), (8, "http://d.org", "<p>" + "long " * 50_000)]
    df = pages(rows)
    out = main_text.extract(df)
    assert sorted(out.columns) == sorted([*df.columns, "text"])
    found = sorted((r.page_id, r.text) for r in out.collect())
    assert found == [(1, text), (2, text), (3, ""), (4, ""), (5, "only &am text"), (6, "short"), (6, "short"), (7, ""), (8, ("long " * 50_000).strip())]
    assert main_text.extract(pages([])).count() == 0


def test_host_decides_where_the_text_is(pages):
    body = "<div class='story'><p>%s</p></div><div class='extra'><p>%s</p></div>"
    rows = [(i, "http://a.org/", body % ("story " * 9, "more")) for i in range(3)] + [(9, "http://a.org/", body % ("brief story", "extra " * 9))]
    assert {r.page_id: r.text for r in main_text.extract(pages(rows)).collect()}[9] == "brief story"


LONG = "long text " * 30


@pytest.mark.parametrize("page, text", [
    ("<article><h1>Title</h1><p>Lead</p><div class='body'>{}</div></article>", ["Title", "Lead", LONG]),
    ("<html><body><article><section class='a'>One</section><section class='b'>{}</section><section class='c'>Three</section></article>", ["One", LONG, "Three"]),
    ("<body><main><h1>Title</h1><article>{}</article></main><p>Site", ["Title", LONG]),
    ("<body><h1><a href='/1'>Title</a></h1><div class='body'>{}</div><div class='extra'>Extra</div>", ["Title", LONG]),
    ("<body><section class='a'>One</section><section class='b'>{}</section>", ["One", LONG]),
    ("<div class='page'><ul><li><a href='/'>Home</a></ul><p>Lead<div class='links'><h3>More</h3><a href='/2'>Another page</a></div><div class='body'>{}</div></div>", ["Lead", LONG]),
])
def test_whole_article_around_its_largest_container(page, text):
    found = main_text.blocks(page.format(LONG))
    assert main_text.text_at(found, main_text.best_path(found)) == "\n\n".join(t.strip() for t in text)


def test_rarer_kinds_of_pages_keep_their_article(pages):
    usual = "<html><body><div class='story'><p>%s</p></div><div class='extra'><p>%s</p></div></body></html>"
    other = "<html><body><div class='story'><p>Line</p></div><div class='review'><p>%s</p></div></body></html>"
    rows = [(i, "http://a.org/", usual % (LONG, "more")) for i in range(5)]
    rows += [(8, "http://a.org/", other % LONG), (9, "http://a.org/", usual % ("Line", LONG))]
    found = {r.page_id: r.text for r in main_text.extract(pages(rows)).collect()}
    assert found == {**dict.fromkeys(range(5), LONG.strip()), 8: LONG.strip(), 9: f"Line\n\n{LONG.strip()}"}


@pytest.mark.parametrize("page", [
    '<body><div class="sidebar-right site"><nav>home</nav><h1>Title</h1><p>{}</p></div></body>',
    '<body><div id="alert-story"><h1>Title</h1><p>{}</p></div><div class="ad">buy</div></body>',
    '<body><article><h2 class="section-header">Title</h2><p>{}</p><div class="comments">nice</div></article></body>',
    '<body><article><h1>Title</h1><p><span class="search">{}</span></p><ul class="menu"><li>home</li></ul></article></body>'])
def test_names_of_elements_do_not_hide_an_article(page):
    """Pages made up for the test."""
    assert [b[1] for b in main_text.blocks(page.format(LONG))] == ["Title", " ".join(LONG.split())]


def test_long_comments_are_left_out():
    comments = f'<div class="comments"><p>{LONG}</p><p>{LONG}</p></div>'
    assert [b[1] for b in main_text.blocks(f"<article><p>{LONG}</p>{comments}</article>")] == [" ".join(LONG.split())]
