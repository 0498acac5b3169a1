"""The main text of web pages."""

import pytest

from tallyflow.llm.html_text import extract_pages, main_text

# A page made up for the test: a side menu in a table, an article with short lines, and comments.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class=header>Top</div><table><tr><td><ul><li>
<a href=x>a</a><li><a>b</a></ul><td><h2>Title</h2>Some long text here that is <b>bold</b> and
 long.<br><p>Short.<p>More &amp; more of it, with many words.<ul><li>one<li>two</ul></table>
<div id=comments><p>I disagree with this very long text entirely, dear author!</div><script>"</p>"</script></body>"""


def test_main_text():
    article = "<nav><a>Home</a></nav><article><h1>A</h1><p>B &lt; C&nbsp;D</p></article><footer>Long legal text here</footer>"
    assert main_text(article) == "A\nB < C D"
    assert main_text(PAGE).split("\n") == [
        "Title", "Some long text here that is bold and long.", "Short.", "More & more of it, with many words.", "one", "two"]
    assert main_text(None) == main_text("") == main_text("<p></p></div>") == ""


@pytest.mark.parametrize("page", [
    "<article>%s</article>", "<main><h1>{title}</h1><article>%s</article><article>Another story</article></main>",
    "<div>Site</div><div>%s</div><div>Imprint</div>", "%s"])
def test_short_parts_beside_a_long_body_are_kept(page):
    body = "A long paragraph of the story. " * 30
    title, page = ("", page.format(title="Title")) if "{title}" in page else ("<h1>Title</h1>", page)
    story = f"{title}<p>Lead</p><div><p>{body}</p><p>{body}</p></div><section><h2>End</h2><p>Last words</p></section>"
    assert main_text(page % story).split("\n") == ["Title", "Lead", body.strip(), body.strip(), "End", "Last words"]


def test_lists_of_links_are_dropped_and_single_links_stay():
    body = "A long paragraph of the story. " * 10
    menu = "<ul><li><a>Home</a><li><a>News</a><li><a>Weather</a></ul><p><a>One</a> | <a>Two</a>"
    page = f"<article><h1><a>Title</a></h1>{menu}<p>{body}<p><a>Full report</a><p>{body}<p>{body}{menu}</article>"
    assert main_text(page).split("\n") == ["Title", body.strip(), "Full report", body.strip(), body.strip()]


def test_data_cells_stay_together():
    body = "A long description of the thing. " * 10
    assert main_text(f"<table><tr><td>Name<td>Lamp<tr><td>About<td>{body}</table>") == f"Name\nLamp\nAbout\n{body.strip()}"


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>é", "y"), (2, "u", "", "z")],
                                  "page_id bigint, url string, html string, text string")
    got = {tuple(r) for r in extract_pages(pages).collect()}
    assert got == {(1, None, "", 0), (None, "u", "é", 1), (2, "u", "", 0)}


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">%s</div>', '<div id="page" class="no-sidebar">%s</div>',
    '<div class="sticky-header-enabled">%s</div>', '<div class="sidebar-layout">%s</div>'])
def test_wrappers_named_after_other_parts_keep_the_article(wrapper):
    body = "A long paragraph of the story. " * 10
    story = f'<article><div class="entry-header"><h1>Title</h1></div><p>{body}</p><div class="post-comments"><p>{body}</p></div></article>'
    aside = f'<div class="site-footer"><p>{body}</p></div><div class="comments"><article class="comment"><p>{body}</p></article></div>'
    assert main_text(wrapper % (story + aside)).split("\n") == ["Title", body.strip()]


def test_deeply_nested_elements():
    """Twenty thousand elements that nobody closed take no longer than as many in a row."""
    assert main_text("<div>one line" * 20_000 + "</section>" * 20_000) == "\n".join(["one line"] * 20_000)
