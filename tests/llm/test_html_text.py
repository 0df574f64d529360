"""Article text of made-up pages."""

from __future__ import annotations

from corpusflow.llm.html_text import main_text, with_main_text

ARTICLE = "".join(f"<p>Sentence number {k} of a longer\n  text &amp; more, with <a href=x>a link</a> in it." for k in range(6))
PAGE = f"""<!doctype html><html><head><title>T</title><script>var a="</p>"</script></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice">We use cookies</div>
{{}}<aside>More</aside><div id="comments"><p>First comment, which is long enough to look like text of an article.</p></div>
<form><label>Name</label></form><footer>&copy; site</footer></body></html>"""
EXPECTED = "\n".join(["Title", *(f"Sentence number {k} of a longer text & more, with a link in it." for k in range(6)), "End."])


def test_article_without_furniture():
    assert main_text(PAGE.format(f"<article><h1>Title</h1>{ARTICLE}<p>End.</article>")) == EXPECTED
    assert main_text(PAGE.format(f"<div class=content><h1>Title</h1>{ARTICLE}<p>End.</div>")) == EXPECTED
    assert main_text(f"<p>a < b<br>c</p><p class=ad>no<p>{'yes ' * 9}") == "a < b c\n" + " ".join(["yes"] * 9)


def test_headline_and_last_paragraph_outside_the_inner_section():
    assert main_text(PAGE.format(f"<div><h1>Title</h1><div>{ARTICLE}</div><p>End.</p></div>")) == EXPECTED
    assert main_text(PAGE.format(f"<div><div><h1>Title</h1></div><div>{ARTICLE}<p>End.</div><h3>More</h3><ul><li><a href=/c>C</a></ul></div>")) == EXPECTED


def test_names_that_speak_for_both_content_and_furniture():
    for name in ("post share-enabled", "col-main with-sidebar", "search-widget-content", "entry-content related-posts-on"):
        body = f'<div class="{name}"><h1>Title</h1><div class="share-text">Share</div>{ARTICLE}<p>End.</div><div>Contact us here.</div>'
        assert main_text(PAGE.format(body)) == EXPECTED
    for name in ("related-content", "post-comments", "main-nav"):
        body = f"<div class=text><h1>Title</h1>{ARTICLE}<p>End.</div><div class={name}><p>Something else to read.</div>"
        assert main_text(PAGE.format(body)) == EXPECTED
    assert main_text("<div class=post-share>" * 2000 + "é") == "é"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "plain", 5), (4, "<script>x", 5), (5, "<div>" * 3000 + "é", 5)], "page_id long, html string, text int")
    rows = {r.page_id: (r.text, r.n_chars) for r in with_main_text(pages).collect()}
    assert rows == {1: ("", 0), 2: ("", 0), 3: ("plain", 5), 4: ("", 0), 5: ("é", 1)}
    assert with_main_text(pages.limit(0)).count() == 0
