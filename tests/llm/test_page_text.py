"""Main text of small made-up pages, and templates found by recurring subtrees."""

from __future__ import annotations

import pytest

from strataflow.llm import page_text

ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>no</article>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">No</a></li></ul></nav><!-- no --><div class="side ad">No</div>
<article><h1>Fish &amp; chips</h1><p><b>One  two&nbsp;three<br><p>Fo<i>u</i>r</p><ul><li>five<li>six</ul>
<form>No</form><div class='comments'><p>No</p></div><table><tr><td>7<td>8</table></article><footer>No</footer>"""


def text(page, template=frozenset()):
    return page_text.main_text(page_text.parse(page), template)


def test_article_without_its_surroundings():
    assert text(ARTICLE) == "Fish & chips One two three Four five six 7 8"


def test_odd_markup():
    assert text("") == "" and text("plain &lt;b&gt; text") == "plain <b> text"
    assert text("<p>a</div></p><p>b") == "a b" and text("1 < 2 <p>x") == "1 < 2 x"
    assert text("<script>never closed <p>x") == "" and text("<!-- open <p>x") == ""
    assert text("<div>" * 20_000 + "deep") == "deep"
    assert text("<article>one</article><p>no</p><article>two</article>") == "one two"
    assert text("<p>" + "long " * 50_000) == ("long " * 50_000).strip()


def test_recurring_subtrees_are_deleted_per_host(spark):
    """Made-up sites without marked articles: each page repeats its site's blocks around a text of its own."""
    sites = {"a.example": "Call us <b>now</b>", "b.example": "All rights kept"}
    rows = [
        (k, f"http://{host}/{k}", f"<div>{block}</div><div><p>Story {k} of {host}</p></div>")
        for host, block in sites.items()
        for k in range(15)
    ]
    rows += [(90, "http://c.example/", "<div>Call us <b>now</b></div>"), (91, None, None), (92, "http://a.example", ""), (92, "http://a.example", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' as text", "1 as host")
    got = sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in page_text.extract_text(pages).collect())
    want = [(k, url, f"Story {k} of {url.split('/')[2]}") for k, url, _ in rows[:30]]
    want += [(90, "http://c.example/", "Call us now"), (91, "", ""), (92, "http://a.example", ""), (92, "http://a.example", "")]
    assert got == sorted((k, u, t, len(t)) for k, u, t in want)


def test_repeated_paragraphs_of_articles_stay(spark):
    rows = [(k, "http://a.example/", "<article><p>Licence line.</p></article>") for k in range(30)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.text for r in page_text.extract_text(pages).collect()} == {"Licence line."}


def extracted(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return {r.page_id: r.text for r in page_text.extract_text(pages).collect()}


def test_text_of_copied_pages_stays(spark):
    """One made-up story under many addresses of a site, in a box, with and without a marked article."""
    story = "<div><section><p>The same story.</p></section></div>"
    rows = [(k, f"http://a.example/{k}", f"<nav>{k}</nav>{story}") for k in range(30)]
    rows += [(k, f"http://b.example/{k}", f"<article>{story}</article>") for k in range(30, 60)]
    assert set(extracted(spark, rows).values()) == {"The same story."}


def test_a_box_on_few_pages_of_a_large_site_is_template(spark):
    box = "<div>Call us</div>"
    rows = [(k, f"http://a.example/{k}", f"{box if k < 12 else ''}<p>Story {k}</p>") for k in range(1500)]
    assert extracted(spark, rows) == {k: f"Story {k}" for k in range(1500)}


def test_no_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article><p>Story</p><article class="comment"><p>Reader says</p></article></article>', "Story"),
        ('<main><p>Story</p></main><article class="comment-body"><p>Reader says</p></article>', "Story"),
        ("<main><p>The long body of the story</p><article>Teaser</article></main>", "The long body of the story Teaser"),
        ('<main><p>Home</p><article class="post-with-sidebar"><p>The long story</p></article></main>', "The long story"),
        ('<article>See <a href="/item?id=related">this link</a></article>', "See this link"),
        ('<article><p data-id="share-1">Story</p></article>', "Story"),
        ('<article><section id="search-algorithms">Trees</section><p class="related-work">Graphs</p></article>', "Trees Graphs"),
        ('<article>Story<div class="related-links">More</div><div class="share">Share</div></article>', "Story"),
        ("<article>Fo<img src=x>o</article>", "Foo"),
        ('<p>Plain</p><div class="site-footer">Imprint</div>', "Plain"),
    ],
)
def test_parts_of_pages(page, text):
    """Made-up pages with comments, teasers and names that only look telling."""
    assert page_text.main_text(page_text.parse(page)) == text
