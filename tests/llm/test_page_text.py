"""The article stays, the page's frame goes."""

import pytest

from tallyhouse.llm.ordering import with_neighbours
from tallyhouse.llm.page_text import MARKED, main_text, page_blocks, without_shared_lines


def test_the_article_is_the_text():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- note --><div class="ad">Buy</div>
      <article><h1>Fish &amp; chips</h1><p><b>One
      two<br>three <p>Four&nbsp;five</b> <i>six</i></p><div class="cookie-notice">Accept</div><form>Name</form>
      <section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert [text for certainty, text in page_blocks(page) if certainty == MARKED] == ["Fish & chips", "One two three", "Four five six"]


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>No</title><meta name=a><body><p>No end of head", ["No end of head"]),
    ("<head><title>No</title><p>No body", ["No body"]),
    ("<head><title>No</title>Bare text", ["Bare text"]),
    ('<div class="elementor-widget"><h1>Built</h1><p>of parts</div><div class="widget widget_search">Find</div>', ["Built", "of parts"]),
    ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds", ["So a=2 holds"]),
    ('<body><div class="page has-sidebar"><p>All of it</p><nav>Menu</nav></div>', ["All of it"]),
    ('<form id="page"><p>In a form <button>Send</button></p></form><footer>us</footer>', ["In a form"]),
    ('<div class="ad">Buy</div><p>Text <span class="share">Share</span> on', ["Text on"]),
    ('<article></article><div class="cookie-notice">Accept</div>', []),
])
def test_text_is_not_lost_to_missing_tags_or_misleading_names(page, text):
    assert [text for _, text in page_blocks(page)] == text


def test_names_and_articles_do_not_displace_other_text(spark):
    page = lambda own: f'<div>Welcome to us</div><div class="post-meta">By {own}</div><p>Long article of {own}</p>'
    pages = [(1, "http://a.org/", '<div class="post-meta">By Ann</div><p>Long article</p>'),
             (2, "http://b.org/", "<p>Top</p><main><h1>Title</h1><nav>Menu</nav><article>Body</article></main>"),
             (3, "http://c.org/x/1", page("Ann")), (4, "http://c.org/x/2", page("Bob")),
             (5, "http://d.org/1", '<p>Hello</p><div class="content">Same</div>'), (6, "http://d.org/2", '<p>Hello</p><div class="content">Same</div>')]
    rows = main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        1: "By Ann\nLong article", 2: "Title\nBody", 3: "By Ann\nLong article of Ann", 4: "By Bob\nLong article of Bob",
        5: "Same", 6: "Same"}


def test_shared_lines_are_a_longest_common_subsequence():
    assert without_shared_lines(list("abcxd"), list("qabcd")) == ["x"]
    assert without_shared_lines(["a", "a", "b"], ["a"]) in (["a", "b"],)
    assert without_shared_lines(["a"], []) == ["a"]


def test_unmarked_pages_lose_what_the_nearest_page_shares(spark):
    page = lambda own: f"<div>Welcome to us</div><div>{own}</div><div>Call 555</div>"
    pages = [(1, "http://a.org/x/1", page("first")), (2, "http://a.org/x/2", page("second")), (3, "http://b.org/", page("third")),
             (4, "http://c.org/1", "<article>Welcome to us</article>"), (5, "http://c.org/2", "<article>Welcome to us</article>")]
    rows = main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        1: "first", 2: "second", 3: "Welcome to us\nthird\nCall 555", 4: "Welcome to us", 5: "Welcome to us"}


def test_odd_pages(spark):
    pages = [(1, "http://a.org/", None), (1, "http://a.org/", None), (2, None, "<p>x"), (None, "::", "<p>y"), (3, "http://a.org/", ""),
             (4, "http://a.org/", "<nav>only a menu"), (5, "http://a.org/", "<<>&#xD800;&bogus; < 3"), (6, "http://z.org", "<p>" * 3000 + "deep")]
    rows = main_text(spark.createDataFrame([(*p, "input") for p in pages], "page_id bigint, url string, html string, text string")).collect()
    found = {r.page_id: r.text for r in rows}
    assert len(rows) == 8
    assert (found[1], found[2], found[None], found[3], found[4], found[6]) == ("", "x", "y", "", "", "deep")
    assert main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_neighbours_in_order(spark):
    values = [None, *range(0, 300, 3)]
    rows = with_neighbours(spark.createDataFrame([(v,) for v in reversed(values)], "v int").repartition(7)).collect()
    found = {r.v: (r.before and r.before.v, r.after and r.after.v) for r in rows}
    assert found == {v: (values[i - 1] if i else None, values[i + 1] if i + 1 < len(values) else None) for i, v in enumerate(values)}
