"""Main text of pages, most of them written for the test."""

from __future__ import annotations

from stellate.llm.main_text import LEAST_IMPORTANCE, branch_importance, extract_main_text, main_text, page_texts

from ..conftest import tables_folder

WORDS = "river stone light winter paper garden signal copper window market thunder ladder".split()


def sentence(k: int) -> str:
    return " ".join(WORDS[(k * (j + 3) + j * j) % len(WORDS)] + str(k % (j + 2)) for j in range(9)) + f" {k}."


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_markup_that_names_its_purpose():
    page = """<!DOCTYPE html><html><head><title>No &lt;b></title><style>p{}</style></head><body class="home sidebar-left">
      <header><h1>The site</h1></header><div class="layout has-sidebar"><nav><ul><li><a href="/a">Home</a></ul></nav>
      <article class="post"><header><h1>Tea &amp; cake</h1></header><p>First  <b>bold
      text</b>,&nbsp;caf&eacute; &#8364;5.<p>Second<br>line<script>var t = "</p><p>no";</script> ends<span class="ad">buy</span>.</p>
      <ul><li>one<li>two <a href="/x">linked</a></ul><aside>By the way</aside><form>Name <input name=n></form>
      <table><tr><td>a</td><td>b</td></tr></table><!-- <p>hidden</p> --><footer>Written by N.</footer></article>
      <section id="comments"><article class="comment"><p>I disagree!</p></article></section></div>
      <div class="cookieNotice">We use cookies</div><footer>&copy; Site</footer></body></html>"""
    assert main_text(page, set()).split("\n") == ["Tea & cake", "First bold text, café €5.", "Second line ends.", "one", "two linked", "a b"]


def test_broken_and_empty_pages():
    assert main_text("", set()) == main_text("<nav>a</nav>", set()) == main_text("<p", set()) == ""
    assert main_text("just text &amp more", set()) == "just text & more"
    assert main_text("<article><p>cut off <a href='x", set()) == "cut off"
    assert main_text("<article><p>a</div></span><b>b<p>c<!-- open", set()) == "a\nb\nc"
    assert main_text("<script>never closed <p>x", set()) == ""
    deep = "<div>" * 3000 + "<p>deep</p>" + "</div>" * 3000
    assert main_text(deep, set()) == "deep"


def test_what_a_site_repeats_goes_without_a_name(spark):
    box = '<div class="q1"><p>Call us any time</p></div>'
    page = lambda k: f'<div class="q7"><p>All our offers, all our terms</p></div><div class="q2"><p>{sentence(k)}</p><p>{sentence(k + 50)}</p>{box}</div>'
    rows = [(k, f"https://shop.example/{k}", page(k)) for k in range(30)]
    # Many copies of one page don't make its text a repeated part of the site.
    rows += [(100 + k, f"https://shop.example/copy{k}", page(3)) for k in range(60)]
    rows += [(200, "https://other.example/", page(1)), (201, None, page(2)), (202, "https://shop.example/none", None)]
    found = texts(spark, rows)
    assert all(found[k] == f"{sentence(k)}\n{sentence(k + 50)}" for k in range(30))
    assert found[100] == found[3] and found[202] == ""
    # One page tells nothing about its site.
    assert found[200].startswith("All our offers") and found[201].startswith("All our offers")


def test_importance_separates_articles_from_what_surrounds_them(spark):
    page = lambda k: f"<nav><p>Menu {k % 3}</p></nav><article><p>{sentence(k)}</p></article>"
    pages = spark.createDataFrame([("a.example", page(k)) for k in range(40)], "host string, html string")
    found = sorted(r.importance for r in branch_importance(pages).collect())
    assert len(found) == 3 and found[0] < LEAST_IMPORTANCE / 2 and found[1] > 0.8


def test_stored_pages_and_empty_table(spark):
    rows = page_texts(spark, tables_folder("odd")).collect()
    assert len(rows) == spark.read.parquet(tables_folder("odd") + "/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in rows) and sum(r.n_chars > 100 for r in rows) > 100
    assert texts(spark, []) == {}
