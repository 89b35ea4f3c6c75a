"""Block parsing on hand-written pages, and labels on test pages and pages made up with other markup."""

from __future__ import annotations

import re
import time

import pytest

from tablefit.llm.page_text import extract_main_text, fit_labeller, leaf_blocks, parse_blocks


def test_blocks():
    page = ('<!DOCTYPE html><title>no</title><script>var a="</p>";</script><body><!-- <p>no</p> --><div class="A b-c">x &amp;\n y<br>z'
            '<b>!</b></div><ul><li><a href="a>b">one</a><li>two</ul>tail<style>p{}</style> &lt;end')
    assert [(t, tags) for t, tags, _ in leaf_blocks(page)] == [
        ("x & y z!", ("body", "div", ".a", ".b", ".c")), ("one", ("body", "ul", "li")), ("two", ("body", "ul", "li")),
        ("tail <end", ("body",))]
    assert leaf_blocks("") == [] and leaf_blocks("<!-- open") == [] and leaf_blocks("a < b")[0][0] == "a < b"


@pytest.mark.parametrize("page, n_blocks", [
    ("<p>start" + "<a" * 500_000, 1), ('<p>start<b x="' * 100_000, 1), ("<!" * 500_000, 0), ("<script" * 200_000, 0),
    ("<div>x" * 100_000, 100_000), ("<div>" * 200_000 + "</p>" * 200_000 + "x", 1), ("<p>x</p>" * 100_000, 100_000),
    ("<p class='a" * 100_000 + "x", 1), ("</script " * 100_000 + "x", 1)], ids=range(9))
def test_broken_and_long_pages_are_read_once(page, n_blocks):
    began = time.monotonic()
    assert len(parse_blocks(page)) == n_blocks
    assert time.monotonic() - began < 10


def test_page_of_many_blocks(spark):
    # A made-up page with 50,000 paragraphs, next to short ones.
    story = [f"Sentence number {i} tells some more of the story." for i in range(50_000)]
    pages = spark.createDataFrame([(0, "<nav><a>Home</a></nav><article><p>" + "<p>".join(story) + "</article>", "u")] +
                                  [(i, f"<article><p>{story[i]}</article>", "u") for i in range(1, 40)], "page_id long, html string, url string")
    got = {r.page_id: r.text for r in extract_main_text(pages, fit_labeller(pages)).collect()}
    found = got[0].split("\n")
    assert len(found) >= 49_900 and set(found) <= {"Home", *story}


def test_main_text(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet")
    model = fit_labeller(pages)
    article = lambda page: "\n".join(t for t, _, _ in leaf_blocks(re.search("<article>.*?</article>", page, re.S)[0]))
    got = {r.page_id: r for r in extract_main_text(pages, model).collect()}
    wrong = [r.page_id for r in pages.collect() if got[r.page_id].text != article(r.html)]
    assert len(wrong) <= len(got) // 100, wrong
    story = [f"Sentence number {i} tells some more of the story, as articles do." for i in range(8)]
    body = "".join(f"<p>{s}</p>" for s in story)
    made_up = [(1, f'<header>Site name</header><main><h1>Title</h1>{body}<div class="comments"><p>Nice, thanks!</p></div></main>'),
               (2, f'<div class="cookie-notice">We use cookies.</div><div class="content">{body}</div><aside><p>Read this too</p></aside>'),
               (3, None), (4, "")]
    odd = spark.createDataFrame([(i, h, None) for i, h in made_up], "page_id long, html string, url string")
    got = {r.page_id: r.text for r in extract_main_text(odd, model).collect()}
    assert got == {1: "\n".join(["Title", *story]), 2: "\n".join(story), 3: "", 4: ""}
    assert extract_main_text(odd.limit(0), fit_labeller(odd.limit(0))).count() == 0
