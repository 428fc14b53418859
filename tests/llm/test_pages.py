"""Page text and web archives on pages that the tests build."""

from __future__ import annotations

import hashlib
import itertools
import random
import tracemalloc

import pytest

from rentscope.llm import web_archive
from rentscope.llm.page_text import extracted, main_text, source_side

PAGE = """<html><body><header><a href="/">Home</a></header><nav><a>News</a></nav>
<div class="cookie-notice">We use cookies. Accept all of them, please.</div><div id="main"><h1>A  title</h1>
<p>First paragraph with a <a href="x">link</a> &amp; more.<p>Short.<div class="advert">Buy this now.</div>
<ul><li>One point<li>Another</ul></div><aside><p>Something else that is long enough to read.</p></aside>
<section id="comments"><article><p>I liked this very much. Thanks.</p></article></section>
<form><label>Name</label></form><footer>(c)</footer><script>x = "</div>"</script></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "A title\nFirst paragraph with a link & more.\nShort.\nOne point\nAnother"
    assert main_text(None) == main_text("") == main_text("<script>alert(1)") == ""
    assert main_text("<p>An unclosed <b>page with a sentence in it.") == "An unclosed page with a sentence in it."


def test_article_in_a_marked_wrapper():
    story = "<h1>A title</h1><p>The first paragraph of the story, with a sentence to read.</p>"
    text = "A title\nThe first paragraph of the story, with a sentence to read."
    for start, end in [
        ('<div class="layout with-sidebar"><article>', "</article></div>"),
        ('<div class="sidebar-left"><div><main>', "</main></div></div>"),
        ('<div class="layout has-sidebar"><div class="content">', "</div></div>"),
        ('<form id="page" action="/"><article>', "</article></form>"),
        ('<form id="page" action="/"><div id="content">', "</div></form>"),
        ('<main class="sidebar-left">', "</main>"),
    ]:
        assert main_text(f"<body><nav><a>News</a></nav>{start}{story}{end}<footer>(c)</footer></body>") == text, start
    for start, end in [
        ("<aside><article>", "</article></aside>"), ("<nav><article>", "</article></nav>"),
        ("<footer><article>", "</article></footer>"), ('<div class="sidebar-left">', "</div>"),
        ('<div class="layout-left sidebar"><div id="comments"><article>', "</article></div></div>"),
        ('<div class="related-posts"><article>', "</article></div>"),
        ('<article class="comment">', "</article>"), ('<article class="advert">', "</article>"),
        ('<form class="login"><div class="content">', "</div></form>"),
    ]:
        assert main_text(f"<body>{start}{story}{end}</body>") == "", start


@pytest.mark.parametrize("start, end", [
    ('<article data-title="The hidden garden" data-id="menu-1">', "</article>"),
    ("<a name=top><article>", "</article>"), ("<article><a name=top>", "</article>"),
    ('<div><a href="/">Home<p></p></div><div class="post share-enabled">', "</div>"),
    ('<div class="overflow-hidden">', "</div>"), ('<div class="js-comments-loaded">', "</div>"),
])
def test_marks_that_say_nothing_about_the_text(start, end):
    more = " It goes on for a while, as the paragraphs of a story do, and says what happened next." * 3
    story = f"<h1>A title</h1><p>The first paragraph of the <button>Copy</button>story, with a sentence to read.{more}</p>"
    text = f"A title\nThe first paragraph of the story, with a sentence to read.{more}"
    assert main_text(f"<body><nav><a href=x>News</a></nav>{start}{story}{end}<footer>(c)</footer></body>") == text


def test_deeply_nested_pages_take_little_memory():
    tracemalloc.start()
    text = main_text("<article>" + "<div>One more sentence to read, as long as others are." * 40_000)
    assert text.count("\n") == 39_999 and tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_minimum_cut_is_the_best_labelling():
    pick = random.Random(1)
    for _ in range(200):
        n = pick.randint(1, 8)
        scores = [pick.randint(-300, 300) / 100 for _ in range(n)]
        joined = [(i, j, pick.randint(0, 150) / 100) for i in range(n) for j in range(i) if pick.random() < 0.4]

        def cost(kept):
            own = sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k)
            return round(own + sum(w for a, b, w in joined if kept[a] != kept[b]), 6)

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(source_side(scores, joined)) == best


def test_minimum_cut_follows_strong_neighbours():
    assert source_side([3, -0.5, 3], [(0, 1, 1.0), (1, 2, 1.0)]) == [True, True, True]
    assert source_side([-3, 0.5, -3], [(0, 1, 1.0), (1, 2, 1.0)]) == [False, False, False]
    assert source_side([1, -1], []) == [True, False]


def test_extracted_rows(spark):
    pages = spark.createDataFrame([(1, None, PAGE, "x"), (2, "u", None, "y"), (None, "u", PAGE, "z")], "page_id long, url string, html string, text string")
    found = extracted(pages).collect()
    assert sorted(r["n_chars"] for r in found) == [0, len(main_text(PAGE)), len(main_text(PAGE))]
    assert extracted(pages.where("false")).count() == 0


def test_archives_come_back_whole(spark, monkeypatch):
    payloads = ["x" * 99, "x" * 99, "é" * 50, "é" * 50, "é" * 50, None, "", PAGE] + [PAGE + str(i) * 30_000 for i in range(5)]
    pages = spark.createDataFrame([(i, f"http://a.example/ {i}", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    found = web_archive.read_archives(web_archive.write_archives(pages)).collect()
    blocks = {r["fields"]["warc-record-id"]: r for r in found}
    assert len(found) == len(blocks) == len(payloads)
    for i, payload in enumerate(payloads):
        r, data = blocks[f"<urn:page:{i}>"], (payload or "").encode()
        first = i in (3, 4)
        assert r["fields"]["warc-type"] == ("revisit" if first else "response")
        assert bytes(r["block"]) == web_archive.HTTP_HEAD + (b"" if first else data)
        assert r["fields"]["warc-payload-digest"] == "sha256:" + hashlib.sha256(data).hexdigest()


def test_ranges_own_the_records_that_start_in_them():
    class Stored:
        def __init__(self, data):
            self.data = data

        def read_at(self, size, at):
            return self.data[at : at + size]

    members = [web_archive.record(i, None, web_archive.GZIP * i * 9, "d", None, "now") for i in range(60)]
    data = b"".join(members)
    for step in (1, 97, 1000, len(data)) if len(data) < 20_000 else (97, 1000, len(data)):
        found = [
            web_archive.parsed(r)[0]["warc-record-id"]
            for at in range(0, len(data), step)
            for r in web_archive.records_in_range(Stored(data), at, min(len(data), at + step))
        ]
        assert found == [f"<urn:page:{i}>" for i in range(60)]
