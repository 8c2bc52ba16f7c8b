"""Main text of pages: cuts against all labellings, whole articles, boilerplate of many kinds (all pages are made up)."""

import html
import itertools
import random
import re
import time

from procura.llm import pages


def test_cut_is_the_cheapest_labelling():
    rnd = random.Random(1)
    for _ in range(200):
        n = rnd.randint(1, 7)
        surplus = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rnd.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rnd.random() < 0.5]
        cost = lambda keep: (sum(max(s, 0) for s, k in zip(surplus, keep) if not k) + sum(max(-s, 0) for s, k in zip(surplus, keep) if k)
                             + sum(c for a, b, c in edges if keep[a] != keep[b]))
        assert abs(cost(pages.minimum_cut(surplus, edges)) - min(map(cost, itertools.product((False, True), repeat=n)))) < 1e-6


def test_article_among_boilerplate():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="single-post"><header><a href=/>Site</a></header><nav><ul><li><a>Menu
    </a></ul></nav><div class="cookie-notice">We use cookies.</div><div id=content><article><header><h1>Big &amp; small</h1></header><p>First <b>one</b>,
    &nbsp;two<br>three.<p>Ok.<script>var a="</p>";</script><div class="ad">Buy now.</div><ul><li>An item</li></ul></article><section id="comments">
    <p>Reader: I disagree with all of this, at length, in many words.</p></section></div><aside>More</aside><form>Name <input></form><footer>(c)</footer>"""
    assert pages.main_text(page) == "Big & small\n\nFirst one, two three.\n\nOk.\n\nAn item"
    assert [pages.main_text(x) for x in (None, "", "<p", "<nav>x</nav>")] == [""] * 4
    assert pages.main_text("<div><p>A plain page without any landmark, but with a sentence.</p></div>").startswith("A plain page")


def test_wrappers_around_the_whole_page():
    story = "<article><header><h1>A title</h1></header><p>The story has a sentence.</p><p>And another one.</p></article>"
    rest = "<nav><a href=/>Home</a></nav>{}<aside>More</aside><footer>(c)</footer>"
    want = "A title\n\nThe story has a sentence.\n\nAnd another one."
    for before, after in (("<form id=aspnetForm>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"),
                          ("<form><div class='has-sidebar'>", "</div></form>"), ("<p>Welcome.</p><form class='search'>", "</form>")):
        got = pages.main_text(f"<body>{before}{rest.format(story)}{after}</body>")
        assert got.removeprefix("Welcome.\n\n") == want, before
    assert pages.main_text("<form><div><p>A plain page in a form, with a long sentence.</p></div></form>").startswith("A plain page")
    # Comments stay out, also if they are longer than the story and articles themselves.
    comments = "<div id='comments'>" + "<article class='comment-body'><p>I disagree with all of this, in many words.</p></article>" * 9 + "</div>"
    for page in (story + comments, f"<form>{story}{comments}</form>", f"<div class='has-sidebar'>{story}{comments}</div>"):
        assert pages.main_text(f"<body>{page}</body>") == want


def test_long_and_broken_pages_take_linear_time():
    start = time.process_time()
    mixed = "<p>A sentence of an article, long enough to count as such.</p><ul><li><a href=x>Menu</a></li></ul>"
    for page in (mixed * 5000, f"<div>{mixed}</div>" * 5000, "<p>" * 50_000, "<div>x" * 3000, '<a "' * 20_000, "<!--" * 20_000, "<article>" + "<p>word</p>" * 20_000):
        pages.main_text(page)
    assert time.process_time() - start < 30


def test_empty_table_and_repeated_rows(spark):
    row = (1, None, "<p>A page that is stored twice, with a sentence.</p>", "x")
    df = spark.createDataFrame([row, row, (None, "u", None, "x")], "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in pages.page_texts(df).filter("page_id is not null").collect()) == [(1, None, row[2][3:-4], len(row[2]) - 7)] * 2
    assert pages.page_texts(df).count() == 3 and pages.page_texts(df.limit(0)).count() == 0


def test_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        source = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        for r in pages.extracted_pages(spark, folder).collect():
            inner = re.search(r"<article>(.*)</article>", source[r.page_id] or "", re.S)
            parts = re.split(r"</?(?:p|h1)>", inner[1].replace("<br>", " ")) if inner else []
            parts = [" ".join(html.unescape(re.sub("<[^>]*>", "", p)).split()) for p in parts]
            assert r.text == "\n\n".join(p for p in parts if p) and r.n_chars == len(r.text)
