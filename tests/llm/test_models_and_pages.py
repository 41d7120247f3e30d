"""Classifiers on held-out rows and page texts on made-up sites."""

import random

import pytest

from tablelab.llm import page_text, quality_cnn, toxicity
from tablelab.llm.common import labelled_sample
from tests.llm.rows import SCHEMA, documents


def _sentence(draw, n=40):
    return " ".join(draw.choice("pre con ta ri mo lin".split()) + draw.choice("da ne so tu".split()) for _ in range(n))


def test_quality_network_separates_held_out_texts(spark):
    draw = random.Random(1)
    good = [_sentence(draw, draw.randrange(10, 120)) for _ in range(200)]
    bad = [_sentence(draw, draw.randrange(10, 120)).replace(" ", draw.choice(["$$ ", "!! "])) for _ in range(200)]
    net = quality_cnn.fit(good[:150] + bad[:150], [1] * 150 + [0] * 150)
    scores = net.score(good[150:] + bad[150:])
    assert (scores[:50] >= 0.5).mean() > 0.95 and (scores[50:] < 0.5).mean() > 0.95
    assert net.score([good[150]])[0] == pytest.approx(scores[0], abs=1e-5)  # whatever it is scored with
    late = "x" * 200_000 + bad[150] * 400
    assert net.score([late])[0] < net.score(["x" * 200_000])[0]  # the end of a long text counts
    rated = spark.createDataFrame(documents(20), SCHEMA).select(quality_cnn.score("text", net)).collect()
    assert all(0 <= r[0] <= 1 for r in rated)


def test_toxicity_ignores_named_groups(spark):
    draw = random.Random(2)  # made-up sentences; groups are named more often in the toxic ones
    clean = [_sentence(draw) + draw.choice(["", "", "", " women"]) for _ in range(300)]
    toxic = [_sentence(draw) + " such an idiot" + draw.choice(["", " women", " muslims"]) for _ in range(300)]
    model = toxicity.fit(clean[:200] + toxic[:200], [0] * 200 + [1] * 200)
    assert all(model.score(t) >= 0.5 for t in toxic[200:]) and all(model.score(t) < 0.5 for t in clean[200:])
    text = _sentence(draw)
    assert all(abs(model.score(f"{text} {a}") - model.score(f"{text} {b}")) < 0.1 for a, b in (("women", "men"), ("muslims", "christians")))
    assert toxicity.fit([], []).score("any") == pytest.approx(0.5)
    assert toxicity.fit(["a"], [1]).score("any") > 0.9


def test_classifiers_learn_from_whole_texts(spark):
    texts = ["such an idiot " + "plain words " * 5_000 + "you fool", "plain words"]  # made-up texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    assert labelled_sample(docs, labels, "toxic") == [(texts[0], 1), (texts[1], 0)]


PAGE = """<!doctype html><html><head><title>T {i}</title><style>p{{}}</style></head><body><header>Site</header>
<div class="cookie-notice">We use cookies {i}</div><nav><a href="/">Home</a></nav><div class="top">Fine News Daily</div>
<div class="post"><h1>Title&nbsp;{i}</h1><p>First <b>bold</b>ly &amp; {i}<br>next<p>Second  part {i}</div>
<aside>Read {i}</aside><form><label>Mail {i}</label></form><div id="comments"><p>Nice {i}!</p></div>
<script>var a = "</p><p>no";</script><footer>&copy; {i}</footer></body></html>"""


def test_pages_lose_template_and_asides(spark):
    rows = [(i, "https://a.example.com/x", PAGE.format(i=i), "extra") for i in range(8)]
    rows += [(20, "https://b.example.com", "<article><p>One</p><p>Two &lt;3</article><p>Outside", ""), (21, None, None, None), (22, "", "plain", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r["id"]: r["text"] for r in page_text.extract(pages).collect()}
    assert all(found[i] == f"Title {i} First boldly & {i} next Second part {i}" for i in range(8))
    assert (found[20], found[21], found[22]) == ("One Two <3", "", "plain")
    assert page_text.extract(pages.limit(0)).count() == 0


def test_tree_matching_pairs_most_nodes():
    page, pattern = page_text.parse("<div><h1>a</h1><p>b</p><ul><li>c</ul></div>"), page_text.parse("<div><p>x</p><ul><li>y</ul></div>")
    numbered = page_text._pattern(__import__("json").dumps(page_text.outline(pattern)))
    score, pairs = page_text.align(page, numbered)
    assert (score, [(leaf.texts[0][1], n) for leaf, n in pairs]) == (7, [("b", 0), ("c", 1)])


def _texts(spark, pages):
    """The main texts of made-up pages of one host."""
    rows = [(i, "https://a.example.com/x", html) for i, html in enumerate(pages)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["id"])]


def test_template_needs_many_pages_of_different_content(spark):
    lone = "<div>Daily</div><h1>T{0}</h1><p>Text {0}</p><ul><li>Point {0}</ul><p>After {0}</p><blockquote>Said {0}</blockquote>"
    plain = "<div>Daily</div><h1>T{0}</h1><p>Text {0}</p>"
    for shape in range(2):  # whichever page is the pattern, what it alone has is its own text
        pages = [(lone if i % 8 == 0 or shape else plain).format(i) for i in range(8 + shape)]
        found = _texts(spark, pages)
        assert found[0] == "T0 Text 0 Point 0 After 0 Said 0" and not any("Daily" in text for text in found)
    only = [lone.format(0)] + [f"<section>{i}</section>" for i in range(7)]
    assert _texts(spark, only)[0] == "Daily T0 Text 0 Point 0 After 0 Said 0"
    menus = [f"<div><a href='/{i}'>Menu {i}</a></div><h1>Same</h1><p>The same article</p>" for i in range(8)]
    assert all("Same The same article" in text for text in _texts(spark, menus))


def _text(html):
    return page_text.main_text(page_text.parse(html), set(), [])


def test_names_of_holders_and_surroundings_mark_no_aside():
    page = "<body class='has-sidebar'><article class='post category-social'><p>Kept</article></body>"
    assert _text(page) == "Kept"
    assert _text("<div class='post tag-share has-comments'>Kept</div><div class='content-sidebar-wrap'>too</div>") == "Kept too"
    for name in ("cookie-notice", "site_footer", "sidebar-wrap", "comment-12", "x related-posts", "Nav"):
        assert _text(f"<div class='{name}'>Gone</div><p>Kept") == "Kept"


def test_void_elements_hide_nothing():
    page = "<article><img class='banner' src='a.png'><h1>Title</h1><input id='search'><p>One<wbr class='ad'> two</article>"
    assert _text(page) == "Title One two"


def test_deviating_pages_leave_the_template_in_force(spark):
    lines = ["Daily"] * 12 + ["Daily news"] * 6 + ["Special"]
    found = _texts(spark, [f"<div>{line}</div><h1>T{i}</h1><p>Text {i}</p>" for i, line in enumerate(lines)])
    assert found == [f"T{i} Text {i}" for i in range(18)] + ["Special T18 Text 18"]


def test_deeply_nested_pages_keep_all_text(spark):
    deep = "".join(f"<{tag}>w{i} " for i, tag in enumerate(["div", "ul", "blockquote"] * 1000))  # made-up broken page
    words = " ".join(f"w{i}" for i in range(3000))
    assert _texts(spark, [deep + "<nav>Menu</nav>end", "<p>Other"]) == [words + " end", "Other"]


def test_every_layout_of_a_host_loses_its_template(spark):
    stories = [f"<div>Daily</div><h1>T{i}</h1><p>Text {i}</p>" for i in range(24)]
    threads = [f"<p>Sign in to reply</p><ul><li>Post {i}</ul><section>Board rules</section>" for i in range(6)]
    shapes = [f"<h{i}>Head {i}</h{i}><table><tr><td>Imprint</table>" for i in range(1, 7)]  # each shape stands once
    found = _texts(spark, stories + threads + shapes)
    assert found == [f"T{i} Text {i}" for i in range(24)] + [f"Post {i}" for i in range(6)] + [f"Head {i}" for i in range(1, 7)]


@pytest.mark.parametrize("page, text", [
    ("<header>Site</header><article><header><h1>Title</h1></header><p>Story</article>", "Title Story"),
    ("<article><div class='entry-header'><h1>Title</h1></div><h2 class='section-header'>Part</h2><p>Story</article>", "Title Part Story"),
    ("<div class='site-header'>Site</div><p>Story", "Story"),
    ("<article><p>One <svg/> two</p><p>Three</article>", "One two Three"),
    ("<article><p>One <svg><title>x</title></svg> two</article>", "One two"),
    ("<article><button class='x'>Open<p>Story</p><button>Close</button></article>", "Open Story"),
    ("<title-bar>Bar</title-bar><article><p>Story</article>", "Story"),
    ("<article><p>As <math><mi>x</mi>=1</math> holds</article>", "As x=1 holds"),
    ("<article><p>See also</article><div><p>" + "The story goes on. " * 9 + "</div>", "See also" + " The story goes on." * 9),
])
def test_article_text_is_kept(page, text):
    assert _text(page) == text
