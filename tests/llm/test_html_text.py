"""The article is found in made-up pages, however its surroundings are marked."""

from __future__ import annotations

import time
import html
import re

import pytest

from linkstat.llm import html_text, jobs

PARAGRAPHS = ["It rained, and the river rose; nobody slept that night.",
              "In the morning, the bridge was gone. People stood, looked, and said nothing.",
              "Boats came at noon, slowly, from the east."]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
WANT = " ".join(PARAGRAPHS)
AROUND = ['<nav><a href="/">Home</a> <a href="/x">News</a></nav>',
          '<header><h2>The Daily, since 1900.</h2></header>', "<aside>Also read: ten rivers, ranked.</aside>",
          '<div class="cookie-notice">We use cookies, as everyone does. Fine?</div>',
          '<div id="comments"><p>First! Great text, thanks, really.</p><p>No, it is not, I think.</p></div>',
          '<form><label>Your mail</label><input name="a>b"><button>Send</button></form>',
          "<script>if (a < b) write('<p>no</p>');</script><style>p {color: red}</style>",
          '<ul class="menu"><li>One<li>Two<li>Three</ul>', '<div class="ad">Buy now, pay later.</div>',
          "<footer>&copy; The Daily, all rights reserved.</footer>", "<!-- <p>hidden, text.</p> -->"]


@pytest.mark.parametrize("around", AROUND)
@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<div class='story'>{}</div>", "{}"])
def test_surroundings_are_left_out(around, wrap):
    page = "<html><head><title>t</title></head><body>{}{}{}</body></html>"
    assert html_text.main_text(page.format(around, wrap.format(BODY), "")) == WANT
    assert html_text.main_text(page.format("", wrap.format(BODY), around)) == WANT


@pytest.mark.parametrize("wrap", [
    '<div class="elementor-widget-container">{}</div>', '<div class="content has-sidebar">{}</div>',
    '<form id="aspnetForm">{}</form>', '<form><div class="page has-sidebar">{}</div></form>',
    '<div class="widget"><article>{}</article></div>'])
def test_marked_element_around_the_article(wrap):
    inside = f'<nav><a href="/">Home</a></nav>{BODY}<div class="sidebar">Also read: ten rivers, ranked.</div>'
    assert html_text.main_text(f"<body>{wrap.format(inside)}<footer>The Daily, 1900.</footer></body>") == WANT


def test_article_in_marked_parts():
    parts = "".join(f'<div class="text-widget"><p>{p}</p></div>' for p in PARAGRAPHS)
    assert html_text.main_text(f"<body><div>{parts}</div></body>") == WANT


def test_article_split_over_containers():
    first, *others = PARAGRAPHS
    body = "".join(f"<p>{p}</p>" for p in others * 4)
    page = (f"<body><div><h1>The flood</h1><div><p>{first}</p></div><div>{body}</div>"
            f"<div><p>{first}</p></div></div><footer>The Daily, 1900.</footer></body>")
    assert html_text.main_text(page) == " ".join(["The flood", first, *others * 4, first])


def test_long_comments_stay_out():
    comments = "".join(f'<article class="comment-body"><p>Reply {i}: great, thanks.</p></article>' for i in range(15))
    page = f'<body><article>{BODY}</article><div id="comments">{comments}</div></body>'
    assert html_text.main_text(page) == WANT


def test_blocks_and_references():
    page = "<article><h1>A &amp; B</h1><p>one\n <b>t</b>wo<br>three&nbsp;four<p>5 < 6 &lt;i&gt; &#233;</article>"
    assert html_text.main_text(page) == "A & B one two three four 5 < 6 <i> é"


def test_unmarked_menu_of_links_is_left_out():
    links = "".join(f'<li><a href="/{i}">Place {i}</a></li>' for i in range(9))
    assert html_text.main_text(f"<body><div><ul>{links}</ul></div><div>{BODY}</div></body>") == WANT


def test_odd_pages(spark):
    pages = [None, "", "just text", "<p>cut off <b>he", "<div><p>x</div></p></b>", "<", "<a href='", "<!-- x",
             "<script>x", "<p>" * 3_000 + "deep", "</p>" * 10, "<p>a</p>" * 50_000, "<img alt=\"" * 3_000]
    want = ["", "", "just text", "cut off he", "x", "<", "", "", "", "deep", "",
            " ".join("a" * 50_000), ""]
    df = spark.createDataFrame([*enumerate(pages), (1, ""), (None, "x")], "page_id long, html string")
    df = df.selectExpr("*", "'y' AS text", "0 AS id")
    got = sorted(((r.id, r.text) for r in html_text.extract(df, "page_id", "html").collect()), key=str)
    assert got == sorted([*enumerate(want), (1, ""), (None, "x")], key=str)
    assert html_text.extract(df.limit(0), "page_id", "html").count() == 0


def test_pages_equal_their_articles(spark, sf001):
    pages = {r.page_id: r for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    out = jobs.extract_page_texts(spark, sf001).collect()
    assert len(out) == len(pages)
    for r in out:
        article = re.split("</article>|<footer", pages[r.page_id].html.split("<article>")[1])[0]
        plain = re.sub(r"<[^>]*>", " ", re.sub("</?b>", "", article))
        assert r.text == " ".join(html.unescape(plain).split())
        assert r.n_chars == len(r.text) and r.url == pages[r.page_id].url


def test_class_names_that_only_contain_a_boilerplate_word():
    prose = "<p>The shares rose again today, and the market closed higher.</p>" * 4
    page = (f'<article>{prose}<p class="share-price">It costs 12 euros, as before.</p>'
            f'<p class="menu-item">Soup of the day, with bread.</p><div class="share-buttons">Post it</div></article>')
    text = html_text.main_text(page)
    assert "12 euros" in text and "Soup" in text and "Post it" not in text


def test_long_footer_below_a_short_text():
    footer = "<footer>" + "<p>All rights are reserved, by law, in every country of the world.</p>" * 9 + "</footer>"
    assert html_text.main_text(f"<body><p>A short note, no more.</p>{footer}</body>") == "A short note, no more."


def test_images_do_not_part_words():
    assert html_text.main_text("<p>Hello<img src=a.png>!</p>") == "Hello!"


def test_deeply_nested_pages_take_linear_time():
    began = time.process_time()
    assert html_text.main_text("<div>" * 50_000 + "deep text" + "</section>" * 50_000) == "deep text"
    assert time.process_time() - began < 20
