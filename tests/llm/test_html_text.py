"""Main text of small pages with known articles."""

import os
import re
from html import unescape

import numpy as np
import pytest

from riskloom.llm.html_text import extract_text, main_text, page_texts, surge_and_dive

ARTICLE = "<h1>A title</h1><p>First&nbsp;paragraph,\n with   <i>markup</i> &amp; more.<br>Still first.</p><p>B.</p><ul><li>One</li><li>Two</li></ul>"
TEXT = "A title\nFirst paragraph, with markup & more. Still first.\nB.\nOne\nTwo"


@pytest.mark.parametrize(
    "before, after",
    [
        ("", ""),
        ("<nav><ul><li>Menu</li></ul></nav><header>Site name</header>", "<footer>Imprint</footer>"),
        ('<div class="ad"><div>Buy</div> now</div><script>var a="</p>";</script>', '<div id="comments"><p>Reader</p></div>'),
        ('<form>Name <input name="x"> <button>Send</button></form><style>p{}</style>', '<aside>Other</aside><div class="cookie-notice">Cookies</div>'),
    ],
)
def test_article_between_other_parts(before, after):
    page = "<!DOCTYPE html><html><head><title>T</title></head><body>{}<{}>{}</{}>{}</body></html>"
    for element in ("article", "main", "div"):
        assert main_text(page.format(before, element, ARTICLE, element, after)) == TEXT


def test_parts_inside_the_article_are_left_out():
    assert main_text('<article><p>One</p><div class="advert">Buy</div><aside>Box</aside><p>Two</p></article>') == "One\nTwo"


@pytest.mark.parametrize(
    "before",
    [
        '<p class="ad">Buy<p>',
        '<div><p class="ad">Buy</div>',
        '<ul><li class="share">Share<li class="share">Send</ul>',
        "<div><nav>Menu<ul><li>One<li>Two</ul></div>",
        '<table><tr><td class="menu">Menu<tr><td class="menu">More</table>',
        '<div class="ad"><div>Buy</div><span>now</div>',
    ],
)
def test_parts_without_end_tags_before_the_article(before):
    for element in ("article", "main", "div"):
        assert main_text(f"<body>{before}<{element}>{ARTICLE}</{element}></body>") == TEXT
    assert main_text(f"<body><nav>Menu<main>{ARTICLE}</main></body>") == TEXT


BODY = "".join(f"<p>{' '.join([word] * 60)}.</p>" for word in ("north", "south", "east", "west"))
LINES = [" ".join([word] * 60) + "." for word in ("north", "south", "east", "west")]


@pytest.mark.parametrize("element", ["article", "div"])
def test_short_lines_parted_from_the_body_stay(element):
    page = f'<{element}><h1>A headline</h1><p>A short lead.</p><div class="ad">Buy</div>{BODY}<div class="share-bar"><a>Send</a></div><p>A closing word.</p></{element}>'
    assert main_text(f"<body><nav>Menu</nav>{page}<footer>Imprint</footer></body>").split("\n") == ["A headline", "A short lead.", *LINES, "A closing word."]


def test_menus_without_markup_of_their_own_go():
    menu = "<div><a href=1>Home</a> | <a href=2>News</a></div><div><ul><li><a href=3>Sports</a></li><li><a href=4>Weather</a></li></ul></div>"
    far = "<div>Site name</div><div>Since 1999</div><div>Tuesday</div>" + menu
    page = f"<body>{far}<h1>A headline</h1><p>Lead</p>{BODY}{menu}<p>More:</p><p><a href=5>Read the guide</a></p><p>The end.</p>{menu}<div>© 2024 Some House</div></body>"
    assert main_text(page).split("\n")[-9:] == ["A headline", "Lead", *LINES, "More:", "Read the guide", "The end."]
    assert "Home" not in main_text(page) and "Weather" not in main_text(page) and "©" not in main_text(page) and "Site name" not in main_text(page)


@pytest.mark.parametrize("element", ["article", "div"])
def test_removed_parts_within_a_line_leave_it_whole(element):
    page = '<p>See <a href=1>the guide<svg><path/></svg></a> for <span class="ad">cheap</span>more<button>Go</button>.</p>'
    assert main_text(f"<{element}>{page}</{element}>") == "See the guide for more."


def test_surge_and_dive():
    lengths = np.array([5, 5, 0, 0, 0, 9, 0, 100, 90, 3, 0, 80, 2, 0, 0, 0, 4])
    assert surge_and_dive(lengths, reach=2) == (5, 13)
    assert surge_and_dive(lengths, dense=0.0) == (0, 17)
    assert surge_and_dive(lengths * 0) == surge_and_dive(lengths[:0]) == (0, 0)


def test_ids_made_from_titles_stay():
    page = '<h2 id="side-effects">Side effects</h2><section id="related-work"><p id="search">One</p></section><h3 id="comments">Comments</h3><div class="search-algorithms">Two</div>'
    assert main_text(f"<article>{page}</article>") == "Side effects\nOne\nComments\nTwo"
    assert main_text('<article><p>One</p><div class="share-buttons wide">Share</div><div id="related-posts">More</div><p class="ad">Buy</p></article>') == "One"


def test_odd_pages(spark):
    pages = {None: "", "": "", "   ": "", "<p>Cut off <b>in the mid": "Cut off in the mid", "plain & simple": "plain & simple", "<!-- open": "", "<script>x": "", "a < b": "a < b", "<nav>Menu": ""}
    rows = [(i, page, "n") for i, page in enumerate(pages)]
    got = spark.createDataFrame(rows, "page_id int, html string, text string").select(extract_text("html").alias("t")).collect()
    assert [r.t for r in got] == list(pages.values())
    assert main_text("<p>" + "word " * 300000 + "</p>").count("word") == 300000


def test_pages_keep_every_article_block(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    for r in page_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", pages[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)
