"""All test pages are synthetic, and the malformed HTML is intentional."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterworks.llm import queries
from meterworks.llm.outline import Outline
from meterworks.llm.site_templates import extract_host, extract_main_text
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import column, make_df, records

SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <a> </a> <b> <br> x y < > ' &".split()


def extract_main_texts(spark, pages):
    rows = [(i, url, markup) for i, (url, markup) in enumerate(pages)]
    return column(
        extract_main_text(with_clashing_columns(make_df(spark, SCHEMA, rows))),
        "text",
        "page_id",
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&copy;</p>", ["<b> &amp; é©"]),
        ('<script>x="</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c', ["ac"]),
        ("<p title='a > b'>1 < 2</p></div></b>z<a href=\"cut", ["1 < 2", "z"]),
        ("<ul><li>a<li><p>b<li>c</ul><table><tr><td>d<td>e<tr><td>f", list("abcdef")),
        ("<b><p>a</b> b<button>Buy</button> c</p>", ["a b c"]),
        ("<div>" * 50_000 + "deep" + "</b><!--" * 50_000, ["deep"]),
    ],
    ids=range(7),
)
def test_outline_splits_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Outline(markup).blocks] == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_subtree_ranges_stay_in_bounds_for_malformed_html(fragments):
    outline = Outline("".join(fragments))
    assert all(
        0 <= tree.first < tree.stop <= len(outline.blocks) for tree in outline.subtrees
    )


def test_subtree_digest_depends_on_tags_and_text_not_position():
    def get_list_digest(markup):
        return next(
            tree.digest for tree in Outline(markup).subtrees if tree.tag == "ul"
        )

    digest = get_list_digest("<ul><li>a<li>b</ul>")
    assert digest == get_list_digest(
        'x<div><ul class="on"> <li>a</li> <li><i>b</i></li></ul></div>'
    )
    assert digest not in (
        get_list_digest("<ul><li>b<li>a</ul>"),
        get_list_digest("<ul><li>a b</ul>"),
    )


def test_removes_inferred_templates_only_on_their_own_host(spark, any_size):
    def render_page(article):
        menu = "<div><div>Home</div><div>Shop</div></div>"
        return f"{menu}<div>{article}</div><p>All prices net.</p>"

    stories = [
        [generate_text(40, i), *["A stock phrase."] * (i % 2)] for i in range(20)
    ]
    stories += [stories[0]] * 30
    articles = ["".join(f"<p>{line}</p>" for line in story) for story in stories]
    pages = [
        (f"https://Big.example/{i}", render_page(article))
        for i, article in enumerate(articles)
    ]
    pages += [
        (url, render_page("Alone"))
        for url in ("https://small.example/", None, None, None)
    ]
    unfiltered_text = "Home\nShop\nAlone\nAll prices net."
    assert extract_main_texts(spark, pages) == [
        *map("\n".join, stories),
        *[unfiltered_text] * 4,
    ]


def test_removes_rotating_ad_slot_but_keeps_headlines(spark):
    ads = [f"Offer {i % 4}" for i in range(12)] + [f"One-off {i}" for i in range(8)]
    stories = [
        (f"Headline {i}", generate_text(40, i), f"Byline {i}") for i in range(20)
    ]
    template = "<div class='x1'>{}</div><div class='top'>{}</div><div><div>{}</div><div>{}</div></div>"
    pages = [
        ("//a.example", template.format(ad, *story)) for ad, story in zip(ads, stories)
    ]
    assert extract_main_texts(spark, pages) == list(map("\n".join, stories))


def test_removes_tagged_boilerplate_and_handles_edge_case_pages(spark):
    tagged_html = (
        "<header>Site</header><nav>Menu</nav><div>Teaser</div><div class='has-sidebar'><article>"
        "<header><h1>Title</h1></header><div class='top ad'>Buy</div><p>Body</p><form>Mail</form>"
        "<section id='comments'><article>First!</article></section></article></div>"
        "<footer>c</footer>"
    )
    untagged_html = "<div><a href='/'>Home</a> <a href='/a'>More</a></div><p>See <a>this</a>.<p hidden>x"
    long_text = generate_text(200_000, 1)
    pages = [
        tagged_html,
        untagged_html,
        None,
        "",
        "<nav>Menu</nav>",
        f"<p>{long_text}",
        "plain",
        "plain",
    ]
    expected = ["Title\nBody", "See this.", "", "", "", long_text, "plain", "plain"]
    assert (
        extract_main_texts(spark, [("http://a.example", page) for page in pages])
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_texts(spark, []) == []


def test_extracts_normalised_host_from_url(spark):
    urls = [
        "HTTPS://user@A.example:80/x?y=//z",
        "a.example/b",
        "//a.example#c",
        None,
        "",
        "/x",
    ]
    hosts_df = make_df(spark, "n int, url string", enumerate(urls)).withColumn(
        "host", extract_host("url")
    )
    assert column(hosts_df, "host", "n") == ["a.example"] * 3 + [""] * 3


def test_page_texts_query_returns_full_article_text(spark, larger_data_dir):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*?)(</article>|$)", markup, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", inner_html))
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = column(queries.read(spark, larger_data_dir, "pages"), "html", "page_id")
    rows = records(queries.page_texts(spark, larger_data_dir), "page_id")
    assert [row["text"] for row in rows] == list(map(extract_article_text, pages))
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert any(row["n_template_chars"] for row in rows)
