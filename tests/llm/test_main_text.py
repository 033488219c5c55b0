"""Test HTML line parsing, line alignment and template removal. All pages are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.alignment import find_lcs_positions
from ebbwatch.llm.html_lines import parse_page
from ebbwatch.llm.main_text import NEIGHBORS_PER_SIDE, extract_main_text
from ebbwatch.sources.scratch import literal_frame
from tests.llm import plain
from tests.llm.corpora import collect_sorted_by_id, prose, with_conflicting_columns

LINES = st.lists(st.integers(0, 4), max_size=25)


def extract_texts(spark, pages):
    pages_df = literal_frame(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        "page_id bigint, url string, html string",
    )
    return [
        row["text"]
        for row in collect_sorted_by_id(
            extract_main_text(
                with_conflicting_columns(pages_df, "key", "text").repartition(3)
            ),
            "page_id",
        )
    ]


def make_non_semantic_page(site: str, article: str) -> str:
    """Build a page with no semantic markup to distinguish the template from the article."""
    body = "".join(f"<p>{line}" for line in article.splitlines())
    return f"<div>Welcome to {site}</div><div>{body}</div><p>All about {site}.<div>Bye</div>"


@settings(deadline=None)
@given(LINES, LINES)
def test_alignment_is_a_longest_common_subsequence(left, right):
    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
    assert len(positions) == plain.lcs_length(left, right)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>T</title><script>s='</p>'</script><style>p{}</style><!-- <p>no -->a<B>b</b>\n c",
            ["ab c"],
        ),
        (
            "<p><b>one<br><p>two &amp;lt; &#233;&nbsp;&copy 1 < 2 &am<h1 a='>'>x",
            ["one", "two &lt; é © 1 < 2 &am", "x"],
        ),
        (
            "<p hidden>no<p>yes<svg/>!<button>no</button><div style='display: none'><p>no</div>end<a href='",
            ["yes!", "end"],
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;</x></p>", ["\ufffdA"]),
    ],
)
def test_parses_lines_from_malformed_html(html, lines):
    assert parse_page(html).lines == lines


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<div>", "</b>", "<!--", '<a b="', "<p>x", "<script", "&#", "<b><li>"],
)
def test_parses_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    parse_page(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_diffing_removes_templates_across_range_partitions_hosts_and_folders(spark):
    locations = (
        [("a.org", "news")] * 25 + [("a.org", "shop")] * 12 + [("b.org", "news")] * 2
    )
    articles = [f"{prose(i, 30)}\n{prose(-i - 99, 5)}" for i in range(len(locations))]
    pages = [
        (
            f"https://{host}/{folder}/{i}?x",
            make_non_semantic_page(f"{host} {folder}", articles[i]),
        )
        for i, (host, folder) in enumerate(locations)
    ]
    assert extract_texts(spark, pages) == articles


def test_preserves_duplicate_articles_and_single_shared_paragraph(spark):
    articles = [
        prose(1, 20),
        prose(2, 20),
        prose(2, 20),
        prose(3, 20),
        f"Quote\n{prose(4, 9)}",
        f"Quote\n{prose(5, 9)}",
        "Z",
    ]
    assert (
        extract_texts(
            spark,
            [
                (f"http://a.org/{i}", make_non_semantic_page("a", text))
                for i, text in enumerate(articles)
            ],
        )
        == articles
    )


def test_removes_varying_boilerplate_by_markup_and_in_article_boilerplate_by_diffing(
    spark,
):
    def make_page(i):
        return f"""<body class="sidebar"><header><h1>Site {i}</h1></header><nav>Menu {i}</nav>
            <div class=ad>Buy {i}</div><form><div class="page has-sidebar">
            <article><header><h1>Title {i}</h1></header><p>On every page.<p>Own {i}
            <div>Tell a friend</div><div id="userComments"><p>Nice {i}</div></article></div></form>
            <div class="comments"><article><p>First {i}</article></div>Loose {i}<footer>Foot {i}</footer>"""

    actual = extract_texts(
        spark, [(f"http://a.org/{i}", make_page(i)) for i in range(3)]
    )
    assert actual == [f"Title {i}\nOwn {i}" for i in range(3)]


def test_removes_article_paragraph_only_if_shared_by_all_of_several_neighbors(spark):
    def make_page(host, i, has_quote):
        return (
            f"http://{host}/{i}",
            f"<main><p>Own {i}{'<p>Quoted' * has_quote}<p>Subscribe today.</main>",
        )

    actual = extract_texts(
        spark, [make_page("a.org" if i < 4 else "b.org", i, i < 3) for i in range(6)]
    )
    assert actual[:4] == ["Own 0\nQuoted", "Own 1\nQuoted", "Own 2\nQuoted", "Own 3"]
    assert actual[4:] == ["Own 4\nSubscribe today.", "Own 5\nSubscribe today."]


@pytest.mark.parametrize("size", [5, 60])
def test_removes_long_template_with_shared_title_regardless_of_article_length(
    spark, size
):
    template = "".join(f"<p>{prose(-line, 12)}" for line in range(100, 120))
    pages = [
        (f"http://a.org/{i}", f"<title>News</title>{template}<p>{prose(i, size)}")
        for i in range(4)
    ]
    assert extract_texts(spark, pages) == [prose(i, size) for i in range(4)]


def test_class_and_id_heuristics_preserve_article_text_and_ancestors(spark):
    cases = {
        '<article><h2 id="related-work">A</h2><section id="social-history"><p>B</section></article>': "A\nB",
        '<article><p>A <span class="ad">BUY NOW</span>B<div class="share-buttons"><p>Tweet</div></article>': "A B",
        '<div class="content-sidebar-wrap"><p>A<div class="sidebar"><p>Links</div></div>': "A",
        '<div class="sidebar-right"><article><p>A</article><p>Links</div>': "A",
        '<article><p>A</article><div class="related"><article><p>Teaser</article></div>': "A",
        '<div class="page-nav-wrap"><p>A<p><a href="/">Home</a></div><div id="comments"><p>First!</div>': "A",
    }
    assert extract_texts(spark, [(None, html) for html in cases]) == list(
        cases.values()
    )


def test_template_removal_on_non_semantic_pages_matches_reference(spark):
    rng, pages = random.Random(6), []
    for page_id in range(150):
        url = f"http://{rng.choice('aaabbc')}.org/{rng.choice(['', 'x/', 'x/y/', 'z/'])}{rng.randrange(30)}"
        lines = [f"line {i}" for i in sorted(rng.sample(range(7), rng.randint(1, 5)))]
        pages.append((url, lines + [f"own {page_id}"] * rng.randint(0, 1)))
    actual = extract_texts(
        spark, [(url, "".join(f"<p>{line}" for line in lines)) for url, lines in pages]
    )
    assert actual == [
        "\n".join(lines)
        for lines in plain.remove_template_lines(pages, NEIGHBORS_PER_SIDE)
    ]


def test_aligns_long_reordered_pages_within_time_limit():
    lines = list(range(20_000))
    start_time = time.process_time()
    assert len(find_lcs_positions(lines, [*lines[15_000:], *lines[:15_000]])) == 15_000
    assert (
        200
        < len(find_lcs_positions(lines, random.Random(1).sample(lines, len(lines))))
        < 350
    )
    assert time.process_time() - start_time < 10


def test_edge_case_pages(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    pages = [
        (None, "<p>x<p>y"),
        (None, "<p>x<p>z"),
        ("no host", None),
        ("http://a.org", ""),
        ("http://b.org/", "<p>x"),
    ]
    pages += [
        ("http://c.org/", make_non_semantic_page("c", long_text)),
        ("http://c.org/", make_non_semantic_page("c", "short")),
    ]
    assert extract_texts(spark, pages) == [
        "x\ny",
        "x\nz",
        "",
        "",
        "x",
        long_text,
        "short",
    ]
    assert extract_texts(spark, []) == []


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(1, "http://a.org/1", "<p>one")] * 2 + [
        (None, "http://a.org/2", "<p>two")
    ] * 2
    result_df = extract_main_text(
        literal_frame(spark, rows, "page_id bigint, url string, html string")
    )
    assert [row["text"] for row in collect_sorted_by_id(result_df, "page_id")] == [
        "one",
        "one",
        "two",
        "two",
    ]
