"""Tests for main text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.extraction import extract_main_text
from hazeline.llm.html_blocks import parse_page
from hazeline.llm.plans import page_texts, read_table
from hazeline.llm.wrappers import SiteTemplate
from tests.llm.support import collect_by_id, random_text
from tests.support import create_df, values

SCHEMA = "page_id bigint, url string, html string"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> <article> <nav> <a> <svg> <![ <!-- < &# &amp word".split()


def extract_main_texts(pages):
    trees = list(map(parse_page, pages))
    return list(map(SiteTemplate(trees).main_text, trees))


def unmarked_page(number):
    """Return an HTML page without semantic layout markup, and its expected article text."""
    lines = [
        " ".join(random_text(f"{number}/{n}", 4 + 9 * n)) for n in range(2 + number % 4)
    ]
    paragraphs = "".join(f"<p>{line}</p>" for line in lines[1:])
    page = (
        "<div><div>The Daily Example</div><div>Home</div><div>World</div></div>"
        + "<div><p>We are closed for the holidays.</p></div>" * (number % 3 == 0)
        + f"<div><div><h1>{lines[0]}</h1><div>Print this page</div><div>{paragraphs}"
        + f"<p>Thank you for reading.</p></div></div><div>Offer {number} ends today</div></div>"
        + f"<div>{'All rights are reserved. ' * 40}</div>"
    )
    return page, "\n".join(lines)


def test_extracts_articles_from_sample(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = {
        n: (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    }
    assert collect_by_id(page_texts(spark, sample_dir), "page_id") == expected


@pytest.mark.parametrize("cohort_pages", [20, 100])
def test_infers_template_without_semantic_markup(spark, cohort_pages):
    pages, articles = zip(*map(unmarked_page, range(60)), strict=True)
    rows = [(n, f"https://News.example:80/{n}", page) for n, page in enumerate(pages)]
    result_df = extract_main_text(
        create_df(spark, SCHEMA, rows), cohort_pages=cohort_pages
    )
    assert values(result_df, "page_id", "text") == list(enumerate(articles))
    assert "rights are reserved" in extract_main_texts(pages[:1])[0]


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    def make_common_page(page_number):
        line = " ".join(random_text(page_number, 20))
        return (
            f"<section><h1>Item {page_number}</h1><p>{line}</p></section>",
            f"Item {page_number}\n{line}",
        )

    page, article = unmarked_page(13)
    variant = (
        page.replace("reading.</p>", "reading.</p><figure>A chart</figure>"),
        f"{article}\nA chart",
    )
    site = [
        *map(unmarked_page, range(12)),
        variant,
        *map(make_common_page, range(1300)),
    ]
    rows = [(n, f"//news.example/{n}", page) for n, (page, _) in enumerate(site)]
    result_df = extract_main_text(create_df(spark, SCHEMA, rows))
    assert values(result_df, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(site)
    ]


def test_duplicate_and_revised_articles_are_not_boilerplate():
    (page, article), other_pages = unmarked_page(3), [
        unmarked_page(n)[0] for n in range(4, 9)
    ]
    assert extract_main_texts([page] * 30 + other_pages)[0] == article
    versions = [f"<article><p>{article}</p><p>edit {n}</p></article>" for n in range(8)]
    assert extract_main_texts(versions)[0] == " ".join(article.split()) + "\nedit 0"


@pytest.mark.parametrize(
    "page, expected",
    [
        ("plain  &lt;text&gt;\n&amp;amp; &#233;&eacute;", "plain <text> &amp; éé"),
        (
            "<p>one <b>bo</b>ld<p>two<br>three<ul><li>a<li>b</ul>",
            "one bold\ntwo\nthree\na\nb",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>seen",
            "seen",
        ),
        (
            "<header>Site</header><div id=cookieNotice>We bake</div><main><article><header><h1>T"
            "</h1></header><p>body<span class=ad>buy</span></p><p hidden>no</p><form>Mail</form>"
            "<section class=comments><article>First!</article></section></article><aside>More"
            "</aside></main><footer>Legal</footer>",
            "T\nbody",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>in a form</div></form>",
            "T\nin a form",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>x</div><p>y</p>" * 3000, "\n".join("xy" * 3000)),
        ("a&#" + "9" * 5000 + ";<![odd b]>c", "a�c"),
    ],
    ids=range(8),
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_main_texts([page]) == [expected]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_arbitrary_markup_yields_trimmed_lines(pages):
    for text in filter(None, extract_main_texts(pages)):
        assert all(line and line == " ".join(line.split()) for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "no host", None),
        (3, "//h/", ""),
        *[(None, "//h", "<p>b")] * 2,
    ]
    pages_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS cohort"
    )
    expected = [(1, "a"), (2, ""), (3, ""), (None, "b"), (None, "b")]
    assert values(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_handles_heavily_duplicated_row_and_null_keys(spark):
    pages, articles = zip(*map(unmarked_page, range(60)), strict=True)
    distinct_df = create_df(
        spark, SCHEMA, [(None, "//news.example", page) for page in pages]
    )
    duplicates_df = distinct_df.filter(distinct_df.html == pages[0]).selectExpr(
        "*", "explode(sequence(1, 25000))"
    )
    result_df = extract_main_text(
        distinct_df.union(duplicates_df.drop("col")), cohort_pages=10_000
    )
    expected = dict.fromkeys(articles, 1) | {articles[0]: 25_001}
    assert dict(result_df.groupBy("text").count().collect()) == expected
