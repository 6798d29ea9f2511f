"""All sites and pages in these tests are synthetic."""

import html
import random
import re
from functools import cache

import pytest

from rosterlens.llm import queries
from rosterlens.llm.extraction.alignment import find_lcs_indices
from rosterlens.llm.extraction.differencing import (
    Page,
    extract_main_text,
    extract_page_text,
)
from rosterlens.llm.extraction.markup import parse_html_lines
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_column, collect_by_key, load, get_query_plan, records

SCHEMA = "page_id long, url string, html string"
ARTICLE_PARAGRAPHS = [generate_text(1, 40), generate_text(2, 30), generate_text(3, 50)]


def _render_paragraphs(texts) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def _build_non_semantic_page(section: str, texts) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    return _render_paragraphs(
        [f"Welcome to the {section} desk", *texts, f"{section} is edited by staff"]
    )


def _extract_main_text(markup: str, *neighbour_markups: str) -> str:
    page, *neighbours = (
        Page("example.org", f"/{n}", parse_html_lines(page_html))
        for n, page_html in enumerate([markup, *neighbour_markups])
    )
    return extract_page_text(page, neighbours)[0]


@pytest.mark.parametrize("seed", range(30))
def test_alignment_is_a_longest_common_subsequence(seed):
    rng = random.Random(seed)
    left, right = (
        [rng.randrange(6) for _ in range(rng.randrange(40))] for _ in range(2)
    )

    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices))
    assert len(indices) == lcs_length(0, 0)
    assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;lt; &#x1F600;<b>c</b>d<p>e<br>f",
            "a b &lt; 😀cd\ne\nf",
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- x -->1 < 2',
            "1 < 2",
        ),
        (
            "<article><header><h1>Title</h1><p>By us</header><p>Text</article>x",
            "Title\nText",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        (
            '<article><p>See <a href="/">this</a></p><p class="x">More</p>',
            "See this\nMore",
        ),
        (
            '<main><p>Text<span class="ad">Buy</span></p><div id="comments"><p>Hi</div>',
            "Text",
        ),
        (
            '<body class="has-sidebar nav"><div hidden>x</div><p>Text</p><form>Find</form>',
            "Text",
        ),
        ("<nav>Menu</nav><footer>Imprint</footer>", ""),
        ("<article><p>Cut off in mid-sent", "Cut off in mid-sent"),
        ('<![if IE]><p>Cut off <![x]>in <a href="/mid-t', "Cut off in"),
        ("</div></p>" + "<div>" * 50_000 + "deep", "deep"),
    ],
    ids=range(11),
)
def test_extracts_text_without_neighbour_pages(markup, expected):
    assert _extract_main_text(markup) == expected


@pytest.mark.parametrize("wrapper", ["form", 'div class="layout sidebar-left"'])
def test_full_page_wrapper_is_not_boilerplate(wrapper):
    markup = f"<{wrapper}><nav>Home</nav><h1>Title</h1>{_render_paragraphs(ARTICLE_PARAGRAPHS)}<aside>Links</aside>"
    assert _extract_main_text(markup) == "\n".join(["Title", *ARTICLE_PARAGRAPHS])


def test_malformed_html_yields_trimmed_lines():
    tags = "p div li ul td table h1 a article main nav header script title form br b body".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad>")
    ]
    fragments += ["word ", "more\n"] * 15 + [
        "<",
        "&",
        "<!",
        "<![x",
        "-->",
        "\0",
        "&#" + "9" * 5000,
    ]
    rng = random.Random(0)
    for _ in range(3000):
        text = _extract_main_text(
            *("".join(rng.choices(fragments, k=40)) for _ in range(3))
        )
        assert text == "\n".join(
            " ".join(line.split()) for line in text.split("\n") if line
        )


def test_removes_shared_lines_unless_part_of_body_text():
    quote = "A saying that both articles happen to quote."
    page = _build_non_semantic_page(
        "news", [ARTICLE_PARAGRAPHS[0], quote, ARTICLE_PARAGRAPHS[1]]
    )
    neighbour = _build_non_semantic_page("news", [quote, ARTICLE_PARAGRAPHS[2]])
    assert _extract_main_text(page, neighbour) == "\n".join(
        [ARTICLE_PARAGRAPHS[0], quote, ARTICLE_PARAGRAPHS[1]]
    )

    def build_article(text: str) -> str:
        return f'<article><p>{quote}</p><p>{text}</p><div class="k7">Tell a friend</div></article>'

    assert (
        _extract_main_text(
            build_article(ARTICLE_PARAGRAPHS[0]), build_article(ARTICLE_PARAGRAPHS[1])
        )
        == f"{quote}\n{ARTICLE_PARAGRAPHS[0]}"
    )


def test_removes_dynamic_boilerplate_outside_main_container():
    def build_page(advert: str, texts) -> str:
        return f'<div>Site</div><div class="b">{advert}</div><div>{_render_paragraphs(texts)}</div>'

    assert _extract_main_text(
        build_page("Buy hats", ARTICLE_PARAGRAPHS), build_page("Buy shoes", ["other"])
    ) == "\n".join(ARTICLE_PARAGRAPHS)


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="a">{top}</div><div><div class="b">{story}</div><div>{talk}</div></div>',
        "<table><tr><td>{top}<td>{story}<tr><td>{talk}</table>",
        "{top}<main><div>{story}</div>{talk}</main>",
        "{top}<main><article>{story}</article>{talk}</main>",
    ],
    ids=["divs", "table", "main", "article"],
)
def test_removes_long_unmarked_comment_sections(layout):
    def build_page(seed: int) -> str:
        comments = "".join(
            f"<div><p>{generate_text(seed + n, 30)}</p></div>" for n in range(3, 7)
        )
        article = f"<h1>{generate_text(seed, 5)}</h1>" + _render_paragraphs(
            generate_text(seed + n, 50) for n in (1, 2)
        )
        return layout.format(
            top=f"<p>Our site</p><p>{generate_text(-seed, 4)}</p>",
            story=article,
            talk=comments,
        )

    assert _extract_main_text(build_page(10), build_page(20)) == "\n".join(
        [generate_text(10, 5), generate_text(11, 50), generate_text(12, 50)]
    )


def test_compares_pages_with_nearest_path_on_same_host(table):
    rows = [
        (
            n,
            f"https://www.big.example/{section}/{n}",
            _build_non_semantic_page(section, [generate_text(n, 9)]),
        )
        for n, section in enumerate(["arts", "news", "sport"] * 300)
    ]
    rows.append(
        (
            900,
            "HTTP://Big.Example:80/news/x?y#z",
            _build_non_semantic_page("news", [generate_text(900, 9)]),
        )
    )
    rows.append(
        (
            901,
            "https://small.example/news/1",
            _build_non_semantic_page("news", ["Alone"]),
        )
    )
    result = extract_main_text(table(SCHEMA, rows).repartition(5))
    *big_host_rows, small_host_row = sorted(
        records(result), key=lambda row: row["page_id"]
    )
    assert [row["text"] for row in big_host_rows] == [
        generate_text(n, 9) for n in range(901)
    ]
    assert {row["n_shared_lines"] for row in big_host_rows} == {2}
    assert (
        small_host_row["text"]
        == "Welcome to the news desk\nAlone\nnews is edited by staff"
    )


def test_compares_each_crawl_of_a_url_with_other_urls(table):
    paths = ["a"] * 3 + ["b"] + ["c"] * 600 + ["d"] * 2 + ["e"] * 4
    articles = [
        generate_text(n if path == "c" else ord(path), 9)
        for n, path in enumerate(paths)
    ]
    rows = [
        (
            n,
            f"https://news.example/{path}",
            _build_non_semantic_page("news", [articles[n]]),
        )
        for n, path in enumerate(paths)
    ]
    rows += [*[rows[-1]] * 2, (999, "https://other.example/", "<p>Alone")]
    actual = collect_column(extract_main_text(table(SCHEMA, rows)), "text", "page_id")
    assert actual == [*articles, *[articles[-1]] * 2, "Alone"]


def test_extraction_handles_edge_case_rows(table):
    long_article = [generate_text(n, 5) for n in range(20_000)]
    rows = [
        (1, None, "<p>one"),
        (2, None, "<p>one<p>two"),
        (3, "http://a.example/", None),
    ]
    rows += [
        (4, "not a url", ""),
        *[(5, "http://b.example/x", _render_paragraphs(ARTICLE_PARAGRAPHS))] * 3,
    ]
    rows += [(6, "http://c.example/1", _build_non_semantic_page("a", long_article))]
    rows += [(7, "//c.example/2", _build_non_semantic_page("a", "z"))]
    actual = collect_column(
        extract_main_text(with_conflicting_columns(table(SCHEMA, rows))),
        "text",
        "page_id",
    )
    assert actual == [
        "one",
        "one\ntwo",
        "",
        "",
        *["\n".join(ARTICLE_PARAGRAPHS)] * 3,
        "\n".join(long_article),
        "z",
    ]
    assert extract_main_text(table(SCHEMA, [(None, None, None)])).collect() == [
        (None, None, "", 0)
    ]
    assert extract_main_text(table(SCHEMA, [])).collect() == []


def test_query_extracts_each_article_with_a_single_shuffle(spark, data_dir):
    result = queries.page_texts(spark, data_dir)
    pages = load(data_dir, "pages")
    assert get_query_plan(result, "simple").count("Exchange") == 1
    actual = collect_by_key(result, "page_id")
    assert len(actual) == len(pages)
    for page_id, url, markup in pages.itertuples(index=False):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert tuple(actual[page_id].values())[:4] == (page_id, url, text, len(text))
