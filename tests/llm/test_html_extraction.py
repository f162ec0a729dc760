"""Tests for wrapper induction and article extraction. All sites and reader comments are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, prose
from wardline.llm.html_extraction import (
    MAX_WRAPPER_PARTS,
    extract_articles,
    infer_wrappers,
)
from wardline.llm.html_parts import Part, text_hash
from wardline.llm.main_text import Site
from wardline.llm.wrappers import (
    as_expression,
    from_json,
    generalize_wrapper,
    page_expression,
    prune_wrapper,
    to_json,
)

# The same boilerplate with semantic tags, descriptive class names, obfuscated class names, and a table layout.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>
        {body}<aside>{advert}</aside><p>Thanks for reading.</p><footer>{advert}</footer></article>
        <section id="comments">{articles}</section></main><form><p>{advert}</p></form><footer>{legal}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="cookie-notice">{legal}</div>
        <div class="post post-{number}"><h1>{title}</h1><div class="entry">{body}<div class="ad">{advert}</div></div>
        </div><div class="comments">{comments}</div><div class="sidebar"><p>{advert}</p></div></div>""",
    "obscure": """<div class="qa">{menu}</div><div class="qb">{legal}</div><div class="qc">{advert}</div>
        <div class="qd"><div class="qe"><h1>{title}</h1>{body}<div class="qf">Share this page.</div>
        <div class="qg">{menu}</div></div><div class="qh"><h3>Readers say</h3>{comments}</div></div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{legal}</table></form>""",
}


def site(template: str, num_pages: int) -> list[tuple[str, str]]:
    """Generate an (HTML, expected article text) pair for each page of a synthetic site."""
    rng, pages = random.Random(1), []
    legal = prose(rng, 400)
    for page_id in range(num_pages):
        title, tags = prose(rng, 5), [
            "p",
            *rng.choices(["p", "p", "p", "h2", "li", "blockquote"], k=page_id % 9),
        ]
        blocks = [(tag, prose(rng, 60 if tag == "p" else 6)) for tag in tags]
        comments = [prose(rng, 25) for _ in range(rng.randrange(5))]
        html = TEMPLATES[template].format(
            number=page_id,
            title=title,
            body="".join(
                f"<ul><li>{text}</ul>" if tag == "li" else f"<{tag}>{text}</{tag}>"
                for tag, text in blocks
            ),
            menu="<ul>"
            + "".join(
                f'<li><a href="/">{prose(rng, 3)}</a>' for _ in range(rng.randint(2, 9))
            )
            + "</ul>",
            advert=prose(rng, rng.choice([0, 12])),
            comments="".join(
                f'<div class="qi"><div class="qj">Reader</div><p>{text}</p></div>'
                for text in comments
            ),
            articles="".join(f"<article><p>{text}</p></article>" for text in comments),
            legal=legal,
        )
        pages.append((html, "\n".join([title, *(text for _, text in blocks)])))
    return pages


def build_wrapper(*htmls: str) -> Part:
    wrapper, *remaining_pages = map(page_expression, htmls)
    for page in remaining_pages:
        generalize_wrapper(wrapper, page)
    return from_json(to_json(wrapper))


def main_text(page: Part, wrapper: Part) -> str:
    return Site(wrapper).main_text(page)


def extract_single_page(html: str) -> str:
    return main_text(page_expression(html), build_wrapper(html))


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(["text", *CONFLICTING_COLUMNS], lit("clash"))
    )


def test_mismatches_become_optional_parts_repeated_groups_and_slots():
    wrapper = build_wrapper(
        "<h1>Books</h1><dl><dt>A<dd>1</dl>",
        "<h1>Books</h1><p>Sale</p><dl><dt>B<dd>2<dt>C<dd>3<dd>4<dt>D<dd>5</dl>",
    )
    pattern = "<html><h1>#text</h1>(<p>#text</p>)?<dl>(<dt>#text</dt>(<dd>#text</dd>)+)+</dl></html>"
    assert as_expression(wrapper) == pattern
    assert wrapper.constants == {text_hash("Books"): len("Books")}


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_from_each_template(template):
    pages = site(template, 40)
    wrapper = build_wrapper(*(html for html, _ in pages))
    assert [main_text(page_expression(html), wrapper) for html, _ in pages] == [
        article for _, article in pages
    ]


def test_wrappers_are_merged_across_partitions_and_joined_to_pages(
    spark, either_strategy
):
    pages = [
        (f"https://{name}.example/{n}", *page)
        for name in TEMPLATES
        for n, page in enumerate(site(name, 60))
    ]
    pages_df = make_pages_df(
        spark, [(i, url, html) for i, (url, html, _) in enumerate(pages)]
    ).repartition(7)
    assert [
        from_json(row.wrapper).pages for row in infer_wrappers(pages_df).collect()
    ] == [60] * len(TEMPLATES)
    expected = [
        (i, url, article, len(article)) for i, (url, _, article) in enumerate(pages)
    ]
    assert_same_rows(extract_articles(pages_df), expected)


@pytest.mark.parametrize("template", TEMPLATES)
def test_boilerplate_only_page_yields_empty_text(template):
    empty_fields = dict.fromkeys(
        ["number", "title", "body", "menu", "comments", "articles"], ""
    )
    html = TEMPLATES[template].format(
        advert="Buy this now.", legal=prose(random.Random(1), 400), **empty_fields
    )
    assert (
        main_text(
            page_expression(html),
            build_wrapper(html, *(other for other, _ in site(template, 20))),
        )
        == ""
    )


def test_supports_multiple_templates_per_site():
    pages = [
        *site("named", 30),
        *site("obscure", 12),
        ("<p>A bare page</p>", "A bare page"),
    ]
    wrapper = build_wrapper(*(html for html, _ in pages))
    assert [main_text(page_expression(html), wrapper) for html, _ in pages] == [
        article for _, article in pages
    ]


@pytest.mark.parametrize("common_pages", [40, 400])
def test_rare_template_is_inferred_from_its_own_pages(common_pages):
    pages = [*site("named", common_pages), *site("obscure", 12)]
    wrapper = build_wrapper(*(html for html, _ in pages))
    assert (
        sum(
            main_text(page_expression(html), wrapper) != article
            for html, article in pages
        )
        == 0
    )


def test_element_unique_to_duplicated_article_is_not_boilerplate():
    duplicate_html = "<article><p>A story with a table.<table><tr><td>Its one cell</table></article><aside>Advert {}</aside>"
    htmls = [
        *(f"<article><p>Story {i}" for i in range(40)),
        *map(duplicate_html.format, range(4)),
    ]
    assert (
        main_text(page_expression(htmls[-1]), build_wrapper(*htmls))
        == "A story with a table.\nIts one cell"
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_extracts_articles_when_templates_exceed_wrapper_size_limit(
    spark, either_strategy, tasks
):
    pages = site("named", 40)
    for name in map("".join, product("uvwxyz", repeat=3)):
        pages += [
            (html.replace('class="q', f'class="q{name}'), article)
            for html, article in site("obscure", 5)
        ]
    assert (
        len(list(build_wrapper(*(html for html, _ in pages[::5])).walk()))
        > 2 * MAX_WRAPPER_PARTS
    )
    rows = [("https://a.example", *page) for page in [*pages, pages[-1], (None, "")]]
    rows += [("https://b.example", *page) for page in site("table", 9)]
    pages_df = make_pages_df(
        spark, [(i, url, html) for i, (url, html, _) in enumerate(rows)]
    ).repartition(tasks)
    articles = [row.text for row in sorted(extract_articles(pages_df).collect())]
    assert (
        sum(
            actual != expected
            for actual, (_, _, expected) in zip(articles, rows, strict=True)
        )
        == 0
    )


def test_page_specific_element_ids_do_not_break_template_detection(spark):
    pages = [*site("named", 400), *site("obscure", 12)]
    rows, expected = [], []
    for page_id, ((html, article), prefix) in enumerate(
        zip(pages, map("".join, product("uvwxyz", repeat=4)))
    ):
        headings = f'<h4 id="{prefix}-a">Lead {page_id}</h4><h5 id="{prefix}-b">Place {page_id}</h5><p>'
        rows.append((page_id, "https://a.example", html.replace("<p>", headings, 1)))
        expected.append(
            article.replace("\n", f"\nLead {page_id}\nPlace {page_id}\n", 1)
        )
    articles = [
        row.text
        for row in sorted(extract_articles(make_pages_df(spark, rows)).collect())
    ]
    assert (
        sum(
            actual != article
            for actual, article in zip(articles, expected, strict=True)
        )
        == 0
    )


def test_duplicate_pages_retain_article_text():
    html = "<div><p>Only this story.</p><p>And its end.</p></div>"
    assert (
        main_text(page_expression(html), build_wrapper(*[html] * 9))
        == "Only this story.\nAnd its end."
    )


def test_long_duplicate_pages_retain_all_paragraphs(spark):
    paragraphs = [f"Paragraph {i} of the story." for i in range(3000)]
    rows = [
        (i, "https://a.example", "<div><p>" + "<p>".join(paragraphs)) for i in range(4)
    ]
    articles = [
        row.text.splitlines()
        for row in extract_articles(make_pages_df(spark, rows)).collect()
    ]
    assert list(map(len, articles)) == [3000] * 4
    assert articles == [paragraphs] * 4


def test_removes_boilerplate_when_first_page_is_very_long(spark):
    expected = [
        [f"Paragraph {n} of story {page}." for n in range(size)]
        for page, size in enumerate([9000, 3, 3, 3, 3])
    ]
    htmls = [
        "<div><p>" + "<p>".join([*paragraphs, "Thanks for reading."])
        for paragraphs in expected
    ]
    pages_df = make_pages_df(
        spark, [(i, "https://a.example", html) for i, html in enumerate(htmls)]
    )
    articles = [
        row.text.splitlines() for row in sorted(extract_articles(pages_df).collect())
    ]
    assert sum("Thanks for reading." in article for article in articles) == 0
    assert articles == expected


def test_wrapper_pruning_preserves_article_text():
    htmls = [f'<div class="{"x" * n}"><p>Story {n}</p></div>' for n in range(1, 30)]
    wrapper = build_wrapper(*htmls)
    prune_wrapper(wrapper, 10)
    assert len(list(wrapper.walk())) == 10
    assert [main_text(page_expression(html), wrapper) for html in htmls] == [
        f"Story {n}" for n in range(1, 30)
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#x1F3E5; 1 < 2<p>d<br>e",
            "a bc &lt; \U0001f3e5 1 < 2\nd\ne",
        ),
        (
            '<title>t</title><script>x="</p>"</script><P title="a > b">a<!-- <p>no -->b<style>p{}</STYLE>',
            "ab",
        ),
        (
            "<p>a</p><p hidden>b</p><p>c <a href=x>link</a> and more</p><script>never closed",
            "a\nc link and more",
        ),
        (
            '<p>a <span style="DISPLAY : none">b <span>c</span><br> d</span>e<i aria-hidden=true>icon</i>',
            "a e",
        ),
        (
            "<p>a<img hidden> b<input hidden/> c<span hidden>never closed<p>d",
            "a b c\nd",
        ),
        (
            """<p>a<p title="the hidden truth">b<p data-tip='use class="ad" or display:none'>c""",
            "a\nb\nc",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep" + "<b>" * 5000 + "<p>er", "deep\ner"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=[
        "spaces",
        "unseen",
        "hidden",
        "inline",
        "unclosed",
        "quoted",
        "furniture",
        "deep",
        "reference",
    ],
)
def test_html_parsing_matches_browser_rendering(html, text):
    assert extract_single_page(html) == text


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<div><p>The one long story of this page.</div><article><p>A teaser<p></article><article>More</article>",
            1,
        ),
        (
            "<article><p>The one long story of this page.<article><p>A reader's reply</article></article>",
            1,
        ),
        (
            "<div><p>The one long story of this page.<div class='commentlist'>A reply</div></div>",
            1,
        ),
        (
            "<div><p>The one long story of this page.<table>"
            + "<tr><td>A cell of its table<td>too" * 9,
            19,
        ),
    ],
    ids=["teasers", "reply", "compound name", "table"],
)
def test_extracts_main_content_from_single_page(html, blocks):
    lines = extract_single_page(html).splitlines()
    assert (lines[0], len(lines)) == ("The one long story of this page.", blocks)


MARKUP = st.sampled_from(
    "<p> </p> <div> </div> <ul> <li> <h1> <td> <tr> <br> <article> <nav> </nav> a b < &".split()
)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.lists(MARKUP, max_size=40).map("".join), min_size=1, max_size=4))
def test_wrapper_induction_preserves_text_for_arbitrary_markup(htmls):
    wrapper = build_wrapper(*htmls)
    pages = list(map(page_expression, htmls))
    texts = [text for page in pages for part in page.walk() for _, text in part.texts]
    assert sum(part.characters for part in wrapper.walk()) == sum(map(len, texts))
    assert all(
        set(main_text(page, wrapper).splitlines()) <= set(texts) for page in pages
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None, ""),
        (None, "", "", ""),
        (3, "::", "plain", "plain"),
        (4, None, LONG_TEXT, LONG_TEXT),
    ]
    rows += [(5, "http://a.example", "<p>twice", "twice")] * 2
    articles_df = extract_articles(make_pages_df(spark, [row[:3] for row in rows]))
    assert_same_rows(
        articles_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )
    assert extract_articles(make_pages_df(spark, [])).isEmpty()
