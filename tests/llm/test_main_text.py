"""Test wrapper inference and text extraction on synthetic sites, some with deliberately malformed HTML."""

import html
import random
import re
from functools import reduce

import pytest

from platewise.llm import main_text, queries, wrappers
from platewise.llm.article_slots import extract_article_text
from platewise.llm.page_tree import TextBlock, parse_page
from tests.builders import values
from tests.llm.corpus import sort_nulls_first, pages, generate_text

# In each layout, the article consists of {title} and {body} (or its two parts, {first} and {rest}). The other fields
# also vary by page: {advert} rotates through three texts, and {teaser} is random.
LAYOUTS = {
    "semantic": (
        "<!DOCTYPE html><html><head><title>{title}</title><script>var a = '</p><p>';</script></head><body>"
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}"
        "<div class='ad-slot'>{advert}</div></article><section id=comments>{comments}</section></main>"
        "<aside>{advert}</aside><form><label>Mail</label><input></form><footer>Imprint</footer></body></html>"
    ),
    "classes": (
        "<div class='page with-sidebar'><div class=cookieNotice>We use cookies.</div><div id=topMenu>{menu}</div>"
        "<div class=post><div class=title><h1>{title}</h1></div><div class=text>{body}</div></div>"
        "<div class=sidebar><p>{advert}</p></div><div class=comments>{comments}</div></div>"
    ),
    "meaningless names": (
        "<div class=q1><div class=q2>{menu}</div><div class=q3><p>{advert}</p></div><div class=q4><h1>{title}</h1>"
        "{body}<div class=q5>Follow us for more!</div></div><div class=q6>{comments}</div>"
        "<div class=q7>Imprint</div></div>"
    ),
    "bare boxes": (
        "<div>{menu}</div><div><p>Welcome to our site.</p></div><div><h2>{title}</h2>{body}</div>"
        "<div><p>{advert}</p></div><div><p>Imprint</p></div>"
    ),
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td colspan=3>Imprint</table>",
    "flat": "<p>Welcome to our site.<div>{menu}</div><h1>{title}</h1>{body}<hr><p>Imprint",
    "page in a form": "<form><div id=nav>{menu}</div><div id=x><h1>{title}</h1>{body}</div><div>Imprint</div></form>",
    "lesser title in a form": "<form><div id=nav>{menu}</div><div id=x><h2>{title}</h2>{body}</div></form>",
    "title in the article's header": (
        "<header><h1>Site</h1>{menu}</header><article><header><h1>{title}</h1><p>{teaser}</p></header>"
        "<div class=entry-content>{body}</div><footer>{advert}</footer></article><div id=comments>{comments}</div>"
    ),
    "title before the article": "<main><h1>{title}</h1><article>{body}</article></main><div>{comments}</div>",
    "name of the site as h1": (
        "<div class=a><h1>Site</h1>{menu}</div><div class=b>{teaser}</div><div class=c><h2>{title}</h2>{body}</div>"
        "<div class=d>{comments}</div>"
    ),
    "frame named after its sidebar": (
        "<div class='layout sidebar-right'><div class=col><h2>{title}</h2>{body}</div><aside>{teaser}</aside></div>"
    ),
    "article named after its comments": "<article class='post comments-open'><h2>{title}</h2>{body}</article>",
    "unmarked advert": "<article><h1>{title}</h1>{first}<div class=a><p>{advert}</p></div>{rest}</article>",
    "inline advert": "<article><h1>{title}</h1>{first}<span class='x sponsored'>{teaser}</span>{rest}</article>",
    "article in two boxes": (
        "<div><h1>{title}</h1><div>{first}</div><aside>{teaser}</aside><div>{rest}</div></div><div>{comments}</div>"
    ),
    "unmarked comments": "<article><h1>{title}</h1>{body}<section>{comments}</section></article>",
    "comments under a heading": "<div><h1>{title}</h1>{body}<div><h3>2 Kommentare</h3><p>{teaser}</div></div>",
    "comments as list items": "<div class=a><h1>{title}</h1>{body}</div><ol>{comment_items}</ol>",
    "teasers as articles": (
        "<div class=a><h1>{title}</h1>{body}</div><div class=b><article><h3><a href=/>{advert}</a></h3>"
        "<p>{teaser} {teaser} {teaser}</article><article><h3><a href=/>More</a></h3><p>{teaser}</article></div>"
    ),
}

# These layouts need multiple pages to distinguish boilerplate from article text.
MULTI_PAGE_LAYOUTS = ("meaningless names", "flat", "unmarked advert")


def generate_page(layout, seed):
    """Generate a page and return its HTML and expected article text."""
    rng = random.Random(seed)

    def generate_elements(template, num_words, max_count):
        texts = [
            generate_text(rng.random(), num_words)
            for _ in range(rng.randint(2, max_count))
        ]
        return "".join(map(template.format, texts)), texts

    title, (body, paragraphs) = generate_text(-seed - 1, 6), generate_elements(
        "<p>{}</p>", 40, 6
    )
    menu = generate_elements("<li><a href=/>{}</a>", 1, 8)[0]
    comments = generate_elements("<div><b>Reader</b><p>{}</p></div>", 25, 5)[0]
    fields = {
        "menu": f"<ul>{menu}</ul>",
        "comments": comments,
        "advert": generate_text(seed % 3, 12),
    }
    first, end_tag, rest = body.partition("</p>")
    fields |= {
        "first": first + end_tag,
        "rest": rest,
        "teaser": generate_text(rng.random(), 12),
    }
    fields["comment_items"] = comments.replace("div>", "li>")
    return layout.format(title=title, body=body, **fields), " ".join(
        [title, *paragraphs]
    )


def infer_wrapper(*html_pages):
    return reduce(
        wrappers.merge,
        (
            wrappers.build_wrapper(parse_page(page), keep_blocks=False)
            for page in html_pages
        ),
    )


def extract_articles(*html_pages):
    wrapper = wrappers.from_json(
        wrappers.to_json(infer_wrapper(*html_pages), final=True)
    )
    return [
        extract_article_text(
            wrappers.with_host_stats(wrappers.build_wrapper(parse_page(page)), wrapper)
        )
        for page in html_pages
    ]


def tokens(node):
    if isinstance(node, TextBlock):
        return "#text"
    return f"<{node.tag}{':' if node.name else ''}{node.name}>{''.join(map(tokens, node.children))}</>"


def random_markup(rng, depth):
    tags = ["div", "div", "div class=a", "div class=b", "blockquote", "h2", "section"]
    sampled_tags = rng.choices(tags, k=rng.randint(0, 4) if depth else 0)
    inner_html = "".join(
        f"<{tag}>{random_markup(rng, depth - 1)}</{tag.split()[0]}>"
        for tag in sampled_tags
    )
    return inner_html or "text"


def test_mismatches_become_optional_parts_and_repeated_groups():
    first_page = "<h1>One</h1><ul><li>a<li>b</ul><h2>x</h2><p>y<h2>x</h2><p>y"
    second_page = "<div class=note>New</div><h1>Two</h1><ul><li>a</ul><h2>x</h2><p>y"
    assert wrappers.to_regex(infer_wrapper(first_page, second_page)) == (
        "<body>(<div:note>#text</>)?<h1>#text</><ul>(<li>#text</>)+</>((<h2>#text</>)*(<p>#text</>)*)+</>"
    )


@pytest.mark.parametrize("seed", range(40))
def test_inferred_wrapper_matches_all_source_pages(seed):
    rng = random.Random(seed)
    html_pages = [random_markup(rng, 2) for _ in range(4)]
    wrapper = infer_wrapper(*html_pages)
    assert wrappers.from_json(wrappers.to_json(wrapper)) == wrapper
    assert all(
        re.fullmatch(wrappers.to_regex(wrapper), tokens(parse_page(page)))
        for page in html_pages
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain  text", "plain text"),
        (
            "<P>a&amp;amp;b &lt;i&gt; &#233;&#x1F94E;&nbsp;\n c",
            "a&amp;b <i> é\U0001f94e c",
        ),
        (
            "<p><b>un<i>broken</i><br>line<p>next</div></span> 1 < 2",
            "unbroken line next 1 < 2",
        ),
        (
            "<p title='a > b'>kept<!-- <p>no --><script>'<p>no'</script><style>p{}</style> too",
            "kept too",
        ),
        (
            "<p>shown <span hidden>no</span></p><p style='display: none'>no</p><script>never closed",
            "shown",
        ),
        (
            "<p>see <a href=/>this long link</a></p><p>&#" + "9" * 5_000 + ";",
            "see this long link \ufffd",
        ),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        ("<div>" * 5_000 + "deep<nav>no</nav>" + "</div>" * 5_000, "deep"),
        ("<article>" + "<p>word</p>" * 20_000, " ".join(["word"] * 20_000)),
        (
            "<div class=sidebar><h3>About</h3><p>Us.</p><nav>Home</nav></div><article></article>",
            "",
        ),
        (
            "<h1>Thread</h1><div><b>Ann</b><p>Why?</div><div><b>Bo</b><p>Because.</div>",
            "Thread Ann Why? Bo Because.",
        ),
        (
            "<h1>Terms</h1><p>Two.<ul><li><b>A</b><p>First.<li><b>B</b><p>Last.</ul>",
            "Terms Two. A First. B Last.",
        ),
        (
            "<pre>x = 1 <span class=comment># one</span></pre><p>re<i class=head>ad</i>y",
            "x = 1 # one ready",
        ),
    ],
    ids=range(13),
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_article_text(wrappers.build_wrapper(parse_page(page))) == expected


@pytest.mark.parametrize(
    "name", [name for name in LAYOUTS if name not in MULTI_PAGE_LAYOUTS]
)
@pytest.mark.parametrize("size", [1, 3])
def test_extracts_articles_from_host_with_few_pages(name, size):
    for start in range(0, 12, size):
        html_pages, articles = zip(
            *(generate_page(LAYOUTS[name], start + i) for i in range(size)), strict=True
        )
        assert extract_articles(*html_pages) == list(articles)


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_articles_after_many_unclosed_divs(name):
    samples = [
        generate_page("<div>" * (70 + 20 * i) + LAYOUTS[name], i) for i in range(12)
    ]
    assert extract_articles(*(page for page, _ in samples)) == [
        article for _, article in samples
    ]


@pytest.mark.parametrize(
    "unclosed", ["<div class=box{}x>", "<div><a href=/>Link {}</a>"]
)
@pytest.mark.parametrize(
    "name", ["unmarked comments", "teasers as articles", "title before the article"]
)
def test_separates_deeply_nested_article_from_adjacent_content(name, unclosed):
    page, article = generate_page(LAYOUTS[name], 1)
    assert extract_articles("".join(map(unclosed.format, range(2_000))) + page) == [
        article
    ]


def test_separates_article_from_boilerplate_at_intermediate_nesting_depth():
    nested_divs = "".join(f"<div class=box{i}x>" for i in range(200))
    page = f"{nested_divs}<article><h1>Title</h1><aside>{nested_divs}Advert</aside>{nested_divs}<p>Text.</article><p>A teaser."
    assert extract_articles(page) == ["Title Text."]


def test_duplicated_article_is_not_treated_as_boilerplate():
    duplicated_page = "<nav>{}</nav><article><h1>Hot</h1><blockquote>Quoted.</blockquote><p>Some more text.<div>Boxed.</div>"
    other_pages = [
        generate_page("<article><h1>{title}</h1>{body}</article>", seed)[0]
        for seed in range(40)
    ]
    assert set(
        extract_articles(*map(duplicated_page.format, range(20)), *other_pages)[:20]
    ) == {"Hot Quoted. Some more text. Boxed."}


def test_detects_adverts_with_too_many_variants_to_count_exactly():
    layout = LAYOUTS["unmarked advert"]
    samples = [
        generate_page(layout.replace("{advert}", generate_text(seed % 50, 9)), seed)
        for seed in range(500)
    ]
    assert extract_articles(*(page for page, _ in samples)) == [
        article for _, article in samples
    ]


def test_very_long_page_does_not_break_host_boilerplate_detection():
    paragraphs = [f"Paragraph {i}." for i in range(5_000)]
    long_page = LAYOUTS["flat"].format(
        menu="", title="Long", body="".join(map("<p>{}</p>".format, paragraphs))
    )
    html_pages, articles = zip(
        *(generate_page(LAYOUTS["flat"], seed) for seed in range(12)), strict=True
    )
    assert extract_articles(*html_pages, long_page) == [
        *articles,
        " ".join(["Long", *paragraphs]),
    ]


@pytest.mark.usefixtures("either_join")
def test_extracts_articles_for_all_site_layouts(spark):
    samples_by_url = {
        f"https://{name.replace(' ', '-')}.example.org/{seed}": generate_page(
            layout, seed
        )
        for name, layout in LAYOUTS.items()
        for seed in range(12)
    }
    rows = [
        (page_id, url, page)
        for page_id, (url, (page, _)) in enumerate(samples_by_url.items())
    ]
    result_df = main_text.extract_main_text(pages(spark, rows).repartition(5))
    assert dict(values(result_df, "url", "text")) == {
        url: article for url, (_, article) in samples_by_url.items()
    }


def test_wrappers_are_independent_of_input_partitioning(spark):
    rng = random.Random(1)
    pages_df = pages(
        spark,
        [
            (page_id, f"HTTP://user@Example.org:80/{page_id}", random_markup(rng, 2))
            for page_id in range(60)
        ],
    )
    single_partition, multi_partition = (
        values(main_text.infer_wrappers(pages_df.repartition(n))) for n in (1, 7)
    )
    assert single_partition == multi_partition and [
        (host, count) for host, count, _ in single_partition
    ] == [("example.org", 60)]


def make_single_host_pages(spark, html_pages):
    return pages(
        spark,
        [
            (page_id, f"https://example.org/{page_id}", page)
            for page_id, page in enumerate(html_pages)
        ],
    )


def test_infers_wrapper_when_all_pages_have_thousands_of_elements(spark):
    menu = (
        "<nav>"
        + "".join(f"<div class=item{i}x>Item</div>" for i in range(1_500))
        + "</nav>"
    )
    html_pages, articles = zip(
        *(generate_page(menu + LAYOUTS["flat"], seed) for seed in range(12)),
        strict=True,
    )
    assert values(
        main_text.extract_main_text(make_single_host_pages(spark, html_pages)),
        "page_id",
        "text",
    ) == list(enumerate(articles))


@pytest.mark.parametrize("pages_per_anchor", [1, 2])
def test_anchor_ids_do_not_exclude_pages_from_wrapper_stats(spark, pages_per_anchor):
    def generate_page_with_anchors(seed):
        headings = "".join(
            f"<h2 id=a{seed // pages_per_anchor}x{i}>Part</h2>" for i in range(200)
        )
        page, article = generate_page(
            LAYOUTS["flat"].replace("{body}", "{body}" + headings), seed
        )
        return page, article + " Part" * 200

    html_pages, articles = zip(*map(generate_page_with_anchors, range(24)), strict=True)
    pages_df = make_single_host_pages(spark, html_pages)
    ((_, page_count, wrapper_json),) = values(main_text.infer_wrappers(pages_df))
    parts = wrappers.from_json(wrapper_json).parts
    assert (
        [part.parts[0].evidence.pages for part in parts if part.label.tag == "h1"]
        == [page_count]
        == [24]
    )
    assert sum(part.label.tag == "h2" for part in parts) == (
        0 if pages_per_anchor == 1 else 2_400
    )
    assert values(main_text.extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(articles)
    )


def test_handles_edge_case_pages(spark):
    page, article = generate_page(LAYOUTS["semantic"], 1)
    large_page = "<article>" + "".join(f"<p class=p{i}x>{i}</p>" for i in range(3_000))
    cases = [
        (1, "https://example.org/", None, ""),
        (2, "https://example.org/", "", ""),
        (3, "https://example.org/", large_page, " ".join(map(str, range(3_000)))),
        (None, None, page, article),
        (4, "no url at all", "<p>\U0001f94e", "\U0001f94e"),
        *[(5, "https://copies.example.org/", page, article)] * 10,
    ]
    result_df = main_text.extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert values(result_df) == sort_nulls_first(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert main_text.extract_main_text(pages(spark, [])).isEmpty()


def test_snapshot_page_text_matches_article_element(spark, medium_snapshot):
    def get_article_element_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    snapshot_rows = values(
        queries.table(spark, medium_snapshot, "pages"), "page_id", "html"
    )
    expected = [
        (page_id, get_article_element_text(page)) for page_id, page in snapshot_rows
    ]
    assert (
        values(queries.page_texts(spark, medium_snapshot), "page_id", "text")
        == expected
    )
