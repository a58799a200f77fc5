"""All pages and reader comments in this file are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm import queries, wrappers
from stockflow.llm.html_extraction import extract_main_text, infer_wrappers
from stockflow.llm.html_pages import parse_page
from stockflow.llm.main_text import extract_article_text
from stockflow.operators.frames import create_local_df
from stockflow.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, generate_text, read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = '<ul><li><a href="/a">{other}</a><li><a href="/b">Home</a></ul>'
# Page layouts where {title} and {body} form the article. The first two have no semantic markup.
LAYOUTS = {
    "bare": f"<div>{MENU}</div><div><h1>{{title}}</h1><div>Sign up for our letter</div>{{body}}"
    f"{MENU}</div><div>{{other}}</div><div>Example Press, since 1900</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}<td><div>{{other}}</div></table>",
    "named": '<form><div class="page sidebar-layout"><div id="header"><h1>Site</h1></div>'
    '<div class="cookieNotice">{other}</div><div class="post post-{number}"><h1>{title}</h1>'
    '<div class="entry">{body}<div class="ad-slot">{other}</div></div></div>'
    '<div id="comments"><p>{long}</p><p>{other}</p></div></div></form>',
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>"
    "<h1>{title}</h1><p>{other}</p></header>{body}<aside>{other}</aside><form><label>Mail</label>"
    '</form></article><section><article class="comment"><p>{long}</article></section></main>'
    "<footer>{other}</footer>",
    "titled": '<div class="site-header"><h1>{other}</h1></div><div><div class="post-header">'
    '<h1>{title}</h1><p>{other}</p></div><div class="body">{body}</div></div>',
    "custom": "<sidebar-layout><site-menu>{other}</site-menu><article><h1>{title}</h1><share-bar/>"
    "{body}<amp-ad><p>{other}</p></amp-ad><comment-list><p>{long}</p></comment-list></article>"
    "</sidebar-layout><cookie-notice>{other}</cookie-notice>",
}
# Templates where {title}, {lead} and {rest} form the article. {thread} holds unmarked comments.
CONTENT_TEMPLATES = {
    "lead": '<div><h1>{title}</h1><div class="lead">{lead}</div><div class="b">{rest}</div></div>',
    "quotation": "<div><h1>{title}</h1><blockquote>{lead}</blockquote><div>{rest}</div></div>",
    "loose_text": "<div><h1>{title}</h1>{lead}<div>{rest}</div></div><div>{other}</div>",
    "sections": '<main><h1>{title}</h1><section id="a"><p>{lead}</section>'
    '<section id="b">{rest}</section></main>',
    "split_by_advert": '<div><h1>{title}</h1><div class="t"><p>{lead}</div>'
    '<div class="ad">{other}</div><div class="t">{rest}</div></div>',
    "headline_outside": "<main><h1>{title}</h1><article><p>{lead}{rest}</article></main>",
    "header_in_main": "<main><header><h1>{title}</h1>{other}</header><div><p>{lead}{rest}</main>",
    "second_level_title": "<h1>Site</h1><div><h2>{title}</h2><div><p>{lead}{rest}</div></div>",
    "announced_comments": "<article><h1>{title}</h1><p>{lead}{rest}"
    "<section><h2>Comments ({number})</h2>{thread}</section></article>",
    "long_thread": '<div class="a"><h2>{title}</h2><p>{lead}{rest}</div><div>{thread}</div>',
    "teasers": "<article><h1>{title}</h1><p>{lead}{rest}</article>"
    + "<article><h3>{other}</h3><p>{other}</article>" * 2,
    "named_like_a_sidebar": '<div class="content-sidebar"><div><h1>{title}</h1>{lead}<br>{lines}'
    '</div><div class="sidebar"><h1>{other}</h1></div></div>',
    "within_a_form": "<form><article><h2>{title}</h2><p>{lead}{rest}</article></form>",
}


def build_wrapper(*pages):
    first, *others = (wrappers.wrapper_of(parse_page(page)) for page in pages)
    for other in others:
        wrappers.generalise_wrapper(first, other)
    return wrappers.from_json(wrappers.to_json(first))


def extract_page_text(page, *other_pages):
    blocks = parse_page(page)
    terms = wrappers.wrapper_of(blocks)
    wrappers.annotate_from_wrapper(terms, build_wrapper(*other_pages, page))
    return extract_article_text(blocks, terms)


def render_page(layout, page_id):
    blocks = [
        generate_text(page_id, 6),
        *(generate_text(100 * page_id + i, 30) for i in range(2 + page_id % 4)),
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    extras = {
        "other": generate_text(page_id + 7000, 5),
        "long": generate_text(page_id + 8000, 500),
        "number": page_id,
    }
    return LAYOUTS[layout].format(title=blocks[0], body=body, **extras), "\n".join(
        blocks
    )


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    wrapper = build_wrapper(
        "<h1>Shop</h1><h2>Tea</h2><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><h2>Rice</h2><p>Sale</p><dl><dt>b<dd>2<dt>c<dd>3</dl>",
    )
    assert str(wrapper) == (
        "<body><h1>#CONST</h1><h2>#SLOT</h2>(<p>#CONST</p>)?"
        "<dl>(<dt>#SLOT</dt><dd>#SLOT</dd>)+</dl></body>"
    )


@pytest.mark.parametrize("children", [199, 200, 600])
def test_annotates_shared_blocks_regardless_of_child_count(children):
    tags = ["p", "h2", "pre"]
    wrapper_terms = [wrappers.Term(tags[i % 3], pages=9) for i in range(children)]
    page = wrappers.Term(
        "body", children=[wrappers.Term(tags[i % 3]) for i in range(1, 24)]
    )
    wrappers.annotate_from_wrapper(
        page, wrappers.Term("body", pages=9, children=wrapper_terms)
    )
    assert sum(term.pages == 9 for term in page.children) == 23


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, articles = zip(
        *(render_page(layout, page_id) for page_id in range(1, 7)), strict=True
    )
    assert tuple(extract_page_text(page, *pages) for page in pages) == articles


@pytest.mark.parametrize("arrangement", CONTENT_TEMPLATES)
def test_extracts_full_article_without_comments(arrangement):
    def render_template(page_id):
        title, lead, *rest = (
            generate_text(100 * page_id + i, 8 + 10 * i) for i in range(4 + page_id % 3)
        )
        comment = f"<div><div>{generate_text(page_id, 2)}</div><p>{generate_text(page_id + 8000, 300)}</p></div>"
        inner = CONTENT_TEMPLATES[arrangement].format(
            title=title,
            lead=lead,
            rest="".join(f"<p>{block}</p>" for block in rest),
            lines="<br>".join(rest),
            thread=comment * (page_id % 4),
            other=generate_text(page_id + 7000, 5),
            number=page_id,
        )
        page = f"{MENU.format(other=page_id)}{inner}<center>Example Press, since 1900</center>"
        return page, "\n".join([title, lead, *rest])

    pages, articles = zip(*map(render_template, range(1, 7)), strict=True)
    assert tuple(extract_page_text(page, *pages) for page in pages) == articles


def test_keeps_article_section_titled_comments():
    page = "<article><h1>Comments</h1><p>a<h2>Comments</h2><p>b<div>c</div></article>"
    assert extract_page_text(page) == "Comments\na\nComments\nb\nc"


def test_boilerplate_only_page_returns_empty_text():
    page = '<div class="cookies"><p>a<p>b</div><div id="comments"><article>c</article></div>'
    assert extract_page_text(page) == ""


def test_removing_unmarked_boilerplate_requires_other_pages_from_host():
    (page, _), *others = (render_page("bare", page_id) for page_id in range(1, 4))
    assert "Sign up" in extract_page_text(page)
    assert "Sign up" not in extract_page_text(page, *(other for other, _ in others))


def test_duplicate_pages_are_not_treated_as_boilerplate():
    page = "<nav>Home</nav><article><h1>Title</h1><p>Only paragraph</p></article>"
    assert extract_page_text(*[page] * 5) == "Title\nOnly paragraph"


def test_keeps_republished_quote_and_shared_subheading():
    page = "<article><h2>Summary</h2><p>{}</p>{}<h3>Comments</h3><article>Nice!</article></article>"
    duplicates = [page.format("copy", "<blockquote>Quote</blockquote>")] * 3
    others = [page.format(page_id, "") for page_id in range(4)]
    assert extract_page_text(*duplicates, *others) == "Summary\ncopy\nQuote"


@pytest.mark.parametrize(
    "inner, text",
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#xE9;&nbsp;z", "a &amp; <b> éé\xa0z"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        (
            "<p> a \n\t b<b>c</b> <i> d </i></p><P>e<br>f<p><b>g<br><p>h",
            "a bc d\ne\nf\ng\nh",
        ),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">1 < 2<style>p{}',
            "1 < 2",
        ),
        (
            "<p>a<button>Buy <b>now</b></button> b<p hidden>no<p><a href=x>link</a>",
            "a b\nlink",
        ),
        (
            "a<h2>b</h2><p>c<h2>d</h2><p>e<ul><li>f<li>g</ul>h</div>",
            "a\nb\nc\nd\ne\nf\ng\nh",
        ),
        ('<div class="tag-cookies"><p>a <span class="ad">Buy</span>b</div>', "a b"),
        ("<p>same<p>same<p>other<p>same", "same\nsame\nother\nsame"),
        ("<div>a" * 3000 + "</div>b" * 3000, "\n".join("a" * 3000 + "b" * 3000)),
    ],
    ids="references digits blocks raw controls mixed classes repeats deep".split(),
)
def test_text_is_decoded_and_joined_by_block(inner, text):
    assert extract_page_text(f"<title>no</title><article>{inner}").split(
        "\n"
    ) == text.split("\n")


@pytest.mark.parametrize(
    "inner, text",
    [
        ("<p>a<button><div>Buy<br>now</div></button> b", "a b"),
        ("<div>a <video><div><p>Cannot play</p></div></video>b</div><p>c", "a b\nc"),
        (
            '<p>a</p><ins class="adsbygoogle"><div><ins>Buy</ins> now</div></ins><p>b',
            "a\nb",
        ),
        ("<p>a<label>Mail<p>b</p><label>Name</label><p>c", "a\nb\nc"),
        (
            "<p>a<noembed>no</noembed><noframes>no</noframes><datalist><option>no</datalist>",
            "a",
        ),
    ],
    ids="button fallback advert unclosed unshown".split(),
)
def test_drops_blocks_nested_in_control_unless_unclosed(inner, text):
    assert extract_page_text(f"<article>{inner}</article>") == text


@pytest.mark.parametrize(
    "inner, text",
    [
        ("<p>a<!-->b<!--->c<!-- no --!>d<!-- no -->", "abcd"),
        ("<p>a</ p>b</>c</3>d</br>e", "abcd\ne"),
        ('<p>a<script>no</scripts>no</script type="x">b<style>no</style/>c', "abc"),
    ],
    ids="comments end_tags raw_ends".split(),
)
def test_malformed_markup_parsing_matches_browsers(inner, text):
    assert extract_page_text(f"<article>{inner}</article>") == text


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <li> <h2> </h2> <b> <td> <br> {} {} {}".split()
    ),
    max_size=50,
)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP_STRATEGY, min_size=1, max_size=4))
def test_alignment_preserves_article_words_and_order(tag_soups):
    pages = [
        "<article>" + " ".join(soup).format(*(f"w{page_id}x{i}" for i in range(50)))
        for page_id, soup in enumerate(tag_soups)
    ]
    assert extract_page_text(*pages).split() == re.findall(r"w\d+x\d+", pages[0])


def test_extracts_expected_articles_from_sample(spark, sample_dir):
    def build_expected_row(page):
        inner = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = read_sample_rows(sample_dir, "pages")
    assert_rows_equal(
        queries.extract_pages(spark, sample_dir), map(build_expected_row, pages)
    )


def test_wrappers_are_partition_independent_and_skewed_host_is_split(
    spark, setting, limit_task_rows
):
    layouts = enumerate(["bare"] * 40 + [*LAYOUTS] * 5, 1)
    rows = [
        (n, f"https://{layout}.example/{n}", *render_page(layout, n))
        for n, layout in layouts
    ]
    pages_df = create_local_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    wrapper_rows = sorted(infer_wrappers(pages_df.coalesce(1)).collect())
    assert len(wrapper_rows) == len(LAYOUTS)
    assert wrapper_rows == sorted(infer_wrappers(pages_df.repartition(5)).collect())
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    limit_task_rows(10)
    assert_rows_equal(extract_main_text(pages_df), [(*row[:2], row[3]) for row in rows])


@pytest.mark.parametrize("pages_per_id", [1, 2])
def test_learns_host_template_despite_many_rare_terms(spark, pages_per_id):
    def render_manual_page(page_id):
        heading_ids = (f"s{page_id // pages_per_id}x{i}x" for i in range(60))
        return "<main>" + "".join(
            f'<h2 id="{heading_id}">{page_id}</h2>' for heading_id in heading_ids
        )

    articles = [render_page("bare", 4 * n) for n in range(1, 201)]
    # This footer gives the article pages a structure hash that is merged after most of the others.
    html_pages = [f"{page}<footer>Imprint" for page, _ in articles]
    html_pages += map(render_manual_page, range(90 * pages_per_id))
    rows = [(n, f"https://a.example/{n}", page) for n, page in enumerate(html_pages)]
    pages_df = create_local_df(spark, rows, PAGES_SCHEMA)
    wrappers_df = materialize(infer_wrappers(pages_df))
    texts = [
        row.text for row in sorted(extract_main_text(pages_df, wrappers_df).collect())
    ]
    assert sum("Sign up" in text for text in texts) == 0
    assert texts[:200] == [text for _, text in articles]
    assert texts[200:] == ["\n".join([str(n)] * 60) for n in range(90 * pages_per_id)]
    terms = wrappers.from_json(wrappers_df.first().wrapper).walk()
    shared_headings = [2] * 90 * 60 if pages_per_id == 2 else []
    assert [term.pages for term in terms if term.tag == "h2"] == shared_headings


def test_pruned_container_does_not_match_text_only_container():
    page = build_wrapper(
        '<div>Own words<h2 id="own">Own heading</h2></div><div>Notice</div>'
    )
    wrappers.prune_unique_terms(page, {"h2.own."})
    wrappers.generalise_wrapper(page, build_wrapper("<div>Notice</div>"))
    assert [term.pages for term in page.children] == [1, 2]


def test_returns_text_for_every_edge_case_page(spark):
    rows = [
        (1, None, "<p>no url", "no url"),
        (1, None, "<p>no url", "no url"),
        (None, "nonsense", "plain text", "plain text"),
        (3, "http://a.example", None, ""),
        (4, "HTTP://me@A.example:80/", "", ""),
        (5, "http://a.example/5", "<nav>menu only</nav><p", ""),
        (6, "http://a.example/6", f"<p>{LONG_TEXT}", LONG_TEXT),
    ]
    pages_df = create_local_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    conflicting_columns_df = pages_df.selectExpr(
        "*", "1 AS host", "2 AS wrapper", "3 AS text", "4 AS key"
    )
    assert_rows_equal(
        extract_main_text(conflicting_columns_df), [(*row[:2], row[3]) for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_local_df(spark, [], PAGES_SCHEMA)).collect() == []
