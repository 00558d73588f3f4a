"""Test main text extraction on synthetic and sample HTML pages."""

import html
import math
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daychain.llm import queries
from daychain.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    compute_node_metrics,
)
from daychain.llm.html_tree import TEXT, parse_body
from tests.llm.support import read_sample_rows

PARAGRAPHS = [
    f"Paragraph {n} tells of the river and the mill by it. " * 4 + "End."
    for n in range(4)
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another page {n}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div><span><a href="/u">reader</a></span><p>Remark {n}: I knew that mill well.</p></div>'
    for n in range(5)
)
LEAD = f"<p>{PARAGRAPHS[0]}</p>"
REST = BODY.partition("</p>")[2]
REPEATED_TEXT = "\n\n".join(["first tie"] * 9)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title"
    f"</h1><span>by someone</span></header>{BODY}<aside>{BODY}</aside></article>"
    f'<section id="comments"><article>{BODY}{BODY}</article></section></main><footer>c</footer>',
    "unlabelled": f'<div class="a">{LINKS}</div><div class="b">We store data. Please agree.</div>'
    f'<div class="c"><div class="d"><h1>Title</h1>{BODY}{LINKS}</div><div class="e">{COMMENTS}</div>'
    f'</div><div class="f">All rights reserved by the owners of this site.</div>',
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>Imprint</table>",
    "split": f'{LINKS}<h1>Title</h1><div><div class="part"><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}<p>{PARAGRAPHS[2]}'
    f'</div><div class="x">Buy a boat today!</div><div class="part"><p>{PARAGRAPHS[3]}</div></div>',
    "wrapped": f'<form><div class="with-sidebar"><div><h1>Title</h1>{BODY}<div class="adBox">Buy'
    f'</div><p hidden>no</p><!-- <p>no</p> --></div><div class="sidebar">Hi</div></div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>t</title><script>x='</p>'</script></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page) == "\n\n".join(["Title", *PARAGRAPHS])


@pytest.mark.parametrize("surroundings", ["{}", f"{LINKS}{{}}<div>Imprint</div>"])
@pytest.mark.parametrize(
    "article",
    [
        f'<main><article class="post tag-cookies"><h2>Title</h2>{BODY}</article></main>',
        f'<div class="content with-sidebar"><article><h2>Title</h2>{BODY}</article></div>',
        f'<div class="sidebar-left"><div><h2>Title</h2>{BODY}</div></div>',
        f'<h1>Title</h1><article class="post has-comments">{BODY}</article>',
        f'<h1>Title</h1><article class="comments-open">{BODY}</article>',
        f"<main><div><h1>Title</h1>{LEAD}</div><div>{REST}</div></main>",
        f"<main><h2>Title</h2><div>{LEAD}</div><div>Buy a boat!</div><div>{REST}</div></main>",
        f'<h1>Title</h1><div class="lead">{PARAGRAPHS[0]}</div><div class="body">{REST}</div>',
        f'<div><h1>Title</h1><div class="lead">{LEAD}</div><div class="body">{REST}</div></div>',
    ],
    ids=range(9),
)
def test_preserves_text_with_misleading_classes_or_split_containers(
    article, surroundings
):
    assert extract_page_text(surroundings.format(article)) == "\n\n".join(
        ["Title", *PARAGRAPHS]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_densities_match_recursive_reference(layout):
    def count_subtree(node, in_link: bool) -> list[int]:
        """Count the characters, link characters, tags and link tags under a node."""
        sums = [len(node.text.strip()), len(node.text.strip()) * in_link, 0, 0]
        for child in node.children:
            counts = 0, 0, child.tag != TEXT, child.tag == "a"
            sums = list(
                map(
                    sum,
                    zip(
                        sums, counts, count_subtree(child, in_link or child.tag == "a")
                    ),
                )
            )
        return sums

    def compute_density(node) -> float:
        chars, link_chars, tags, links = count_subtree(
            node, any(n.tag == "a" for n in node.path_up())
        )
        weight = (
            chars * link_chars / max(chars - link_chars, 1)
            + chars * page_counts[1] / page_counts[0]
        )
        ratio = max(chars, 1) / max(link_chars, 1) * max(tags, 1) / max(links, 1)
        return (
            chars
            / max(tags, 1)
            * math.log(ratio, max(math.log(weight + math.e), math.e))
        )

    body = parse_body(LAYOUTS[layout])
    page_counts = count_subtree(body, False)
    for node, metrics in compute_node_metrics(body).items():
        assert metrics.density == pytest.approx(compute_density(node))
        assert metrics.density_sum == pytest.approx(
            sum(map(compute_density, node.children))
        )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#x1F600;&eacute;</p>", "a &amp; <b> 😀é"),
        ("<p> one\n\t two<br>th<b>re</b>e </p><p></p><p>four", "one two three\n\nfour"),
        (
            "<article><p>see <a href=x>this</a></p><ul><li>a<li>b</ul>",
            "see this\n\na\n\nb",
        ),
        ("<p>a&#" + "9" * 5000 + ";b", "a\ufffdb"),
        ("bare text & more", "bare text & more"),
        ("</div></p><p>stray<![odd]></span> tags</p><a href='cut", "stray tags"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        (
            f"<div>{'<p>first tie</p>' * 9}</div><div>{'<p>other tie</p>' * 9}",
            REPEATED_TEXT,
        ),
    ],
)
def test_decodes_and_normalizes_text(page, text):
    assert extract_page_text(page) == text


def test_prefers_short_article_over_long_unlabelled_comment_thread():
    page = f"{LINKS}<div><h1>Title</h1><p>{PARAGRAPHS[0]}</div><div>{f'<div>{BODY}</div>' * 4}</div>"
    assert extract_page_text(page) == f"Title\n\n{PARAGRAPHS[0]}"


def test_extracts_all_text_from_long_deeply_nested_page():
    page = "<div>" * 5000 + "<p>word</p>" * 20_000
    assert extract_page_text(page) == "\n\n".join(["word"] * 20_000)


def test_unclosed_tags_take_linear_time():
    def time_extraction(depth: int) -> float:
        start_time = time.process_time()
        extract_page_text("<li><ul>" + "<span>" * depth + "<li>x</li>" * depth)
        return time.process_time() - start_time

    assert time_extraction(16_000) < 24 * time_extraction(2_000)


@given(
    st.lists(
        st.sampled_from([*re.findall("<[^>]*>", "".join(LAYOUTS.values())), *"<&#x1 "])
    )
)
def test_malformed_html_does_not_raise(parts):
    assert isinstance(extract_page_text("".join(parts)), str)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(1, None, "old", 7), (None, "", "old", 7), *[(3, "<p>é</p>", None, 7)] * 2]
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, text string, `_work` int"
    )
    expected = [(1, None, "", 7), (None, "", "", 7), *[(3, "<p>é</p>", "é", 7)] * 2]
    assert extract_main_text(pages_df).collect() == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def extract_article_text(page: dict) -> str:
    article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", article)
    )
    return "\n\n".join(filter(None, blocks))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages")
    expected = {
        p["page_id"]: (p["url"], extract_article_text(p), len(extract_article_text(p)))
        for p in pages
    }
    assert {
        row[0]: row[1:] for row in queries.page_texts(spark, sample_dir).collect()
    } == expected


def test_extracts_sample_articles_using_only_text_density(sample_dir):
    for page in read_sample_rows(sample_dir, "pages"):
        unlabelled_html = re.sub(
            r"<(/?)(nav|article|footer|div)\b[^>]*>", r"<\1div>", page["html"]
        )
        assert extract_page_text(unlabelled_html) == extract_article_text(page)
