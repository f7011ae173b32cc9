"""Tests for article extraction and boilerplate removal across site layouts. All pages are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from carrel.llm import html_extraction
from carrel.llm.html_extraction import extract_main_text, infer_host_wrappers
from tests.helpers import to_multiset, make_df, rows
from tests.llm.corpora import random_passage, prose

LAYOUTS = {
    "semantic": "<head><title>{title}</title><script>a='</p><p>x'</script></head><header><h1>The site</h1></header>"
    "<nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
    "<div class='share-bar'>{noise}</div></article><section id=comments>{comments}</section></main>"
    "<aside>{noise}</aside><footer>{noise}</footer>",
    "named": "<div id='cookieNotice'>{noise}</div><div class='page has-sidebar'><div class='post post-{number}'>"
    "<h1>{title}</h1><div class='entry'>{body}<div class='ad'>{noise}</div></div></div>"
    "<div class='sidebar'><p>{noise}</p></div></div><form><p>{noise}</p></form>",
    "anonymous": "<div class=a>{menu}</div><div class=b><p>{fixed}</p></div><div class=c><h1>{title}</h1>{body}"
    "<div class=d>Tell your friends about us</div>{menu}</div><div class=e>{comments}</div><div class=f>{noise}</div>",
    "tables": "<form><table><tr><td>{menu}<td class=x><h1>{title}</h1>{body}<td class=y>{fixed}</table></form>",
}


def make_page(layout, page_id):
    """Return a synthetic page row and its expected article text."""
    rng = random.Random(f"{layout}{page_id}")
    title = random_passage(4, rng.random())
    lines = prose(rng.randint(1, 6), rng.random()).split("\n")
    comment_template = "<div class=k><div class=u>user{}</div><p>{}</p></div>"
    html = LAYOUTS[layout].format(
        number=page_id,
        title=title,
        body="".join(
            rng.choice(["<p>{}</p>", "<P><b>{}<br>", "<p>\n {} </p>"]).format(line)
            for line in lines
        ),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{random_passage(2, rng.random())}</a>"
            for n in range(5)
        )
        + "</ul>",
        comments="".join(
            comment_template.format(n, random_passage(35, rng.random()))
            for n in range(rng.randint(0, 12))
        ),
        noise=random_passage(12, rng.random()),
        fixed=random_passage(200, "terms of use"),
    )
    return (page_id, f"https://{layout}.example/{page_id}", html), "\n".join(
        [title, *lines]
    )


def pages(spark, page_rows):
    return make_df(
        spark, "page_id bigint, url string, html string", page_rows
    ).repartition(3)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, layout):
    cases = [make_page(layout, page_id) for page_id in range(25)]
    extracted_df = extract_main_text(pages(spark, [row for row, _ in cases]))
    assert sorted(rows(extracted_df)) == [
        (*row[:2], text, len(text)) for row, text in cases
    ]


def test_large_host_with_two_layouts_is_sharded(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", 20)
    cases = [
        make_page(("semantic", "named")[page_id % 2], page_id) for page_id in range(100)
    ]
    pages_df = pages(
        spark,
        [
            (page_id, f"HTTP://One.example:80/{page_id}", html)
            for (page_id, _, html), _ in cases
        ],
    )
    assert [
        text for _, text in sorted(rows(extract_main_text(pages_df), "page_id", "text"))
    ] == [text for _, text in cases]
    shards = rows(infer_host_wrappers(pages_df), "host", "n_pages")
    assert [host for host, _ in shards] == ["one.example"] * 5 and sum(
        n_pages for _, n_pages in shards
    ) == 100


def test_edge_case_pages(spark):
    long_text = prose(20_000, 1)
    cases = [
        (None, ""),
        ("", ""),
        ("plain 1 < 2", "plain 1 < 2"),
        ("<nav>only a menu</nav><!-- <p>not closed", ""),
        (
            "<p title='a>b'>x&amp;lt; &#x1F600;&eacute;\t<i>y</i>z",
            "x&lt; \U0001f600é yz",
        ),
        ("<p hidden>no<p><a href=#>a</a> link", "a link"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article>" + "".join(f"<p>{line}" for line in long_text.split("\n")),
            long_text,
        ),
        (make_page("semantic", 1)[0][2], make_page("semantic", 1)[1]),
    ]
    page_rows = [
        (page_id, f"http://host{page_id}.example/", html)
        for page_id, (html, _) in enumerate(cases)
    ]
    duplicate_rows = [(None, None, "<article><h1>Same</h1><p>text</article>")] * 5
    extracted_df = extract_main_text(
        pages(spark, page_rows + duplicate_rows).withColumns(
            {"host": lit(1), "text": lit(2)}
        )
    )
    expected = [
        (page_id, text, len(text)) for page_id, (_, text) in enumerate(cases)
    ] + [(None, "Same\ntext", 9)] * 5
    assert to_multiset(rows(extracted_df, "page_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_empty_input(spark):
    assert rows(extract_main_text(pages(spark, []))) == []
