import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from caseflow.llm.page_outline import outline
from caseflow.llm.site_templates import extract_main_text, extract_host
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x41;\n\t c</p>", ["a&b <p> éA c"]),
        (
            "<p><b>one<br>two<br><p>th<i>re</i>e</b><li>four<li>five",
            ["one two", "three", "four", "five"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>s</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "<p>out</p><article><header><h1>T</h1></header><div class='x ad-slot'>buy</div>in</article>",
            ["T", "in"],
        ),
        (
            "<p>text</p><section id=comments><article>reply</article></section>",
            ["text"],
        ),
        (
            "<div class=has-sidebar><h1>T</h1><p>some text</p><div class=sidebar>s</div></div>",
            ["T", "some text"],
        ),
        (
            "<p>a<span hidden>x</span> <button>y</button>b<p style='display: none'>z",
            ["a b"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><div><p>see<p><a href=/b>this</a></div>",
            ["see", "this"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        ("", []),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert list(filter(None, outline(html).blocks)) == blocks


def test_parses_deeply_nested_and_malformed_html():
    assert outline(
        "<div><b>" * 30_000 + "deep" + "</i>" * 30_000 + "<p>end<a href='"
    ).blocks == ["deep", "end"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> </tr> <br> <hr> x y".split()
        )
    )
)
def test_preserves_text_for_any_nesting_of_content_tags(tokens):
    text = "".join(outline("".join(tokens)).blocks).replace(" ", "")
    assert text == "".join(token for token in tokens if not token.startswith("<"))


def test_extracts_host_from_url(spark):
    host_by_url = {
        "HTTPS://me@Www.Example.com:80/a?b": "www.example.com",
        "example.org#x": "example.org",
        None: "",
        "/a": "",
    }
    actual = make_df(spark, [(url,) for url in host_by_url], "url string").select(
        "url", extract_host(col("url"))
    )
    assert_same_rows(actual, host_by_url.items())


def test_removes_per_host_boilerplate_without_semantic_markup(
    spark, no_broadcast, tiny_slices
):
    tagline = "Fresh news daily"
    legal_notice = prose("legal", 90)
    quote = prose("quote", 12)

    def render_page(blocks: list[str], section: int) -> str:
        body = "".join(f"<p>{block}</p>" for block in blocks)
        return f"<div>{tagline}</div><div>Section {section}</div><div>{body}<p>Tell a friend</p></div><div>{legal_notice}</div>"

    articles = [[prose(i, 120), quote if i < 6 else prose(-i, 9)] for i in range(20)]
    articles += articles[:1] * 30
    records = [
        (i, f"http://news.example.com/{i}", render_page(blocks, i % 4 * (i < 20)))
        for i, blocks in enumerate(articles)
    ]
    expected = [(i, "\n\n".join(blocks)) for i, blocks in enumerate(articles)]

    long_text = prose("long", 50_000)
    edge_cases = [
        (100, "http://other.example.com/", f"<div>{tagline}</div>", tagline),
        (101, None, f"<div>{tagline}</div>", tagline),
    ]
    edge_cases += [
        (102, "http://news.example.com/", None, ""),
        (None, "", "", ""),
        *[(103, "x", long_text, long_text)] * 4,
    ]
    pages = with_conflicting_columns(
        make_df(spark, records + [row[:3] for row in edge_cases], PAGES_SCHEMA)
    )
    result = extract_main_text(pages)
    assert_same_rows(
        result.select("page_id", "text"),
        expected + [(row[0], row[3]) for row in edge_cases],
    )
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(make_df(spark, [], PAGES_SCHEMA))) == []
