"""Tests that HTML extraction keeps the full article and removes boilerplate. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    PAGES_SCHEMA,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm.html_extraction import BlockThresholds, extract_main_text

main_text = BlockThresholds().main_text

FIRST_PARAGRAPH = (
    "The harbour was closed for the winter, and the boats that had not left were pulled up the beach. "
    * 3
    + "So."
)
SECOND_PARAGRAPH = (
    "It is not known when the ice will break, but the pilots say that they have seen it last to May. "
    * 3
    + "Yes."
)
COMMENT_TEXT = (
    "This is the best thing that I have read in a long time, and I will send it to all of my friends. "
    * 3
)
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
BODY = f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}<p>Brr.<h2>Outlook</h2><p>{SECOND_PARAGRAPH}</p><p>Vi ses.</p>"
ARTICLE = "\n".join(
    ["Ice", FIRST_PARAGRAPH, "Brr.", "Outlook", SECOND_PARAGRAPH, "Vi ses."]
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{BODY}
        <footer>Filed under weather</footer><article><p>{COMMENT_TEXT}</article></article></main><aside>{COMMENT_TEXT}</aside>""",
    "named": f"""<div class="page with-sidebar"><div id=cookieNotice>{COMMENT_TEXT}</div><div class=post>{BODY}</div>
        <div class="side-bar sidebar"><p>{COMMENT_TEXT}</div></div><div id="comments"><p>{COMMENT_TEXT}</div>""",
    "many comments": f"""<div class="sidebar-layout"><div>{BODY}</div></div>
        <div class=comments>{f"<p>{COMMENT_TEXT}" * 30}""",
    "unnamed": f"<div><ul>{NAV_LINKS}</ul></div><div>{BODY}</div><div><p>Kim wrote:<p>{COMMENT_TEXT}</div><div>© Site</div>",
    "table": f"<form><table><tr><td><ul>{NAV_LINKS}</ul><td>{BODY}<tr><td>© Site</table></form>",
    "teasers": f"<div>{BODY}</div><article><h2>Next</h2><p>Spring is on its way.</article>",
    "own header": f"<article>{BODY.replace('<h1>Ice</h1>', '<header><h1>Ice</h1><p>3 May</header>')}</article>",
    "themed": f"""<header><h1>Site</h1></header><article class="post tag-ads has-comments">
        {BODY.replace("<h1>Ice</h1>", "<div class=entry-header><h1>Ice</h1>3 May</div>")}</article>""",
    "interrupted": f"""<article>{BODY.replace("<p>Brr.", "<div class=ad>Buy</div><p>Brr.<form>Mail <input></form>")}
        <h3>More</h3><ul>{NAV_LINKS}</ul></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Ice</title><style>p{}</style><script>a='</p><p>'</script></head><body>"
    assert main_text(head + LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_non_boilerplate_blocks_outside_article_element(tag):
    lead = FIRST_PARAGRAPH.replace("harbour", "canal")
    follow_up = SECOND_PARAGRAPH.replace("pilots", "fishers")
    page = f"""<ul>{NAV_LINKS}</ul><p>{lead}</p><{tag}>{BODY}</{tag}><article><h2>Thaw</h2><p>{follow_up}</article>
        <aside>{COMMENT_TEXT}</aside><div>© Site</div>"""
    assert main_text(page) == "\n".join([lead, ARTICLE, "Thaw", follow_up])


def test_classifies_short_blocks_by_neighbours_on_flat_page():
    keywords = "boats ice harbour winter beach pilots " * 6
    medium_block = FIRST_PARAGRAPH.partition(".")[0]
    blocks = [
        "<a href=/>Home</a>",
        "Welcome",
        FIRST_PARAGRAPH,
        "Brr.",
        SECOND_PARAGRAPH,
        medium_block,
        "Top",
        keywords,
        medium_block,
        "© Site",
    ]
    assert main_text("<p>".join(blocks)).split("\n") == [
        FIRST_PARAGRAPH,
        "Brr.",
        SECOND_PARAGRAPH,
        medium_block,
    ]


def test_normalises_entities_whitespace_and_inline_markup():
    page = """<article><p title="a>b">Fish &amp;\n\t ch<i>ip</i>s&nbsp;&#8364;5 &lt;p&gt; 1 < 2<!-- <p>no --><br>ok
        <span hidden>no</span><button>No</button><br> <br>see <a href=x>this</a> page &amp;amp;</article>"""
    assert main_text(page) == "Fish & chips €5 <p> 1 < 2 ok\nsee this page &amp;"


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'= a",
                "<![",
                "<p",
                "<!--",
                "</div>",
                "<div>",
                "<td>",
                "<svg>",
                "<a href",
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    lines = main_text("<article>" + "".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_handles_edge_case_rows(spark):
    deeply_nested_html = (
        "<article>" + "<div>" * 30_000 + "<p>é𝄞" * 30_000 + "&#" + "9" * 5_000
    )
    rows = [
        (1, None, None),
        (2, None, ""),
        (3, None, f"<ul>{NAV_LINKS}"),
        (4, None, deeply_nested_html),
    ]
    rows += [(5, None, f"<main>{BODY}")] * 2
    results = check_and_drop_conflicting_columns(
        extract_main_text(with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)))
    )
    expected_texts = ["", "", "", "\n".join(["é𝄞"] * 30_000) + "�", ARTICLE, ARTICLE]
    assert [
        (row["text"], row["n_chars"])
        for row in sorted(results, key=lambda row: row["page_id"])
    ] == [(text, len(text)) for text in expected_texts]
