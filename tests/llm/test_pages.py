import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm import queries
from modelmill.llm.pages.extraction import extract_text
from modelmill.llm.pages.layout import render
from modelmill.llm.pages.tree import parse
from tests.support import physical_plan, read_records, rows

LAYOUT_CASES = {
    "<h1>Title</h1><p>One  <b>bo</b>ld\n word<p>Two<br>lines<div>a</div><div>b</div>": (
        "Title\n\nOne bold word\n\nTwo\nlines\n\na\nb"
    ),
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>end": "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\nend",
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<ol type=a start=26><li>x<ol type=I start=1994><li>y</ol><li>z": "z. x\n   MCMXCIV. y\naa. z",
    "<ol start=0 style='list-style-type: lower-roman'><li>x<li>y<li style='list-style: none'>z": "0. x\ni. y\nz",
    "<style>nav ul {list-style: none}</style><nav><ul><li>home</nav><ul><li>item": "home\n\n- item",
    "<table><tr><td>日本<td>1<tr><td>abc<td>2<tr><td>e\u0301<td>3": "日本  1\nabc   2\ne\u0301     3",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<table><tr><th>Name<th>Size<tr><td>a<td>1<tr><td>longer one<td>22</table>": (
        "Name        Size\na           1\nlonger one  22"
    ),
    "<table><caption>T</caption><tr><td rowspan=2>r<td>x<td>y<tr><td colspan=2>wide cell<td>z<tr><td><td>q</table>": (
        "T\nr  x  y\n   wide cell  z\n   q"
    ),
    "<table><td>a<br>bb<td><table><td>1<td>2<tr><td>33<td>4</table></table>": "a   1   2\nbb  33  4",
    "<table>stray<tr><td>cell</table>after": "stray\ncell\n\nafter",
    "<td>a<td>b": "a  b",
    "<pre>\n  x = 1\n\n    y</pre>z": "  x = 1\n\n    y\n\nz",
    "a < b &amp; c&nbsp;d &copy &#x41;&#0000000066; &unknown;": "a < b & c\xa0d © AB &unknown;",
    "<b><p>one</b> two</p>three</p>four": "one two\n\nthree\n\nfour",
    '<a title="a > b">link</a><!-- <p>no</p> --><?xml x?>text<!-- open': "linktext",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><script>'</p>no'</script><style>no{}</style><body>yes",
    "<p hidden>no<p>yes",
    "<div style='color:red; DISPLAY : none'><p>no</div>yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>",
    "<template><tr><td>no</template><noscript>no</noscript><dialog>no</dialog>yes",
    "<details><summary>yes</summary>no</details>",
    "<input type=hidden value=no><input type=submit value=yes><i style='opacity:0.0'>no</i>",
    "<style>/* c */ .x, #y {display:none} @media print {b {display:none}}</style><i class='a x'>no</i><u id=y>no</u>"
    "<b>yes</b>",
    "<style>i {display:none} .on {display:inline}</style><i>no</i><i class=on>yes</i>",
    "<style>.a.b, P[data-x='1 2'], [inert] {display:none}</style><i class='b a'>no</i><p data-x='1 2'>no<p inert>no"
    "<p class=a data-x=1>yes",
    "<style>html.js body > p {display:none}</style><html class=js><p>no</p><div><p>yes",
    "<style>#x i {display:none} .a .b {display:inline}</style><p id=x class=a><i class=b>no</i></p><i>yes</i>",
    "<style>i {display:none !important} b {display:none}</style><i style=display:inline>no</i>"
    "<b style=display:inline>yes",
    "<style>@media only screen {i {display:none}} @media screen and (max-width:9px) {b {display:none}}</style>"
    "<i>no</i><b>yes</b>",
    "<style>b:hover, i + b, p:not(i, b, u), > b {display:none}</style><b>yes</b>",
    "<style>html {visibility:hidden} body {display:none}</style><body hidden>yes",
    "<svg><title>no</title><defs/><text>yes</text></svg>",
    "<ul style='display:inline'><li hidden>no<li style='display:inline'>yes</ul>",
]
TAGS = "p b a li ul ol dl dd table tr td th tbody caption div pre br h1 h2 select option button ruby rt svg".split()


def visible(markup):
    return render(*parse(markup))


@pytest.mark.parametrize("markup", LAYOUT_CASES)
def test_layout(markup):
    assert visible(markup) == LAYOUT_CASES[markup]


@pytest.mark.parametrize("markup", HIDDEN_CONTENT_CASES)
def test_visibility(markup):
    assert visible(markup) == "yes"


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=30,
    )
)
def test_renders_each_word_exactly_once_for_any_tag_nesting(tags):
    text = visible("".join(f"{tag}(w{index})" for index, tag in enumerate(tags)))
    assert [text.count(f"(w{index})") for index in range(len(tags))] == [1] * len(tags)


def selector_matches(steps, path):
    """Return whether the selector matches the innermost class in ``path`` by backtracking through its ancestors."""
    (*preceding_steps, (combinator, name)), ancestors = steps, path[:-1]
    if not path or name not in ("*", path[-1]):
        return False
    ends = [len(ancestors)] if combinator == ">" else range(1, len(path))
    return not preceding_steps or any(
        selector_matches(preceding_steps, ancestors[:end]) for end in ends
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(" >"), st.sampled_from([".a", ".b", "*"])), max_size=3
    ),
    st.lists(st.sampled_from([".a", ".b", None]), max_size=20),
)
def test_selector_matching_agrees_with_ancestor_search(extra_steps, tag_events):
    steps, path, markup, expected = [(" ", ".a"), *extra_steps], [], "", []
    for index, name in enumerate(tag_events):
        path = [*path, name] if name else path[:-1]
        markup += f"<div class={name[1:]}>{index}" if name else f"</div> {index}"
        if not any(
            selector_matches(steps, path[: end + 1]) for end in range(len(path))
        ):
            expected.append(str(index))
    assert (
        visible(
            f"<style>{''.join(map(''.join, steps))} {{display:none}}</style>{markup}"
        ).split()
        == expected
    )


def test_many_css_rules_on_deeply_nested_page_render_in_linear_time():
    stylesheet = "".join(
        f".c{index} div, div div, div > div {{display:block}}"
        for index in range(10_000)
    )
    stylesheet += (
        ",".join(f".d{index}" for index in range(10_000))
        + "{"
        + "display:block;" * 10_000
        + "}"
    )
    start_time = time.process_time()
    assert (
        visible(f"<style>{stylesheet}</style>{'<div>x' * 10_000}").count("x") == 10_000
    )
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    "part",
    ["<div>x", "<ul><li>x", "<b>x</i>", "x&#" + "9" * 12, "x<a b='c'>"]
    + ["<td colspan=999>x", "<tr><td rowspan=99999>x", "<table><td>x", "<td>x<br>"],
)
def test_pathological_pages_render_in_linear_time(part):
    start_time = time.process_time()
    text = visible(part * 10_000)
    assert text.count("x") == 10_000 and len(text) < 500 * 10_000
    assert time.process_time() - start_time < 20


def test_extract_text_handles_edge_case_rows(table):
    long_page = "<p>word" * 50_000
    pages = [
        (1, None),
        (2, ""),
        (3, "\ufeff<pre>a\r\nb\0</pre>"),
        (3, "<p>a<br>b"),
        (None, "plain"),
        (4, long_page),
    ]
    extracted_df = extract_text(
        table("page_id long, html string, text int", *((*page, 0) for page in pages))
    )
    assert rows(extracted_df, "page_id", "text") == [
        (None, "plain"),
        (1, ""),
        (2, ""),
        (3, "a\nb"),
        (3, "a\nb"),
        (4, "\n\n".join(["word"] * 50_000)),
    ]
    assert "Exchange" not in physical_plan(extracted_df)
    assert rows(extract_text(table("html string"))) == []


def test_page_texts_query_renders_every_page(spark, small):
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, small).collect()
    }
    assert texts.keys() == {page["page_id"] for page in read_records(small, "pages")}
    assert all(
        "©" in text and "track(" not in text and "<p>" not in text
        for text in texts.values()
    )
