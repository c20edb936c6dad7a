import re
import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scenevault.llm import plans
from scenevault.llm.corpus import Corpus
from scenevault.llm.html_layout import render_text
from scenevault.llm.html_text import extract_text
from scenevault.llm.html_tree import parse
from scenevault.operators.frames import create_local_dataframe
from tests.llm.samples import to_sorted_tuples, with_conflicting_columns

CASES = {
    "inline": ("a <b> b</b><i>c </i>\n d", "a bc d"),
    "blocks": (
        "<h1>T</h1>a<div>b</div><div><div>c</div></div><p>d",
        "T\n\na\nb\nc\n\nd",
    ),
    "breaks": ("a<br>b<br><br>c<br><p>d</p>", "a\nb\n\nc\n\nd"),
    "entities": ("&lt;a&gt; &amp;&nbsp;&nbsp;&#233;&copy 1 < 2", "<a> &  é© 1 < 2"),
    "preformatted": ("<pre>\n a  b\n\n<b>c</b></pre>d", " a  b\n\nc\n\nd"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "implied head and body": ("<title>T</title><meta a=b>text", "text"),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "bullets": (
        "<ul><li>a<br>b<li>c<ul><li>d</ul><li></ul>e",
        "* a\n  b\n* c\n  * d\n\ne",
    ),
    "numbers": (
        "<ol start=9><li>a<li hidden>x<li>b<li value=2>c</ol>",
        "9. a\n10. b\n2. c",
    ),
    "reversed": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "letters": (
        "<ol type=a start=26><li>a<li>b<li value=0>c</ol>",
        "z. a\naa. b\n0. c",
    ),
    "roman": (
        "<ol type=I start=1994><li>a<li value=4000>b</ol>",
        "MCMXCIV. a\n4000. b",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "quotation": ("a<blockquote>b<br>c</blockquote>", "a\n\n  b\n  c"),
    "columns": (
        "<table><caption>C<tr><th>name<th>n<tr><td>a<td align=right>100<tr><td><td align=right>7",
        "C\nname  n\na     100\n        7",
    ),
    "implied rows": ("<table><td>a<td>b<tr><td>ccc<td>d</table>", "a    b\nccc  d"),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<tr><td>dd<td>ee<td>f",
        "a   wide cell\n    b   c\ndd  ee  f",
    ),
    "cells of several lines": (
        "<table><tr><td>a<br>bb<td>c<br>d<br>e",
        "a   c\nbb  d\n    e",
    ),
    "wide characters": ("<table><tr><td>日本<td>a<tr><td>b<td>c", "日本  a\nb     c"),
    "nested table": ("<table><tr><td><table><tr><td>a<td>b</table><td>c", "a  b  c"),
    "footer last": ("<table><tfoot><tr><td>z<tbody><tr><td>a</table>", "a\nz"),
    "stray table text": ("<table>a<tr><td>b</td>c</table>", "ac\n\nb"),
    "layout table": (f"<table><tr><td>{'a' * 300}<td>b", f"{'a' * 300}\nb"),
    "scripts": (
        'a<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>y -->b',
        "ab",
    ),
    "templates": ("a<template><td><p>x</template><noscript><p>y</noscript>b", "ab"),
    "row template": (
        "<table><template><tr><td>x</td></tr></template><tr><td>a<td>b",
        "a  b",
    ),
    "template in a cell": (
        "<table><td>a<template></td><td>x</table></template><td>b",
        "a  b",
    ),
    "inert style sheet": (
        "<template><style>p{display:none}</style></template><p>a",
        "a",
    ),
    "media": (
        "<style media=print>nav{display:none}</style><nav>a</nav>"
        '<style media="print, Screen">p{display:none}</style><p>x',
        "a",
    ),
    "important": (
        "<style>.x{display:none !important} .x, #y{display:block}</style>"
        '<p class=x id=y style="display:block">x<p class=x style="display:block!important">a',
        "a",
    ),
    "inputs": (
        'a<input type=Hidden value=x><input type=submit value="b &amp; c">d',
        "a b & c d",
    ),
    "display": (
        '<p style="top:0; DISPLAY : none">x<div style="display:inline">a</div>b',
        "ab",
    ),
    "visibility": (
        '<p style="visibility:hidden">x<b style="visibility:visible">a</b>y',
        "a",
    ),
    "style sheet": (
        "<style>/* } */ .x, #y {display:none} .z{display:block} @media print{.w{display:none}}"
        '</style><i class="k x">1</i><i id=y>2</i><i class="z x">3</i><i class=w>4</i>',
        "3\n4",
    ),
    "details": (
        "<details><summary>a</summary>x</details><details open>b</details>",
        "a\nb",
    ),
    "dialog": ("<dialog>x</dialog><dialog open>a</dialog>", "a"),
    "graphics": ("<svg><title>x</title><defs/><text>a</text></svg><svg/>b", "ab"),
    "quoted bracket": ("<a title='1 > 0' href=x>a</a>", "a"),
    "cut off": ('a<p class="b', "a"),
    "overlong reference": (f"a&#{'9' * 5_000};", "a\N{REPLACEMENT CHARACTER}"),
}
TAGS = "p div b a ul ol li dl dd table tr td th tbody tfoot caption h1 h2 pre br button".split()


@pytest.mark.parametrize(("html", "text"), CASES.values(), ids=CASES)
def test_rendering(html, text):
    assert render_text(parse(html)) == text


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS), st.booleans())
    )
)
def test_renders_each_word_once_for_any_tag_sequence(tag_specs):
    html = "".join(
        f"{prefix}{tag}>{f' w{index} ' * has_text}"
        for index, (prefix, tag, has_text) in enumerate(tag_specs)
    )
    assert sorted(re.findall(r"w\d+", render_text(parse(html)))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x</i>", "<ul><li>x", "<table><td>x", "x<!-->"]
)
def test_deep_nesting_has_bounded_runtime_and_output_size(unit):
    start_time = time.process_time()
    text = render_text(parse(unit * 3_000))
    assert text.count("x") == 3_000
    assert len(text) < 3_000 * 100
    assert time.process_time() - start_time < 5


def test_edge_case_rows(spark):
    long_html = "<p>word" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_html),
        (None, "<title> A &amp; B </title>c"),
        (2, ""),
    ]
    schema = "page_id long, html string"
    pages_df = with_conflicting_columns(create_local_dataframe(spark, rows, schema))
    expected = [(1, None, ""), (2, None, ""), (2, None, ""), (None, "A & B", "c")]
    expected.append((3, None, "\n\n".join(["word"] * 50_000)))
    assert to_sorted_tuples(extract_text(pages_df).collect()) == to_sorted_tuples(
        expected
    )
    assert extract_text(create_local_dataframe(spark, [], schema)).count() == 0


class VisibleTextParser(HTMLParser):
    text = ""

    def handle_data(self, data):
        if self.lasttag not in ("script", "style", "title"):
            self.text += re.sub(r"[\s*]", "", data)


def test_sample_pages_preserve_all_visible_characters(spark, sample_dir):
    pages_df = plans.page_texts(spark, sample_dir).join(
        Corpus(spark, sample_dir).pages, "page_id"
    )
    for page in pages_df.collect():
        reference_parser = VisibleTextParser()
        reference_parser.feed(page.html)
        reference_parser.close()
        assert re.sub(r"[\s*]", "", page.text) == reference_parser.text
