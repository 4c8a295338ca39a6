"""Tests for HTML element extraction, using synthetic malformed markup."""

import pytest

from hirescope.operators.markup import ExtractionRule, extract_elements


def collect_elements(spark, rule, pages):
    df = spark.createDataFrame(
        [(page, page) for page in pages], "page string, html string"
    )
    return dict(extract_elements(df.coalesce(1), "html", value=rule).collect())


def test_extracts_text_of_first_match(spark):
    cases = {
        '<div class="a b">x<b>y</b><div>z</div></div><div class=a>no</div>': "xyz",
        "<DIV CLASS='a'>caf&eacute; &amp; 1 < 2</DIV>": "café & 1 < 2",
        '<div class="a">x<!-- <b>no</b> --><script>"</div>"</script><style>p{}</style>y': "xy",
        '<main><div class="a">x<br>y<img src=a></main>after': "xy",
        '<div title="1 > 0" class="a">x</span>y</div>': "xy",
        f'<div class="a">&#{"9" * 5000};&eacute;': "\ufffdé",
        '<textarea><div class="a">no</div></TEXTAREA><div class="a">x': "x",
        '<div class="a"><title>1 <b> &amp; 2</title>3</div>': "1 <b> & 23",
        '<!--><div class="a">x<!--->y</div><!-- -->': "xy",
        '<div class="a"/>after': "",
        '<div class="ab A">no</div><!-- <div class="a">no': None,
        '<script><div class="a">no</div>': None,
        '<div class="a': None,
        "": None,
        None: None,
    }
    assert collect_elements(spark, ExtractionRule("div.a"), cases) == cases


def test_extracts_attribute_with_descendant_selector(spark):
    cases = {
        '<a href=no></a><nav id=m><p><a href="/?a=1&amp;b=2&copy=3" href=no>': "/?a=1&b=2&copy=3",
        "<nav id=m><a HREF = /x/>": "/x/",
        "<nav id=m><a>first</a><a href=no>": "",
        "<nav id=m></nav><a href=no>": None,
        "<nav id=other><a href=no>": None,
    }
    assert collect_elements(spark, ExtractionRule("nav#m a", "href"), cases) == cases


def test_handles_implied_end_tags(spark):
    page = "<ul><li>a<li><p>b<li>c<ul><li>d</ul></ul>e"
    items = collect_elements(spark, ExtractionRule("li", every=True), [page])[page]
    assert [item.value for item in items] == ["a", "b", "cd", "d"]
    assert items[2].start < items[3].start < items[2].end
    assert items[0].end <= items[1].start


def test_extracts_script_content_verbatim(spark):
    page = '<script type="x/y">{"a": "<b>&amp;"}</SCRIPT ><script>no</script>'
    assert (
        collect_elements(spark, ExtractionRule("script[type=x/y]"), [page])[page]
        == '{"a": "<b>&amp;"}'
    )


def test_parses_deeply_nested_unbalanced_markup(spark):
    page = "<b>" * 50_000 + "</i>" * 50_000 + "<h1>end"
    assert collect_elements(spark, ExtractionRule("b h1"), [page])[page] == "end"


@pytest.mark.parametrize("collation", ["UNICODE_CI", "UTF8_BINARY_RTRIM"])
def test_supports_non_default_collations(spark, collation):
    pages_df = spark.sql(
        f"SELECT concat('<p>A', space(900), 'b') COLLATE {collation} AS html"
    )
    assert extract_elements(pages_df, "html", text=ExtractionRule("p")).collect() == [
        (f"A{' ' * 900}b",)
    ]


@pytest.mark.parametrize("selector", ["", "ul > li", "a:hover", "a, b"])
def test_rejects_unsupported_selectors(spark, selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        collect_elements(spark, ExtractionRule(selector), [""])
