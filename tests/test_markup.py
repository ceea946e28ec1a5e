"""Test HTML element extraction. Malformed markup is synthetic."""

import random
import time

import pytest
from pyspark.sql.functions import col, lit, unhex

from sidelined.functions.markup import (
    CHILD_TEXTS,
    INNER_HTML,
    TEXT,
    SelectorSpec,
    prefilter_by_class,
    pick,
)
from tests.support import plain_crawl as plain
from tests.support.tables import assert_rows_equal, make_df


def run_pick(spark, html, spec):
    return (
        make_df(spark, "html string", [(html,)])
        .select(pick(col("html"), spec))
        .toArrow()
        .column(0)[0]
        .as_py()
    )


@pytest.mark.parametrize(
    ("html", "take", "expected"),
    [
        (None, SelectorSpec("a"), []),
        (None, SelectorSpec("a", first=True), None),
        (
            "<A TITLE='x > y' HREF=/p>&lt;a&gt;</a>",
            SelectorSpec("a[href]", {"to": "HREF", "text": TEXT}),
            [{"to": "/p", "text": "<a>"}],
        ),
        (
            "<a href=/dir/>in</a>",
            SelectorSpec("a", {"to": "href", "text": TEXT}),
            [{"to": "/dir/", "text": "in"}],
        ),
        (
            '<a href="/s?a=1&region=eu&section=2&copy=3">',
            SelectorSpec("a", "href"),
            ["/s?a=1&region=eu&section=2&copy=3"],
        ),
        (
            '<a title="&amp;reg &reg &reg; &#65;&#x42 &notit;">',
            SelectorSpec("a", "title"),
            ["&reg ® ® AB &notit;"],
        ),
        ("<a href=/a/>in</a><a/>out", SelectorSpec("a"), ["in", ""]),
        ('<a data-href="1" title=" href=2 ">x</a>', SelectorSpec("a[href]"), []),
        ("<div><b>open</div>after", SelectorSpec("b"), ["open"]),
        ("<p>to the <i>end", SelectorSpec("p"), ["to the end"]),
        ("<p>a</i>b<br>c</p>", SelectorSpec("p"), ["abc"]),
        (
            "<p>a<!-- <p>b</p> --><SCRIPT>'</p><p>'</Script ><style>p{}</style>c</p>",
            SelectorSpec("p"),
            ["ac"],
        ),
        ("<p>a<!-- never closed <p>b", SelectorSpec("p"), ["a"]),
        ("<p>a<script>never closed <p>b", SelectorSpec("p"), ["a"]),
        ("<p>a<scripted>b</scripted></p>", SelectorSpec("p"), ["ab"]),
        ('<a href="1">x</a><a href="cut', SelectorSpec("a", "href"), ["1"]),
        (
            "<div><div><a>once</a></div></div><a>outside</a>",
            SelectorSpec("div a"),
            ["once"],
        ),
        (
            '<i class="a b">1</i><i class="b  a">2</i><i class="A b">3</i>',
            SelectorSpec("I.a.b"),
            ["1", "2"],
        ),
        (
            '<i class="a b">1</i><i class="b a">2</i>',
            SelectorSpec('i[class="a b"]'),
            ["1"],
        ),
        (
            "<h1>\n<span>9</span> A <b>R<i>o</i>e</h1>",
            SelectorSpec("h1", CHILD_TEXTS),
            [["\n", "9", " A ", "Roe"]],
        ),
        (
            "<h1>a<script>b</script>c<!-- d --><br></h1>",
            SelectorSpec("h1", CHILD_TEXTS),
            [["a", "", "c", ""]],
        ),
        (
            '<a>x<img src="c.png">y</a><img>',
            SelectorSpec("a", INNER_HTML),
            ['x<img src="c.png">y'],
        ),
        (
            "<tr><td>1</td><td>2</td></tr><tr></tr>",
            SelectorSpec("tr", SelectorSpec("td")),
            [["1", "2"], []],
        ),
    ],
)
def test_pick(spark, html, take, expected):
    assert run_pick(spark, html, take) == expected


@pytest.mark.parametrize("selector", ["", "ul > li", "#top", "a:first-child"])
def test_unsupported_selectors_raise_before_execution(spark, selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        pick(col("html"), SelectorSpec(selector))


@pytest.mark.parametrize(
    "noise", ["<b>", "</i>", "<b></i>", "<", "<!", '<b x="', "<b " + "x=" * 5, "&"]
)
def test_pathological_html_is_fully_parsed_in_linear_time(spark, noise):
    start_time = time.monotonic()
    assert run_pick(
        spark, noise * 100_000 + '">"><h1>end</h1>', SelectorSpec("h1")
    ) == ["end"]
    assert time.monotonic() - start_time < 20


def test_pages_in_same_batch_are_parsed_independently(spark):
    rng = random.Random(3)
    fragments = [
        "<a>",
        "</a>",
        "<b>",
        "</B>",
        '<p class="k">',
        "<p>",
        "</p>",
        "<br>",
        "<b/>",
        "é&amp;",
        "t",
        "<!--<a>-->",
    ]
    pages = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(2_500)),
    ]

    def extract_with_reference_parser(html):
        links = plain.parse(html).find(
            "a", inside=lambda ancestor: ancestor.fits("p", "k")
        )
        return [
            {
                "text": link.text,
                "bold": [descendant.text for descendant in link.find("b")],
            }
            for link in links
        ]

    spec = SelectorSpec("p.k a", {"text": TEXT, "bold": SelectorSpec("b")})
    single_batch_df = make_df(spark, "n int, html string", enumerate(pages)).coalesce(1)
    assert_rows_equal(
        single_batch_df.select("n", pick(col("html"), spec)),
        enumerate(map(extract_with_reference_parser, pages)),
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    html = unhex(lit(b"<p>a\xffb</p>".hex())).cast("string")
    assert spark.range(1).select(pick(html, SelectorSpec("p"))).first()[0] == ["a�b"]


def test_prefilter_drops_only_pages_that_cannot_contain_class(spark):
    matching_pages = [
        '<i class="x wide">',
        "<i CLASS = 'a>b w&#105;de'>",
        "<i class=&#119;ide>",
    ]
    pages_df = make_df(
        spark,
        "html string",
        zip([*matching_pages, '<i class="narrow" title="a &amp; b">', None]),
    )
    assert_rows_equal(
        pages_df.select(prefilter_by_class(col("html"), "wide")).dropna(),
        zip(matching_pages),
    )
    assert all(
        run_pick(spark, html, SelectorSpec("i.wide")) == [""] for html in matching_pages
    )
