import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlake.functions.markup import Page
from tests.brute_force.markup import parse

HTML_FRAGMENTS = [
    *[
        "<div>",
        '<div class="a">',
        "<DIV class='b a'>",
        "<p class=a>",
        "<li>",
        '<span class="a b">',
        "<b>",
    ],
    *[
        "</div>",
        "</DIV>",
        "</p>",
        "</li>",
        "</span>",
        "</b>",
        "<br>",
        "<br/>",
        '<img alt="1 > 0" class="a">',
    ],
    *[
        "<span hidden>",
        '<p hidden="" class="a">',
        '<!-- <p class="a"> -->',
        "<script>'<p class=a>'</script>",
    ],
    *["R$", "1.500", " ", "\n", "\xa0", "&nbsp;", "&amp;", "&#10;", "1 < 2 > 0"],
    *[
        "<a class=a href=/casa/>",
        "<a class=a href=/ />",
        "<a class='a'/>",
        "<b hidden/>",
        "</a>",
        "&#0000000065;",
    ],
]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ('<p class="a">R$&nbsp;<b>1</b>.500</p>', ["R$ 1.500"]),
        ('<ul class="a"><li> 70\n m² <li>2 quartos</ul>after', ["70 m²\n2 quartos"]),
        ('<p class="a">from<br><br>R$ 9<span hidden>99</span>0</p>', ["from\nR$ 90"]),
        ('<p class="a"></p><p class="A">no</p><p class="ab" title="a">no</p>', [""]),
        ('<div><p class="x a">one</div><p class="a">cut <b cla', ["one", "cut"]),
        ('<style><p class="a"></style><!-- <p class="a"> --><script><p class="a">', []),
        ("<a class=a href=/casa/>Casa</a>", ["Casa"]),
        pytest.param(
            f'<p class="a &#{"1" * 5000};">&#{"9" * 5000};&#{"0" * 5000}65;',
            ["\ufffdA"],
            id="long entities",
        ),
    ],
)
def test_extracts_visible_text(html, texts):
    page = Page(html)
    assert [page.text(element) for element in page.find("a")] == texts


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_matches_reference_dom_parser(html):
    page, tree = Page(html), parse(html)
    actual = [
        (page.text(element), page.text(page.first(page.find("b a"), element)))
        for element in page.find("a")
    ]
    assert actual == [(node.text(), node.text_of("b a")) for node in tree.select("a")]
