"""Tests for extracting article text from HTML. All sites and malformed markup are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelrisk.llm import html_extraction
from panelrisk.llm.html_extraction import Evidence, extract_main_text
from panelrisk.llm.html_templates import (
    Arrangement,
    EquivalenceClasses,
    Template,
    get_main_text,
    select_template,
)
from panelrisk.llm.html_tokens import Page
from panelrisk.operators.frames import create_local_dataframe
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import small_limits

PAGE_SCHEMA = "page_id long, url string, html string"


def each(tag: str, texts: list[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


def links(seed: int) -> str:
    return " ".join(
        f'<a href="/{word}">{word}</a>' for word in prose(seed, 3 + seed % 4).split()
    )


def semantic_site(n: int, title: str, paragraphs: list[str]) -> str:
    return f"""<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style></head>
        <body><header><h1>The Daily Test</h1><nav>{links(n)}</nav></header><main>
        <article><header><h1>{title}</h1></header>{each("p", paragraphs[:1])}
        <div class="ad-slot">{prose(-n, 9)}</div><script>let p = "</p>";</script>
        {each("p", paragraphs[1:])}<p>Subscribe for more stories.</p>
        <section id="comments">{each("p", [prose(n + 0.5, 300)])}</section></article></main>
        <aside>{prose(-n - 1, 200)}</aside><form><p>Your address</p></form><footer>{n}</footer>"""


def unmarked_site(n: int, title: str, paragraphs: list[str]) -> str:
    """Render a page with no semantic hints, whose notice and comments are longer than the article."""
    comments = [
        f'<div class="q5">{prose(-k, 2)}</div><p>{prose(f"{n}/{k}", 70)}</p><div>Answer</div>'
        for k in range(n % 5)
    ]
    return f"""<div class="q0">{prose("notice", 400)}</div><div class="q1">{links(n)}</div>
        <div class="q2"><h1>{title}</h1><div class="q3">{each("p", paragraphs)}
        <div class="q7"><h4>Read on</h4><p>{prose(-n, 12)}</p></div></div>
        {each('div class="q4"', comments)}</div><div class="q6">{prose(-n, 20)}</div>"""


def table_site(n: int, title: str, paragraphs: list[str]) -> str:
    """Render a table layout whose three cells share a DOM path and differ only by position."""
    return f"""<table><tr><td>{links(n)}<td><h1>{title}</h1><p>{"<p>".join(paragraphs)}
        <td>{prose(-n, 15)}</table><center>All text by us</center>"""


def paragraph_box_site(n: int, title: str, paragraphs: list[str]) -> str:
    return f"""<div id="x1">{prose(-n, 45)}</div>
        <div id="post-{n}"><h1>{title}</h1>{each('div class="t"', paragraphs)}</div>"""


def test_extracts_exact_article_from_every_site_type(spark):
    sites = [semantic_site, unmarked_site, table_site, paragraph_box_site]
    rows, expected = [], {}
    for n in range(60):
        site, title = sites[n % 4], prose(f"title {n}", 5)
        paragraphs = [prose(f"{n} {k}", 40) for k in range(2 + n % 3)]
        paragraphs += ["A line that many articles quote."] * (n % 7 < 3)
        rows.append(
            (n, f"https://{site.__name__}.example/{n}", site(n, title, paragraphs))
        )
        expected[n] = "\n\n".join([title, *paragraphs])
    rows.append(
        (60, "https://TABLE_SITE.example/x", "<nav>Home</nav><div><p>Another layout")
    )
    duplicate_html = "<div><p>One article</p><p>copied</p></div><div>{}</div>"
    rows += [
        (n, f"http://copies.example/{n}", duplicate_html.format(links(n)))
        for n in range(61, 66)
    ]
    expected |= {60: "Another layout"} | dict.fromkeys(
        range(61, 66), "One article\n\ncopied"
    )
    with small_limits(spark):
        result = extract_main_text(
            create_local_dataframe(spark, rows, PAGE_SCHEMA).repartition(5)
        ).collect()
    assert {row.page_id: row.text for row in result} == expected


def test_learns_separate_templates_for_rare_host_layouts(spark):
    """One host uses a layout on 9% of its pages. The other has twelve layouts, each below 10%."""
    layouts = [("mixed", semantic_site, "q")] * 91 + [("mixed", unmarked_site, "q")] * 9
    layouts += [
        ("varied", unmarked_site, prefix)
        for prefix in "abcdefghijkl"
        for _ in range(10)
    ]
    rows, expected = [], {}
    for n, (host, site, prefix) in enumerate(layouts):
        title = prose(f"title {n}", 5)
        paragraphs = [prose(f"{n} {k}", 40) for k in range(2 + n % 3)]
        source = site(n, title, paragraphs).replace('class="q', f'class="{prefix}')
        rows.append((n, f"https://{host}.example/{n}", source))
        expected[n] = "\n\n".join([title, *paragraphs])
    result = extract_main_text(
        create_local_dataframe(spark, rows, PAGE_SCHEMA)
    ).collect()
    assert (
        sum(row.text == expected[row.page_id] for row in result)
        == len(result)
        == len(rows)
    )


def test_shortlists_only_relevant_templates_for_multi_layout_host(spark, monkeypatch):
    rows, expected = [], []
    for n, prefix in enumerate("abcd" * 5 + "z" * 5):
        title = prose(f"title {n}", 5)
        paragraphs = [prose(f"{n} {k}", 60) for k in range(3)]
        source = f"""<div class="{prefix}0">{prose(prefix, 400)}</div>
            <div class="{prefix}1"><h1>{title}</h1>{each("p", paragraphs)}</div>"""
        rows.append(
            (n, f"https://{'plain' if prefix == 'z' else 'varied'}.example/{n}", source)
        )
        expected.append((n, "\n\n".join([title, *paragraphs])))
    notices = "".join(
        f'<div class="{prefix}0">{prose(prefix, 400)}</div>' for prefix in "bc"
    )
    rows += [
        (30, "https://varied.example/odd", f"{notices}<section><p>No layout fits")
    ] * 2
    rows += [(31, "https://varied.example/none", None), (32, None, "<p>No host")]
    expected += [
        (30, "No layout fits"),
        (30, "No layout fits"),
        (31, ""),
        (32, "No host"),
    ]
    captured = {}
    original_shortlists = html_extraction._shortlists

    def spy_shortlists(pages, templates):
        captured.update(
            templates=templates, lists=original_shortlists(pages, templates)
        )
        return captured["lists"]

    monkeypatch.setattr(html_extraction, "_shortlists", spy_shortlists)
    result = extract_main_text(
        create_local_dataframe(spark, rows, PAGE_SCHEMA), host_bytes=0
    ).collect()
    assert sorted((row.page_id, row.text) for row in result) == expected
    lengths = {len(row.templates.splitlines()) for row in captured["lists"].collect()}
    assert lengths == {1, 2} and captured["templates"].count() == 4


def test_strips_constants_of_all_templates_when_none_match():
    page = Page("<div><p>Our notice</p><p>Our other notice</p><p>The story</p></div>")
    empty = frozenset()
    templates = [
        Template(frozenset([b.token]), empty, empty, empty, {}) for b in page.blocks[:2]
    ]
    assert get_main_text(page, select_template(page, templates)) == "The story"


# Layouts with misleading markup or an article that is split across containers.
MISLEADING_LAYOUTS = {
    "bare-boxes": """<div><div>{menu}</div><div>We use cookies.</div></div>
        <div><div><h1>{title}</h1>{body}</div><div><h3>Popular</h3><p>{aside}</p></div></div>
        <div>{boxes}</div>""",
    "second-level-title": """<div class="a1"><h1>Our site</h1>{menu}</div>
        <div class="a2"><h2>{title}</h2><div class="a3">{body}</div></div><div>{aside}</div>""",
    "comments-beside": """<main><article><h1>{title}</h1>{body}</article>
        <section><h2>{aside}</h2>{articles}</section></main>""",
    "comments-inside": """<article><h1>{title}</h1>{body}
        <section><h2>{aside}</h2>{articles}</section></article>""",
    "teasers": """<div class="b1"><h1>{title}</h1>{body}</div>
        <div class="b2"><article>{aside}</article><article>{aside}</article></div>""",
    "all-in-a-form": """<form><div class="c1">{menu}</div>
        <div class="c2"><h2>{title}</h2>{body}</div><div class="c3">Imprint</div></form>""",
    "named-for-its-sidebar": """<div class="layout sidebar-right">
        <div><h2>{title}</h2>{body}</div><div class="sidebar">{aside}</div></div>""",
    "cut-by-an-advert": """<div class="d1"><h1>{title}</h1><div class="d2">{opening}</div>
        <div class="ad">{aside}</div><div class="d2">{ending}</div></div><div>{aside}</div>""",
    "header-of-a-post": """<header>{menu}</header><div class="post">
        <header><h1>{title}</h1></header><div>{body}</div></div><div>{aside}</div>""",
    "deep-body": """<div id="e1"><h1>{title}</h1><div id="e2"><div>From our wiki</div>
        <div id="e3"><div>{body}</div></div><div id="e4">{menu}</div></div></div>""",
    "title-in-a-hero": """<div class="f1"><div><h1>{title}</h1></div></div>
        <div class="f2"><div class="f3">{aside}</div><div class="f4">{body}</div></div>""",
    "third-level-title": """<div class="g1"><h1>Our blog</h1></div>
        <div class="g2"><h3>{title}</h3><div class="g3">{body}</div></div>""",
    "no-box": """<div class="i1">{menu}</div><h1>{title}</h1>{body}
        <div class="i2">{aside}</div><div class="i3">Imprint</div>""",
    "comments-in-the-same-box": """<div class="j1">{menu}</div>
        <div class="j2"><h1>{title}</h1>{body}<h3>What readers say</h3>{signed}</div>""",
    "unmarked-comments-inside": """<article><h1>{title}</h1>{body}
        <div><h3>{aside}</h3>{signed}</div></article>""",
    "prose-in-trailing-boxes": "<article><h1>{title}</h1>{lead}{rest_in_boxes}</article>",
}


def test_extracts_exact_article_from_misleading_markup(spark):
    rows, expected = [], {}
    for (host, layout), n in product(MISLEADING_LAYOUTS.items(), range(12)):
        url, title = f"http://{host}.example/{n}", prose(f"title {n}", 5)
        paragraphs = [prose(f"{url} {k}", 40) for k in range(2 + n % 4)]
        comments = [f"<p>{prose(f'{url} says {k}', 150)}</p>" for k in range(n % 5)]
        source = layout.format(
            title=title,
            body=each("p", paragraphs),
            opening=each("p", paragraphs[:-1]),
            ending=each("p", paragraphs[-1:]),
            menu=links(n),
            aside=prose(url, 12),
            boxes=each("div", [prose(k + n, 20) for k in range(n % 4)]),
            articles=each("article", comments),
            signed=each("div", [f"<b>{prose(text, 2)}</b>{text}" for text in comments]),
            lead=each("p", paragraphs[:1]),
            rest_in_boxes=each("div", [f"<p>{text}</p>" for text in paragraphs[1:]]),
        )
        rows.append((len(rows), url, source))
        expected[url] = "\n\n".join([title, *paragraphs])
    result = extract_main_text(
        create_local_dataframe(spark, rows, PAGE_SCHEMA)
    ).collect()
    assert len(result) == len(rows)
    assert not {row.url for row in result if row.text != expected[row.url]}


# Square brackets mark the article, which must be extracted in full. Each {} gets a distinct text.
FULL_CONTENT_LAYOUTS = {
    "in-a-form": "<p>Imprint</p><form>[<article><h1>{}</h1><p>{}</p></article>]</form>",
    "untitled-in-a-form": "<p>Imprint</p><form>[<article><p>{}</p></article>]</form>",
    "misnamed-wrapper": """<div class="layout sidebar-right">[<article><h1>{}</h1><p>{}</p>
        </article>]</div><div class="x">{long}</div>""",
    "interview": """[<article><h1>{}</h1><p>{} {} {}</p>{questions}</article>]""",
    "linked-list": """[<div><h1>{}</h1><p>{}</p><ul><li><a href=x>{}</a><li><a href=y>{}</a></ul>
        <p>{}</p><ol><li><a href=z>{}</a></ol></div>]""",
    "fixed-sections": """[<article><h1>{}</h1><section class="a"><h2>Abstract</h2><p>{}</section>
        <div class="b"><h2>Methods</h2><p>{}</div><div class="c"><h2>Results</h2><p>{} {}</div>]""",
    "fixed-sections-unmarked": """[<div><h1>{}</h1><div class="a"><h2>Abstract</h2><p>{}</div>
        <div class="b"><h2>Methods</h2><p>{} {} {} {}</div><div class="c"><h2>Results</h2><p>{}]""",
    "recurring-labels": """[<div><h1>{}</h1><h2>Ingredients</h2><ul><li>{}</ul><h2>Method</h2>
        <h3>First</h3><p>{}</p><dl><dt>Time<dd>{}</dl>]<h2>More from us</h2></div>""",
    "misleading-names": """[<article><h1>{}</h1><p>{} <span class="share-price">{}</span> {}
        <p><b class="market-share">{}</b> {}<section id="side-effects"><p>{}</section>]
        <div class="share-buttons">{}</div></article>""",
}


def test_preserves_full_article_regardless_of_length_or_element_names(spark):
    rows, expected = [], {}
    for (name, layout), n_words, n in product(
        FULL_CONTENT_LAYOUTS.items(), (3, 60), range(12)
    ):
        url = f"http://{name}-{n_words}.example/{n}"
        texts = [prose(f"{url} {k}", n_words) for k in range(24)]
        turns = [
            f"<b>{prose(text, 2)}</b><p>{text}</p>" for text in texts[-2 - n % 3 :]
        ]
        source = layout.format(
            *texts, long=prose(url, 3000), questions=each("div", turns)
        )
        rows.append((len(rows), url, re.sub(r"[][]", "", source)))
        expected[url] = re.sub(
            "<.*?>", " ", re.search(r"(?s)\[(.*)]", source)[1]
        ).split()
    result = extract_main_text(
        create_local_dataframe(spark, rows, PAGE_SCHEMA)
    ).collect()
    assert not {row.url for row in result if row.text.split() != expected[row.url]}


def test_site_template_overrides_misleading_class_name(spark):
    layout = (
        '<title>Page {}</title><p>About us</p><div class="page-sidebar"><p>{}</p></div>'
    )
    texts = [prose(n, 40) for n in range(5)]
    rows = [
        (n, f"http://a.example/{n}", layout.format(n, text))
        for n, text in enumerate(texts)
    ]
    result = sorted(
        extract_main_text(create_local_dataframe(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text for row in result] == texts
    assert get_main_text(Page(rows[0][2]), None) == "About us"


def test_equivalence_classes_match_naive_grouping_by_occurrence_vector(spark):
    sources = [
        unmarked_site(n, prose(n, 3), [prose(-n, 9)] * (1 + n % 3)) for n in range(15)
    ]
    token_counts = [Counter(Page(source).tokens) for source in sources]
    expected = defaultdict(set)
    for token in set().union(*token_counts):
        if sum(token in page for page in token_counts) >= Evidence().min_pages:
            expected[tuple(page[token] for page in token_counts)].add(token)
    pages = create_local_dataframe(
        spark, [(1, "http://a.example", source) for source in sources], PAGE_SCHEMA
    )
    skeletons = html_extraction._extract_skeletons(pages.repartition(4), "url", "html")
    tokens = html_extraction._find_shared_tokens(
        skeletons.selectExpr("*", "host family"), Evidence()
    )
    result = tokens.groupBy("vector").agg({"token": "collect_set"}).collect()
    assert sorted(sorted(row[1]) for row in result) == sorted(
        map(sorted, expected.values())
    )


@pytest.mark.parametrize(
    ("source", "wanted"),
    [
        ("<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;i&gt;</p>", "a & b é😀 <i>"),
        (
            "<p> one\n\t<b>two</b><i>fold</i><br>three <p>four",
            "one twofold three\n\nfour",
        ),
        (
            "1 < 2 <!-- <p>no</p> --> and <a title='>' href=x>so</a> on",
            "1 < 2 and so on",
        ),
        (
            "<p>seen<span hidden>not <span>this</span> either</span><button>Go</button>.",
            "seen.",
        ),
        (
            "<ul><li>first<li>second</ul></div></p>last<img src=",
            "first\n\nsecond\n\nlast",
        ),
        ("<p>kept</p><script>never closed <p>lost", "kept"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        (
            f"<form><h1>Whole page</h1><p>{'x' * 300}</form>",
            f"Whole page\n\n{'x' * 300}",
        ),
        (f"{'<div>' * 5000}deep&#{'9' * 5000};", "deep\N{REPLACEMENT CHARACTER}"),
        (
            "<h2 id=side-effects>One</h2><h3><b id=Search>Two</b></h3><p>Text",
            "One\n\nTwo\n\nText",
        ),
    ],
    ids=range(10),
)
def test_extracts_text_without_template(source, wanted):
    assert get_main_text(Page(source), None) == wanted


HTML_FRAGMENTS = """<div> </div> <p> </p> <li> <td> <tr> </tr> <a> </a> <svg> <!-- --> <script> </script>
    <article> <nav> <h1> < > = " & text""".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_tokens_are_balanced_for_arbitrary_markup(source):
    page, stack = Page(source), []
    for token in page.tokens:
        if token < 0:
            assert stack.pop() == ~token
        elif token % 2 == 0:
            stack.append(token)
    assert not stack and get_main_text(page, None) == get_main_text(page, None).strip()


def test_equivalence_class_is_valid_only_if_ordered_and_nested():
    vectors = {2: "outer", 4: "outer", 6: "outer", 8: "inner", 10: "inner"}
    classes = EquivalenceClasses(
        [{"token": t, "vector": v, "fixed": False} for t, v in vectors.items()]
    )
    assert classes.arrangements([2, 4, 8, 10, 99, 8, 10, 6]) == {
        "outer": Arrangement((2, 4, 6), None),
        "inner": Arrangement((8, 10), 4),
    }
    for tokens in ([2, 8, 10, 10, 8, 4, 6], [2, 8, 4, 10, 6], [2, 8, 10, 4, 8, 10, 6]):
        assert classes.arrangements(tokens)["inner"] is None


def test_returns_text_for_every_edge_case_row(spark):
    paragraphs = [prose(k, 50) for k in range(4000)]
    rows = [(1, "http://a.example/", None), (2, None, "<p>no address"), (3, "::", "")]
    rows += [(None, "http://a.example/b", "twice")] * 2 + [
        (4, "//a.example", each("p", paragraphs))
    ]
    result = extract_main_text(
        with_conflicting_columns(create_local_dataframe(spark, rows, PAGE_SCHEMA))
    ).collect()
    expected = ["", "no address", "", "twice", "twice", "\n\n".join(paragraphs)]
    assert sorted(row.text for row in result) == sorted(expected)
    assert (
        extract_main_text(create_local_dataframe(spark, [], PAGE_SCHEMA)).collect()
        == []
    )
