"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import itertools
import random
import re
import time

import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    sorted_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from trackmart.llm import jobs
from trackmart.llm.extraction import (
    BlockClassifier,
    Shape,
    extract_main_text,
    fit_classifier,
    extract_page_text,
)
from trackmart.llm.html_blocks import text_blocks
from trackmart.llm.min_cut import find_source_side

COLUMNS = "page_id long, url string, html string"

LINES = [
    "A title",
    generate_text(60, 1) + ".",
    "Yes.",
    generate_text(45, 2) + ".",
    "ok",
    generate_text(30, 3) + ".",
    "End",
]
TITLE = f"<h1>{LINES[0]}</h1>"
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(2, n)}</a>' for n in range(6))
    + "</ul>"
)
BOILERPLATE = f"<p>{generate_text(70, 4)}.</p>"

LAYOUTS = {
    "semantic tags": f"<header>{BOILERPLATE}<nav>{LINKS}</nav></header><main><article>{TITLE}{BODY}"
    f"</article><aside>{BOILERPLATE}</aside></main><footer>{BOILERPLATE}</footer>",
    "named boxes": f'<div id="topMenu">{LINKS}</div><div class="cookie-notice">{BOILERPLATE}</div>'
    f'<div class="post-body">{TITLE}{BODY}</div><div class="sidebar">{BOILERPLATE}</div>',
    "unnamed boxes": f"<div>{LINKS}</div><div><div>{TITLE}{BODY}</div></div>"
    f"<div>{LINKS}<div>(c) 2020 Site</div></div>",
    "unnamed sentences around": f"<div><p>{generate_text(12, 5)}.</p></div><div><div>{TITLE}{BODY}</div>"
    f"</div><div><div><p>{generate_text(15, 6)}.</p></div><div><p>{generate_text(9, 7)}.</p></div></div>",
    "a layout table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td><a href=/>Home</a></table>",
    "lines in one box": f"<div>{LINKS}</div><div>{TITLE}{'<br>'.join(LINES[1:])}</div>{LINKS}",
    "long comments": f"<article>{TITLE}{BODY}</article>"
    f'<section id="comments"><h2>Replies</h2>{f"<article>{BOILERPLATE}</article>" * 9}</section>',
    "furniture inside the article": f"<article><header>{TITLE}<p>By someone</p></header>"
    + BODY.replace("</p>", f'</p><div class="ad-slot">{BOILERPLATE}</div>', 1)
    + f"<form><p>Sign up for our letter today.</p><input></form><div>{LINKS}</div></article>",
    "a form around everything": f"<form><nav>{LINKS}</nav><div>{TITLE}{BODY}</div></form>",
    "a wrapper named after its sidebar": f'<body class="nav-open"><div class="sidebar-layout">'
    f'<article class="tag-social">{TITLE}{BODY}</article><div class="widget">{BOILERPLATE}</div></div>',
    "an article named after its comments": f'<main><article class="post comments-open">'
    f'<div class="post-header">{TITLE}</div>{BODY}</article><div id="reply">{BOILERPLATE}</div></main>',
    "teasers in article tags": f'<div id="content">{TITLE}{BODY}</div>'
    "<div><article><h3><a href=/x>Next</a></h3><p>A short teaser.</p></article></div>",
    "an unnamed notice": f"<div>We keep small files about you.</div><main>{TITLE}{BODY}</main>",
    "comments known by their heading": f"<article>{TITLE}{BODY}<section><h2>2 Comments</h2>"
    f"<div><h3>Someone</h3>{BOILERPLATE}</div>{BOILERPLATE}<h2>Leave a reply</h2></section></article>{LINKS}",
    "comments as inner articles": f"<article>{TITLE}{BODY}"
    f"<section>{f'<article>{BOILERPLATE}</article>' * 3}</section></article>",
    "long teasers in article tags": f"<main><article>{TITLE}{BODY}</article>"
    f"<div>{f'<article><h3><a href=/x>Next</a></h3>{BOILERPLATE}</article>' * 3}</div></main>",
    "long unnamed comments": f"<div>{TITLE}{BODY}</div><div>{BOILERPLATE * 4}</div>",
    "adverts in inline tags": f'<article>{TITLE}<span class="ad">{generate_text(30, 8)}.</span>{BODY}'
    f'<div aria-label="Advertisement">{BOILERPLATE}</div></article>',
}

# Article markup that resembles boilerplate, paired with the expected output lines.
ARTICLE_PARTS = {
    "a heading's id": (
        '<h2 id="social-history">Social history</h2>',
        ["Social history"],
    ),
    "a section's header": (
        "<section><header><h2>Part</h2></header>Hi</section>",
        ["Part", "Hi"],
    ),
    "a comments chapter": (
        "<h2>Comments</h2><p>#</p><h2>Loops</h2>",
        ["Comments", "#", "Loops"],
    ),
    "a linked item": (
        "<ul><li>one<li>two<li><a href=/x>three</a></ul>",
        ["one", "two", "three"],
    ),
    "rare inline tags": ("<p>a <label>b</label> <x-term>c</x-term> d</p>", ["a b c d"]),
    "a comment in code": (
        '<pre>x = 1 <span class="comment"># one</span></pre>',
        ["x = 1 # one"],
    ),
}


@pytest.fixture(scope="module")
def fitted(spark, larger_sample_dir) -> BlockClassifier:
    return fit_classifier(
        jobs.read_table(spark, larger_sample_dir, "pages"), sample_pages=100
    )


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-9, 9) for _ in range(9)]
    edges = [
        (*rng.sample(range(9), 2), rng.randint(0, 5)) for _ in range(rng.randrange(20))
    ]

    def compute_cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(t) for t, label in zip(terminals, labels) if (t > 0) != label
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    optimal_labels = min(itertools.product([False, True], repeat=9), key=compute_cost)
    assert tuple(find_source_side(terminals, edges)) == optimal_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(fitted, layout):
    for classifier in (BlockClassifier(), fitted):
        assert extract_page_text(LAYOUTS[layout], classifier).split("\n") == LINES


@pytest.mark.parametrize("part", ARTICLE_PARTS)
def test_keeps_content_that_resembles_boilerplate(fitted, part):
    markup, lines = ARTICLE_PARTS[part]
    page = f"<nav>{LINKS}</nav><article>{TITLE}{BODY}{markup}{BODY}</article>"
    for classifier in (BlockClassifier(), fitted):
        assert extract_page_text(page, classifier).split("\n") == [
            *LINES,
            *lines,
            *LINES[1:],
        ]


@pytest.mark.parametrize("tag", ["div", "article"])
def test_extracts_full_body_split_across_containers(fitted, tag):
    containers = f'<{tag}>{BODY}</{tag}><div class="ad">Buy</div><{tag}><p>{LINES[5]}</p></{tag}>'
    page = f"{LINKS}<{tag}>{TITLE}{containers}</{tag}><div>(c) 2020 Site</div>"
    assert extract_page_text(page, fitted).split("\n") == [*LINES, LINES[5]]


def test_adjacent_blocks_override_low_confidence_predictions():
    classifier = BlockClassifier()
    menu_item = "<li>A sentence that stands alone among the links of a long menu, far from any article."
    page = f"{LINKS.replace('</a>', f'</a>{menu_item}', 1)}<div>{BODY}</div>"
    log_odds = {
        block.text: classifier.log_odds(Shape.of(block)) for block in text_blocks(page)
    }
    assert log_odds["ok"] < 0 < log_odds[menu_item.removeprefix("<li>")]
    assert extract_page_text(page, classifier).split("\n") == LINES[1:]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &#x263A; &eacute </p>", ["a bc &amp; ☺ é"]),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style>a<!-- <p>c -->b",
            ["ab"],
        ),
        ("<p><b>one<br><p>two</i></div><p>1 < 2 <![odd[x]]>", ["one", "two", "1 < 2"]),
        (
            '<p>a<span hidden>x</span>b</p><div style="display: none"><p>x</div>c',
            ["ab", "c"],
        ),
        ("<p hidden>x<p>shown<svg><text>x</text></svg> too", ["shown too"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["references", "not text", "broken", "hidden", "implied end", "deep"],
)
def test_parses_markup_into_normalized_text_blocks(markup, blocks):
    assert [block.text for block in text_blocks(markup)] == blocks


@pytest.mark.parametrize(
    "piece", ["<a ", '<p class="', "<!--", "</", "<script>", "<![", "9"]
)
def test_parses_long_unclosed_markup_within_time_limit(piece):
    start_time = time.process_time()
    assert text_blocks(f"<p>text<p>&#{piece * 100_000}")[0].text == "text"
    assert time.process_time() - start_time < 2


def test_extracts_articles_from_sample_pages(spark, larger_sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        larger_sample_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(jobs.page_texts(spark, larger_sample_dir).collect()) == sorted(
        expected
    )


def test_classifier_learns_from_markup_derived_labels(spark):
    page = f"<article><div>short</div><div>lines</div></article><aside>{BOILERPLATE}</aside>"
    classifier = fit_classifier(
        make_df(spark, [(n, "u", page) for n in range(9)], COLUMNS), 3
    )
    short_features, _, long_features = map(Shape.of, text_blocks(page))
    assert classifier.log_odds(short_features) > BlockClassifier().log_odds(
        short_features
    )
    assert classifier.log_odds(long_features) < BlockClassifier().log_odds(
        long_features
    )


def test_handles_edge_case_rows_and_very_long_page(spark):
    long_page = f"<nav>{LINKS}</nav><article>{BODY * 4000}</article>"
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>Hi"), (3, "u", LINKS)]
    rows += [(4, "u", long_page), *[(5, "u", LINES[1])] * 2]
    pages_df = with_conflicting_columns(make_df(spark, rows, COLUMNS), "text", "draw")
    texts = ["", "", "Hi", "", "\n".join(LINES[1:] * 4000), LINES[1], LINES[1]]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    actual = extract_main_text(pages_df, fit_classifier(pages_df)).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_empty_input_returns_default_classifier_and_no_rows(spark):
    pages_df = make_df(spark, [], COLUMNS)
    assert fit_classifier(pages_df) == BlockClassifier()
    assert extract_main_text(pages_df, BlockClassifier()).collect() == []
