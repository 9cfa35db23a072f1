"""Test HTML parsing, boosted trees and main text extraction from unseen pages."""

import itertools
import random

import numpy as np
import pytest

from phrasewell.llm.boosting import fit_boosted_trees
from phrasewell.llm.dom import parse_html
from phrasewell.llm.dom_features import DomForest
from phrasewell.llm.html_extraction import (
    extract_main_text,
    main_texts,
    train_extractor,
)
from phrasewell.llm.page_layouts import made_up_page
from tests.llm.samples import preserves_clashing_columns, with_clashing_columns
from tests.llm.site_pages import SITE_TEMPLATES, render_template
from tests.samples import create_df

# The pages, reader comments and malformed markup are synthetic test data.
TITLE = "Harbour wall to be rebuilt"
FIRST_PARAGRAPH = "The council voted on Monday to rebuild the wall, which storms have broken twice since May."
SECOND_PARAGRAPH = "Work starts in spring, and boats will moor upriver until it ends, a spokesperson said."
ARTICLE = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Why now?</p><p>{SECOND_PARAGRAPH}</p>"
)
MENU = "<a href='/'>Home</a> <a href='/n'>News</a> <a href='/s'>Sport</a>"
READER_COMMENT = "<p>I have lived here for forty years, and they said the same thing the last time too.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>The Gazette</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}"
    f"</article><section id='comments'><article>{READER_COMMENT * 4}</article></section></main>"
    f"<aside>{READER_COMMENT}</aside><footer>All rights reserved.</footer>",
    "classes": f"<div class='cookie-bar'>We use cookies.</div><div id='mainMenu'>{MENU}</div>"
    f"<div class='wrap has-sidebar'><div class='post-body'>{ARTICLE}</div>"
    f"<div class='sidebar'>{READER_COMMENT}</div></div><div class='comment-list'>{READER_COMMENT * 5}</div>",
    "insets": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<div class='ad'>Buy boots, now."
    f"</div><p>Why now?<form><p>Join our list.</p><input></form><p>{SECOND_PARAGRAPH}<aside>{READER_COMMENT}</aside>"
    f"<div class='comments'>{READER_COMMENT}</div></article>",
    "bare": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU} Printed in town.</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{MENU}</table>",
    "plain": ARTICLE,
    "unwrapped": f"<nav>{MENU}</nav>{ARTICLE}<footer>All rights reserved.</footer>",
}

# Article sections with boilerplate keywords in IDs or classes. Each has a heading and two paragraphs.
ARTICLE_SECTIONS = [
    *(
        f"<{tag} id='{element_id}'><h2>{{}}</h2><p>{{}}</p><p>{{}}</p></{tag}>"
        for tag, element_ids in {
            "section": "related-work binary-search social-history cookie-recipes discussion search",
            "div": "related-work legal-aftermath ad-hoc-repairs tasting-menu",
        }.items()
        for element_id in element_ids.split()
    ),
    "<h2 id='side-effects'>{}</h2><p>{}</p><p>{}</p>",
    "<h3 id='comments'>{}</h3><p>{}</p><p id='foot-traffic'>{}</p>",
    "<h2>{}</h2><p class='paywall'>{}</p><p class='paywall'>{}</p>",
    "<h2>{}</h2><div class='paywall'><p>{}</p><p>{}</p></div>",
    "<div class='entry-content has-share-buttons'><h2>{}</h2><p>{}</p><p>{}</p></div>",
    "<div class='post-body category-advertising comments-open'><h2>{}</h2><p>{}<p>{}</div>",
]
# Boilerplate nested inside an article, with IDs and classes similar to those above.
INLINE_BOILERPLATE = [
    "<div class='ad-slot'>Buy boots, now.</div>",
    "<div id='acme-ad'>Buy boots, now.</div>",
    "<p class='advertisement'>Buy boots, now.</p>",
    "<div class='sponsored-content'><p>The finest boots in town, half price today.</p></div>",
    f"<section id='related-reading'><h2>More</h2><ul><li>{MENU}</ul></section>",
    f"<div class='share-buttons'>{MENU}</div>",
    "<div class='paywall'>Subscribe to go on reading. <a href='/s'>Sign in</a></div>",
    "<div class='newsletter-signup'><p>Get the news by mail, each morning.</p><input></div>",
    "<div class='cookie-notice'>We use cookies, as every site does.</div>",
]
COMMENT_THREADS = [
    f"<section id='comments'><h2>Comments</h2>{READER_COMMENT * 2}</section>",
    f"<section class='reader-comments'><h3>Two comments</h3>{READER_COMMENT * 2}</section>",
    f"<div id='acme-comments'>{READER_COMMENT * 6}</div>",
    f"<div id='discussion'><div><div><a href='/u'>Ann</a>:</div><div>{READER_COMMENT}</div></div></div>",
]


@pytest.fixture(scope="module")
def trees(spark):
    return train_extractor(
        create_df(spark, "html string", [(None,), ("",), ("<p>unmarked",)])
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a\n\t<b>b</b>c <br>d&nbsp;e </p>f", ["a bc d e", "f"]),
        ("<p>&amp;lt; &#233;&#x41; &copy 1 < 2", ["&lt; éA © 1 < 2"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 200};", ["A \ufffd \ufffd"]),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        (
            "<p><b>a<br><p>b<ul><li>c<li>d</ul>e<hr>f</span></div>",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("a<span hidden>x</span><div style='display: none'><p>x</div><svg/>b", ["ab"]),
        ("<p>a<noscript><p>x</p></noscript>b<![if odd]><![what]>c", ["abc"]),
        (
            "<table><tr><td>a<td>b<tr><th>c</table><h1>d</h2>e",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_text_blocks_match_browser_rendering(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


def test_handles_fuzzed_markup(trees):
    rng = random.Random(22)
    tags = "p a b li td tr h1 div svg script title select article".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        *"<>&;'\" x\0",
    ]
    fragments += [
        "<![",
        "<!--",
        "-->",
        "<?",
        "<!",
        "<p hidden ",
        "&#x",
        "&#" + "9" * 5000,
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2000)]
    assert len(main_texts(pages, trees)) == len(pages)


def test_boosted_trees_generalize_feature_interaction():
    features = np.random.default_rng(19).random((6000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_boosted_trees(features[:5000], labels[:5000])
    assert np.mean((trees.log_odds(features[5000:]) > 0) == labels[5000:]) > 0.96


def test_decode_finds_optimal_consistent_labeling():
    nodes = parse_html("<div><p>a</p><div><p>b</p>c</div></div><p>d</p><div></div>")
    forest = DomForest([nodes])
    rng = np.random.default_rng(20)
    masks = np.zeros((16, len(nodes)), bool)
    masks[:, forest.chars > 0] = list(itertools.product([False, True], repeat=4))
    for log_odds in rng.normal(size=(200, len(nodes))):
        best = max(
            masks, key=lambda mask: log_odds[forest.below(mask, np.bitwise_or)].sum()
        )
        assert (forest.decode(log_odds) == best).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(trees, layout):
    assert main_texts([LAYOUTS[layout]], trees) == [
        f"{TITLE}\n{FIRST_PARAGRAPH}\nWhy now?\n{SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_exact_article_from_site_template(trees, site):
    html, expected = render_template(SITE_TEMPLATES[site])
    assert main_texts([html], trees) == [expected]


def wrap_in_layouts(article: str) -> list[str]:
    """Wrap article content in a semantic HTML layout and in a class-based layout."""
    return [
        f"<nav>{MENU}</nav><article>{article}</article><footer>All rights reserved.</footer>",
        f"<div id='nav'>{MENU}</div><div class='post'>{article}</div><div id='side'>{READER_COMMENT}</div>",
    ]


@pytest.mark.parametrize("part", ARTICLE_SECTIONS)
def test_keeps_article_sections_with_boilerplate_like_names(trees, part):
    blocks = ["What was tried before", SECOND_PARAGRAPH, FIRST_PARAGRAPH]
    for trailing_blocks in ([], [SECOND_PARAGRAPH]):
        trailing_html = "".join(f"<p>{text}</p>" for text in trailing_blocks)
        pages = wrap_in_layouts(
            f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{part.format(*blocks)}{trailing_html}"
        )
        assert set(main_texts(pages, trees)) == {
            "\n".join([TITLE, FIRST_PARAGRAPH, *blocks, *trailing_blocks])
        }


@pytest.mark.parametrize("intruder", INLINE_BOILERPLATE + COMMENT_THREADS)
def test_removes_boilerplate_and_comments_inside_article(trees, intruder):
    pages = wrap_in_layouts(ARTICLE + intruder)
    if intruder in INLINE_BOILERPLATE:
        pages += wrap_in_layouts(ARTICLE.replace("<p>Why", f"{intruder}<p>Why"))
    assert set(main_texts(pages, trees)) == {
        f"{TITLE}\n{FIRST_PARAGRAPH}\nWhy now?\n{SECOND_PARAGRAPH}"
    }


def test_tags_give_definite_labels_and_ids_or_classes_give_ambiguous_labels():
    nodes = parse_html(
        "<p>a<article><h1>b</h1><p class='ad'>c<p id='side-effects'>d<aside>e</aside>"
    )
    is_main, is_ambiguous = DomForest([nodes]).marked_as_article()
    assert [
        node.text for node, definite in zip(nodes, is_main & ~is_ambiguous) if definite
    ] == ["b"]
    assert (
        "".join(node.text for node, ambiguous in zip(nodes, is_ambiguous) if ambiguous)
        == "cd"
    )


def test_decode_selects_all_tied_children_of_selected_element():
    forest = DomForest([parse_html("a<hr>b<hr>c")])
    assert forest.decode(np.array([5.0, -1, -2, -1])).tolist() == [
        False,
        True,
        False,
        True,
    ]


def test_exact_match_rate_on_held_out_pages(trees):
    pages, expected = zip(*map(made_up_page, range(10_000, 10_300)))
    assert (
        np.mean(np.array(main_texts(list(pages), trees)) == np.array(expected)) >= 0.9
    )


def test_learns_custom_main_text_from_labels(spark):
    template = "<p>story {0}</p><div class='comments'>remark {0}</div>"
    pages = [(template.format(letter), f"remark {letter}") for letter in "abcd"]
    labelled = create_df(
        spark, "html string, wanted string", [*pages[1:], ("<p>x", None)]
    )
    trees = train_extractor(labelled, main_text_col="wanted", made_up_pages=0)
    assert main_texts([pages[0][0]], trees) == ["remark a"]


def test_handles_edge_case_pages(spark, trees):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>All rights reserved.</footer>": "",
        f"<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><a hre": f"{TITLE}\n{FIRST_PARAGRAPH}",
        "<div>" * 3000
        + f"<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}": f"{TITLE}\n{FIRST_PARAGRAPH}",
        f"<article><h1>{TITLE}</h1>"
        + f"<p>{FIRST_PARAGRAPH}" * 20_000: TITLE
        + f"\n{FIRST_PARAGRAPH}" * 20_000,
    }
    rows = [(html, "replaced") for html in cases] * 2
    pages = with_clashing_columns(create_df(spark, "html string, text string", rows))
    actual = extract_main_text(pages, trees).collect()
    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    assert [
        row.html and row.html[:40] for row in actual if row.text != cases[row.html]
    ] == []
