import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.boosting import fit_boosted_trees
from tallyhouse.llm.html_extraction import (
    generate_synthetic_examples,
    decode,
    extract_main_text,
    fit_extractor,
)
from tallyhouse.llm.html_features import node_features
from tallyhouse.llm.html_layouts import compose_page
from tallyhouse.llm.html_outline import TEXT, Outline
from tallyhouse.llm.queries import page_texts
from tallyhouse.llm.tables import read_corpus_table
from tests.comparing import assert_rows, get_physical_plan
from tests.extracts import read_rows

PAGES_SCHEMA = "page_id long, html string"

# Synthetic news article and reader comment.
LEAD_PARAGRAPH = "The river rose two metres overnight and closed the old bridge to all traffic, the council said on Monday."
BODY_PARAGRAPH = "Engineers expect the water to fall by Friday, when the bridge will be inspected for damage."
READER_COMMENT = "I have lived here for forty years and have never seen anything like it, and nobody has done a thing about it."
MENU = '<a href="/">Home</a> <a href="/news">News</a>'

LAYOUTS = {
    "semantic": f"""
        <header><h1>The Site</h1><nav>{MENU}</nav></header><main><article><header><h1>Flood</h1></header>
        <p>{LEAD_PARAGRAPH}<div class="ad-slot">Buy our boots today.</div><aside><p>{READER_COMMENT}</aside><p>{BODY_PARAGRAPH}
        <footer>Filed under news.</footer><section id="comments"><article><p>{READER_COMMENT}</article></section>
        </article></main><form><p>Get our letter every week.<input></form>""",
    "named": f"""
        <div class="page has-sidebar"><div class="mainMenu">{MENU}</div><div id="cookie-bar"><p>{READER_COMMENT}</div>
        <div class="post"><h1>Flood</h1><div class="post-body"><p>{LEAD_PARAGRAPH}<p>{BODY_PARAGRAPH}</div></div>
        <div class="sidebar"><p>{READER_COMMENT}</div><div class="comment-list">{f'<p>{READER_COMMENT}' * 9}</div></div>""",
    "anonymous": f"""
        <div>{MENU}</div><div class="q">We use cookies to improve this site.<button>OK</button></div>
        <div class="w"><div class="a"><h1>Flood</h1><p>{LEAD_PARAGRAPH}</p><p>{BODY_PARAGRAPH}</p></div>
        <div class="b"><h3>3 replies</h3>{f'<div class="c"><span>reader</span><p>{READER_COMMENT}</p></div>' * 3}</div></div>
        <div class="z">All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU}<td><h2>Flood</h2>{LEAD_PARAGRAPH}<br><br>{BODY_PARAGRAPH}<tr><td colspan=2>Copyright 2020</table>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_examples(spark))


def blocks(page: str) -> list[str]:
    return list(filter(None, Outline.of([page]).texts))


def test_blocks_decode_entities_and_exclude_hidden_text():
    page = """<title>T</title><style>p{}</style><script>var t="</p><p>no"</script><!-- <p>no -->
        <p> a&amp;b &lt;i&gt; &#x1F600;\n\t<b>un</b>broken<br>line<p hidden>no<p><span style="display: none">no</span>c
        <ul><li>d<li>e</ul></div></p>f <![unknown]><select><option>no</select><a href="""
    assert blocks(page) == ["a&b <i> 😀 unbroken line", "c", "d", "e", "f"]


fragments = "<div>|</div>|<p>|</p>|<li>|<td>|<h1>|<nav>|</nav>|<a href=x>|</a>|<svg>|<i hidden>|</i>|<!--|<![|<|&#|x|."
malformed_html = st.lists(st.sampled_from(fragments.split("|")), max_size=30).map(
    "".join
)


@settings(deadline=None)
@given(st.lists(malformed_html, min_size=1, max_size=4))
def test_malformed_html_features_are_finite_and_batch_independent(pages):
    batch_features = node_features(Outline.of(pages))
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features, np.hstack([node_features(Outline.of([page])) for page in pages])
    )


def test_decode_finds_highest_scoring_consistent_mask():
    outline = Outline.of(["<div><p>a</p><p>b</p><div></div></div>c<p>d"])
    nodes = range(len(outline.parent))

    def is_consistent(mask) -> bool:
        parents = {outline.parent[node] for node in nodes[1:] if mask[node]}
        return parents == {
            node for node in nodes if mask[node] and outline.kind[node] != TEXT
        }

    valid_masks = np.array(
        list(filter(is_consistent, product([False, True], repeat=len(nodes))))
    )
    for log_odds in np.random.default_rng(0).standard_normal((200, len(nodes))):
        assert (
            decode(outline, log_odds).tolist()
            == valid_masks[(valid_masks @ log_odds).argmax()].tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 40, (5, 6000)).astype(np.float32)
    labels = (features[0] > 10) ^ (features[3] > 25)
    trees = fit_boosted_trees(features[:, :4000], labels[:4000], trees=30, depth=3)
    assert np.mean((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.93


def test_extracts_only_article_text_from_handwritten_layouts(table, model):
    extracted_df = extract_main_text(
        table("layout string, html string", LAYOUTS.items()), model
    )
    assert_rows(
        extracted_df.select("layout", "text"),
        [(layout, f"Flood {LEAD_PARAGRAPH} {BODY_PARAGRAPH}") for layout in LAYOUTS],
    )


def test_held_out_layouts_meet_f1_threshold(table, model):
    pages_df = table(
        "html string, main_blocks array<string>",
        map(compose_page, range(10_000, 10_400)),
    )
    f1_scores = []
    for _, main_blocks, text in extract_main_text(pages_df, model).collect():
        actual = set(text.split())
        expected = set(" ".join(main_blocks).split())
        f1_scores.append(
            2 * len(actual & expected) / (len(actual) + len(expected))
            if actual | expected
            else 1
        )
    assert np.mean(f1_scores) >= 0.93


def test_handles_edge_case_pages_and_column_name_collisions(table, model):
    cases = {
        None: "",
        "": "",
        "<script>alone()</script>": "",
        f"<nav>{MENU}</nav><footer>All rights reserved.</footer>": "",
        "no markup at all": "no markup at all",
        f"<p>a &#{'9' * 5000}; b": "a � b",
        "<div>" * 20_000 + LEAD_PARAGRAPH: LEAD_PARAGRAPH,
        f"<nav>{MENU}</nav><article>"
        + f"<p>{LEAD_PARAGRAPH}" * 20_000: " ".join([LEAD_PARAGRAPH] * 20_000),
    }
    rows = [*enumerate(cases), (4, "no markup at all"), (None, "")]
    extracted_df = extract_main_text(
        table(PAGES_SCHEMA, rows).selectExpr("*", "0 AS text"), model
    )
    assert_rows(
        extracted_df.drop("html"),
        [(page_id, cases[markup]) for page_id, markup in rows],
    )


def test_empty_input_returns_no_rows(table):
    assert extract_main_text(table(PAGES_SCHEMA, [])).count() == 0


def test_query_returns_article_element_text(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)


def test_extraction_does_not_shuffle(spark, sample_dir, model):
    assert "Exchange" not in get_physical_plan(
        extract_main_text(read_corpus_table(spark, sample_dir, "pages"), model)
    )
