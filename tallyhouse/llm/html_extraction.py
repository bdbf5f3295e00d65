"""Extract the main text of web pages.

Gradient-boosted trees predict the log-odds that each DOM node contains main text. Decoding then selects the
most likely set of nodes such that each selected node has a selected parent, and each selected element has a
selected child.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from tallyhouse.llm.html_features import node_features
from tallyhouse.llm.html_layouts import compose_page
from tallyhouse.llm.html_outline import CONTENT_PARTS, TEXT, Outline, part_mask
from tallyhouse.llm.tables import bounded_sample
from tallyhouse.llm.texts import list_array, map_texts, chunk_slices, text_or_empty


def generate_synthetic_examples(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Generate labelled pages (``html``, ``main_blocks``) in varied layouts, with and without semantic markup."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_blocks = zip(
                *map(compose_page, batch["id"].to_pylist()), strict=True
            )
            yield pa.record_batch({"html": html, "main_blocks": main_blocks})

    seeds = spark.range(count, numPartitions=count // 400 + 1)
    return seeds.mapInArrow(generate_pages, "html string, main_blocks array<string>")


def _blocks_by_page(outline: Outline, selected: np.ndarray) -> list[list[str]]:
    is_selected_text = (selected & (outline.kind == TEXT)).tolist()
    page_slices = (slice(root, outline.end[root]) for root in outline.roots)
    return [
        list(compress(outline.texts[page], is_selected_text[page]))
        for page in page_slices
    ]


def _extract_declared_blocks(pages: pa.Array) -> pa.Array:
    """Return each page's article blocks without nested boilerplate; empty unless it declares exactly one article."""
    outline = Outline.of(pages.to_pylist())
    is_article = outline.parts & part_mask("article") > 0
    is_boilerplate = outline.parts & ~part_mask(*CONTENT_PARTS) > 0
    in_sole_article = (outline.ancestor_sums(is_article) > 0) & (
        outline.subtree_sums(is_article)[outline.root] == 1
    )
    return pa.array(
        _blocks_by_page(
            outline, in_sole_article & (outline.ancestor_sums(is_boilerplate) == 0)
        ),
        pa.list_(pa.string()),
    )


def sample_weakly_labelled_examples(
    pages: DataFrame, max_pages: int = 200, html: str = "html"
) -> DataFrame:
    """Sample up to ``max_pages`` crawled pages, then label and return those that declare exactly one article."""
    sample = bounded_sample(
        pages.select(text_or_empty(html).alias("html")), "html", max_pages
    )
    labelled = sample.withColumn(
        "main_blocks", map_texts("html", _extract_declared_blocks, "array<string>")
    )
    return labelled.where("size(main_blocks) > 0")


def _is_scored(outline: Outline) -> np.ndarray:
    """Return a mask of text nodes and elements with multiple children that contain text.

    Single-child wrappers are excluded because they would double-count the child's evidence.
    """
    is_text = outline.kind == TEXT
    is_child_with_text = (outline.subtree_sums(is_text) > 0) & (outline.depth > 0)
    return is_text | (np.bincount(outline.parent, is_child_with_text, len(is_text)) > 1)


def _labelled_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the features of every scored node, labelled by whether it contains any main text."""
    for examples in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["html"])
    ):
        outline = Outline.of(examples["html"].to_pylist())
        main_blocks_by_root = dict(
            zip(
                outline.roots.tolist(),
                map(set, examples["main_blocks"].to_pylist()),
                strict=True,
            )
        )
        is_text = outline.kind == TEXT
        is_main = is_text & [
            text in main_blocks_by_root[root]
            for text, root in zip(outline.texts, outline.root, strict=True)
        ]
        scored = _is_scored(outline)
        rows = node_features(outline).T[scored]
        features = list_array(np.arange(len(rows) + 1) * rows.shape[1], rows.ravel())
        yield pa.record_batch(
            {"features": features, "main": outline.subtree_sums(is_main)[scored] > 0}
        )


def fit_extractor(examples: DataFrame, max_nodes: int = 100_000) -> BoostedTrees:
    """Fit the extraction model on pages (``html``) labelled with their main text blocks (``main_blocks``).

    Spark parses the pages, and the model is trained on a sample of at most ``max_nodes`` nodes.
    """
    pages = examples.dropna(subset="main_blocks").select(
        F.make_valid_utf8(text_or_empty("html")), "main_blocks"
    )
    nodes = pages.toDF("html", "main_blocks").mapInArrow(
        _labelled_nodes, "features array<float>, main boolean"
    )
    sample = nodes.orderBy(F.xxhash64("features", "main")).limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("There is no labelled text to learn from.")
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1).T.copy()
    )
    return fit_boosted_trees(feature_matrix, sample["main"].to_numpy())


def decode(outline: Outline, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds under the parent and child constraints, in two passes."""
    parents = outline.parent.tolist()
    is_text = (outline.kind == TEXT).tolist()
    gains = log_odds.tolist()
    best_child = [-1] * len(gains)
    best_gain = [-np.inf] * len(gains)
    for node in reversed(range(len(gains))):
        if not is_text[node] and best_gain[node] <= 0:
            gains[node] += best_gain[node]
        parent, gain = parents[node], gains[node]
        if parent != node:
            gains[parent] += max(gain, 0)
            if gain >= best_gain[parent]:
                best_child[parent], best_gain[parent] = node, gain
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        selected.append(
            (parent == node or selected[parent])
            and (gains[node] > 0 or best_child[parent] == node)
        )
    return np.array(selected, bool)


def _extract_main_texts(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    outline = Outline.of(pages.to_pylist())
    scored = _is_scored(outline)
    log_odds = np.zeros(len(outline.kind))
    log_odds[scored] = model.log_odds(node_features(outline).compress(scored, axis=1))
    selected = decode(outline, log_odds)
    return pa.array(map(" ".join, _blocks_by_page(outline, selected)), pa.string())


def extract_main_text(
    pages: DataFrame, model: BoostedTrees | None = None, html: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with each page's article blocks, in document order and joined by spaces.

    Character references are decoded and whitespace is collapsed to single spaces. If ``model`` is omitted, one is
    fitted on ``generate_synthetic_examples`` plus ``sample_weakly_labelled_examples`` from these pages.

    Null HTML and pages without main text produce an empty string. Pages are parsed in full regardless of length,
    depth or validity, and identical pages produce identical text. All rows and other columns are preserved, and
    no shuffle is needed.
    """
    if model is None:
        model = fit_extractor(
            generate_synthetic_examples(pages.sparkSession).union(
                sample_weakly_labelled_examples(pages, html=html)
            )
        )
    return pages.withColumn(
        "text", map_texts(html, partial(_extract_main_texts, model=model), "string")
    )
