"""DOM node features: subtree statistics, markup names, depth, siblings, and position relative to page landmarks."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.html_outline import (
    BOX,
    CELL,
    CONTENT_PARTS,
    HEADING,
    HEADLINE,
    ITEM,
    PARAGRAPH,
    PART_KEYWORDS,
    TEXT,
    Outline,
    part_mask,
)

# Sentence-ending punctuation, and the minimum length at which a block counts as a sentence without it.
_SENTENCE_ENDS = tuple('.!?…。！？"”»)')
_SENTENCE_CHARS = 100


def _group_sums(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each node, the sum of ``values`` over its group."""
    return np.bincount(groups, values)[groups]


class _NodeStats:
    """Per-node statistics shared by several features."""

    def __init__(self, outline: Outline):
        self.outline = outline
        self.page = np.cumsum(outline.depth == 0) - 1
        own_chars = np.fromiter(map(len, outline.texts), np.int64)
        self.own_prose = own_chars - outline.link_chars
        self.chars, self.prose = outline.subtree_sums(own_chars), outline.subtree_sums(
            self.own_prose
        )
        self.blocks = outline.subtree_sums(outline.kind == TEXT)
        # Wrappers that enclose all of a page's text do not count towards depth.
        self.is_inner = self.blocks < self.blocks[outline.root]
        self.blocks_before = np.cumsum(outline.kind == TEXT) - (outline.kind == TEXT)
        self.in_heading = self.within(np.isin(outline.kind, (HEADLINE, HEADING)))
        is_sentence = np.fromiter(
            (text.endswith(_SENTENCE_ENDS) for text in outline.texts), bool
        )
        is_sentence |= self.own_prose >= _SENTENCE_CHARS
        self.sentences = outline.subtree_sums(
            is_sentence & ~self.in_heading & (self.own_prose > 0)
        )
        self.named = {
            part: outline.parts & part_mask(part) > 0 for part in PART_KEYWORDS
        }
        self.chrome = outline.parts & ~part_mask(*CONTENT_PARTS) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        return self.outline.ancestor_sums(mask) > 0

    def holding(self, mask: np.ndarray) -> np.ndarray:
        return self.outline.subtree_sums(mask) > 0

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the first highest-scoring node on each page, provided its score is positive."""
        best = np.flatnonzero(
            (scores > 0)
            & (scores == np.maximum.reduceat(scores, self.outline.roots)[self.page])
        )
        return np.isin(
            np.arange(len(scores)),
            best[np.unique(self.page[best], return_index=True)[1]],
        )


def _subtree_features(stats: _NodeStats) -> dict[str, np.ndarray]:
    outline = stats.outline
    chars = stats.chars
    prose = stats.prose
    blocks = stats.blocks
    return {
        "chars": chars,
        "blocks": blocks,
        "link_density": 1 - prose / np.maximum(chars, 1),
        "text_density": prose / outline.subtree_sums(outline.marks + 1),
        "sentence_share": stats.sentences / np.maximum(blocks, 1),
        "share_of_page": prose / np.maximum(prose[outline.root], 1),
        "holder_link_density": (1 - prose / np.maximum(chars, 1))[outline.holder],
        "holder_controls": (
            outline.subtree_sums(outline.controls) / np.maximum(blocks, 1)
        )[outline.holder],
        "holder_blocks": blocks[outline.holder],
    }


def _structure_features(stats: _NodeStats) -> dict[str, np.ndarray]:
    outline = stats.outline
    is_repeated = (_group_sums(outline.twin, stats.blocks > 1) > 1) & np.isin(
        outline.kind, (BOX, ITEM)
    )
    sibling_counts = _group_sums(outline.parent, stats.blocks > 0)
    # Paragraphs use their container's position, so the end of a long article does not look like a footer.
    blocks_before = (
        stats.blocks_before[outline.holder] - stats.blocks_before[outline.root]
    )
    return {
        "is_text": outline.kind == TEXT,
        "is_box": outline.kind == BOX,
        "in_heading": stats.in_heading,
        "in_paragraph": stats.within(outline.kind == PARAGRAPH),
        "in_item": stats.within(outline.kind == ITEM),
        "in_cell": outline.kind[outline.holder] == CELL,
        "depth": outline.ancestor_sums(stats.is_inner),
        "blocks_before_holder": blocks_before,
        "blocks_after_holder": stats.blocks[outline.root]
        - stats.blocks[outline.holder]
        - blocks_before,
        "siblings": sibling_counts,
        "holder_twins": _group_sums(outline.twin, stats.blocks > 0)[outline.holder],
        "holder_is_repeated": is_repeated[outline.holder],
        "holders_parent_is_repeated": is_repeated[outline.parent[outline.holder]],
        "size_among_siblings": stats.prose
        * sibling_counts
        / np.maximum(stats.prose[outline.parent], 1),
    }


def _headline_mask(stats: _NodeStats) -> np.ndarray:
    """Return a mask of the heading on each page that is most likely the article's title."""
    outline = stats.outline
    is_heading = stats.in_heading & (outline.kind == TEXT)
    title_overlap = np.zeros(len(is_heading))
    for node in np.flatnonzero(is_heading).tolist():
        text = outline.texts[node]
        title = outline.titles[stats.page[node]]
        title_overlap[node] = len(text) / len(title) if text in title else 0
    in_article = stats.within(stats.named["article"])
    is_top_level = stats.within(outline.kind == HEADLINE)
    in_boilerplate = stats.within(stats.chrome & ~(stats.named["header"] & in_article))
    is_candidate = is_heading & (is_top_level | (title_overlap > 0) | ~in_boilerplate)
    scores = (
        1
        + 2 * title_overlap
        + 2 * is_top_level
        + in_article
        + 3 * ~in_boilerplate
        + 2 * (stats.own_prose > 0)
    )
    return stats.best_of_page(scores * is_candidate)


def _landmark_features(stats: _NodeStats) -> dict[str, np.ndarray]:
    """Compute each node's position relative to the headline, the container with the most prose, and the story root.

    The story root is the headline's nearest ancestor that contains a sentence of body text.
    """
    outline = stats.outline
    is_headline = _headline_mask(stats)
    contains_headline = stats.holding(is_headline)
    # A name such as "sidebar-left" on a wrapper of the whole article says nothing about what is inside.
    in_boilerplate = stats.within(stats.chrome & ~contains_headline)
    body_chars = stats.own_prose * (~in_boilerplate & ~stats.in_heading)
    container_chars = np.bincount(outline.holder, body_chars, len(is_headline))
    is_densest = stats.best_of_page(container_chars)
    body_sentences = outline.subtree_sums((stats.sentences > 0) & (body_chars > 0))
    is_story_root = stats.best_of_page(
        (outline.depth + 1) * (contains_headline & (body_sentences > 0))
    )
    headlines_seen = np.cumsum(is_headline)
    boilerplate_depth = outline.ancestor_sums(stats.chrome)
    is_sentence = (stats.sentences > 0) & (outline.kind == TEXT)
    min_boilerplate_depth = np.minimum.reduceat(
        np.where(is_sentence, boilerplate_depth, np.inf), outline.roots
    )[stats.page]
    is_pure_boilerplate = stats.chrome & (
        outline.parts & part_mask(*CONTENT_PARTS) == 0
    )
    in_article = stats.within(stats.named["article"] & ~in_boilerplate)
    return {
        "in_chrome": in_boilerplate,
        "chrome_beyond_least": np.maximum(
            boilerplate_depth - min_boilerplate_depth, -1
        ),
        "in_pure_chrome": stats.within(is_pure_boilerplate & ~contains_headline),
        "in_article": in_article,
        "holds_article": stats.holding(in_article),
        "page_has_article": stats.holding(in_article)[outline.root],
        "page_has_headline": contains_headline[outline.root],
        "holds_headline": contains_headline,
        "holder_holds_headline": contains_headline[outline.holder],
        "after_headline": headlines_seen > headlines_seen[outline.root],
        "boxes_off_headline": outline.ancestor_sums(
            (outline.kind == BOX) & stats.is_inner & ~contains_headline
        ),
        "in_story": stats.within(is_story_root),
        "holds_densest": stats.holding(is_densest),
        "in_densest": stats.within(is_densest),
        "twin_of_densest": stats.within(_group_sums(outline.twin, is_densest) > 0),
        "holder_against_densest": container_chars[outline.holder]
        / np.maximum(_group_sums(outline.root, container_chars * is_densest), 1),
        "share_of_free_prose": outline.subtree_sums(body_chars)
        / np.maximum(_group_sums(outline.root, body_chars), 1),
    }


def node_features(outline: Outline) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    stats = _NodeStats(outline)
    name_features = {
        f"under_{part}": stats.within(mask) for part, mask in stats.named.items()
    }
    name_features |= {
        "named_chrome": stats.chrome,
        "holder_named_chrome": stats.chrome[outline.holder],
    }
    features = (
        _subtree_features(stats)
        | _structure_features(stats)
        | _landmark_features(stats)
        | name_features
    )
    return np.array(list(features.values()), np.float32)
