"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
import string

DOCS_SCHEMA = "doc_id long, text string"

# Made-up words that stand in for insults.
INSULTS = ("zorblat", "xyqwump", "jubjub", "vrax", "quazzle")


def prose(seed: object, num_words: int) -> str:
    """Generate text whose words have one to three syllables drawn from a Zipf distribution."""
    rng = random.Random(str(seed))
    syllables = [onset + vowel for onset in "tnslrmkdpg" for vowel in "aeiou"]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_toxic_text(seed: object, num_words: int) -> str:
    """Generate text in which every eighth word is an insult."""
    rng = random.Random(str(seed))
    clean_words = prose(seed, num_words).split()
    return " ".join(
        word if i % 8 else rng.choice(INSULTS) for i, word in enumerate(clean_words)
    )


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def propagate_min_labels(nodes, edges) -> dict:
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
