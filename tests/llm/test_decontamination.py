import random
import string

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from tallyhouse.llm.edit_search import find_best_match_end
from tallyhouse.llm.queries import benchmark_leaks
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.sources.scratch import materialize
from tests.comparing import assert_rows, get_physical_plan
from tests.extracts import read_rows
from tests.llm.corpus import DOCS_SCHEMA, prose

ITEMS_SCHEMA = "item_id long, text string"


def reference_normalise(text: str) -> str:
    return " ".join(text.lower().split())


def substring_edit_distances(pattern: str, text: str) -> np.ndarray:
    """Return the last row of the edit distance matrix, allowing the match to start anywhere in ``text``."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt test text with random character deletions, substitutions and insertions."""
    chars = list(text)
    for position in rng.sample(range(len(text)), num_edits):
        new_char = rng.choice(string.ascii_lowercase.replace(text[position], ""))
        chars[position] = rng.choice(["", new_char, new_char + text[position]])
    return "".join(chars)


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_search_matches_reference_edit_distance(pattern, text):
    distances = substring_edit_distances(pattern, text)
    assert find_best_match_end(pattern.encode(), text.encode()) == (
        distances.min(),
        distances.argmin(),
    )


@pytest.mark.parametrize("words", [5, 9, 18, 40, 300])
def test_recall_meets_target_at_max_edits_and_distances_are_exact(table, words):
    rng = random.Random(words)
    items = [prose((words, item_id), words).ljust(16, "x") for item_id in range(10)]
    edited_items = [
        apply_random_edits(items[doc_id % 10], len(items[doc_id % 10]) // 10, rng)
        for doc_id in range(400)
    ]
    texts = [
        f"{prose(doc_id, doc_id % 50)} {passage} {prose(-doc_id, 9)}"
        for doc_id, passage in enumerate(edited_items)
    ]
    leaks = find_leaks(
        table(DOCS_SCHEMA, enumerate(texts)).coalesce(2),
        table(ITEMS_SCHEMA, enumerate(items)),
    ).collect()
    assert sum(leak.item_id == leak.doc_id % 10 for leak in leaks) >= 0.9 * len(texts)
    for doc_id, item_id, edits, _, _ in leaks[::10]:
        assert (
            edits
            == substring_edit_distances(
                items[item_id], reference_normalise(texts[doc_id])
            ).min()
            <= len(items[item_id]) // 10
        )


def test_finds_exact_matches_at_every_offset_and_ignores_dissimilar_text(table):
    items = [
        prose(length, 200)[: length - 1] + "."
        for length in (16, 31, 32, 64, 127, 128, 600)
    ]
    matching_rows = [
        (item_id, "-" * offset + item)
        for item_id, item in enumerate(items)
        for offset in range(130)
    ]
    dissimilar_rows = [(-1, item[: len(item) * 3 // 4] + "#" * 200) for item in items]
    leaks_df = find_leaks(
        table(DOCS_SCHEMA, matching_rows + dissimilar_rows),
        table(ITEMS_SCHEMA, enumerate(items)),
    )
    assert_rows(
        leaks_df,
        [
            (item_id, item_id, 0, text.count("-"), len(text))
            for item_id, text in matching_rows
        ],
    )


@pytest.mark.parametrize("block_chars", [1 << 18, 150])
def test_handles_edge_case_rows_with_single_or_multiple_blocks(table, block_chars):
    unicode_item = f"Été 😀 {prose(1, 30)}"
    ascii_item = prose(2, 30)
    items = [
        ("a", f" {unicode_item}\n"),
        ("b", ascii_item),
        ("b", ascii_item),
        (None, ascii_item),
        ("c", None),
        ("d", ""),
        ("e", "ta"),
    ]
    uppercase_text = unicode_item.upper().replace(" ", " \n\xa0")
    long_text = prose("long", 300_000)
    clean_rows = [(1, None), (2, ""), (3, prose(3, 500)), (3, prose(3, 500))]
    docs_df = table(
        DOCS_SCHEMA,
        [
            *clean_rows,
            (None, f"  é  {uppercase_text} "),
            (5, f"{long_text} {ascii_item} {ascii_item}"),
        ],
    )
    docs_df = docs_df.selectExpr("*", "'mine' AS item_id")
    benchmark_df = table("item_id string, text string", items)
    span = (len(long_text) + 1, len(long_text) + 1 + len(ascii_item))
    expected = [
        (None, "a", 0, 5, 5 + len(uppercase_text)),
        (5, "b", 0, *span),
        (5, None, 0, *span),
    ]
    assert_rows(
        find_leaks(docs_df, benchmark_df, LeakSettings(block_chars=block_chars)),
        expected,
    )
    assert_rows(
        drop_contaminated(docs_df, benchmark_df, LeakSettings(block_chars=block_chars)),
        [(*row, "mine") for row in clean_rows],
    )


def test_multi_block_filter_avoids_copying_text_and_keeps_clean_rows_with_shared_ids(
    table, without_broadcasts
):
    items = [prose(("item", item_id), 30) for item_id in range(4)]
    clean_rows = [
        (doc_id, prose(("clean", doc_id), 200)) for doc_id in (0, 1, 2, 3, None)
    ]
    contaminated_rows = [
        (item_id or None, f"{prose(item_id, 50)} {item}")
        for item_id, item in enumerate(items)
    ]
    docs_df = materialize(table(DOCS_SCHEMA, clean_rows + contaminated_rows * 2))
    clean_df = drop_contaminated(
        docs_df, table(ITEMS_SCHEMA, enumerate(items)), LeakSettings(block_chars=100)
    )
    assert_rows(clean_df, clean_rows)
    assert set(docs_df.inputFiles()) < set(clean_df.inputFiles())


def test_repeated_character_text_matches_once(table):
    assert_rows(
        find_leaks(
            table(DOCS_SCHEMA, [(1, "a" * 100_000)]),
            table(ITEMS_SCHEMA, [(7, "a" * 200)]),
        ),
        [(1, 7, 0, 0, 200)],
    )


def test_empty_tables(table):
    assert (
        find_leaks(
            table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, [(1, prose(1, 30))])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            table(DOCS_SCHEMA, [(1, prose(1, 30))]), table(ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_benchmark_leaks_finds_all_exact_matches(spark, sample_dir):
    texts = {
        row["doc_id"]: reference_normalise(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    items = {
        row["item_id"]: reference_normalise(row["text"])
        for row in read_rows(sample_dir, "benchmark")
    }
    exact_matches = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    leaks_df = benchmark_leaks(spark, sample_dir)
    assert exact_matches
    assert_rows(leaks_df.where("edits = 0").select("doc_id", "item_id"), exact_matches)


def test_leak_search_does_not_shuffle(spark, sample_dir):
    docs_df, benchmark_df = (
        read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    assert "Exchange" not in get_physical_plan(
        find_leaks(docs_df, benchmark_df)
    ) + get_physical_plan(drop_contaminated(docs_df, benchmark_df))
