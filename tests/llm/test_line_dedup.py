import random

import pytest

from tallyhouse.llm import sql
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.queries import line_dedup
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.corpus import DOCS_SCHEMA


def reference_line_dedup(rows, width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(
                line if line.strip() else "" for line in lines[start : start + width]
            )
            if any(window) and window in seen:
                duplicate_indices.update(range(start, start + width))
            seen.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
        results.append((doc_id, deduped_text, len(lines), len(duplicate_indices)))
    return results


def test_merges_overlapping_windows_and_keeps_first_occurrence(table):
    rows = [
        (2, "x\na\nb\nc\nd\ny\na\nb"),
        (1, "a\nb\nc\nd"),
        (3, "b\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    expected = [
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\ny\na\nb", 8, 4),
        (3, "", 3, 3),
        (4, "p\nq\nr", 6, 3),
    ]
    assert_rows(remove_repeated_lines(table(DOCS_SCHEMA, rows)), expected)


@pytest.mark.parametrize("width", [1, 3])
def test_matches_reference_on_skewed_random_texts(table, as_if_large, width):
    rng = random.Random(width)
    lines = ["", " ", "A", "a", "a ", "é", "b", "c", "top\nof\npage"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(300)
    ]
    assert_rows(
        remove_repeated_lines(table(DOCS_SCHEMA, rows).repartition(5), width),
        reference_line_dedup(rows, width),
    )


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (None, "a\nb\nc\nd"),
        (4, "\n\n\n\n\n"),
    ]
    docs_df = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "'old' AS n_lines", "7 AS _starts", "8 AS id"
    )
    expected = [
        (1, None, 0, 0),
        (2, "", 1, 0),
        *[(3, "a\nb\nc", 3, 0)] * 2,
        (None, "d", 4, 3),
        (4, "\n" * 5, 6, 0),
    ]
    assert_rows(
        remove_repeated_lines(docs_df),
        [(*row, 7, 8, n_removed) for *row, n_removed in expected],
    )
    assert remove_repeated_lines(docs_df.limit(0)).count() == 0


def test_matches_reference_on_very_long_text(table):
    rows = [(1, "\n".join(str(i % 60_000) for i in range(150_000)))]
    assert_rows(
        remove_repeated_lines(table(DOCS_SCHEMA, rows).repartition(1)),
        reference_line_dedup(rows, 3),
    )


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = line_dedup(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, sql.DEDUPLICATED_LINES, sample_dir)
