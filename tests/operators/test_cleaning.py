import math

from tallyhouse.operators.cleaning import (
    RequiredFields,
    cast_columns,
    drop_incomplete,
    rename_columns,
)
from tallyhouse.operators.quality import (
    KeyColumn,
    check_referential_integrity,
    cast_failures,
    count_incomplete_rows,
)
from tests.comparing import assert_rows
from tests.extracts import EDGE_CASE_NUMBERS, EDGE_CASE_STRINGS

ROWS_WITH_MISSING_VALUES = [
    (1.0, "a"),
    (math.nan, "b"),
    (None, "c"),
    (3.0, ""),
    (4.0, None),
    (None, None),
]


def test_rename_ignores_case_skips_missing_columns_and_supports_swaps(table):
    df = table("a int, b int, c int", []).toDF("T.CAJAS", "x", "y")
    assert rename_columns(
        df, {"T.cajas": "boxes", "x": "y", "y": "x", "gone": "z"}
    ).columns == ["boxes", "y", "x"]


def test_cast_preserves_column_names_order_and_rows(table):
    df = table(
        "`T.cajas` string, b string, c string",
        [("1.5", "x", "7"), ("?", "y", "3000000000")],
    )
    typed_df = cast_columns(df, {"T.cajas": "float", "c": "int"})
    assert typed_df.dtypes == [("T.cajas", "float"), ("b", "string"), ("c", "int")]
    assert_rows(typed_df, [(1.5, "x", 7), (None, "y", None)])


def test_null_and_nan_count_as_missing_but_empty_string_does_not(table):
    df = table("x double, text string", ROWS_WITH_MISSING_VALUES).toDF("T.x", "text")
    assert_rows(drop_incomplete(df), [(1.0, "a"), (3.0, "")])
    assert_rows(count_incomplete_rows(df), [("T.x", 6, 3, 2), ("text", 6, 2, 1)])


def test_row_is_either_valid_or_has_validation_errors(table):
    df = table(
        "text string, x string",
        [
            (text, number)
            for text in EDGE_CASE_STRINGS
            for number in [*EDGE_CASE_NUMBERS, "1e39"]
        ],
    )
    required = RequiredFields(texts=("text",), numbers=("x",), number_type="float")
    results = df.select(required.are_met(), required.faults()).collect()
    assert {(is_valid, len(errors)) for is_valid, errors in results} == {
        (True, 0),
        (False, 1),
        (False, 2),
    }


def test_cast_failures_break_invalid_value_frequency_ties_by_sort_order(table):
    df = table(
        "x string, y string",
        [(text, "1") for text in ["?", "?", " ", " ", "$3", "NaN", "2", None]],
    )
    assert_rows(
        cast_failures(df, ["x", "y"]), [("x", 1, 1, 1, 5, " "), ("y", 0, 0, 8, 0, None)]
    )


def test_referential_integrity_matches_keys_exactly_and_never_matches_null(table):
    tables = {
        "child": table(
            "parent string", [("41",), ("41",), ("041",), ("041",), ("41 ",), (None,)]
        ),
        "parent": table("id string", [("41",), ("41",), ("7",), (None,)]),
    }
    child_key = KeyColumn("child", "parent")
    parent_key = KeyColumn("parent", "id")
    report_df = check_referential_integrity(
        tables, {"up": (child_key, parent_key), "down": (parent_key, child_key)}
    )
    assert_rows(report_df, [("up", 6, 1, 2, 3, 2), ("down", 4, 1, 2, 1, 1)])
