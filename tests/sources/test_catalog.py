import os
from pathlib import Path

import pytest

from tallyhouse.sources.catalog import (
    create_empty_table,
    create_temp_view,
    insert_by_position,
    list_tables,
    register_delimited,
)
from tests.comparing import assert_rows
from tests.extracts import write_lines


def test_register_replaces_tables_and_views_but_preserves_files(spark, tmp_path):
    old_path = write_lines(tmp_path / "old file.csv", "a", "1")
    new_path = write_lines(tmp_path / "new file.csv", "b,c", "2,3")
    register_delimited(spark, "replaced", old_path)
    spark.range(1).createTempView("replaced")
    register_delimited(spark, "replaced", new_path)
    assert_rows(spark.table("replaced"), [("2", "3")])
    assert_rows(
        list_tables(spark).where("table_name = 'replaced'"), [("replaced", False)]
    )
    assert Path(old_path).read_text() == "a\n1\n"


def test_register_resolves_relative_path_and_keeps_table_when_path_is_missing(
    spark, tmp_path
):
    register_delimited(
        spark,
        "relative",
        os.path.relpath(write_lines(tmp_path / "a file.csv", "a", "1")),
    )
    with pytest.raises(FileNotFoundError):
        register_delimited(
            spark, "relative", str(tmp_path / "missing.csv"), schema="a string"
        )
    assert_rows(spark.table("relative"), [("1",)])


def test_register_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        register_delimited(
            spark, "precious", write_lines(tmp_path / "file.csv", "a", "1")
        )
    assert spark.table("precious").count() == 3


def test_insert_maps_columns_by_position_and_casts_types(spark, table, tmp_path):
    df = table("charge string, id string", [("a", " 1.5 "), ("b", "?")])
    assert create_empty_table(
        spark, "typed", "id string, charge float", str(tmp_path)
    ).isEmpty()
    insert_by_position(df, "typed")
    insert_by_position(df, "typed")
    assert_rows(spark.table("typed"), [("a", 1.5), ("b", None)] * 2)
    with pytest.raises(ValueError, match="2 columns"):
        insert_by_position(df.select("id"), "typed")
    assert create_empty_table(
        spark, "typed", "id string, charge float", str(tmp_path)
    ).isEmpty()


def test_temp_view_can_be_created_and_replaced(spark):
    assert create_temp_view(spark.range(2), "numbers").count() == 2
    assert (
        create_temp_view(spark.range(3), "numbers").count()
        == spark.table("numbers").count()
        == 3
    )
