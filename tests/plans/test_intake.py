import pytest

from tallyhouse.plans import intake, sales
from tallyhouse.sources.delimited import SEMICOLON
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import get_file_fields, read_table
from tests.comparing import assert_rows, get_physical_plan
from tests.extracts import read_rows, write_delimited, write_lines


def empty_strings_to_null(rows) -> list[list]:
    return [[None if value == "" else value for value in row.values()] for row in rows]


def test_imported_deliveries_read_back_as_one_partitioned_extract(
    spark, rough_dir, tmp_path
):
    extract = "bank_transactions"
    data_dir = str(tmp_path / "tables")
    transactions = read_rows(rough_dir, extract)
    fields = get_file_fields(extract)
    for delivery_no in {row["delivery_no"] for row in transactions}:
        rows = (
            [row[name] for name in fields]
            for row in transactions
            if row["delivery_no"] == delivery_no
        )
        path = write_delimited(
            tmp_path / f"month {delivery_no}.asc",
            [name.upper() for name in fields],
            rows,
            ";",
        )
        intake.run_import(spark, extract, path, data_dir, SEMICOLON, delivery_no)
    with pytest.raises(FileExistsError):
        intake.run_import(spark, extract, path, data_dir, SEMICOLON, delivery_no)
    with pytest.raises(ValueError, match="separator"):
        intake.run_import(spark, extract, path, data_dir, delivery_no=77)
    imported_df = read_table(spark, data_dir, extract)
    assert_rows(imported_df, empty_strings_to_null(transactions))
    assert "PartitionFilters" in get_physical_plan(imported_df.where("delivery_no = 9"))


def test_usage_import_maps_columns_by_position(spark, rough_dir, tmp_path):
    usage = [
        row
        for row in read_rows(rough_dir, "call_usage")
        if all(value == value for value in row.values())
    ]
    path = write_delimited(
        tmp_path / "usage.csv",
        ["some", "other", "header"],
        (row.values() for row in usage),
    )
    intake.run_import(spark, "call_usage", path, str(tmp_path))
    assert_rows(
        read_table(spark, str(tmp_path), "call_usage"), empty_strings_to_null(usage)
    )


def test_reports_run_on_imported_sales_file(spark, tmp_path):
    path = write_lines(
        tmp_path / "sales.csv",
        "Codigo,Total($),Pago($),Other",
        "small,1,?,x",
        "large,20,18,x",
    )
    report_df = intake.run_import(spark, "shoe_ledger", path, str(tmp_path))
    populated_columns_df = report_df.where("filled_count > 0").select("column_name")
    assert_rows(
        populated_columns_df, [("line_id",), ("codigo",), ("total_usd",), ("pago_usd",)]
    )
    top_lines_df = sales.top_ledger_lines(spark, str(tmp_path)).select(
        "place", "line_id", "codigo", "pago"
    )
    assert_rows(top_lines_df, [(1, 1, "large", 18.0), (2, 0, "small", None)])


def test_file_validation_quarantines_malformed_lines(spark, tmp_path):
    malformed_path = write_lines(
        tmp_path / "in box" / "ragged.asc", "a;b", '"1;2";3', "  ", "1,2", "1;2;", ";"
    )
    valid_path = write_lines(tmp_path / "in box" / "sound.asc", "a", "1")
    report_df = intake.run_file_validation(
        spark, str(tmp_path / "in box"), "transactions", str(tmp_path / "output")
    )
    expected = [
        (f"file:{malformed_path}", 2, 2, 1, 1, 1, False),
        (f"file:{valid_path}", 1, 1, 0, 0, 0, True),
    ]
    assert_rows(report_df.drop("feed"), expected)
    quarantine_df = StoredTable(spark, str(tmp_path / "output" / "misfit_lines")).read()
    malformed_lines = [
        (f"file:{malformed_path}", 4, "short", "1,2"),
        (f"file:{malformed_path}", 5, "long", "1;2;"),
    ]
    assert_rows(
        quarantine_df.select("file_name", "line_no", "reason", "raw_line"),
        malformed_lines,
    )


def test_quarantine_counts_match_validation_report(
    spark, rough_dir, tmp_path, as_if_large
):
    report = intake.landing_file_validation(spark, rough_dir, str(tmp_path)).collect()
    counts = [
        (row.file_name, reason, row[f"{reason}_lines"])
        for row in report
        for reason in ("short", "long")
    ]
    quarantine_df = StoredTable(spark, str(tmp_path / "misfit_lines")).read()
    assert_rows(
        quarantine_df.groupBy("file_name", "reason").count(),
        [row for row in counts if row[2]],
    )
