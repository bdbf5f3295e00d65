import threading

import pytest

from tallyhouse.cli import COMMANDS, build_parser, run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.stored import StoredTable
from tests.comparing import assert_rows
from tests.extracts import write_lines, write_parquet


def command(spark, *args) -> None:
    run(spark, build_parser().parse_args([str(arg) for arg in args]))


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name in COMMANDS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--output-dir" in capsys.readouterr().out


def test_report_is_saved_with_options_applied(spark, rough_dir, tmp_path):
    command(
        spark,
        "monthly_charge_histogram",
        "--data-dir",
        rough_dir,
        "--output-dir",
        tmp_path,
        "--bins",
        4,
    )
    assert (
        StoredTable(spark, f"{tmp_path}/results/monthly_charge_histogram")
        .read()
        .count()
        == 4
    )


def test_report_prints_to_stdout_without_output_dir(spark, rough_dir, capsys):
    command(
        spark,
        "ledger_kmeans_warm_start",
        "--data-dir",
        rough_dir,
        "--start",
        "[[1, 2, 777]]",
        "--iterations",
        0,
    )
    assert "777.0" in capsys.readouterr().out


def test_job_uses_dialect_from_cli_options(spark, tmp_path):
    path = write_lines(
        tmp_path / "in.txt", "customer_id|gender|monthly_charges", "a|Male|5"
    )
    command(
        spark,
        "run_subscriber_staging",
        "--subscriber-file",
        path,
        "--output-dir",
        tmp_path,
        "--separator",
        "|",
    )
    assert_rows(spark.table("subscriber_staging"), [("a", "Male", 5.0)])


def test_stream_processes_all_available_input(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "inbox" / "lines.parquet",
        "shoe_ledger",
        [{"line_id": 1, "almacen": "Norte"}],
    )
    command(
        spark,
        "start_ledger_cleaning",
        "--inbox",
        tmp_path / "inbox",
        "--output-dir",
        tmp_path,
    )
    command(spark, "read_cleaning_summary", "--output-dir", tmp_path)
    assert_rows(
        StoredTable(spark, f"{tmp_path}/results/read_cleaning_summary").read(),
        [("Norte", 0, 1, None, None)],
    )


def test_tasks_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(3, timeout=60)

    def read_owner_property(item: int) -> tuple[int, str]:
        barrier.wait()
        return item, spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "nightly")
    assert run_concurrently(spark, read_owner_property, range(3)) == [
        (item, "nightly") for item in range(3)
    ]
