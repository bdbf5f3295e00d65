import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.stored import StoredTable, build_sum_rules
from tests.comparing import assert_rows
from tests.stopping import SimulatedCrash, crash_before_commit

TOTALS_SCHEMA = "key string, total double, note string"


def test_replace_with_empty_dataframe_preserves_schema_and_old_files(
    spark, table, tmp_path
):
    original_df = StoredTable(spark, str(tmp_path)).replace(
        table(TOTALS_SCHEMA, [("a", 1.0, "x")])
    )
    StoredTable(spark, str(tmp_path)).replace(
        table(TOTALS_SCHEMA, []), partition_by=["key"]
    )
    reopened_table = StoredTable(spark, str(tmp_path))
    assert reopened_table.read().dtypes == original_df.dtypes
    assert (original_df.count(), reopened_table.read().count()) == (1, 0)
    assert reopened_table.superseded() == [f"{tmp_path}/table_version=1"]


def test_append_is_idempotent_per_label(spark, tmp_path):
    for label in ("day-1", "day-2", "day-1"):
        StoredTable(spark, str(tmp_path)).append(spark.range(2), label)
    reopened_table = StoredTable(spark, str(tmp_path))
    assert (reopened_table.labels(), reopened_table.read().count()) == (
        ["day-1", "day-2"],
        4,
    )


def test_label_supports_special_characters(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).append(spark.range(2), "in box/12:00 é%.csv")
    assert StoredTable(spark, str(tmp_path)).labels() == ["in box/12:00 é%.csv"]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).append(spark.range(2), "first")
    with crash_before_commit("second"), pytest.raises(SimulatedCrash):
        StoredTable(spark, str(tmp_path)).append(spark.range(3), "second")
    assert StoredTable(spark, str(tmp_path)).read().count() == 2
    StoredTable(spark, str(tmp_path)).append(spark.range(3), "second")
    assert StoredTable(spark, str(tmp_path)).read().count() == 5


def test_upsert_writes_only_changed_rows(spark, table, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), key=["key"])
    stored_table.upsert(
        table(
            TOTALS_SCHEMA,
            [
                ("a", 1.0, "old"),
                ("b", None, "old"),
                ("c", 3.0, "old"),
                (None, 4.0, "old"),
            ],
        ),
        "1",
    )
    updates_df = table(
        TOTALS_SCHEMA,
        [("a", None, None), ("b", None, "new"), (None, 1.0, "new"), ("d", 5.0, "new")],
    )
    stored_table.upsert(updates_df, "2", build_sum_rules(["total"]))
    expected = [
        ("a", 1.0, None),
        ("b", None, "new"),
        ("c", 3.0, "old"),
        (None, 5.0, "new"),
        ("d", 5.0, "new"),
    ]
    assert_rows(stored_table.read(), expected)
    assert_rows(StoredTable(spark, str(tmp_path)).read(), expected)
    assert spark.read.parquet(f"{tmp_path}/table_version=2").count() == 4


def test_compaction_preserves_rows_and_labels(spark, table, tmp_path, as_if_large):
    for batch in [0, 1, 2, 3, 0, 2]:
        stored_table = StoredTable(spark, str(tmp_path), key=["key"], compact_after=2)
        merge_rules = {
            **build_sum_rules(["total"]),
            "note": F.concat("old.note", "new.note"),
        }
        stored_table.upsert(
            table(
                TOTALS_SCHEMA, [("all", 1.0, str(batch)), (f"only {batch}", 1.0, "")]
            ),
            str(batch),
            merge_rules,
        )
    assert_rows(
        stored_table.read(),
        [("all", 4.0, "0123"), *((f"only {batch}", 1.0, "") for batch in range(4))],
    )
    assert len(stored_table.superseded()) == 3


def test_small_upserts_do_not_shuffle_or_rewrite_large_table(
    spark, tmp_path, as_if_large
):
    stored_table = StoredTable(spark, str(tmp_path), key=["id"], compact_after=3)
    stored_table.replace(spark.range(100_000).selectExpr("id", "0L AS total"))
    for batch in range(4):
        updates_df = spark.range(batch + 1, numPartitions=1).selectExpr(
            "id", "1L AS total"
        )
        stored_table.upsert(updates_df, str(batch), build_sum_rules(["total"]))
    result_df = StoredTable(spark, str(tmp_path)).read()
    assert_rows(result_df.where("total > 0"), [(0, 4), (1, 3), (2, 2), (3, 1)])
    assert result_df.count() == 100_000
    assert stored_table.superseded() == [
        f"{tmp_path}/table_version={version}" for version in (2, 3, 4)
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"BroadcastHashJoin .*LeftAnti", plan)
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_single_write_can_commit_multiple_labels(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).append(spark.range(3), "3", covers=["1", "2"])
    for label in "4321":
        StoredTable(spark, str(tmp_path)).append(spark.range(1), label)
    assert StoredTable(spark, str(tmp_path)).read().count() == 4


def test_raises_on_missing_table_missing_key_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, str(tmp_path)).upsert(spark.range(1), "1")
    StoredTable(spark, str(tmp_path)).append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        StoredTable(spark, str(tmp_path)).append(spark.range(1).toDF("other"))
