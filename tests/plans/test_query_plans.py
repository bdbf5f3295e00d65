"""Tests for the physical plan properties that determine job cost at scale."""

import re
from collections.abc import Iterator
from statistics import median

import pytest

from tallyhouse.plans import bank, sales, telecom
from tests.comparing import get_physical_plan
from tests.extracts import write_extracts


def scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def iter_shuffle_partition_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of each shuffle in an executed plan."""
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from iter_shuffle_partition_sizes(child)


def test_account_profile_prunes_transaction_columns_and_aggregates_before_shuffle(
    spark, sample_dir, as_if_large
):
    plan = get_physical_plan(bank.account_profile_wide(spark, sample_dir))
    assert scanned_columns(plan).count(["account_id", "amount"]) == 1
    assert plan.index("partial_sum") < plan.index("hashpartitioning")


@pytest.mark.parametrize("report", [bank.account_profile_wide, bank.account_net_flow])
def test_amount_is_parsed_once(spark, sample_dir, report):
    assert get_physical_plan(report(spark, sample_dir)).count("try_cast(amount") == 1


@pytest.mark.parametrize(
    ("report", "most_shuffles"),
    [
        (sales.ledger_preview, 0),
        (sales.top_ledger_lines, 0),
        (sales.ledger_random_split, 0),
        (sales.client_purchase_profile, 2),
        (sales.top_products_per_warehouse, 2),
        (sales.ledger_unseen_categories, 2),
        (sales.ledger_approx_cardinality, 2),
        (sales.ledger_frequent_values, 2),
        (telecom.usage_summary_by_churn, 1),
        (bank.transaction_amount_quantiles, 3),
    ],
)
def test_report_scans_once_and_stays_within_shuffle_limit(
    spark, sample_dir, as_if_large, report, most_shuffles
):
    plan = get_physical_plan(report(spark, sample_dir))
    assert len(scanned_columns(plan)) == 1 and count_shuffles(plan) <= most_shuffles


def test_orphan_report_has_no_joins_and_scans_only_key_columns(spark, sample_dir):
    plan = get_physical_plan(bank.bank_orphan_report(spark, sample_dir))
    assert "Join" not in plan and {
        len(columns) for columns in scanned_columns(plan)
    } == {1}


def test_hot_holder_key_does_not_skew_shuffle_partitions(
    spark, tmp_path, as_if_large, configure
):
    data_dir = write_extracts(
        tmp_path,
        bank_accounts=[{"account_id": "1"}],
        bank_holders=[{"holder_id": 0}],
        bank_cards=[{"card_id": 1, "disp_id": 1}],
        bank_dispositions=[
            {"disp_id": i, "holder_id": i if i % 3 else 0, "account_id": str(i)}
            for i in range(30_000)
        ],
    )
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    holdings_df = bank.account_holdings_profile(spark, data_dir)
    assert [(row.holder_count, row.card_count) for row in holdings_df.collect()] == [
        (0, 1)
    ]
    large_shuffles = [
        sizes
        for sizes in iter_shuffle_partition_sizes(
            holdings_df._jdf.queryExecution().executedPlan()
        )
        if sum(sizes) > 100_000
    ]
    assert large_shuffles and all(
        max(sizes) < 2 * median(sizes) for sizes in large_shuffles
    )
