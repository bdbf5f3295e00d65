"""Check that every report with an exact result returns the same rows and types as its reference SQL."""

import pytest

from tallyhouse.plans import bank, intake, sales, telecom
from tallyhouse.plans.bank import sql as bank_sql
from tallyhouse.plans.intake import sql as intake_sql
from tallyhouse.plans.sales import sql as sales_sql
from tallyhouse.plans.telecom import sql as telecom_sql
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.running import LARGE_DATA_SETTINGS, changed_settings, run_in_thread_pool

REPORTS_WITH_SQL = {
    name: (getattr(package, name), getattr(sql_module, name.upper()))
    for package, sql_module in [
        (telecom, telecom_sql),
        (bank, bank_sql),
        (sales, sales_sql),
        (intake, intake_sql),
    ]
    for name in package.__all__
    if hasattr(sql_module, name.upper())
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["sample_dir", "rough_dir", "empty_dir"])
def comparisons(spark, request):
    """Return a comparison future per selected report for one dataset. ``rough_dir`` uses the large-data settings."""
    data_dir = request.getfixturevalue(request.param)
    report_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }

    def check_report(name: str) -> None:
        report, sql = REPORTS_WITH_SQL[name]
        result_df = report(spark, data_dir)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, sql, data_dir)

    with changed_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "rough_dir" else {}
    ):
        return run_in_thread_pool(check_report, report_names)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()
