"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late-arriving rows must not be dropped, so there is no watermark. Running totals are kept in the stored
table rather than in the state store: each micro-batch is aggregated independently and upserted under
its batch ID, so replaying a batch after a restart is idempotent.
"""

from tallyhouse.streaming.bank import (
    read_account_profile,
    read_monthly_activity,
    start_account_profile,
    start_monthly_activity,
)
from tallyhouse.streaming.sales import (
    read_cleaning_summary,
    read_ledger_segments,
    start_ledger_cleaning,
    start_ledger_segments,
)
from tallyhouse.streaming.telecom import read_churn_by_state, start_churn_by_state

__all__ = [
    "read_account_profile",
    "read_churn_by_state",
    "read_cleaning_summary",
    "read_ledger_segments",
    "read_monthly_activity",
    "start_account_profile",
    "start_churn_by_state",
    "start_ledger_cleaning",
    "start_ledger_segments",
    "start_monthly_activity",
]
