"""Telecom pipelines: subscriber staging, usage profiling and churn models."""

from tallyhouse.plans.telecom.churn import (
    churn_classification,
    churn_logistic_coefficients,
    churn_measure_auc,
    churn_roc_curve,
    usage_measure_correlations,
)
from tallyhouse.plans.telecom.extracts import (
    load_subscriber_files,
    load_usage_files,
    subscriber_file_inference,
)
from tallyhouse.plans.telecom.profile import (
    churn_share_by_state,
    monthly_charge_histogram,
    run_churn_profile,
    subscriber_value_counts,
    usage_histograms_by_churn,
    usage_summary_by_churn,
)
from tallyhouse.plans.telecom.staging import (
    run_subscriber_staging,
    subscriber_staging_append,
    subscriber_staging_upsert,
)

__all__ = [
    "churn_classification",
    "churn_logistic_coefficients",
    "churn_measure_auc",
    "churn_roc_curve",
    "churn_share_by_state",
    "load_subscriber_files",
    "load_usage_files",
    "monthly_charge_histogram",
    "run_churn_profile",
    "run_subscriber_staging",
    "subscriber_file_inference",
    "subscriber_staging_append",
    "subscriber_staging_upsert",
    "subscriber_value_counts",
    "usage_histograms_by_churn",
    "usage_measure_correlations",
    "usage_summary_by_churn",
]
