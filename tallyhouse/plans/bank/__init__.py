"""Bank pipelines that build account profiles, loan reliability models and segments from eight extracts."""

from tallyhouse.plans.bank.activity import (
    account_holdings_profile,
    account_net_flow,
    account_totals_deduplicated,
    loan_prior_activity,
    standing_orders_sorted,
    transaction_amount_quantiles,
)
from tallyhouse.plans.bank.audit import (
    account_audit,
    account_cleaning_loss,
    bank_orphan_report,
    loan_fanout_audit,
    region_reliability_summary,
    top_accounts_by_amount,
)
from tallyhouse.plans.bank.extracts import load_transaction_files, run_registration
from tallyhouse.plans.bank.features import (
    account_feature_vectors,
    account_one_hot,
    account_split,
    reliability_label_index,
)
from tallyhouse.plans.bank.modelling import run_modelling
from tallyhouse.plans.bank.profile import (
    account_model_input,
    account_profile_wide,
    borrower_cohorts,
    run_account_profile,
)
from tallyhouse.plans.bank.publishing import account_profile_publishing
from tallyhouse.plans.bank.refresh import account_profile_merge
from tallyhouse.plans.bank.reliability import (
    borrower_reliability_classification,
    reliability_baseline_auc,
    reliability_class_metrics,
    reliability_classification,
    reliability_confusion_counts,
    reliability_cross_validation,
    reliability_feature_importance,
    reliability_forest_scores,
    reliability_logistic_scores,
)
from tallyhouse.plans.bank.risk import borrower_risk_scores, non_borrower_risk_scoring
from tallyhouse.plans.bank.segments import (
    non_borrower_segment_profiles,
    non_borrower_segmentation,
    non_borrower_standardized_segments,
    segment_count_sweep,
)
from tallyhouse.plans.bank.trials import random_split_models

__all__ = [
    "account_audit",
    "account_cleaning_loss",
    "account_feature_vectors",
    "account_holdings_profile",
    "account_model_input",
    "account_net_flow",
    "account_one_hot",
    "account_profile_merge",
    "account_profile_publishing",
    "account_profile_wide",
    "account_split",
    "account_totals_deduplicated",
    "bank_orphan_report",
    "borrower_cohorts",
    "borrower_reliability_classification",
    "borrower_risk_scores",
    "load_transaction_files",
    "loan_fanout_audit",
    "loan_prior_activity",
    "non_borrower_risk_scoring",
    "non_borrower_segment_profiles",
    "non_borrower_segmentation",
    "non_borrower_standardized_segments",
    "random_split_models",
    "region_reliability_summary",
    "reliability_baseline_auc",
    "reliability_class_metrics",
    "reliability_classification",
    "reliability_confusion_counts",
    "reliability_cross_validation",
    "reliability_feature_importance",
    "reliability_forest_scores",
    "reliability_label_index",
    "reliability_logistic_scores",
    "run_account_profile",
    "run_modelling",
    "run_registration",
    "segment_count_sweep",
    "standing_orders_sorted",
    "top_accounts_by_amount",
    "transaction_amount_quantiles",
]
