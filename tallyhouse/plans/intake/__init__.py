"""Data quality checks on incoming data across the three use cases."""

from tallyhouse.plans.intake.checks import (
    cast_failure_report,
    catalog_column_report,
    landing_file_validation,
    run_file_validation,
)
from tallyhouse.plans.intake.importing import run_import

__all__ = [
    "cast_failure_report",
    "catalog_column_report",
    "landing_file_validation",
    "run_file_validation",
    "run_import",
]
