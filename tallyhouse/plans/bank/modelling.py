"""The resumable, end-to-end bank modelling pipeline."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.classification import ESTIMATORS
from tallyhouse.operators.profiling import union_all
from tallyhouse.operators.splitting import sides
from tallyhouse.plans.bank.audit import audit_profile
from tallyhouse.plans.bank.extracts import BankExtracts
from tallyhouse.plans.bank.features import split_accounts
from tallyhouse.plans.bank.profile import build_profile, to_model_input
from tallyhouse.plans.bank.reliability import prepare_training, evaluate_model
from tallyhouse.plans.bank.segments import segment_non_borrowers
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import create_temp_view
from tallyhouse.sources.delimited import SEMICOLON, Dialect
from tallyhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)

STAGES = (
    "profile",
    "model_input",
    "audit",
    "training",
    "test",
    "logistic",
    "forest",
    "segments",
)
STAGE_METRICS = {"logistic": "auc", "forest": "auc", "segments": "silhouette"}


class _StageStore:
    """The persisted outputs of a pipeline run, with one table per stage."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._tables = {
            name: StoredTable(spark, f"{output_dir}/{name}") for name in STAGES
        }

    def is_done(self, name: str) -> bool:
        return self._tables[name].exists()

    def run(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's output, computing and writing it unless a previous attempt already completed it."""
        if self.is_done(name):
            log.info("Stage %s is already done.", name)
            return self._tables[name].read()
        log.info("Running stage %s.", name)
        return self._tables[name].replace(compute())

    def summary(self, name: str) -> DataFrame:
        metric = (
            F.max(STAGE_METRICS[name])
            if name in STAGE_METRICS
            else F.lit(None).cast("double")
        )
        df = self._tables[name].read()
        return df.agg(
            F.lit(name).alias("stage"),
            F.count("*").alias("row_count"),
            metric.alias("metric"),
        )


def _run_classifier_stages(
    stages: _StageStore, training: DataFrame, test: DataFrame
) -> None:
    pending_models = [model for model in ESTIMATORS if not stages.is_done(model)]
    if not pending_models:
        return
    prepared_training = prepare_training(training)

    def run_model_stage(model: str) -> None:
        stages.run(
            model, lambda: evaluate_model(model, prepared_training, test).predictions()
        )

    run_concurrently(training.sparkSession, run_model_stage, pending_models)


def run_modelling(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dialect: Dialect = SEMICOLON,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build and write the profile, audit, split, predictions and segments from the eight bank files.

    Each stage writes a table under ``output_dir`` for downstream stages to read. Completed stages
    are skipped, so repeating the call resumes an interrupted run; new extracts require a new
    ``output_dir``. Returns the row count and metric for each stage.
    """
    bank = BankExtracts.from_files(spark, input_dir, dialect, file_names)
    profile_view = create_temp_view(build_profile(bank), "account_profile_wide")

    stages = _StageStore(spark, output_dir)
    profile = stages.run("profile", lambda: profile_view)
    model_input = stages.run("model_input", lambda: to_model_input(profile))
    training_split, test_split = sides(split_accounts(model_input))
    training = stages.run("training", lambda: training_split)
    test = stages.run("test", lambda: test_split)
    independent_steps = [
        partial(_run_classifier_stages, stages, training, test),
        partial(stages.run, "audit", lambda: audit_profile(profile, model_input)),
        partial(stages.run, "segments", lambda: segment_non_borrowers(training, test)),
    ]
    run_concurrently(spark, call, independent_steps)
    return union_all(map(stages.summary, STAGES))
