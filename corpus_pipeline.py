"""Build a sharded training mix from raw documents: drop toxic, duplicate and contaminated ones, then mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and returns the
retained rows with the input columns. The last stage adds the shard assignment. See the operators for the handling
of nulls, empty texts and duplicate rows; an empty input produces an empty result.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import MixTarget, mix_sources
from tallyhouse.llm.queries import SHARDS, toxicity_model
from tallyhouse.llm.sharding import assign_shards, repartition_by_shard
from tallyhouse.llm.simhash import SimHashSettings, drop_near_duplicates
from tallyhouse.llm.tables import read_corpus_table, spread
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.scratch import briefly_materialized, materialize

# Upsampling would undo the deduplication, so sources are balanced by downsampling the large ones.
SINGLE_EPOCH_MIX = MixTarget(budget=0.85, entropy=1.0, max_epochs=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labelled corpus. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, radius=4))


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the most balanced source mix possible without replacement. Null counts as a separate source."""
    nested_df = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return mix_sources(nested_df, SINGLE_EPOCH_MIX).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace each document's ``slot`` and ``shard``, then repartition by shard."""
    return repartition_by_shard(assign_shards(docs, SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_leaks),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in shared storage.

    Losing an executor therefore recomputes at most part of one stage. A result is released once the next is written.
    """
    docs = spread(read_corpus_table(spark, sf_dir, "documents"))
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    briefly_materialized(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))
