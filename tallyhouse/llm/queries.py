"""Queries that run each operator on its full corpus table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.embedding_dedup import find_embedding_duplicates
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.lm_scoring import score_language
from tallyhouse.llm.mixing import MixTarget, mix_sources
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import find_simhash_duplicates
from tallyhouse.llm.tables import read_corpus_table, spread
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from tallyhouse.sources.tables import create_small_dataframe

# URL filter rules for the crawl, as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
SHARDS = 256
# Match the corpus size, with weights as uniform as possible without repeating more than a quarter of any source.
TRAINING_MIX = MixTarget(budget=1.0, entropy=1.0, max_epochs=1.25)


def _fold_id(fold_count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % fold_count


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(
        spread(read_corpus_table(spark, data_dir, "pages"))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with the matching span and edit distance."""
    return find_leaks(
        _read_repartitioned_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out one third."""
    labels_df = read_corpus_table(spark, data_dir, "labels").where(_fold_id(3) != 1)
    return fit_toxicity(_read_repartitioned_documents(spark, data_dir), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and number of toxic passages."""
    scored_df = score_toxicity(
        _read_repartitioned_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        (_fold_id(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate three-line windows removed, keeping first occurrences."""
    deduped_df = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching URL rule and verdict."""
    rules_df = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules_df
    ).drop("canonical_url", "listed")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot, shard, source and size in bytes."""
    sharded_df = assign_shards(read_corpus_table(spark, data_dir, "documents"), SHARDS)
    return sharded_df.select(
        "doc_id",
        "slot",
        "shard",
        "source",
        F.octet_length("text").cast("long").alias("n_bytes"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, with its position in the read order."""
    mixed_df = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    )
    return mixed_df.select(
        "doc_id", "source", "epoch", "position", "n_tokens", "weight"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity threshold 0.98), duplicate group and keep flag."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, duplicate group (Hamming distance threshold 4) and keep flag."""
    groups_df = find_simhash_duplicates(_read_repartitioned_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and context-mixing models, with a 10% holdout."""
    return score_language(
        _read_repartitioned_documents(spark, data_dir), held_out=_fold_id(10) == 0
    )
