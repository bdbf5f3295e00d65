from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.mixing import count_tokens
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import table_path
from tests.comparing import assert_rows
from tests.llm.corpus import prose, generate_toxic_text
from tests.plans.test_executor_loss import simulate_executor_loss

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, source string, weight string, score string"
)
BENCHMARK_ITEM = prose("item", 40)
TOXIC_DOC_IDS = range(0, 300, 6)
DUPLICATE_DOCS = {400: prose(1, 400), 401: prose(2, 400) + " again", 402: " ", 403: ""}
CONTAMINATED_DOCS = {
    500: f"{prose(500, 300)} {BENCHMARK_ITEM.upper()}",
    501: f"{BENCHMARK_ITEM[:50]}xx{BENCHMARK_ITEM[53:]} {prose(501, 300)}",
}


def write_corpus(table, data_dir, documents, labels, benchmark_items) -> str:
    table(DOCUMENTS_SCHEMA, documents).write.parquet(table_path(data_dir, "documents"))
    table("doc_id long, toxic int", labels).write.parquet(
        table_path(data_dir, "labels")
    )
    table("item_id long, text string", benchmark_items).write.parquet(
        table_path(data_dir, "benchmark")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(table, tmp_path_factory):
    texts = {
        doc_id: (
            generate_toxic_text(doc_id, 100)
            if doc_id in TOXIC_DOC_IDS
            else prose(doc_id, 400)
        )
        for doc_id in range(300)
    }
    texts |= {
        300: None,
        301: prose("long", 50_000).replace(" ", "-", 49_500),
        **DUPLICATE_DOCS,
        **CONTAMINATED_DOCS,
    }
    rows = [
        (doc_id, text, ("a", "hot", None, "hot", "hot")[doc_id % 5], "mine", None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(240)]
    return write_corpus(
        table,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[5]],
        labels,
        [(1, BENCHMARK_ITEM)],
    )


@pytest.fixture(scope="module")
def stages(spark, corpus_dir):
    """Return the input documents followed by the output of each pipeline stage."""
    results = [read_corpus_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    return results


def test_each_filter_drops_exactly_the_expected_documents(stages):
    doc_id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stages
    ]
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(doc_id_counts, doc_id_counts[1:4])
    ]
    assert dropped_ids == [
        list(TOXIC_DOC_IDS),
        [5, *DUPLICATE_DOCS],
        list(CONTAMINATED_DOCS),
    ]


def test_mixing_downsamples_dominant_source_and_sharding_preserves_rows(stages):
    *_, clean_df, mixed_df, sharded_df = stages
    before, after = (
        dict(df.groupBy("source").agg(F.sum(count_tokens("text"))).collect())
        for df in (clean_df, mixed_df)
    )
    assert (
        after["hot"] < before["hot"]
        and min(after[source] / before[source] for source in ("a", None)) > 0.95
    )
    assert mixed_df.exceptAll(clean_df).isEmpty()
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])
    assert_rows(sharded_df.drop("slot", "shard"), mixed_df.collect())


def test_output_is_unchanged_by_executor_loss_after_each_write(
    spark, corpus_dir, stages, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert_rows(corpus_pipeline.run(spark, corpus_dir), stages[-1].collect())


def test_empty_tables(spark, table, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(table, tmp_path, [], [], [])).count()
        == 0
    )
