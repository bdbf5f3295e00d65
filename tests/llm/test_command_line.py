from tallyhouse.llm.__main__ import parse_args, run
from tallyhouse.llm.queries import shard_placement
from tests.comparing import assert_rows


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "placement")
    run(
        spark,
        parse_args(
            ["shard_placement", "--data-dir", sample_dir, "--output", output_path]
        ),
    )
    assert_rows(
        spark.read.parquet(output_path), shard_placement(spark, sample_dir).collect()
    )
