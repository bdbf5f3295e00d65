"""Command-line interface for the corpus queries: ``python -m tallyhouse.llm QUERY --data-dir ... --output ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

COMMANDS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.line_dedup,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.source_mix,
    queries.shard_placement,
)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments into ``query``, ``data_dir`` and ``output``."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query and write its result as Parquet."""
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    chosen = parse_args()
    with build_session() as session:
        run(session, chosen)
