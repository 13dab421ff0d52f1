"""Run one of the text queries: ``python -m tillhouse.llm QUERY DATA_DIR OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session

QUERIES = (
    queries.line_quality,
    queries.perplexity_quality,
    queries.toxicity_scores,
    queries.repeated_spans,
    queries.near_duplicates,
    queries.balanced_shards,
    queries.page_texts,
    queries.packed_pieces,
    queries.training_conversations,
    queries.benchmark_overlap,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="tillhouse.llm", description="Prepare text for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tillhouse {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
