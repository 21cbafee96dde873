"""Command-line interface for the corpus operators: `python -m tallyroll.llm <query> <data folder> <output folder>`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyroll.llm import queries
from tallyroll.session import build_session

_QUERIES = (
    queries.page_main_texts,
    queries.predicted_languages,
    queries.near_duplicate_groups,
    queries.benchmark_overlaps,
    queries.secret_spans,
    queries.personal_data_spans,
    queries.language_model_scores,
    queries.unigram_token_counts,
    queries.byte_pair_round_trip,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyroll.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="a folder that holds the input tables as <name>.parquet"
        )
        subparser.add_argument(
            "output", help="a new folder to write the result to as Parquet"
        )
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
