"""Run one corpus query: python -m starmart.llm QUERY CORPUS_FOLDER OUTPUT_FOLDER."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.catalog import discover_queries
from starmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Store the whole result of a query in a new Parquet folder."""
    queries = discover_queries("starmart.llm")
    parser = argparse.ArgumentParser(prog="starmart.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries)
    parser.add_argument(
        "corpus_folder", help="holds documents, labels, embeddings and pages as Parquet"
    )
    parser.add_argument("output_folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries[args.query](spark, args.corpus_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
