"""Run a ready-made corpus query from the command line."""

import argparse

from pyspark.sql import SparkSession

from tillstream.llm import queries

QUERIES = (
    queries.archived_pages,
    queries.page_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_copy_classes,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.document_token_counts,
    queries.stored_token_ids,
    queries.nearest_embeddings,
)


def main(argv: list[str] | None = None) -> None:
    """Run the named query over a dataset directory and write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("tillstream.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the tables"
    )
    parser.add_argument("--save-to", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillstream {args.query}").getOrCreate()
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.save_to)


if __name__ == "__main__":
    main()
