"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous stage. The dataset directory provides the labelled
training data for both classifiers, as well as the benchmark.

All stages process texts of any length without truncation, and return empty output for empty input.
Filter stages pass rows through unchanged, including any extra columns. Only near-deduplication
compares rows; the other stages depend solely on each row's text, so rows with a NULL or duplicate
id get no special handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import bpe, decontamination, near_duplicates, queries
from tillstream.session import configure, materialize_as_table
from tillstream.sources.dataset import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. A NULL text is scored as empty."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score("text") >= queries.THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier flags. A NULL text is scored as empty."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score("text") < queries.THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, plus all rows with a NULL id."""
    configure(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the rows whose text contains a benchmark item. NULL and empty texts are kept."""
    leaks = decontamination.find_leaks(docs, load(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    A NULL text yields no token ids.
    """
    configure(spark)
    encoded = bpe.encode_documents(
        docs, queries.load_multilingual_ranks(), offsets=False, decoded=True
    )
    return encoded.select("doc_id", *bpe.round_trip_digests(), "ids")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing intermediate results as Parquet."""
    docs = queries.load_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, options.data_dir).write.parquet(options.output)
