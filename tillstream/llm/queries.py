"""Predefined corpus queries that run over full dataset tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    bpe,
    decontamination,
    main_text,
    near_duplicates,
    quality,
    search,
    token_counts,
    token_shards,
    toxicity,
    warc,
)
from tillstream.session import materialize_as_table, new_workspace
from tillstream.sources.dataset import load

CONTEXT_TOKENS = 1024
# Decision threshold: scores at or above this value are predicted as label 1.
THRESHOLD = 0.3
# Per label, the number of folds that ids are hashed into and the fold held out from training.
_HELD_OUT = {"quality": (5, 0), "toxic": (4, 2)}


def load_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Load a text table, repartitioning across all cores if it has too few input splits."""
    df = load(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> bpe.RankFile:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.RankFile(_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))


def load_byte_level_tokenizer(tokenizer_dir: str | None = None) -> bpe.TokenizerFile:
    """Load the byte-level tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.TokenizerFile(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))


def _is_held_out(label: str) -> Column:
    num_folds, held_out_fold = _HELD_OUT[label]
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold


def _load_training_data(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[DataFrame, DataFrame]:
    labels = load(spark, data_dir, "labels").filter(~_is_held_out(label))
    return load(spark, data_dir, "documents"), labels.select(
        "doc_id", F.col(label).alias("label")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the dataset's labels, excluding the held-out fold."""
    return quality.fit_quality(*_load_training_data(spark, data_dir, "quality"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the dataset's labels, excluding the held-out fold."""
    return toxicity.fit_toxicity(*_load_training_data(spark, data_dir, "toxic"))


def _predict_labels(documents: DataFrame, label: str, score: Column) -> DataFrame:
    scored = documents.select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    score = train_quality_model(spark, data_dir).score("text")
    return _predict_labels(
        load_repartitioned(spark, data_dir, "documents"), "quality", score
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was held out."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return _predict_labels(
        load_repartitioned(spark, data_dir, "documents"), "toxic", score
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = load_repartitioned(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_weights(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, flagging all but each cluster's canonical document."""
    clusters = near_duplicates.cluster_near_duplicates(
        load_repartitioned(spark, data_dir, "documents")
    )
    return clusters.withColumn("is_duplicate", F.col("class_id") != F.col("doc_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, along with the closest match."""
    documents = load_repartitioned(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(documents, load(spark, data_dir, "benchmark"))
    return decontamination.build_contamination_report(documents, leaks)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th embedding's top 5 neighbours by inner product, quantized at scale 256."""
    quantized = search.quantize("embedding", 256).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", quantized)
    return search.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return each page's record metadata."""
    output_dir = new_workspace(spark)
    warc.write_archives(load(spark, data_dir, "pages"), output_dir)
    captures = materialize_as_table(
        warc.read_captures(spark, output_dir).drop("payload")
    )
    return warc.resolve_revisits(captures).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to shards and return each document's offset, token count and checksum."""
    documents = load(spark, data_dir, "documents")
    output_dir = new_workspace(spark)
    token_shards.write_token_shards(
        documents, output_dir, load_byte_level_tokenizer(), end_id=0
    )
    stored = token_shards.read_token_shards(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    documents = load_repartitioned(spark, data_dir, "documents")
    encoded = bpe.encode_documents(
        documents, load_multilingual_ranks(), offsets=False, decoded=True
    )
    return encoded.select("doc_id", *bpe.round_trip_digests())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = token_counts.count_tokens(
        load_repartitioned(spark, data_dir, "documents"), load_byte_level_tokenizer()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
