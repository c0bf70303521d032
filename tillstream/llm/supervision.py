"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.characters import ngram_hashes, word_hashes
from tillstream.llm.frames import select_clean_text
from tillstream.primitives.keyed import earliest_per_key
from tillstream.session import materialize

NUM_FOLDS = 2


def _trigram_minhash(batch: pa.Array) -> pa.Array:
    """Return each text's minimum word trigram hash, which near duplicates usually share."""
    words, bounds = word_hashes(batch)
    words_per_text = (words[start:stop] for start, stop in pairwise(bounds))
    min_hashes = [
        ngram_hashes(text_words, min(len(text_words), 3)).min()
        for text_words in words_per_text
    ]
    return pa.array(np.array(min_hashes, np.uint64).view(np.int64))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample with ``doc_id``, ``text``, ``label``, ``weight`` and ``fold``.

    Each class gets half of ``max_rows`` and ``max_bytes``, and ``weight`` restores the original
    class proportions. Near duplicates are mostly removed so that a model does not overfit to their
    wording. ``labels`` needs ``doc_id`` and ``label``; rows with a NULL id, a label other than 0
    or 1, or no matching document are ignored. For duplicate ids, the maximum label and the minimum
    text are used.
    """
    spark = documents.sparkSession
    clean_docs = select_clean_text(documents)
    max_label = F.max("label").cast("int").alias("label")
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id").agg(max_label)
    )
    sizes = clean_docs.groupBy("doc_id").agg(
        F.max(F.octet_length("text")).alias("size")
    )
    candidates = materialize(sizes.join(valid_labels, "doc_id"))

    sampled_rows = []
    for label, count in candidates.groupBy("label").count().collect():
        hash_ordered = candidates.filter(F.col("label") == label).orderBy(
            F.xxhash64("doc_id")
        )
        ids, remaining_bytes = [], max_bytes // 2
        for row in hash_ordered.limit(max_rows // 2).collect():
            if row["size"] <= remaining_bytes:
                ids.append(row["doc_id"])
                remaining_bytes -= row["size"]
        sampled_rows += [
            {"doc_id": doc_id, "label": label, "weight": count / len(ids)}
            for doc_id in ids
        ]

    schema = pa.schema(
        {"doc_id": pa.int64(), "label": pa.int32(), "weight": pa.float64()}
    )
    sampled_labels = spark.createDataFrame(pa.Table.from_pylist(sampled_rows, schema))
    sampled_docs = (
        earliest_per_key(
            clean_docs.join(F.broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"]
        )
        .repartition(spark.sparkContext.defaultParallelism)
        .withColumn("family", F.arrow_udf(_trigram_minhash, "long")("text"))
    )
    return materialize(
        earliest_per_key(sampled_docs, ["family", "label"], ["doc_id"])
        .select(
            *schema.names,
            "text",
            F.pmod(F.hash("family"), F.lit(NUM_FOLDS)).alias("fold")
        )
        .repartition(spark.sparkContext.defaultParallelism)
    )


@dataclass(frozen=True)
class Calibration:
    """A logistic model mapping one or more raw scores per document to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, default: int
    ) -> "Calibration":
        """Fit Platt scaling with damped Newton steps. ``scores`` should be out-of-fold scores.

        If only one class is present, it gets probability 1. With no examples, ``default`` does.
        """
        if len(np.unique(labels)) < 2:
            constant_label = labels[0] if len(labels) else default
            return cls(np.zeros(scores.shape[1]), np.inf if constant_label else -np.inf)
        num_pos = np.sum(labels == 1)
        num_neg = np.sum(labels == 0)
        targets = np.where(
            labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
        )
        design, weights = (
            np.column_stack([scores, np.ones(len(labels))]),
            weights / weights.mean(),
        )

        def loss(coefs: np.ndarray) -> float:
            logits = design @ coefs
            return weights @ (np.logaddexp(0, logits) - targets * logits)

        coefs = np.zeros(design.shape[1])
        for _ in range(100):
            probs = _sigmoid(design @ coefs)
            hessian = design.T * (weights * probs * (1 - probs)) @ design
            step = np.linalg.lstsq(hessian, design.T @ (weights * (targets - probs)))[0]
            new_coefs = min(
                (coefs + step / 2**halvings for halvings in range(8)), key=loss
            )
            if loss(coefs) - loss(new_coefs) < 1e-9:
                break
            coefs = new_coefs
        return cls(coefs[:-1], float(coefs[-1]))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of scores."""
        return _sigmoid((scores * self.slopes).sum(axis=1) + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
