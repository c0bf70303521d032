"""Find and drop documents that contain benchmark items, verbatim or lightly edited.

The benchmark is indexed in blocks of bounded size (:mod:`tillstream.llm.cgk`), and each block's
index is sent to the tasks that scan the corpus. No text is shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.cgk import ItemIndex
from tillstream.llm.characters import word_hashes
from tillstream.llm.frames import broadcast_if_small, clean_text, select_clean_text
from tillstream.primitives.keyed import join_lookup
from tillstream.session import materialize_as_table

_LEAK_SCHEMA = "doc_id long, digest long, item_id long, item_words int, edit_distance int, end_word int"
# Few windows pass the bigram filter and need embedding, so slices are larger than the default.
_SLICE_BYTES = 1 << 21


def _digest(text: Column | str) -> Column:
    return F.xxhash64(clean_text(text))


def _find_block_leaks(
    documents: DataFrame, items: pa.Table, edit_rate: float, recall: float
) -> DataFrame:
    item_ids, item_texts = (
        items[name].combine_chunks() for name in ("item_id", "text")
    )
    index = ItemIndex(*word_hashes(item_texts, symbols=False), edit_rate, recall)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            matches = index.matches(*word_hashes(batch["text"], symbols=False))
            rows, item_rows, distances, ends = (
                np.array([*matches.items()], np.int32).reshape(-1, 4).T
            )
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "digest": batch["digest"].take(rows),
                "item_id": item_ids.take(item_rows),
                "item_words": index.lengths[item_rows].astype(np.int32),
                "edit_distance": distances,
                "end_word": ends,
            }
            yield pa.record_batch(columns)

    return (
        select_clean_text(documents)
        .withColumn("digest", F.xxhash64("text"))
        .mapInArrow(search, _LEAK_SCHEMA)
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    edit_rate: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Return one row for each pair of a document row and a benchmark item it contains.

    Texts are compared as case-insensitive alphanumeric words. A document contains an item if one of
    its spans is within ``edit_rate * item_words`` edits of the full item. Matches are verified
    exactly, and a match at that threshold is found with probability ``recall``.
    ``edit_distance`` and ``end_word`` describe the closest span, or the first one on a tie.
    ``digest`` is a hash of the text that distinguishes rows with NULL or duplicate ids. The corpus
    is scanned once per ``block_bytes`` of benchmark text.

    Documents and items that are NULL or have no words never match. Items are deduplicated and may
    have a NULL id. Other columns are ignored.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), clean_text("text").alias("text")
    )
    items = items.filter("text != ''").distinct()
    total_bytes = items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(block == block_id).toArrow()
        sorted_items = block_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        return materialize_as_table(
            _find_block_leaks(documents, sorted_items, edit_rate, recall)
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and closest match.

    ``item_id`` and ``edit_distance`` are NULL for clean rows. Ties go to the smallest item id.
    """
    closest = F.min(F.struct("edit_distance", "item_id")).alias("closest")
    item_count = F.count_distinct(F.struct("item_id")).alias("n_items")
    leak_stats = leaks.groupBy("doc_id", "digest").agg(closest, item_count)
    doc_keys = documents.select("doc_id", _digest("text").alias("digest"))
    return join_lookup(doc_keys, leak_stats, ["doc_id", "digest"], "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "closest.item_id",
        "closest.edit_distance",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns."""
    leak_keys = broadcast_if_small(leaks.select("doc_id", "digest"))
    same_id = F.equal_null(documents["doc_id"], leak_keys["doc_id"])
    same_text = _digest(documents["text"]) == leak_keys["digest"]
    return documents.join(leak_keys, same_id & same_text, "left_anti")
